"""Join documents whose sets of word n-grams are similar, and group them.

MinHash bands find candidates, and whole n-gram sets confirm them.  First
only the groups are found, at a cost in proportion to the documents, also
where many of them fill in the same template.  Then links are counted within
each group, which holds similar documents only.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.llm.copied_documents import similar_groups
from abiflow.operators.labels import checked_broadcast
from abiflow.session import materialize, ship_package, table

NGRAM, PERCENT, RECALL = 5, 80, 0.999
#: Most hashes a sketch may have; more rows a band mean fewer false candidates.
MAX_HASHES = 64
#: Documents compared with one another in one task; larger groups are split into pairs of blocks.
BLOCK = 1024

_WORD = ta.alphanumeric()
_ODD = np.random.default_rng(5).integers(1, 2**63, 4096, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def banding(threshold: float, recall: float, most: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows): the most rows a band with which `most` hashes find a pair
    of exactly `threshold` similarity with probability `recall`."""
    best = (math.ceil(math.log(1 - recall) / math.log(1 - threshold)), 1)
    for rows in range(2, most + 1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))
        if bands * rows <= most:
            best = (bands, rows)
    return best


def _gram_sets(texts: ta.Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Owning text and hash of every distinct n-gram, in ascending order text by text.

    A text of fewer than n words is one n-gram.
    """
    found = ta.words(texts, _WORD)
    first, key = ta.ngrams(found, n)
    owner = found.text[first]
    count = texts.per_text(found.text)
    for size in range(1, n):
        few, whole = ta.ngrams(found, size)
        alone = count[found.text[few]] == size
        owner = np.concatenate([owner, found.text[few[alone]]])
        key = np.concatenate([key, whole[alone] ^ np.uint64(size)])
    order = np.lexsort([key, owner])
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    return owner[new], key[new]


def _set_hashes(owner: np.ndarray, key: np.ndarray, texts: int) -> list[np.ndarray]:
    """Two hashes of each text's set, as the order of its members doesn't matter."""
    sums = np.zeros((2, texts), np.uint64)
    if len(owner):
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        for total, odd in zip(sums, _ODD[-2:]):
            total[owner[starts]] = np.add.reduceat(ta.mix(key ^ odd), starts)
    return list(sums.view(np.int64))


def _sketch(texts: ta.Texts, n: int, bands: int, rows: int) -> list[np.ndarray]:
    """Number of distinct n-grams, two hashes of them all, and a hash for each band of minima."""
    owner, key = _gram_sets(texts, n)
    keys = np.zeros((bands, len(texts)), np.uint64)
    if len(owner):
        starts = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        for band in range(bands):
            joint = np.full(len(starts), band, np.uint64)
            for odd in _ODD[band * rows : band * rows + rows]:
                joint = ta.mix(joint * _ODD[-3] + np.minimum.reduceat((key ^ (odd >> np.uint64(7))) * odd, starts))
            keys[band, owner[starts]] = joint
    return [texts.per_text(owner).astype(np.int64), *_set_hashes(owner, key, len(texts)), *keys.view(np.int64)]


def _similar(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Which pairs of sets of hashes share `percent` of their union or more."""
    size = np.array([len(s) for s in sets])
    if len(sets) == 2:
        shared = np.full((2, 2), len(np.intersect1d(*sets, assume_unique=True)), float)
    else:
        member = np.repeat(np.arange(len(sets)), size)
        _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        rank = np.cumsum(often > 1) - 1
        kept = often[column] > 1
        member, column = member[kept], rank[column[kept]]
        order = np.argsort(column, kind="stable")
        member, column = member[order], column[order]
        shared = np.zeros((len(sets), len(sets)))
        step = 4096
        for low in range(0, int(column[-1]) + 1 if len(column) else 0, step):
            here = slice(*np.searchsorted(column, [low, low + step]))
            holds = np.zeros((len(sets), step), np.float32)
            holds[member[here], column[here] - low] = 1
            shared += holds @ holds.T
    return 100 * shared >= percent * (size[:, None] + size[None, :] - shared)


def _links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of each document within one task's block or pair of blocks."""
    group = group.drop_duplicates("node")  # repeated rows of one id bring their set repeatedly
    node, slot = group["node"].to_numpy(), group["slot"].to_numpy()
    similar = _similar([np.frombuffer(x, np.uint64) for x in group["grams"]], percent)
    np.fill_diagonal(similar, False)
    if group["low"].iat[0] != group["high"].iat[0]:
        similar &= slot[:, None] != slot[None, :]
    return pd.DataFrame({"node": node, "links": similar @ group["copies"].to_numpy()})


def similar_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    n: int = NGRAM,
    percent: int = PERCENT,
    recall: float = RECALL,
    block: int = BLOCK,
) -> DataFrame:
    """Group documents that are linked by `percent` or more common word n-grams of their union.

    Words are runs of ASCII letters and digits and non-ASCII characters, A-Z
    lower-cased; a text of fewer than n words is one n-gram.  One row per
    input row: the id, `class_id` (the least id that a chain of links reaches)
    and `n_links` (other rows at least that similar, copies included).

    Texts with the same n-grams are one node.  Nodes that share a band of
    their MinHash sketch are candidates, and links are confirmed on the full
    n-gram sets (see `similar_groups`).  Links are then counted among the
    nodes of each class, in bounded blocks whatever its size.

    A text without words is alone in its class.  A row without an id has no
    class and no links.  Rows that share an id count singly, each with the
    class and the links of its own text.
    """
    spark = documents.sparkSession
    ship_package(spark)
    bands, rows = banding(percent / 100, recall)
    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            size, c1, c2, *keys = _sketch(texts, n, bands, rows)
            lists = pa.ListArray.from_arrays(np.arange(0, len(size) * bands + 1, bands, dtype=np.int32), np.stack(keys, axis=1).ravel())
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(size), pa.array(c1), pa.array(c2), lists], names=["id", "n", "c1", "c2", "keys"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            owner, key = _gram_sets(texts, n)
            bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
            grams = [key[low:high].tobytes() for low, high in zip(bounds[:-1], bounds[1:])]
            sums = _set_hashes(owner, key, len(texts))
            yield pa.RecordBatch.from_arrays([piece.column("node"), *map(pa.array, sums), pa.array(grams, pa.binary())], names=["node", "c1", "c2", "grams"])

    # a node is named by both hashes of its set, as rows with different texts may share an id
    name = F.concat(F.hex("c1"), F.lit("-"), F.hex("c2"))
    sketches = materialize(source.mapInArrow(sketch, f"id {kind}, n bigint, c1 bigint, c2 bigint, keys array<bigint>").withColumn("node", name))
    nodes = materialize(
        sketches.where("id IS NOT NULL AND n > 0")
        .groupBy("node")
        .agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.any_value("n").alias("n"), F.any_value("keys").alias("keys"))
    )

    def gram_sets(wanted: DataFrame) -> DataFrame:
        sought = wanted.join(nodes.select("node", "first"), "node")
        texts = source.join(checked_broadcast(sought), F.col("id") == F.col("first")).select("node", "text")
        found = texts.mapInArrow(sets, "node string, c1 bigint, c2 bigint, grams binary")
        return found.where(F.col("node") == name).select("node", "grams")

    roots, grams = similar_groups(nodes.select("node", "n", "keys"), gram_sets, percent)
    classes = materialize(roots.union(roots.select("root", "root").distinct()).join(nodes.select("node", "first", "copies"), "node"))
    whole = classes.groupBy("root").agg(F.min("first").alias("class"), F.ceil(F.count("*") / block).cast("int").alias("parts"))

    def verify(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, held = ["root", "low", "high"], None
        for frame in frames:
            frame = frame if held is None else pd.concat([held, frame], ignore_index=True)
            starts = np.flatnonzero((frame[task] != frame[task].shift()).any(axis=1).to_numpy())
            for low, high in zip(starts[:-1], starts[1:]):
                yield _links(frame.iloc[low:high], percent)
            held = frame.iloc[starts[-1] :] if len(starts) else None
        if held is not None and len(held):
            yield _links(held, percent)

    placed = materialize(classes.join(whole, "root").withColumn("slot", F.pmod(F.xxhash64("node"), "parts").cast("int")))
    tasks = (
        grams.join(checked_broadcast(placed), "node")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("root", F.least("slot", "other").alias("low"), F.greatest("slot", "other").alias("high"), "slot", "node", "copies", "grams")
        .repartition("root", "low", "high")
        .sortWithinPartitions("root", "low", "high")
    )
    links = tasks.mapInPandas(verify, "node string, links bigint").groupBy("node").agg(F.sum("links").alias("links"))
    found = (
        nodes.select("node", "first", "copies")
        .join(placed.select("node", "class"), "node", "left")
        .join(links, "node", "left")
        .select("node", F.coalesce("class", "first").alias("class"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    )
    return sketches.select("id", "node").join(found, "node", "left").select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNotNull(), F.coalesce("class", "id")).alias("class_id"),
        F.when(F.col("id").isNotNull(), F.coalesce("links", F.lit(0))).otherwise(0).alias("n_links"),
    )


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group and the number of near duplicates of every document under `root`."""
    return similar_documents(table(spark, root, "documents"))
