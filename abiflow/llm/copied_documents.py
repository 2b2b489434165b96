"""Groups of near-copies among documents, found with SuperMinHash signatures.

The signature of a text has `bands * rows` places.  Each shingle of the text
gets a random order of the places and, for its first, second, ... place, a
random value in [0, 1), [1, 2), ...; the least value of a place is its entry.
Texts agree in a place as often as their shingles agree, with less variance
than separate hashes give, and once every place has a value, later steps
can't change it: most texts need few steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.llm.components import connected, joined
from abiflow.operators.labels import checked_broadcast
from abiflow.session import materialize, ship_package, table

SHINGLE, PERCENT = 4, 80
#: Two texts of exactly 80 % similarity share no band in 3 of 100,000 cases.
BANDS, ROWS = 20, 4
#: Members up to which all texts of a band are compared directly.
FEW = 64
#: Shingles of the texts that a task holds while others stream past them.
HELD = 1 << 20
#: Texts that stream past them in one task.
PASSING = 4096
#: Counters for how common shingles are, as a power of 2.
COUNTER_BITS = 18

_WORD = ta.separated_by(ta.SPACE)
_WORD[0x41:0x5B] = _WORD[0x61:0x7B]
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(texts: ta.Texts, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Owning text and hash of every distinct shingle, text by text.

    A text of fewer than n words is one shingle.
    """
    found = ta.words(texts, _WORD)
    first, key = ta.ngrams(found, n)
    owner, count = found.text[first], texts.per_text(found.text)
    for size in range(1, n):
        few, whole = ta.ngrams(found, size)
        alone = count[found.text[few]] == size
        owner = np.concatenate([owner, found.text[few[alone]]])
        key = np.concatenate([key, ta.mix(whole[alone] ^ np.uint64(size))])
    order = np.lexsort([key, owner])
    owner, key = owner[order], key[order]
    new = np.ones(len(key), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (key[1:] != key[:-1])
    return owner[new], key[new]


def signatures(owner: np.ndarray, key: np.ndarray, texts: int, places: int) -> np.ndarray:
    """The SuperMinHash signature of every text: a step in the upper 8 bits, then a random value.

    All texts take a step together; a text whose places are all filled stops.
    """
    least = np.full(texts * places, np.iinfo(np.uint64).max)
    order = None
    for step in range(places):
        drawn = ta.mix(ta.mix(key + np.uint64(int(_STEP) * (2 * step + 1) % 2**64)))
        chosen = step + (ta.mix(drawn ^ _STEP) >> np.uint64(40)).astype(np.int64) * (places - step) // (1 << 24)
        if order is None:
            place = chosen
        else:
            at = np.arange(len(key))
            place = order[at, chosen].astype(np.int64)
            order[at, chosen] = order[:, step]
        np.minimum.at(least, owner * places + place, (np.uint64(step) << np.uint64(56)) | (drawn >> np.uint64(8)))
        open_texts = (least.reshape(texts, places) == np.iinfo(np.uint64).max).any(axis=1)
        going = open_texts[owner]
        if not going.any():
            break
        owner, key = owner[going], key[going]
        if order is None:
            order = np.tile(np.arange(places, dtype=np.uint8), (len(key), 1))
            order[np.arange(len(key)), chosen[going]] = 0
        else:
            order = order[going]
    return least.reshape(texts, places)


def _sketch(texts: ta.Texts, n: int, bands: int, rows: int) -> list[np.ndarray]:
    """Size and two hashes of every text's set of shingles, and the keys of its bands."""
    owner, key = shingles(texts, n)
    size = texts.per_text(owner)
    known = signatures(owner, key, len(texts), bands * rows).reshape(len(texts), bands, rows)
    joint = np.tile(np.arange(1, bands + 1, dtype=np.uint64), (len(texts), 1))
    for row in range(rows):
        joint = ta.mix(joint * _STEP + known[:, :, row])
    sums = np.zeros((2, len(texts)), np.uint64)
    for number, total in enumerate(sums):
        np.add.at(total, owner, ta.mix(key ^ (_STEP >> np.uint64(number + 1))))
    return [size, *sums.view(np.int64), joint.view(np.int64)]


def _similar(held: list[np.ndarray], passing: list[np.ndarray], percent: int) -> np.ndarray:
    """Pairs (held, passing) whose sets share `percent` of their union or more."""
    size, others = np.array([len(x) for x in held]), np.array([len(x) for x in passing])
    key, owner = np.concatenate(held), np.repeat(np.arange(len(held)), size)
    order = np.argsort(key, kind="stable")
    key, owner = key[order], owner[order]
    sought, seeker = np.concatenate(passing), np.repeat(np.arange(len(passing)), others)
    low, high = np.searchsorted(key, sought, "left"), np.searchsorted(key, sought, "right")
    shared = np.zeros(len(held) * len(passing), np.int64)
    times = high - low
    ends = np.cumsum(times)
    start = 0
    while start < len(sought):  # a bounded number of common shingles at once
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - times[start] + (1 << 22), "right")))
        often = times[start:stop]
        at = np.arange(often.sum()) + np.repeat(low[start:stop] - np.cumsum(often) + often, often)
        shared += np.bincount(owner[at] * len(passing) + np.repeat(seeker[start:stop], often), minlength=len(shared))
        start = stop
    shared = shared.reshape(len(held), len(passing))
    return np.argwhere((100 * shared >= percent * (size[:, None] + others - shared)) & (shared > 0))


def _compare(frames: Iterator[pd.DataFrame], percent: int) -> Iterator[pd.DataFrame]:
    """Links between the held texts of a task, which come first, and those that pass."""
    task, held = None, []
    for frame in frames:
        cuts = np.flatnonzero((frame["task"] != frame["task"].shift()).to_numpy())
        for low, high in zip(cuts, [*cuts[1:], len(frame)]):
            part = frame.iloc[low:high]
            if part["task"].iat[0] != task:
                task, held = part["task"].iat[0], []
            still = part["passes"].to_numpy() == 0
            held += zip(part["node"][still], (np.frombuffer(x, np.uint64) for x in part["grams"][still]))
            names, sets = part["node"][~still].to_numpy(), [np.frombuffer(x, np.uint64) for x in part["grams"][~still]]
            for start in range(0, len(sets) if held else 0, 256):
                near = _similar([s for _, s in held], sets[start : start + 256], percent)
                if len(near):
                    # each passing text and the first that it meets stand for all that it meets
                    order = np.lexsort([near[:, 0], near[:, 1]])
                    mine, yours = near[order].T
                    first = mine[np.searchsorted(yours, yours)]
                    known = np.array([n for n, _ in held])
                    a = np.concatenate([names[start + yours], known[mine]])
                    links = pd.DataFrame({"a": a, "b": np.tile(known[first], 2)})
                    yield links[links["a"] != links["b"]].drop_duplicates()


def copied_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    n: int = SHINGLE,
    percent: int = PERCENT,
    bands: int = BANDS,
    rows: int = ROWS,
) -> DataFrame:
    """Group documents that are linked by `percent` or more common shingles of n words.

    Words are separated by ASCII white space, A-Z are lower-cased, and the
    share is that of the union of both sets.  One row per input row: the id,
    `n_shingles` (size of the set) and `component_id` (the least id that a
    chain of links reaches).

    Texts with equal sets are one node.  Nodes with a common band of their
    signatures are candidates; links are confirmed on the whole sets.  First
    every node meets the least node of each of its bands, which joins groups of
    near-copies at a cost in proportion to them.  Only bands that still hold
    several groups are compared further: small ones directly, the texts of
    large ones by their rarest shingles, of which similar texts must share one,
    so texts that merely have a template in common never meet.  Of a large set
    of texts only those outside its largest group are held against the rest.

    A null text, or one without words, has an empty set and is linked with
    nothing.  Rows that share an id are one document with the links of all of
    them.  A row without an id has no group, and links nothing.
    """
    spark = documents.sparkSession
    ship_package(spark)
    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["id"].dataType.simpleString()

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text", ta.SLICE_BYTES // 2):
            size, c1, c2, joint = _sketch(texts, n, bands, rows)
            keys = pa.ListArray.from_arrays(np.arange(0, joint.size + 1, bands, dtype=np.int32), joint.ravel())
            yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(size), pa.array(c1), pa.array(c2), keys], names=["id", "n", "c1", "c2", "keys"])

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            owner, key = shingles(texts, n)
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            grams = [key[low:high].tobytes() for low, high in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([piece.column("node"), pa.array(grams, pa.binary())], names=["node", "grams"])

    sketches = materialize(source.mapInArrow(sketch, f"id {kind}, n bigint, c1 bigint, c2 bigint, keys array<bigint>"))
    named = sketches.where("id IS NOT NULL AND n > 0")
    nodes = materialize(named.groupBy("c1", "c2").agg(F.min("id").alias("node"), F.any_value("n").alias("n"), F.any_value("keys").alias("keys")))
    # rows of one id with different texts are one document
    texts = named.select("id", "c1", "c2").distinct()
    shared = texts.groupBy("id").agg(F.count("*").alias("texts")).where("texts > 1")
    same = texts.join(shared, "id").join(nodes, ["c1", "c2"]).select("id", "node")

    def gram_sets(wanted: DataFrame) -> DataFrame:
        return source.join(wanted, F.col("id") == F.col("node")).select("node", "text").mapInArrow(sets, f"node {kind}, grams binary")

    groups, _ = similar_groups(nodes, gram_sets, percent, same)
    classes = nodes.select("c1", "c2", "node").join(groups, "node", "left").select("c1", "c2", F.coalesce("root", "node").alias("group"))
    return sketches.select("id", "n", "c1", "c2").join(classes, ["c1", "c2"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("group", "id")).alias("component_id")
    )


def similar_groups(
    nodes: DataFrame, gram_sets: Callable[[DataFrame], DataFrame], percent: int, same: DataFrame | None = None
) -> tuple[DataFrame, DataFrame]:
    """Group sets that are linked by `percent` or more of their union, as `copied_documents` says.

    `nodes` has node, n (size of its set) and keys (of its bands), and
    `gram_sets` gives (node, grams), hashes in ascending order, for a table of
    nodes.  `same` holds links (a, b) known beforehand.  Returns (node, root)
    for all nodes with a link, and the sets of those that share a band.
    """
    kind = nodes.schema["node"].dataType.simpleString()
    banded = nodes.select("node", "n", F.explode("keys").alias("key"))
    sizes = banded.groupBy("key").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = materialize(banded.join(sizes, "key"))
    grams = materialize(gram_sets(members.select("node").distinct()))

    def links(tasks: DataFrame) -> DataFrame:
        """Compare the nodes that a task holds (passes = 0) with those that pass them."""
        # the sets are the bulk, so only those that are compared get shuffled, unless the tasks are many
        ready = grams.join(checked_broadcast(materialize(tasks)), "node").select("task", "passes", "node", "grams").repartition("task").sortWithinPartitions("task", "passes")
        return materialize(ready.mapInPandas(lambda frames: _compare(frames, percent), f"a {kind}, b {kind}").distinct())

    def against_hubs(pairs: DataFrame) -> DataFrame:
        """Links between nodes and the least nodes of their bands, in parts of bounded size."""
        often = pairs.groupBy("hub").agg(F.ceil(F.count("*") / PASSING).alias("parts"))
        dealt = pairs.join(often, "hub").select("node", "hub", F.pmod(F.xxhash64("node"), "parts").alias("part"))
        task = F.xxhash64("hub", "part").alias("task")
        return links(dealt.select(task, F.lit(1).alias("passes"), "node").union(dealt.select(task, F.lit(0), "hub").distinct()))

    # first one band for each node, which joins most near-copies, then the bands that lead to another group
    pairs = members.where("node <> hub").select("node", "hub").distinct()
    near = against_hubs(pairs.groupBy("node").agg(F.min("hub").alias("hub")))
    if same is not None:
        near = near.union(same)
    groups = connected(near)
    roots = groups.select(F.col("node").alias("hub"), F.col("root").alias("other"))
    apart = pairs.join(groups, "node", "left").join(roots, "hub", "left").where(F.coalesce("root", "node") != F.coalesce("other", "hub"))

    groups = joined(groups, against_hubs(apart.select("node", "hub")))
    placed = members.join(groups, "node", "left").select("key", "members", "node", "n", F.coalesce("root", "node").alias("group"))
    still = placed.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high").select("key")
    placed = materialize(placed.join(still, "key"))
    many = placed.where(F.col("members") > FEW).select("node", "n", "group").distinct()
    rare = _rarest_shingles(many.join(grams, "node"), kind, percent)
    more = links(_open_tasks(placed.where(F.col("members") <= FEW).select("key", "node", "n", "group").union(rare)))
    return joined(groups, more), grams


def _rarest_shingles(nodes: DataFrame, kind: str, percent: int) -> DataFrame:
    """(key, node, n, group) for the rarest shingles of each node: similar sets have one of them in common.

    Two sets that share `percent` of their union share at least that part of
    either, so in any one order of all shingles, the first ones of both, one
    more than may be missing, have a member in common.  The order is by how
    often shingles of the same hash occur, so common ones come last.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for grams in batch.column("grams"):
                total += np.bincount(np.frombuffer(grams.as_py(), np.uint64) >> np.uint64(64 - COUNTER_BITS), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], names=["counter", "n"])

    counts = nodes.select("grams").mapInArrow(count, "counter bigint, n bigint").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    often = np.zeros(1 << COUNTER_BITS, np.int64)
    often[counts["counter"].to_numpy(int)] = counts["n"]

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = []
            for grams in batch.column("grams"):
                key = np.frombuffer(grams.as_py(), np.uint64)
                order = np.lexsort([key, often[key >> np.uint64(64 - COUNTER_BITS)]])
                keys.append(key[order[: len(key) - (-(-percent * len(key) // 100)) + 1]].view(np.int64))
            lists = pa.array(keys, pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([lists, *(batch.column(c) for c in ("node", "n", "group"))], names=["keys", "node", "n", "group"])

    found = nodes.select("node", "n", "group", "grams").mapInArrow(rarest, f"keys array<bigint>, node {kind}, n bigint, group {kind}")
    return found.select(F.explode("keys").alias("key"), "node", "n", "group")


def _open_tasks(rows: DataFrame) -> DataFrame:
    """(task, passes, node) that bring together all nodes of a key that aren't in one group yet.

    Keys with the same nodes count once.  The nodes outside a key's largest
    group are held, in parts of bounded size, while all its nodes pass.
    """
    rows = materialize(rows)
    mark = F.xxhash64("node").cast("decimal(38,0)")
    parts = rows.groupBy("key", "group").agg(F.count("*").alias("members"), F.sum("n").alias("size"), F.sum(mark).alias("mark"))
    keys = parts.groupBy("key").agg(
        F.count("*").alias("groups"),
        F.sum("members").alias("members"),
        F.sum("mark").alias("mark"),
        F.max(F.struct("members", "group", "size")).alias("main"),
        F.sum("size").alias("size"),
    )
    keys = keys.where("groups > 1").groupBy("members", "mark").agg(F.min(F.struct("key", "main", "size")).alias("x")).select(
        F.col("x.key").alias("key"),
        F.col("x.main.group").alias("main"),
        F.ceil((F.col("x.size") - F.col("x.main.size")) / HELD).alias("held"),
        F.ceil(F.col("members") / PASSING).alias("passing"),
    )
    all_rows = rows.join(keys, "key")

    def task(held, passing):
        return F.xxhash64("key", held, passing).alias("task")

    spread = F.xxhash64("node")
    outside = all_rows.where(F.col("group") != F.col("main")).withColumn("part", F.explode(F.sequence(F.lit(1), "passing")))
    passes = all_rows.withColumn("part", F.explode(F.sequence(F.lit(1), "held")))
    return outside.select(task(F.pmod(spread, "held") + 1, F.col("part")), F.lit(0).alias("passes"), "node").union(
        passes.select(task(F.col("part"), F.pmod(spread, "passing") + 1), F.lit(1), "node")
    )


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document under `root`, and whether it is the one to keep of its group."""
    found = copied_documents(table(spark, root, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
