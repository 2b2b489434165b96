"""Find benchmark passages in documents with winnowed word fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.session import materialize, ship_package, table

#: Words of a passage that must agree, and words in a fingerprint.
WINDOW, GRAM = 10, 5
#: Fingerprints of the benchmark set these bits; documents send on only what hits one.
FILTER_BITS = 1 << 22
#: Benchmark fingerprints up to this number are broadcast (about 150 bytes each).
BROADCAST_ROWS = 200_000

_WORD = ta.alphanumeric()
_SIDE = WINDOW - GRAM
_ANCHOR = (
    "array<struct<at: bigint, size: int, gram: bigint, before: array<bigint>, after: array<bigint>>>"
)


def _selected(found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of the least gram in every window; the leftmost of equals."""
    first, key = ta.ngrams(found, GRAM)
    starts, _ = ta.ngrams(found, WINDOW)
    if not len(starts):
        return first[:0], key[:0]
    at = np.searchsorted(first, starts)
    least = at.copy()
    for step in range(1, _SIDE + 1):
        least = np.where(key[at + step] < key[least], at + step, least)
    least = np.unique(least)
    return first[least], key[least]


def _around(found: ta.Words, first: np.ndarray, steps: range, outside: int) -> np.ndarray:
    """Hashes of the words beside each anchor, `outside` where its text has none."""
    at = first[:, None] + np.asarray(steps)[None, :]
    inside = np.clip(at, 0, max(len(found.hash) - 1, 0))
    same = (at == inside) & (found.text[inside] == found.text[first][:, None])
    return np.where(same, found.hash[inside], np.uint64(outside))


def _anchors(
    texts: ta.Texts, short: tuple[int, ...], outside: int, known: np.ndarray | None
) -> tuple[np.ndarray, pa.Array]:
    """Number of words of each text, and its anchors as a list column.

    Texts to search (`known` is given) have their runs of each `short` length
    looked up too; a benchmark text shorter than a window is one such run.
    """
    found = ta.words(texts, _WORD)
    count = texts.per_text(found.text)
    begins = np.concatenate([[0], np.cumsum(count)])
    first, key = _selected(found)
    parts = [(first, np.full(len(first), GRAM), key)]
    for n in short:
        first, key = ta.ngrams(found, n)
        if known is None:
            whole = count[found.text[first]] == n
            first, key = first[whole], key[whole]
        parts.append((first, np.full(len(first), -n), key))
    first, size, key = (np.concatenate(p) for p in zip(*parts))
    if known is not None:
        hit = known[key & np.uint64(FILTER_BITS - 1)]
        first, size, key = first[hit], size[hit], key[hit]
    order = np.argsort(first, kind="stable")
    first, size, key = first[order], size[order], key[order]

    def lists(steps: range) -> pa.Array:
        values = _around(found, first, steps, outside)
        ends = np.arange(len(first) + 1, dtype=np.int32) * len(steps)
        return pa.ListArray.from_arrays(ends, values.ravel().view(np.int64))

    owner = found.text[first]
    anchors = pa.StructArray.from_arrays(
        [
            pa.array(first - begins[owner]),
            pa.array(size.astype(np.int32)),
            pa.array(key.view(np.int64)),
            lists(range(-1, -_SIDE - 1, -1)),
            lists(range(GRAM, WINDOW)),
        ],
        names=["at", "size", "gram", "before", "after"],
    )
    ends = np.searchsorted(owner, np.arange(len(texts) + 1)).astype(np.int32)
    return count, pa.ListArray.from_arrays(ends, anchors)


def _with_anchors(
    source: DataFrame, short: tuple[int, ...], outside: int, known: np.ndarray | None
) -> DataFrame:
    """`source` (row, id, text) with n_words and anchors instead of the text."""
    bits = None if known is None else source.sparkSession.sparkContext.broadcast(np.packbits(known))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask = None if bits is None else np.unpackbits(bits.value).astype(bool)
        for piece, texts in ta.slices(batches, "text"):
            count, anchors = _anchors(texts, short, outside, mask)
            yield pa.RecordBatch.from_arrays(
                [piece.column("row"), piece.column("id"), pa.array(count), anchors],
                names=["row", "id", "n_words", "anchors"],
            )

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"row bigint, id {kind}, n_words bigint, anchors {_ANCHOR}")


def _agreeing(side: str) -> Column:
    """How many words next to an anchor agree on one side, counted outwards."""
    differs = [F.col(side)[k] != F.col(f"item_{side}")[k] for k in range(_SIDE)]
    steps = F.when(differs[0], 0)
    for k in range(1, _SIDE):
        steps = steps.when(differs[k], k)
    return steps.otherwise(_SIDE)


def contaminated_words(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Count the words of each document that lie in passages of the benchmark.

    Words are runs of ASCII letters and digits and non-ASCII characters, with
    A-Z lower-cased.  A passage is ten consecutive words of an item, or a
    whole item that has fewer.  Each window of ten words keeps its least
    five-word fingerprint, so a shared passage shares a fingerprint; the two
    sides are joined on it and the match is extended word by word.

    One row per input row: the id, n_words, n_hit, n_items, items_sha256 (of
    the sorted item ids, comma-joined) and contaminated.  A null text has no
    words; an item without an id or without words is not looked for.
    """
    spark = documents.sparkSession
    ship_package(spark)
    source = benchmark.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(item_id).cast("string").alias("id"),
        F.col(item_text).cast("string").alias("text"),
    ).where("id IS NOT NULL")
    items = materialize(
        _with_anchors(source, tuple(range(1, WINDOW)), 1, None)
        .select(F.col("id").alias("item"), F.explode("anchors").alias("a"))
        .select("item", "a.size", "a.gram", F.col("a.before").alias("item_before"), F.col("a.after").alias("item_after"))
        .distinct()
    )
    lengths = items.where("size < 0").select("size").distinct().collect()
    known = np.zeros(FILTER_BITS, bool)
    slots = items.select(F.col("gram").bitwiseAND(FILTER_BITS - 1).alias("slot")).distinct()
    known[slots.toPandas()["slot"].to_numpy(np.int64)] = True
    if items.count() <= BROADCAST_ROWS:
        items = F.broadcast(items)

    source = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("id"),
        F.col(text).cast("string").alias("text"),
    )
    left, right = _agreeing("before"), _agreeing("after")
    whole = F.col("size") < 0
    matched = (
        _with_anchors(source, tuple(sorted(-r[0] for r in lengths)), 0, known)
        .select("row", "id", "n_words", F.explode_outer("anchors").alias("a"))
        .select("row", "id", "n_words", "a.*")
        .join(items, ["size", "gram"], "left")
        .withColumn("start", F.when(whole, F.col("at")).otherwise(F.col("at") - left))
        .withColumn("end", F.when(whole, F.col("at") - F.col("size")).otherwise(F.col("at") + GRAM + right))
        .withColumn("hit", F.col("item").isNotNull() & (whole | (F.col("end") - F.col("start") >= WINDOW)))
    )
    per_row = matched.groupBy("row").agg(
        F.first("id").alias("id"),
        F.first("n_words").alias("n_words"),
        F.collect_set(F.when(F.col("hit"), F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(F.col("hit"), F.col("item"))).alias("items"),
    )
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).cast("bigint").alias("words"), F.lit(0).cast("bigint").alias("upto")),
        lambda done, s: F.struct(
            (done["words"] + F.greatest(s["end"] - F.greatest(s["start"], done["upto"]), F.lit(0))).alias("words"),
            F.greatest(done["upto"], s["end"]).alias("upto"),
        ),
    )["words"]
    return per_row.select(
        F.col("id").alias(id_column),
        "n_words",
        covered.alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("items") > 0).alias("contaminated"),
    )


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document under `root` repeats the benchmark table there."""
    return contaminated_words(table(spark, root, "documents"), table(spark, root, "benchmark"))
