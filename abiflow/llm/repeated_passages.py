"""Remove passages that occur more than once in a corpus, byte by byte.

A passage of LENGTH bytes is told by its least GRAM-byte fingerprint, so equal
passages meet under one key wherever they stand.  Neighbouring passages with
the same fingerprint form a run.  Runs that occur twice are settled at once;
runs that agree in their core only are cut into blocks, and blocks into single
passages, until each is settled.  What is compared are hashes, never texts, so
no group of copies has to fit a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.operators.labels import checked_broadcast
from abiflow.session import fresh_dir, ship_package, table

LENGTH = 200
GRAM, BLOCK, _PART = 32, 16, 128
#: Low bits of a fingerprint that give way to its place, so that the leftmost of equals is least.
_PLACE = np.uint64((1 << 30) - 1)

_BYTE = ta.separated_by(b"")
_ODD = np.random.default_rng(8).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_KEYS = ["d1", "d2"]
#: `at` (the fingerprint) and `high` are counted from `low`: small numbers take little room.
_ROW = "d1 bigint, d2 bigint, low int, at int, high int, core bigint, whole bigint"


def _window_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the GRAM bytes and of the _PART bytes from each position on."""
    now, size, grams = _BYTE[data], 1, None
    while size < _PART:
        now = now[:-size] * _ODD[size.bit_length()] + now[size:] if len(now) > size else now[:0]
        now ^= now >> np.uint64(31)
        size *= 2
        if size == GRAM:
            grams = now
    return grams, now


def _joint(part: np.ndarray, start: np.ndarray, end: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """A hash of the bytes from `start` to `end` (up to three parts long) and of `more`."""
    last = end - _PART
    found = part[start] * _ODD[10] + part[(start + last) // 2] * _ODD[11] + part[last]
    for value in (end - start, *more):
        found = ta.mix(found) + value.astype(np.int64).view(np.uint64) * _ODD[12]
    return ta.mix(found)


def _spread(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of `count` things of every owner: the owner and the number of the thing."""
    owner = np.repeat(np.arange(len(count)), count)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)


def _runs(texts: ta.Texts, part: np.ndarray, grams: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, fingerprint's place, first and last passage, core, whole) of every run."""
    size = np.diff(texts.offsets)
    owner, number = _spread(np.maximum(size - LENGTH + 1, 0))
    if not len(owner):
        return (np.zeros(0, np.int64),) * 4 + (np.zeros(0, np.uint64),) * 2
    least = (ta.mix(grams) & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
    span, needed = 1, LENGTH - GRAM + 1
    while span < needed:
        step = min(span, needed - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    start = texts.offsets[owner] + number
    place = (least[start] & _PLACE).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start)) - 1
    place, low, high = place[first], start[first], start[last]
    return owner[first], place, low, high, ta.mix(grams[place] ^ _ODD[13]), _joint(part, low, high + LENGTH, place - low)


def _blocks(part: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """(run, place, first and last passage, core, whole) of the blocks of each run, counted from its fingerprint."""
    first = (low - place) // BLOCK
    run, number = _spread((high - place) // BLOCK - first + 1)
    number += first[run]
    begin = place[run] + BLOCK * number
    low, high, place = np.maximum(low[run], begin), np.minimum(high[run], begin + BLOCK - 1), place[run]
    core = _joint(part, begin + BLOCK - 1, begin + LENGTH, number)
    return run, place, low, high, core, _joint(part, low, high + LENGTH, low - place, high - place)


def _passages(part: np.ndarray, place: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same of every single passage."""
    block, number = _spread(high - low + 1)
    start = low[block] + number
    return block, place[block], start, start, part[start], _joint(part, start, start + LENGTH)


def _rows(piece: pa.RecordBatch, texts: ta.Texts, owner: np.ndarray, found: tuple[np.ndarray, ...]) -> pa.RecordBatch:
    at, low, high = found[:3]
    places = [pa.array(x.astype(np.int32)) for x in (low - texts.offsets[owner], at - low, high - low)]
    keys = [piece.column(k).take(pa.array(owner)) for k in _KEYS]
    return pa.RecordBatch.from_arrays([*keys, *places, *(pa.array(x.view(np.int64)) for x in found[3:])], names=[*_KEYS, "low", "at", "high", "core", "whole"])


def _stored(frame: DataFrame, name: str) -> DataFrame:
    path = f"{fresh_dir(frame.sparkSession, name)}/part"
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def _settled(rows: DataFrame, last: bool = False) -> DataFrame:
    """Rows that occur twice (`twice`), and those that others agree with in the core only (`cut`).

    Of equal rows, those of one document stand for all when they are cut.
    The `last` rows can't be cut.
    """
    rows = _stored(rows, "passages")
    if last:
        same = rows.groupBy("core", "whole").agg(F.count("*").alias("n")).where("n > 1").drop("n")
        return _stored(rows.join(same, ["core", "whole"]).select(*_KEYS, "low", "at", "high", F.lit(True).alias("twice"), F.lit(False).alias("cut")), "settled")
    same = rows.groupBy("core", "whole").agg(F.count("*").alias("n"), F.min("d1").alias("stands"))
    kinds = same.groupBy("core").agg(F.count("*").alias("kinds"), F.sum("n").alias("all")).where("all > 1").drop("all")
    open_ = same.join(kinds, "core")
    return _stored(
        rows.join(open_, ["core", "whole"]).select(
            *_KEYS, "low", "at", "high", (F.col("n") > 1).alias("twice"), ((F.col("kinds") > 1) & ((F.col("n") == 1) | (F.col("d1") == F.col("stands")))).alias("cut")
        ).where("twice OR cut"),
        "settled",
    )


def _cut(source: DataFrame, settled: DataFrame, parts: Callable) -> DataFrame:
    """The smaller parts of every row that is to be cut, with their keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            _, part = _window_hashes(texts.data)
            lists = piece.column("runs")
            owner = np.repeat(np.arange(len(piece)), np.asarray(lists.value_lengths()))
            flat = lists.flatten()
            low, at, high = (np.asarray(flat.field(c)).astype(np.int64) for c in ("low", "at", "high"))
            low += texts.offsets[owner]
            of, *found = parts(part, low + at, low, low + high)
            yield _rows(piece, texts, owner[of], found)

    runs = settled.where("cut").groupBy(*_KEYS).agg(F.collect_set(F.struct("low", "at", "high")).alias("runs"))
    some = source.join(checked_broadcast(settled.where("cut").select(*_KEYS).distinct()), _KEYS, "left_semi")
    return some.join(runs, _KEYS).select(*_KEYS, "text", "runs").mapInArrow(run, _ROW)


def repeated_spans(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> tuple[DataFrame, DataFrame]:
    """(documents as d1, d2, id, text; passages that occur elsewhere as d1, d2, low, high).

    d1 and d2 identify an id and its text.  A row stands for the passages of
    LENGTH bytes that start from `low` to `high`.
    """
    ship_package(documents.sparkSession)
    source = documents.select(F.col(id_column).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("text"))
    source = source.select(F.xxhash64("id", "text").alias("d1"), F.xxhash64(F.lit(1), "id", "text").alias("d2"), "id", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            if len(texts.data) >= LENGTH:
                grams, part = _window_hashes(texts.data)
                owner, *found = _runs(texts, part, grams)
                yield _rows(piece, texts, owner, found)

    runs = _settled(source.select(*_KEYS, "text").mapInArrow(run, _ROW))
    blocks = _settled(_cut(source, runs, _blocks))
    single = _settled(_cut(source, blocks, _passages), last=True)
    found = runs.union(blocks).union(single).where("twice").select(*_KEYS, "low", (F.col("low") + F.col("high")).alias("high"))
    return source, found


def without_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every byte that lies in a passage of LENGTH bytes found anywhere else.

    Another place in the same text counts, overlapping or not.  Texts are
    taken as UTF-8 bytes and judged as they are, not as others leave them.
    One row per input row: the id, `n_bytes`, `removed` (start and end of each
    removed stretch, in bytes) and `kept`, the other bytes, which may begin or
    end within a character.  A null text is empty.
    """
    source, found = repeated_spans(documents, id_column, text)
    spans = found.groupBy(*_KEYS).agg(F.collect_set(F.struct("low", "high")).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            lists = piece.column("spans")
            removed, kept = [], []
            for row, (start, end) in enumerate(zip(texts.offsets[:-1], texts.offsets[1:])):
                data, flat = texts.data[start:end], lists[row].values
                if flat is None or not len(flat):
                    removed.append([])
                    kept.append(data.tobytes())
                    continue
                change = np.zeros(len(data) + 2, np.int32)
                np.add.at(change, np.asarray(flat.field("low")) + 1, 1)
                np.subtract.at(change, np.asarray(flat.field("high")) + LENGTH + 1, 1)
                gone = np.cumsum(change) > 0
                edges = np.flatnonzero(gone[1:] != gone[:-1]).reshape(-1, 2)
                removed.append([{"start": a, "end": b} for a, b in edges.tolist()])
                kept.append(data[~gone[1:-1]].tobytes())
            span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [piece.column("id"), pa.array(np.diff(texts.offsets)), pa.array(removed, span), pa.array(kept, pa.binary())],
                names=["id", "n_bytes", "removed", "kept"],
            )

    kind = source.schema["id"].dataType.simpleString()
    joined = source.join(spans, _KEYS, "left").select("id", "text", "spans")
    return joined.mapInArrow(run, f"id {kind}, n_bytes bigint, removed array<struct<start: bigint, end: bigint>>, kept binary").withColumnRenamed("id", id_column)


def document_passages(spark: SparkSession, root: str) -> DataFrame:
    """What repeated passages take from each document under `root`, and a digest of the rest."""
    found = without_repeated_passages(table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
