"""Grade texts with an ordinal regression on hashed text features."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.llm.language_id import held_out
from abiflow.session import ship_package, table

#: About as many graded texts as the model is learned from, picked by a hash of their id.
TRAINING_TEXTS = 5_000
BUCKETS = 1 << 17

_WORD = ta.alphanumeric()
#: Bytes by class: upper case, lower case, digit, beyond ASCII; symbols stand for themselves.
_CLASS = np.arange(256)
for _first, _last, _sign in ((0x41, 0x5A, 0x41), (0x61, 0x7A, 0x61), (0x30, 0x39, 0x30), (0x80, 0xFF, 0x61)):
    _CLASS[_first : _last + 1] = _sign
_TOKEN = ta.separated_by(ta.SPACE)

#: Lengths, in bytes, of the word beginnings that count as features.
_BEGINNINGS = (4, 5, 7)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20
#: Symbols that don't usually end a word.
_ODD_END = np.isin(np.arange(256), np.frombuffer(b"#$%&*+/<=>@\\^_`{|}~", np.uint8))


def _features(texts: ta.Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket, value): words and their beginnings, and shares of word endings, repeats, symbols and capitals."""
    found = ta.words(texts, _WORD)
    letters = np.zeros((len(found.start), 8), np.uint8)
    for k in range(8):
        at = np.minimum(found.start + k, len(texts.data) - 1)
        letters[:, k] = np.where(found.start + k < found.end, _LOWER[texts.data[at]], 0)
    keys = [found.hash]
    for size in _BEGINNINGS:
        begun = found.end - found.start > size
        keys.append(np.where(begun, ta.mix(np.where(np.arange(8) < size, letters, 0).astype(np.uint8).view(np.uint64).ravel() + np.uint64(size)), found.hash))
    word = (np.concatenate(keys) >> np.uint64(48)).astype(np.int64)
    pairs, times = np.unique(np.tile(found.text, len(keys)) * (BUCKETS // 2) + word, return_counts=True)
    tokens = ta.words(texts, _TOKEN)
    last = tokens.end - 1
    kind = _CLASS[texts.data]
    shape = kind[last] * 256 + np.where(last > tokens.start, kind[last - 1], 0)
    shapes, often = np.unique(tokens.text * (BUCKETS // 2) + shape, return_counts=True)
    owner = shapes // (BUCKETS // 2)
    total = np.maximum(texts.per_text(tokens.text), 1)
    same = np.zeros(len(tokens.text), bool)
    same[1:] = (tokens.hash[1:] == tokens.hash[:-1]) & (tokens.text[1:] == tokens.text[:-1])
    same &= tokens.end - tokens.start > 1
    whole = np.stack([texts.per_text(tokens.text[marked]) / total for marked in (same, _ODD_END[texts.data[last]], kind[last] == 0x41)])
    at, text = np.nonzero(whole)
    return (
        np.concatenate([pairs // (BUCKETS // 2), owner, text]),
        np.concatenate([pairs % (BUCKETS // 2), shapes % (BUCKETS // 2) + BUCKETS // 2, BUCKETS - 1 - at]),
        np.concatenate([np.sqrt(np.minimum(times, 4)), 10 * often / total[owner], 20 * np.sqrt(whole[at, text])]).astype(np.float32),
    )


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Model:
    """Shared weights and ordered thresholds: P(grade > k) = sigmoid(score - threshold k)."""

    weight: np.ndarray
    thresholds: np.ndarray

    def tails(self, texts: ta.Texts) -> np.ndarray:
        owner, bucket, value = _features(texts)
        score = np.bincount(owner, value * self.weight[bucket], len(texts))
        return _sigmoid(score[:, None] - self.thresholds)


def learn(owner: np.ndarray, bucket: np.ndarray, value: np.ndarray, grade: np.ndarray, steps: int = 200, rate: float = 0.05, shrink: float = 1e-3) -> Model:
    """Fit a cumulative-link model by gradient descent; features of one text alone are left out."""
    top = int(grade.max(initial=0))
    often = np.bincount(bucket, minlength=BUCKETS)
    kept = often[bucket] >= 5
    owner, bucket, value = owner[kept], bucket[kept], value[kept]
    weight = np.zeros(BUCKETS)
    at_least = np.array([(grade > k).mean() for k in range(top)]).clip(1e-3, 1 - 1e-3)
    first, gaps = -np.log(at_least / (1 - at_least))[:1], np.maximum(np.diff(-np.log(at_least / (1 - at_least))), 0.1)
    values = np.concatenate([weight, first, np.log(gaps)])
    mean, square = np.zeros_like(values), np.zeros_like(values)
    rows = np.arange(len(grade))
    for step in range(1, steps + 1):
        weight, gaps = values[:BUCKETS], np.exp(values[BUCKETS + 1 :])
        thresholds = values[BUCKETS] + np.concatenate([[0], np.cumsum(gaps)])[:top]
        score = np.bincount(owner, value * weight[bucket], len(grade))
        above = np.concatenate([np.ones((len(grade), 1)), _sigmoid(score[:, None] - thresholds), np.zeros((len(grade), 1))], axis=1)
        high, low = above[rows, grade], above[rows, grade + 1]
        chance = np.maximum(high - low, 1e-9)
        bend = above * (1 - above)
        by_score = (bend[rows, grade] - bend[rows, grade + 1]) / chance / len(grade)
        by_threshold = np.zeros((len(grade), top + 2))
        by_threshold[rows, grade] -= bend[rows, grade] / chance / len(grade)
        by_threshold[rows, grade + 1] += bend[rows, grade + 1] / chance / len(grade)
        tail = by_threshold[:, 1 : top + 1].sum(axis=0)[::-1].cumsum()[::-1]
        slope = np.concatenate([np.bincount(bucket, value * by_score[owner], BUCKETS) - shrink * weight, tail[:1], tail[1:] * gaps])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        values = values + rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return Model(weight, thresholds)


def graded(
    documents: DataFrame,
    ratings: DataFrame,
    texts: DataFrame | None = None,
    id_column: str = "doc_id",
    text: str = "text",
    grade: str = "grade",
    least: int | None = None,
    training_texts: int = TRAINING_TEXTS,
) -> DataFrame:
    """Predict the grade of every text from graded ones.

    `ratings` has an id and a grade from 0 upwards; about `training_texts` of
    its rows are learned from, with their texts in `texts`, by default
    `documents`.  One row per input row: the
    id, `expected_grade`, `p_at_least` (the probability of each grade above 0
    or a better one) and `kept`, whether grade `least`, by default the best,
    is more likely than not.

    A null or empty text is graded as one without words and never kept.  If
    nothing is graded, the predictions are null and every text with a word is kept.
    """
    ship_package(documents.sparkSession)
    ratings = ratings.select(F.col(id_column).alias("id"), F.col(grade).cast("int").alias("grade")).dropna()
    every = max(1, ratings.count() // training_texts)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            owner, bucket, value = _features(texts)
            order = np.argsort(owner, kind="stable")
            ends = pa.array(np.searchsorted(owner[order], np.arange(len(texts) + 1)).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(x[order].astype(kind))) for x, kind in ((bucket, np.int32), (value, np.float32))]
            yield pa.RecordBatch.from_arrays([piece.column("grade"), *lists], names=["grade", "buckets", "shares"])

    chosen = ratings.where(F.pmod(F.xxhash64("id"), F.lit(every)) == 0)
    rated = (documents if texts is None else texts).select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    sample = (
        rated.join(F.broadcast(chosen), "id").select("text", "grade").where("text IS NOT NULL")
        .mapInArrow(features, "grade int, buckets array<int>, shares array<float>").toArrow().combine_chunks()
    )
    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"))
    known = np.asarray(sample.column("grade"))
    if not known.max(initial=0):
        return source.select(
            F.col("id").alias(id_column), F.lit(None).cast("double").alias("expected_grade"),
            F.lit(None).cast("array<double>").alias("p_at_least"), F.coalesce(F.col("text").rlike(r"\w"), F.lit(False)).alias("kept"),
        )
    sizes = [len(x) for x in sample.column("buckets")]
    flat = [np.asarray(sample.column(c).combine_chunks().flatten()) for c in ("buckets", "shares")]
    model = documents.sparkSession.sparkContext.broadcast(learn(np.repeat(np.arange(len(known)), sizes), *flat, known))
    least = int(known.max()) if least is None else least

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, texts in ta.slices(batches, "text"):
            tails = model.value.tails(texts)
            worded = texts.per_text(ta.words(texts, _WORD).text) > 0
            ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * tails.shape[1])
            columns = [piece.column("id"), pa.array(tails.sum(axis=1)), pa.ListArray.from_arrays(ends, pa.array(tails.ravel())), pa.array((tails[:, least - 1] >= 0.5) & worded)]
            yield pa.RecordBatch.from_arrays(columns, names=[id_column, "expected_grade", "p_at_least", "kept"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(predict, f"`{id_column}` {kind}, expected_grade double, p_at_least array<double>, kept boolean")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Grade every document under `root`: 0 toxic, 1 of low quality, 2 good.

    Learned from the labelled documents that aren't held out.
    """
    documents, labels = table(spark, root, "documents"), table(spark, root, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    ratings = labels.where(~held_out()).select("doc_id", grade.alias("grade"))
    return graded(documents, ratings)
