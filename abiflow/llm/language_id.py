"""Label the languages of texts, word by word, with a model learned from labelled texts."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.llm import text_arrays as ta
from abiflow.session import ship_package, table

#: About as many labelled texts as the model is learned from, picked by a hash of their id.
TRAINING_TEXTS = 20_000
#: What a change of language within a text costs, in units of log probability.
SWITCH = 12.0
#: Least share of its letters in a script for a language to be a candidate there.
SCRIPT_SHARE = 0.01
UNDETERMINED = "und"

_BUCKETS = 1 << 15
#: Texts whose best labels are found together, and bytes whose features are.
_BATCH_BYTES, _FEATURE_BYTES = 4 << 20, 1 << 19
#: First bytes (UTF-8) of the letters of each script; others are one script of their own.
_SCRIPTS = {
    "latin": [(0x41, 0x5A), (0x61, 0x7A), (0xC3, 0xCA)],
    "greek": [(0xCD, 0xCF)],
    "cyrillic": [(0xD0, 0xD4)],
    "hebrew": [(0xD6, 0xD7)],
    "arabic": [(0xD8, 0xDB)],
    "indic and thai": [(0xE0, 0xE0)],
    "han and kana": [(0xE3, 0xE9)],
    "hangul": [(0xEA, 0xED)],
}
_SCRIPT = np.full(256, len(_SCRIPTS))
for _number, _ranges in enumerate(_SCRIPTS.values()):
    for _low, _high in _ranges:
        _SCRIPT[_low : _high + 1] = _number
_LETTER = ta.separated_by(bytes(c for c in range(128) if not chr(c).isalpha()))


def _features(texts: ta.Texts) -> tuple[ta.Words, np.ndarray]:
    """Words, and for every byte the bucket of the three characters' bytes around it."""
    found = ta.words(texts, _LETTER)
    value = np.zeros(len(texts.data) + 2, np.uint64)
    value[1:-1] = np.where(_LETTER[texts.data] != 0, texts.data, 0)
    edge = texts.offsets[(texts.offsets > 0) & (texts.offsets < len(texts.data))]
    joint = value[1:-1] * np.uint64(0x9E3779B97F4A7C15)
    left, right = value[:-2].copy(), value[2:].copy()
    left[edge], right[edge - 1] = 0, 0
    joint += left * np.uint64(0xC2B2AE3D27D4EB4F) + right * np.uint64(0x165667B19E3779F9)
    return found, (ta.mix(joint) >> np.uint64(49)).astype(np.int64)


def _lowered(column: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(column, ""))


@dataclass
class Model:
    """Log probabilities of buckets by language, and each language's scripts."""

    languages: list[str]
    weight: np.ndarray
    script: np.ndarray

    def word_scores(self, texts: ta.Texts) -> tuple[ta.Words, np.ndarray]:
        found, bucket = _features(texts)
        if not len(found.start):
            return found, np.zeros((0, len(self.languages)), np.float32)
        inside = _LETTER[texts.data] != 0
        first = np.concatenate([[0], np.cumsum(found.end - found.start)[:-1]])
        scores = np.add.reduceat(self.weight[bucket[inside]], first, axis=0)
        possible = self.script[_SCRIPT[texts.data[found.start]]]
        possible = possible | ~possible.any(axis=1, keepdims=True)
        return found, np.where(possible, scores, scores - 100 * SWITCH).astype(np.float32)


def learn(labelled: DataFrame, text: str, language: str) -> Model:
    """Count the features of each language's words over all rows of `labelled`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            lowered = pa.RecordBatch.from_arrays([_lowered(batch.column("text")), batch.column("lang")], names=["text", "lang"])
            for piece, texts in ta.slices(iter([lowered]), "text", _FEATURE_BYTES):
                found, bucket = _features(texts)
                inside = np.flatnonzero(_LETTER[texts.data])
                named = np.array(piece.column("lang").to_pylist(), object)[texts.owner(inside)]
                script = _BUCKETS + _SCRIPT[texts.data[found.start]]
                worded = np.array(piece.column("lang").to_pylist(), object)[found.text]
                for name in set(piece.column("lang").to_pylist()):
                    count = np.bincount(bucket[inside[named == name]], minlength=_BUCKETS + len(_SCRIPTS) + 1)
                    count += np.bincount(script[worded == name], minlength=len(count))
                    totals[name] = totals.get(name, 0) + count
        for name, count in totals.items():
            at = np.flatnonzero(count)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(count[at])], names=["lang", "feature", "n"])

    source = labelled.select(F.col(text).cast("string").alias("text"), F.col(language).cast("string").alias("lang"))
    rows = (
        source.mapInArrow(run, "lang string, feature bigint, n bigint")
        .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(rows["lang"].unique())
    count = np.zeros((_BUCKETS + len(_SCRIPTS) + 1, len(languages)))
    count[rows["feature"].astype(int), pd.Categorical(rows["lang"], languages).codes] = rows["n"]
    letters, scripts = count[:_BUCKETS] + 0.5, count[_BUCKETS:]
    share = scripts / np.maximum(scripts.sum(axis=0), 1)
    return Model(languages, np.log(letters / letters.sum(axis=0)).astype(np.float32), share >= SCRIPT_SHARE)


def best_labels(scores: np.ndarray, count: np.ndarray, switch: float) -> np.ndarray:
    """The best label of every word (Viterbi), for many texts at once.

    `scores` holds a row per word, text after text; `count` the words of each text.
    """
    order = np.argsort(-count, kind="stable")
    first = (np.cumsum(count) - count)[order]
    active = np.searchsorted(-count[order], -np.arange(count.max(initial=0)), "left")
    kind = np.min_scalar_type(scores.shape[1])
    came = np.zeros(scores.shape, kind)
    total = np.zeros((len(count), scores.shape[1]), np.float32)
    stay = np.arange(scores.shape[1], dtype=kind)
    for step, n in enumerate(active):
        now, rows = total[:n], first[:n] + step
        best = now.argmax(axis=1)
        other = now[np.arange(n), best][:, None] - np.float32(switch)
        came[rows] = np.where(other > now, best[:, None], stay)
        now = np.maximum(now, other)
        now += scores[rows]
        total[:n] = now - now.max(axis=1, keepdims=True)
    label = np.zeros(len(scores), np.int64)
    state = total.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        rows = first[:n] + step
        label[rows] = state[:n]
        state[:n] = came[rows, state[:n]]
    return label


def _label(model: Model, batch: pa.RecordBatch, switch: float) -> list[pa.Array]:
    """Language, score and spans of each text of the batch."""
    lowered = pa.RecordBatch.from_arrays([_lowered(batch.column("text"))], names=["text"])
    owners, scores, sizes, places, done = [], [], [], [], 0
    for piece, texts in ta.slices(iter([lowered]), "text", _FEATURE_BYTES):
        found, score = model.word_scores(texts)
        characters = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
        start, end = characters[found.start], characters[found.end]
        places.append(np.stack([start, end]) - characters[texts.offsets[found.text]])
        owners.append(found.text + done)
        scores.append(score)
        sizes.append(end - start)
        done += len(piece)
    owner, size, place = np.concatenate(owners), np.concatenate(sizes), np.concatenate(places, axis=1)
    label = best_labels(np.concatenate(scores), np.bincount(owner, minlength=done), switch)
    n = len(model.languages)
    held = np.bincount(owner * n + label, size, done * n).reshape(done, n)
    best, share = held.argmax(axis=1), held.max(axis=1) / np.maximum(held.sum(axis=1), 1)
    breaks = np.flatnonzero(np.concatenate([[True], (owner[1:] != owner[:-1]) | (label[1:] != label[:-1])])) if len(owner) else owner
    last = np.concatenate([breaks[1:], [len(owner)]])[: len(breaks)] - 1
    names = np.array(model.languages, object)
    spans = pa.StructArray.from_arrays(
        [pa.array(names[label[breaks]], pa.string()), pa.array(place[0][breaks]), pa.array(place[1][last])], names=["lang", "start", "end"]
    )
    ends = np.searchsorted(owner[breaks], np.arange(done + 1)).astype(np.int32)
    return [pa.array(names[best], pa.string()), pa.array(share), pa.ListArray.from_arrays(pa.array(ends), spans)]


def identified_languages(
    documents: DataFrame,
    labelled: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    language: str = "lang",
    switch: float = SWITCH,
    training_texts: int = TRAINING_TEXTS,
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Predict the main language of every text, and the spans of each language in it.

    A model is learned from about `training_texts` rows of `labelled`.  A
    word's script narrows its candidate languages, three-character features
    score them, and the best path through the text labels its words, with a
    price on each switch.

    One row per input row: the id, `lang_pred` (the language of most letters),
    `score` (its share of them) and `spans` (language, first character and end
    of each stretch).  A null text, or one without a letter, is `und` with
    score 0 and no spans; so is every text when nothing is labelled.  Columns
    of `documents` named in `carry` come along under `carried`, so that no join
    is needed to go on with the rows.
    """
    ship_package(documents.sparkSession)
    labelled = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull())
    every = max(1, labelled.count() // training_texts)
    model = learn(labelled.where(F.pmod(F.xxhash64(id_column), F.lit(every)) == 0), text, language)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece, _ in ta.slices(iter([batch]), "text", _BATCH_BYTES):
                yield pa.RecordBatch.from_arrays([piece.column("id"), *_label(model, piece, switch), piece.column("carried")], names=names)

    names = ["id", "lang", "score", "spans", "carried"]
    carried = F.struct(*(F.col(c) for c in carry)) if carry else F.lit(None).cast("boolean")
    source = documents.select(F.col(id_column).alias("id"), F.col(text).cast("string").alias("text"), carried.alias("carried"))
    rest = ["carried"] if carry else []
    if not model.languages:
        spans = F.array().cast("array<struct<lang: string, start: bigint, end: bigint>>")
        return source.select(F.col("id").alias(id_column), F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"), spans.alias("spans"), *rest)
    kind = source.schema["id"].dataType.simpleString()
    lettered = source.withColumn("text", F.when(F.col("text").rlike(r"\p{L}"), F.col("text")))
    extra = source.schema["carried"].dataType.simpleString()
    found = lettered.mapInArrow(run, f"id {kind}, lang string, score double, spans array<struct<lang: string, start: bigint, end: bigint>>, carried {extra}")
    nothing = F.size("spans") == 0
    return found.select(
        F.col("id").alias(id_column),
        F.when(nothing, UNDETERMINED).otherwise(F.col("lang")).alias("lang_pred"),
        F.when(nothing, 0.0).otherwise(F.col("score")).alias("score"),
        "spans",
        *rest,
    )


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that models are not learned from."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document under `root`, learned from those not held out."""
    documents = table(spark, root, "documents")
    found = identified_languages(documents, documents.where(~held_out()))
    return found.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "spans")
