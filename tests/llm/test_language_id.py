import itertools
import os

import numpy as np

from abiflow.llm.language_id import best_labels, document_languages, identified_languages


def test_best_labels_equal_trying_every_path():
    pick = np.random.default_rng(2)
    count = np.array([3, 0, 5, 1, 4])
    scores = pick.normal(size=(count.sum(), 3)).astype(np.float32) * 2
    found, at = best_labels(scores, count, 1.5), 0
    for n in count:
        part = scores[at : at + n]
        value = lambda path: sum(part[i, s] for i, s in enumerate(path)) - 1.5 * sum(a != b for a, b in zip(path, path[1:]))
        assert tuple(found[at : at + n]) == max(itertools.product(range(3), repeat=int(n)), key=value)
        at += n


def test_best_labels_of_many_languages():
    for languages in (100, 200, 300, 70_000):
        scores = np.zeros((4, languages), np.float32)
        scores[:2, languages - 1] = scores[2:, languages - 2] = 9
        assert best_labels(scores, np.array([4]), 1.5).tolist() == [languages - 1] * 2 + [languages - 2] * 2


EN = "the quick brown fox jumps over the lazy dog while the children were watching from their window "
DE = "der schnelle braune Fuchs springt über den faulen Hund und die Kinder schauen aus ihrem Fenster zu "
RU = "быстрая лисица прыгает через ленивую собаку пока дети смотрят из окна "


def test_mixed_text_is_cut_into_spans(spark):
    rows = [(1, EN * 3, "en"), (2, DE * 3, "de"), (3, RU * 3, "ru"), (4, None, "en"), (5, "x", None), (5, "x", None)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    mixed = EN + DE + RU
    texts = [(1, mixed), (2, None), (3, ""), (4, "12 — 34!"), (5, DE.upper()), (None, RU), (6, "日本語"), (6, "42"), (7, EN * 5000)]
    frame = spark.createDataFrame([(*t, "clash") for t in texts], "doc_id long, text string, score string")
    found = identified_languages(frame, labelled).collect()
    assert len(found) == len(texts)
    spans = found[0]["spans"]
    assert [s["lang"] for s in spans] == ["en", "de", "ru"]
    assert [mixed[s["start"] : s["end"]] for s in spans] == [EN.strip(), DE.strip(), RU.strip()]
    assert [r["lang_pred"] for r in found[1:6]] == ["und", "und", "und", "de", "ru"]
    assert found[6]["lang_pred"] != "und" and found[7]["lang_pred"] == "und" and found[8]["lang_pred"] == "en"


def test_nothing_to_learn_from_and_empty_tables(spark):
    frame = spark.createDataFrame([(1, "text", None)], "doc_id long, text string, lang string")
    assert [tuple(r)[:3] for r in identified_languages(frame, frame).collect()] == [(1, "und", 0.0)]
    assert identified_languages(frame.limit(0), frame).collect() == []


def test_held_out_accuracy(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    known = {r["doc_id"]: r["lang"] for r in spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang").collect()}
    rows = [r for r in document_languages(spark, root).collect() if r["held_out"] and known[r["doc_id"]]]
    assert len(rows) > 150
    assert sum(r["lang_pred"] == known[r["doc_id"]] for r in rows) >= 0.97 * len(rows)
