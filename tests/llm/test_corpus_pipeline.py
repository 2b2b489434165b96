"""The corpus pipeline over small made-up tables, with missing and repeated ids."""

import random

import pytest

import corpus_pipeline as cp

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def _text(seed, words=80, syllables="ba be bi bo da de di do"):
    rand = random.Random(seed)
    return " ".join("".join(rand.choices(syllables.split(), k=3)) for _ in range(words))


@pytest.fixture
def stage(spark, tmp_path):
    """Run one stage over rows of (doc_id, text, lang), read from files."""
    spark.createDataFrame([(1, _text(900, 30))], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    def run(function, rows):
        path = str(tmp_path / function.__name__)
        spark.createDataFrame([(i, t, lang, "s", len(t or "")) for i, t, lang in rows], SCHEMA).repartition(3).write.parquet(path)
        found = function(spark, spark.read.parquet(path), str(tmp_path))
        assert found.schema.simpleString() == spark.read.parquet(path).schema.simpleString()
        return sorted(((r.doc_id, r.text, r.lang) for r in found.collect()), key=repr)

    return run


def test_languages_are_filled_in(stage):
    other = "ka ku ki ko ra ru ri ro"
    rows = [(i, _text(i), "xa") for i in range(20)] + [(i, _text(i, 80, other), "xb") for i in range(20, 40)]
    new = [(50, _text(50), None), (None, _text(51, 80, other), None), (52, None, "xa"), (53, "12 34 !", None), (54, "", None)]
    assert stage(cp.known_language, rows + new) == sorted(rows + [(50, new[0][1], "xa"), (None, new[1][1], "xb")], key=repr)


def test_documents_without_any_label_stay(stage):
    rows = [(i, _text(i), None) for i in range(5)]
    assert stage(cp.known_language, rows + [(9, "12", None)]) == rows


def test_one_row_of_each_group_stays(stage):
    rows = [(7, _text(1), "x"), (7, _text(1), "x"), (7, _text(2), "x"), (None, _text(3), "x"), (None, _text(3), "x"), (8, _text(4), "x"), (9, _text(4) + " end", "x")]
    found = stage(cp.one_of_each_group, rows)
    assert len(found) == 4 and {t.removesuffix(" end") for _, t, _ in found} == {_text(i) for i in range(1, 5)}


def test_rows_with_benchmark_passages_go(stage):
    leak = _text(1) + " " + _text(900, 30)
    rows = [(1, leak, "x"), (None, leak, "x"), (1, _text(2), "x"), (None, _text(3), "x")]
    assert stage(cp.not_in_benchmark, rows) == sorted(rows[2:], key=repr)


def test_all_stages(spark, sf001):
    docs = {r.doc_id: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    found = cp.run(spark, sf001).collect()
    assert {r.doc_id for r in found} <= set(docs)
    assert len({r.doc_id for r in found}) > len(docs) / 2
    places = sorted((r.sequence_id, r.offset, r.length) for r in found)
    for (s, offset, length), after in zip(places, places[1:]):
        assert after[1] == (offset + length if after[0] == s else 0)
