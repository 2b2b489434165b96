import hashlib
import os
import re

from abiflow.llm.decontamination import benchmark_overlap, contaminated_words

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(documents, items):
    """The same result by comparing every window of ten words."""
    windows = {}
    for item, text in items:
        words = WORD.findall((text or "").translate(LOWER))
        if item is not None and words:
            n = min(10, len(words))
            for i in range(len(words) - n + 1):
                windows.setdefault(tuple(words[i : i + n]), set()).add(str(item))
    lengths = {len(w) for w in windows}
    for doc, text in documents:
        words = WORD.findall((text or "").translate(LOWER))
        hit, found = set(), set()
        for n in lengths:
            for i in range(len(words) - n + 1):
                if at := windows.get(tuple(words[i : i + n])):
                    found |= at
                    hit.update(range(i, i + n))
        sha = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        yield doc, len(words), len(hit), len(found), sha, bool(hit)


def test_equals_window_comparison(spark):
    passage = "Alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    w = passage.split()
    items = [(1, passage), (2, "été 42 Straße"), (3, None), (4, ""), (None, passage), (5, " ".join(["la"] * 12)), (1, passage), (10, passage)]
    documents = [
        (0, "before " + " ".join(w[2:13]).upper() + " after"),
        (1, " ".join(w[:9])),
        (2, "x été, 42 - straße y Été 42 straße"),
        (3, None),
        (4, ""),
        (5, "la " * 30 + "lo"),
        (6, " ".join(w) + " and again " + " ".join(w[1:12])),
        (7, " ".join(w[:5] + ["other"] + w[5:])),
        (7, "a repeated id"),
        (None, passage),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in documents], "doc_id long, text string, n_words string")
    got = contaminated_words(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plainly(documents, items)))


def test_equals_window_comparison_on_tables(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "benchmark.parquet")).select("item_id", "text").collect()]
    got = sorted(map(tuple, benchmark_overlap(spark, sf001).collect()))
    assert got == sorted(plainly(documents, items))
    assert any(r[-1] for r in got)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    assert contaminated_words(docs, items).collect() == []
    assert contaminated_words(some, items).first()["n_words"] == 2
