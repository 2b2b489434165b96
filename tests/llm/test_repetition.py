import os
import re
from collections import Counter

from abiflow.llm.repetition import repetition_quality, repetition_rules

WORD = re.compile(r"[^ \t-\r]+")


def plainly(text):
    text = text or ""
    words = WORD.findall(text)
    threes = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    again = {i + k for i in range(len(words) - 2) if threes[tuple(words[i : i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    n_dup = len(lines) - len(set(lines))
    failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), n_dup, len(again), failed


def check(rows, documents):
    expected = sorted(repr((d, *plainly(t))) for d, t in documents)
    assert sorted(repr(tuple(r)[:7]) for r in rows) == expected
    assert not any(r["kept"] and r["base_failed"] for r in rows)


def test_counts_equal_plain_python(spark):
    long = "one two three four five " * 3000
    documents = [
        (1, None), (2, ""), (3, " \n\t"), (4, "a b c a b c"), (5, "é ü  x\x0by\n é\n é\né\n\n"), (5, "again"),
        (6, "#a *b* <i>|&%$"), (7, long), (None, "x y"), (8, "🙂 🙂 🙂 🙂\n🙂 🙂 🙂 🙂"), (9, " ".join(map(str, range(80)))),
    ]
    docs = spark.createDataFrame([(*r, "clash") for r in documents], "doc_id long, text string, n_words string")
    rows = repetition_rules(docs).collect()
    check(rows, documents)
    assert {r["doc_id"]: r["kept"] for r in rows}[9] is True


def test_long_repeats_are_rejected_by_coverage(spark):
    fresh = [f"w{i}" for i in range(200)]
    passage = " ".join(f"p{i}" for i in range(40))
    docs = spark.createDataFrame([(1, " ".join(fresh)), (2, " ".join([*fresh[:90], passage, passage]))], "doc_id long, text string")
    found = {r["doc_id"]: r for r in repetition_rules(docs).collect()}
    assert found[1]["kept"] and not found[2]["base_failed"] and not found[2]["kept"]
    assert found[2]["repeat_10_share"] > 0.4


def test_tables(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    check(repetition_quality(spark, sf001).collect(), documents)


def test_empty_table(spark):
    assert repetition_rules(spark.createDataFrame([], "doc_id long, text string")).collect() == []
