import hashlib
import os
from collections import defaultdict

from abiflow.llm.line_dedup import document_lines, shared_line_bitmaps, without_shared_lines

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(documents):
    """(id, lines, dropped lines, kept text) of each document."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    holders = defaultdict(set)
    for doc, text in documents:
        for line in (text or "").split("\n"):
            holders[key(line)].add(-1 if doc is None else doc)
    for doc, text in documents:
        lines = (text or "").split("\n")
        kept = []
        for line in lines:
            held = holders[key(line)]
            if len(key(line)) < 20 or len(held) < 3 or max(held) == (-1 if doc is None else doc):
                kept.append(line)
        yield doc, len(lines), len(lines) - len(kept), "\n".join(kept)


def test_equals_plain_python(spark):
    shared, other = "This line is held by many É documents", "another line of more than twenty characters"
    documents = [
        (1, f"a\n{shared}\nb\n{shared}"), (2, f" \t{shared.upper().replace('É', 'É')}\r\nx"), (3, shared), (4, f"{shared}\n{other}\n{other}"),
        (5, other), (6, None), (7, ""), (8, "short\nshort"), (9, "short"), (10, "short"), (None, f"{other}\n{shared}"), (11, shared.replace("É", "é")),
        (12, "\n".join(["x"] * 200 + [shared] + ["y"] * 3 + [shared])), (13, f"{shared}\n"), (13, f"{shared}\nsame id"), (13, f"{shared}\nsame id"),
    ]
    frame = spark.createDataFrame([(*r, "a") for r in documents], "doc_id long, text string, n_lines string")
    found = [(r["doc_id"], r["n_lines"], r["n_dropped"], r["text"] or "") for r in without_shared_lines(frame).collect()]
    assert sorted(found, key=repr) == sorted(plainly(documents), key=repr)


def test_frequent_lines_are_dropped_too(spark):
    line = "a line that every single document of the table holds"
    documents = [(i, f"{line}\n{i}\nonly {i % 400} shares this line with another") for i in range(1000)]
    frame = spark.createDataFrame(documents, "doc_id long, text string")
    found = [(r["doc_id"], r["n_lines"], r["n_dropped"], r["text"]) for r in without_shared_lines(frame).collect()]
    assert sorted(found) == sorted(plainly(documents))


def test_bitmaps_and_empty_table(spark):
    line = "a line that is shared by all three"
    frame = spark.createDataFrame([(i, f"x\n{line}") for i in range(3)], "doc_id long, text string")
    found = {r["id"]: (r["n_dropped"], [tuple(w) for w in r["keep"]]) for r in shared_line_bitmaps(frame).collect()}
    assert found == {0: (1, [(0, ~2)]), 1: (1, [(0, ~2)])}
    assert without_shared_lines(frame.limit(0)).collect() == []


def test_tables(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    expected = [(d, n, k, hashlib.sha256(t.encode()).hexdigest()) for d, n, k, t in plainly(documents)]
    assert sorted(map(tuple, document_lines(spark, sf001).collect())) == sorted(expected)


def test_no_python_in_the_plan(spark, sf001):
    plan = document_lines(spark, sf001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
