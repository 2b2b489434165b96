import hashlib
import os
import random
from collections import Counter

from abiflow.llm.repeated_passages import document_passages, without_repeated_passages


def plainly(documents):
    """(id, bytes, removed bytes, stretches, rest) from a table of all 200-byte strings."""
    texts = [(d, (t or "").encode()) for d, t in documents]
    seen = Counter(t[i : i + 200] for _, t in texts for i in range(len(t) - 199))
    for doc, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 199):
            if seen[text[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        rest = bytes(b for b, g in zip(text, gone) if not g)
        yield doc, len(text), sum(gone), len(bytes(gone).split(b"\0")) - bytes(gone).split(b"\0").count(b""), rest


def test_equals_a_table_of_all_strings(spark):
    pick = random.Random(6)
    prose = lambda n: " ".join("".join(pick.choices("abcdeéß", k=pick.randint(1, 9))) for _ in range(n))
    base, passage = prose(300), prose(60)
    documents = [(1, None), (2, ""), (3, "x" * 199), (4, "y" * 201), (5, "ab" * 400), (6, base), (7, base), (8, base[:500]), (9, passage[:210]), (None, base[100:700])]
    for i in range(30):
        words = base.split()
        for _ in range(i % 7):
            words[pick.randrange(300)] = prose(1)
        documents.append((10 + i, " ".join(words)))
        documents.append((50 + i, prose(20) + passage + prose(20)))
    exactly = prose(400).encode()[:900].decode(errors="ignore")
    documents += [(90, exactly[:199] + "1"), (91, exactly[:200] + "2"), (92, exactly[:200] + "3"), (93, exactly[1:260]), (94, "same id"), (94, base), (94, base)]
    frame = spark.createDataFrame([(*r, "clash") for r in documents], "doc_id long, text string, low string")
    found = []
    for r in without_repeated_passages(frame).collect():
        found.append((r["doc_id"], r["n_bytes"], sum(s["end"] - s["start"] for s in r["removed"]), len(r["removed"]), bytes(r["kept"])))
    assert sorted(found, key=repr) == sorted(plainly(documents), key=repr)
    assert without_repeated_passages(frame.limit(0)).collect() == []


def test_tables(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    expected = [(*r[:4], hashlib.sha256(r[4]).hexdigest()) for r in plainly(documents)]
    assert sorted(map(tuple, document_passages(spark, sf001).collect())) == sorted(expected)
