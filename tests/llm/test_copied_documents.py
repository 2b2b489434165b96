"""Groups of near-copies against all pairs of whole shingle sets."""

import itertools
import random
import re

import numpy as np
import pytest

from abiflow.llm import copied_documents as cd
from abiflow.llm import text_arrays as ta

SCHEMA = "doc_id bigint, text string, node string"


def _set(text, n=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def _plain(rows):
    """All pairs, then the least id that a chain of links reaches."""
    sets = [(i, _set(t)) for i, t in rows]
    least = {i: i for i, _ in rows if i is not None}
    links = [(i, j) for (i, a), (j, b) in itertools.combinations(sets, 2) if None not in (i, j) and (i == j or a and b and 100 * len(a & b) >= 80 * len(a | b))]
    moved = True
    while moved:
        moved = False
        for i, j in links:
            low = min(least[i], least[j])
            moved |= least[i] != low or least[j] != low
            least[i] = least[j] = low
    return sorted(((i, len(s), least.get(i)) for i, s in sets), key=repr)


def _edited(words, share, rand):
    return [f"w{rand.randrange(10**6)}" if rand.random() < share else w for w in words]


def _check(spark, rows):
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    assert sorted(map(tuple, cd.copied_documents(docs).collect()), key=repr) == _plain(rows)


def test_groups_equal_all_pairs(spark, monkeypatch):
    """Made-up texts: chains of edits around 80 %, copies, and a template that many texts share."""
    monkeypatch.setattr(cd, "FEW", 8)
    monkeypatch.setattr(cd, "PASSING", 16)
    monkeypatch.setattr(cd, "HELD", 500)
    rand = random.Random(3)
    texts = []
    for _ in range(6):
        words = [f"w{rand.randrange(10**6)}" for _ in range(rand.randrange(30, 200))]
        for _ in range(12):
            words = _edited(words, rand.choice([0, 0.01, 0.03, 0.06]), rand)
            texts.append(" ".join(words))
    base = [f"t{i}" for i in range(100)]
    texts += [" ".join(base + [f"u{rand.randrange(10**6)}" for _ in range(rand.choice([20, 35, 60]))]) for _ in range(60)]
    texts += [texts[0].upper(), texts[0].replace(" ", "\n\t"), "", "  ", None, "one", "One", "one two three", "long " * 3000, "é" * 50, "a b c d"]
    rows = list(enumerate(texts)) + [(None, texts[0]), (None, None), (3, "another text under a known id"), (900, "another text under a known id"), (5, texts[5])]
    rand.shuffle(rows)
    _check(spark, rows)


def test_empty_table(spark):
    assert cd.copied_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_signatures_estimate_similarity():
    """Places agree as often as sets do, and stopping early changes no value."""
    rand = np.random.default_rng(1)
    errors = []
    for _ in range(300):
        a = rand.integers(1, 2**63, 120, dtype=np.uint64)
        b = np.concatenate([a[:100], rand.integers(1, 2**63, 20, dtype=np.uint64)])
        owner = np.repeat([0, 1], 120)
        known = cd.signatures(owner, np.concatenate([a, b]), 2, 80)
        errors.append((known[0] == known[1]).mean() - 100 / 140)
        assert (known[0] == cd.signatures(np.zeros(120, int), a[::-1], 1, 80)[0]).all()
        assert (known < np.uint64(80) << np.uint64(56)).all()
    assert abs(np.mean(errors)) < 0.01
    assert np.var(errors) < (100 / 140) * (40 / 140) / 80


@pytest.mark.parametrize("n", [1, 3, 4, 50])
def test_shingles(n):
    import pyarrow as pa

    texts = ["A b c d e A b c d", "x", "", None, "a  b\tc\x0bd"]
    owner, key = cd.shingles(ta.as_texts(pa.array(texts)), n)
    assert np.bincount(owner, minlength=5).tolist() == [len(_set(t, n)) for t in texts]


def test_groups_of_a_folder(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").collect()
    found = sorted((r.doc_id, r.n_shingles, r.component_id) for r in cd.near_copies(spark, sf001).collect())
    assert found == sorted(_plain([(r.doc_id, r.text) for r in docs]))
