"""Ranked search against a score of every document for every query."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from abiflow.llm import ranked_search as rs

DOCS, ITEMS = "doc_id bigint, text string, score string", "item_id bigint, text string, doc_id string"


def _terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _plain(docs, items, k=10):
    held = [(i, Counter(_terms(t))) for i, t in docs]
    n_docs, all_terms = sum(1 for _, c in held if c), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 25 + 75 * sum(c.values()) * n_docs // max(all_terms, 1)
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in _terms(text) if c[t]
            )
            if score > 0 and i is not None:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.fixture
def made_up():
    rand = random.Random(2)
    words = [f"w{int(rand.paretovariate(0.6)) % 400}" for _ in range(20_000)]
    docs = [(i, " ".join(words[a : a + rand.choice([3, 20, 200])])) for i, a in enumerate(rand.randrange(19_000) for _ in range(500))]
    docs += [(500 + i, docs[7][1]) for i in range(30)]  # copies, and so ties
    docs += [(600, None), (601, ""), (602, "..."), (None, docs[7][1]), (3, docs[7][1].upper()), (603, "É é w1 " * 5000)]
    items = [(i, " ".join(rand.choices(words, k=rand.choice([1, 5, 30])))) for i in range(40)]
    items += [(50, docs[7][1]), (51, None), (52, "unheard"), (None, "w1 w2"), (1, "w3 É"), (1, "w3 É")]
    rand.shuffle(docs)
    return docs, items


@pytest.mark.parametrize("queries", [rs.QUERIES, 12])
def test_ranks_equal_scores_of_all_documents(spark, made_up, monkeypatch, queries):
    monkeypatch.setattr(rs, "QUERIES", queries)
    docs, items = made_up
    found = rs.ranked_documents(
        spark.createDataFrame([(*d, "clash") for d in docs], DOCS).repartition(4), spark.createDataFrame([(*i, "clash") for i in items], ITEMS)
    )
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=repr) == _plain(docs, items)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "")], DOCS), spark.createDataFrame([(1, "a b", "")], ITEMS)
    assert rs.ranked_documents(docs.limit(0), items).count() == 0
    assert rs.ranked_documents(docs, items.limit(0)).count() == 0


def test_reading_stops_early_without_losing_ties():
    """A rare word decides; the lists of common ones are left mostly unread."""
    rand = np.random.default_rng(1)
    size = 20_000
    places = np.concatenate([np.arange(size), np.arange(size), np.arange(0, size, 400)])
    terms = np.repeat([0, 1, 2], [size, size, size // 400])
    times = np.concatenate([rand.geometric(0.3, 2 * size), np.full(size // 400, 3)])
    lists = rs.ImpactLists(terms, places, times, np.full(size, 100), 3)
    weights = np.array([30, 20, 5000])
    found, score, met = lists.best(np.arange(3), weights, 10)
    every = np.zeros(size, np.int64)
    np.add.at(every, lists.document, lists.impact * weights[np.repeat(np.arange(3), np.diff(lists.bounds))])
    kth = np.sort(every)[-10]
    assert set(np.flatnonzero(every >= kth)) <= set(found)
    assert (every[found] == score).all()
    assert met < size // 10


def test_sources_of_a_folder(spark, sf001):
    read = {t: [tuple(r) for r in spark.read.parquet(f"{sf001}/{t}.parquet").select(i, "text").collect()] for t, i in (("documents", "doc_id"), ("benchmark", "item_id"))}
    found = sorted(map(tuple, rs.benchmark_sources(spark, sf001).collect()), key=repr)
    assert found == _plain(read["documents"], read["benchmark"])
