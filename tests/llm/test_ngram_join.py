import itertools
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from abiflow.llm import components, copied_documents
from abiflow.llm.components import connected, joined
from abiflow.llm.ngram_join import banding, near_duplicates, similar_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def grams(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plainly(documents):
    """Classes and link counts from all pairs."""
    sets = {d: grams(t) for d, t in documents}
    links = {d: set() for d in sets}
    sizes = sorted(sets, key=lambda d: len(sets[d]))
    for i, a in enumerate(sizes):
        for b in itertools.islice(sizes, i + 1, None):
            if len(sets[a]) < 0.8 * len(sets[b]):
                break
            if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                links[a].add(b)
                links[b].add(a)
    label = {}
    for d in sorted(sets):
        reach = [d] if d not in label else []
        while reach:
            x = reach.pop()
            if x not in label:
                label[x] = d
                reach.extend(links[x])
    return sorted((d, label[d], len(links[d])) for d in sets)


@pytest.mark.parametrize("block", [512, 7])
def test_equals_all_pairs(spark, block):
    pick = random.Random(3)
    base = [f"w{pick.randrange(500)}" for _ in range(120)]
    documents = [(0, None), (1, ""), (2, "..."), (3, "Two words"), (4, "two, words"), (5, "two")]
    for d in range(10, 60):
        text = list(base)
        for _ in range(pick.randrange(4)):
            text[pick.randrange(120)] = f"x{pick.randrange(9)}"
        documents.append((d, " ".join(text)))
    documents += [(d, " ".join(f"w{pick.randrange(500)}" for _ in range(pick.randrange(3, 200)))) for d in range(60, 90)]
    documents += [(100, documents[70][1].upper()), (101, documents[70][1])]
    frame = spark.createDataFrame([(*r, 1) for r in documents], "doc_id long, text string, node int")
    assert sorted(map(tuple, similar_documents(frame, block=block).collect())) == plainly(documents)


def test_tables(spark, sf001):
    documents = [tuple(r) for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()]
    assert sorted(map(tuple, near_duplicates(spark, sf001).collect())) == plainly(documents)


def test_rows_without_an_id_and_empty_tables(spark):
    frame = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string")
    found = sorted(map(tuple, similar_documents(frame).collect()), key=repr)
    assert found == [(1, 1, 1), (1, 1, 1), (None, None, 0)]
    assert similar_documents(frame.limit(0)).collect() == []


def test_rows_that_share_an_id_have_the_links_of_their_own_text(spark):
    a, b = "one two three four five six", "red green blue pink grey black"
    rows = [(1, a), (1, b), (2, a), (3, b), (3, b), (4, a + " seven")]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), percent=60)
    assert sorted(map(tuple, found.collect())) == [(1, 1, 2), (1, 1, 2), (2, 1, 2), (3, 1, 2), (3, 1, 2), (4, 1, 2)]


def test_texts_of_one_template_are_never_compared_in_full(spark, monkeypatch):
    """Made-up letters that differ in a few long passages: compared pairs keep pace with the letters."""
    pick = random.Random(11)
    frame = [f"t{i}" for i in range(130)]

    def letter():
        own = [f"x{pick.randrange(10**9)}" for _ in range(60)]
        return " ".join(frame[:70] + own + frame[70:])

    compared, open_tasks = [], copied_documents._open_tasks

    def counted(rows):
        """Pairs that the tasks compare beyond each text and the first of its bands."""
        tasks = open_tasks(rows)
        sides = tasks.groupBy("task").agg(F.count_if(F.col("passes") == 0).alias("held"), F.count_if(F.col("passes") == 1).alias("passing"))
        compared.append(sides.agg(F.sum(F.col("held") * F.col("passing"))).first()[0] or 0)
        return tasks

    monkeypatch.setattr(copied_documents, "_open_tasks", counted)
    for many in (300, 1200):
        texts = [(d, letter()) for d in range(many)]
        texts += [(many + d, texts[d][1] + " yours") for d in range(10)]
        found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
        assert {(r.doc_id, r.class_id) for r in found if r.n_links} == {(d, d % many) for d in [*range(10), *range(many, many + 10)]}
    assert compared[1] < 20 * 1200, compared


def test_banding_meets_the_recall():
    bands, rows = banding(0.8, 0.999)
    assert 1 - (1 - 0.8**rows) ** bands >= 0.999 and bands * rows <= 64


def test_connected_on_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 99), (99, 98), (7, 7)]
    found = dict(map(tuple, connected(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert found == {**{i: 0 for i in range(1, 41)}, 99: 98, 100: 98}


def test_finished_groups_are_not_connected_again(spark, monkeypatch):
    rounds, step = [], components._to_least
    monkeypatch.setattr(components, "_to_least", lambda edges: rounds.append(1) or step(edges))
    groups = connected(spark.createDataFrame([(1, 2), (1, 3), (7, 8), (10, 11)], "a long, b long"))
    links = spark.createDataFrame([(3, 2), (11, 8), (20, 21)], "a long, b long")
    assert dict(map(tuple, joined(groups, links).collect())) == {2: 1, 3: 1, 8: 7, 10: 7, 11: 7, 21: 20}
    assert not rounds
