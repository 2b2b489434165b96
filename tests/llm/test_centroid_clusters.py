"""Clusters of vectors against plain Lloyd rounds over Python integers."""

import hashlib
import math

import numpy as np
import pytest

from abiflow.llm import centroid_clusters as cc

SCHEMA = "vec_id bigint, embedding array<float>, cluster string"


def _plain(rows, clusters, rounds, size, seed=cc.SEED, scale=cc.SCALE):
    """Every distance of every round, in Python integers."""
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in rows if v and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    kept.sort(key=lambda r: (hashlib.sha256(f"{seed}:{'' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in kept[:clusters]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for _, v in kept]

    for _ in range(rounds):
        found = assign()
        for n in range(len(centroids)):
            mine = [v for (_, v), (_, m) in zip(kept, found) if m == n]
            if mine:
                centroids[n] = [sum(xs) // len(mine) for xs in zip(*mine)]
    return sorted(((i, n, d) for (i, _), (d, n) in zip(kept, assign())), key=repr), centroids


def _vectors(count, size, spread=0.3, seed=1):
    random = np.random.default_rng(seed)
    middles = random.normal(size=(5, size))
    return [(i, (middles[i % 5] + spread * random.normal(size=size)).astype(np.float32).tolist()) for i in range(count)]


@pytest.mark.parametrize("spread", [0.05, 0.8])
def test_clusters_equal_plain_rounds(spark, spread):
    rows = _vectors(400, 6, spread)
    rows += [(1000 + i, v) for i, v in rows[:50]]  # copies, and so ties
    rows += [(7, None), (8, []), (9, [1.0] * 5), (10, [1.0] * 5 + [None]), (11, [math.nan] * 6), (12, [math.inf] * 6), (None, [0.5] * 6), (3, [0.25] * 6)]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(5)
    found, clusters = cc.clustered_vectors(docs, size=6)
    expected, centroids = _plain(rows, cc.CLUSTERS, cc.ROUNDS, 6)
    assert sorted(map(tuple, found.collect()), key=repr) == expected
    summary = sorted(clusters.collect())
    assert [r.centroid for r in summary] == centroids
    for r in summary:
        mine = [d for _, n, d in expected if n == r.cluster]
        assert (r.vectors, r.inertia) == (len(mine), sum(mine))


def test_fewer_vectors_than_clusters_and_none(spark):
    rows = _vectors(3, 4) + [(3, _vectors(1, 4)[0][1])]
    found, clusters = cc.clustered_vectors(spark.createDataFrame([(*r, "") for r in rows], SCHEMA), size=4)
    assert sorted(map(tuple, found.collect())) == _plain(rows, 8, 10, 4)[0]
    assert clusters.count() == 4
    found, clusters = cc.clustered_vectors(spark.createDataFrame([(1, None, "")], SCHEMA), size=4)
    assert found.count() == clusters.count() == 0


def test_a_component_without_an_exact_distance_is_an_error(spark):
    rows = spark.createDataFrame([(1, [1e30] * 4, "")], SCHEMA)
    with pytest.raises(Exception, match="no exact distance"):
        cc.clustered_vectors(rows, size=4)[0].collect()


def test_bounds_save_most_distances():
    """Once centroids settle, few distances are measured, and each assignment stays exact."""
    points = np.floor(1024 * np.array([v for _, v in _vectors(2000, 16, 0.1)])).astype(np.int32)
    history = points[None, :8].astype(np.int64)
    now, distances, evaluated = np.zeros(2000, np.int16), np.zeros((2000, 8)), np.zeros((2000, 8), np.int16)
    distances[:, 0] = np.sqrt(cc._squared(points, history[0][0]))
    measured = []
    for _ in range(10):
        now, count = cc.nearest(points, now, distances, evaluated, history)
        measured.append(count)
        every = ((points[:, None].astype(np.int64) - history[-1]) ** 2).sum(axis=2)
        assert (now == every.argmin(axis=1)).all()
        means = [points[now == n].sum(axis=0, dtype=np.int64) // max(1, (now == n).sum()) if (now == n).any() else history[-1][n] for n in range(8)]
        history = np.concatenate([history, [means]])
    assert measured[0] == 2000 * 7
    assert sum(measured[5:]) < 0.3 * 5 * 2000 * 8


def test_clusters_of_a_folder(spark, sf001):
    rows = cc.embedding_clusters(spark, sf001).collect()
    source = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    expected, centroids = _plain(source, 8, 10, 64)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in rows) == sorted(expected)
    assert {r.inertia for r in rows} == {sum(d for _, _, d in expected)}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    assert all(r.centroid_sha256 == digests[r.cluster] for r in rows)
