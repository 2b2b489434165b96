"""Exact centroid clustering of vectors that skips most distance computations."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from abiflow.session import ship_package, table

CLUSTERS, ROUNDS, SIZE, SEED, SCALE = 8, 10, 64, 3, 1024
#: Vectors packed in one row, so that a round moves few, large values.
BLOCK = 8192
#: Largest scaled component: 64 squared differences still fit in 64 bits.
LARGEST = 1 << 27
#: Added to bounds, far above the rounding errors of square roots.
SLACK = 1e-6

_STATE = "ids binary, vectors binary, nearest binary, distances binary, evaluated binary, sums binary"


def whole_vectors(column: str, size: int) -> Column:
    """Vectors of exactly `size` components, none null, infinite or not a number."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.col(column).isNotNull() & (F.size(column) == size) & finite


def _squared(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each row of `vectors` to that of `centroids`."""
    apart = vectors.astype(np.int64) - centroids
    return np.einsum("ij,ij->i", apart, apart)


def nearest(
    vectors: np.ndarray, now: np.ndarray, distances: np.ndarray, evaluated: np.ndarray, history: np.ndarray
) -> tuple[np.ndarray, int]:
    """The nearest of the last centroids of `history` to every vector, ties to the smaller number.

    `history` has the centroids of every round so far.  `distances[i, j]` was
    the distance of vector i to centroid j in round `evaluated[i, j]`; since
    then it changed by at most the distance between where j stood and where it
    stands, however long its way was.  Only centroids whose loosened bound
    leaves them a chance are measured again; both arrays are updated.  Also
    returns how many distances were measured.
    """
    last = len(history) - 1
    moved = np.sqrt(((history - history[last]) ** 2).sum(axis=2).astype(np.float64))
    numbers = np.arange(history.shape[1])
    loose = moved[evaluated, numbers]
    at = np.arange(len(vectors))
    upper = distances[at, now] + loose[at, now]
    lower = distances - loose
    lower[at, now] = np.inf
    # a vector whose own centroid may be beaten needs the exact distance to it first
    stale = np.flatnonzero((lower.min(axis=1) <= upper + SLACK) & (evaluated[at, now] < last))
    own = now[stale]
    upper[stale] = distances[stale, own] = np.sqrt(_squared(vectors[stale], history[last][own]))
    evaluated[stale, own] = last
    rows, other = np.nonzero(lower <= (upper + SLACK)[:, None])
    measured = len(stale) + len(rows)
    if len(rows):
        squares = _squared(vectors[rows], history[last][other])
        distances[rows, other], evaluated[rows, other] = np.sqrt(squares), last
        each = np.unique(rows)
        exact = np.full((len(each), len(numbers)), np.iinfo(np.int64).max)
        exact[np.searchsorted(each, rows), other] = squares
        exact[np.arange(len(each)), now[each]] = _squared(vectors[each], history[last][now[each]])
        now = now.copy()
        now[each] = exact.argmin(axis=1)
    return now, measured


def _totals(vectors: np.ndarray, now: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For every centroid its vectors' count, distances' sum and componentwise sums."""
    totals = np.zeros((len(centroids), 2 + vectors.shape[1]), np.int64)
    totals[:, 0] = np.bincount(now, minlength=len(centroids))
    np.add.at(totals[:, 1], now, _squared(vectors, centroids[now]))
    for number in range(len(centroids)):
        totals[number, 2:] = vectors[now == number].sum(axis=0, dtype=np.int64)
    return totals


def _packed(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        values = np.asarray(pc.list_flatten(batch.column("vector"))).astype(np.float64).reshape(-1, size)
        scaled = np.floor(values * scale)
        if np.abs(scaled).max() > LARGEST:
            raise ValueError(f"a component beyond {LARGEST // scale} has no exact distance in 64 bits")
        for low in range(0, len(batch), BLOCK):
            here = slice(low, low + BLOCK)
            ids, names = pa.BufferOutputStream(), batch.select(["id"]).slice(low, BLOCK)
            with pa.ipc.new_stream(ids, names.schema) as writer:
                writer.write_batch(names)
            vectors = scaled[here].astype(np.int32)
            row = [ids.getvalue().to_pybytes(), vectors.tobytes(), b"", b"", b"", b""]
            yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], names=["ids", "vectors", "nearest", "distances", "evaluated", "sums"])


def clustered_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector: str = "embedding",
    clusters: int = CLUSTERS,
    rounds: int = ROUNDS,
    size: int = SIZE,
    seed: int = SEED,
    scale: int = SCALE,
) -> tuple[DataFrame, DataFrame]:
    """Assign vectors to the nearest of `clusters` centroids, moved `rounds` times to their vectors' mean.

    Components are turned into integers, floor(scale * x), so that every
    distance, sum and mean (rounded down) is exact and the result doesn't
    depend on how the rows are spread.  The first centroids are the vectors
    whose ids' hashes with `seed` are smallest; a centroid without vectors
    stays where it is.

    Returns two tables.  The first has a row per vector: the id, `cluster` and
    `distance` (squared).  The second has a row per cluster: `cluster`,
    `centroid`, `vectors` and `inertia` (their distances' sum).  Vectors of
    another size, or with a null or non-finite component, are left out; with
    fewer vectors than clusters, each is a first centroid; without any, both
    tables are empty.  Rows that share an id are clustered one by one, and a
    null id hashes as an empty text.

    Each round reads the blocks of the round before, which Spark keeps or, if
    an executor is lost, computes again from the source; only the centroids
    and their totals pass through the driver.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    source = vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).where(whole_vectors("vector", size))
    named = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    chosen = source.select(named.alias("name"), F.transform("vector", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))
    first = [row.vector for row in chosen.orderBy("name", "vector").limit(clusters).collect()]
    history = np.array([first], np.int64).reshape(1, len(first), size)
    k = len(first)

    def assign(history: np.ndarray):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, packed, now, distances, evaluated, _ in zip(*(c.to_pylist() for c in batch.columns)):
                    points = np.frombuffer(packed, np.int32).reshape(-1, size)
                    if now:
                        held = np.frombuffer(now, np.int16), np.frombuffer(distances).reshape(-1, k).copy(), np.frombuffer(evaluated, np.int16).reshape(-1, k).copy()
                    else:  # nothing is known yet: a bound of zero has every distance measured
                        held = np.zeros(len(points), np.int16), np.zeros((len(points), k)), np.zeros((len(points), k), np.int16)
                        held[1][:, 0] = np.sqrt(_squared(points, history[0][0]))
                    found, _ = nearest(points, *held, history)
                    row = [ids, packed, found.astype(np.int16).tobytes(), held[1].tobytes(), held[2].tobytes(), _totals(points, found, history[-1]).tobytes()]
                    yield pa.RecordBatch.from_arrays([pa.array([x], pa.binary()) for x in row], schema=batch.schema)

        return run

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(k * (2 + size), np.int64)
        for batch in batches:
            for block in batch.column("sums").to_pylist():
                sums += np.frombuffer(block, np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sums))), pa.array(sums)], names=["place", "n"])

    state = source.mapInArrow(lambda batches: _packed(batches, size, scale), _STATE)
    sums = np.zeros((k, 2 + size), object)
    for _ in range(rounds + 1 if k else 0):
        before, state = state, state.mapInArrow(assign(history), _STATE).persist(StorageLevel.MEMORY_AND_DISK)
        found = state.select("sums").mapInArrow(total, "place bigint, n bigint").groupBy("place").agg(F.sum(F.col("n").cast("decimal(38,0)")).alias("n"))
        for place, n in found.collect():
            sums[divmod(place, 2 + size)] = int(n)
        before.unpersist()
        moved = [[int(x) // int(row[0]) for x in row[2:]] if row[0] else list(old) for row, old in zip(sums, history[-1])]
        history = np.concatenate([history, np.array([moved], np.int64)])

    final = history[-2] if k else history[-1]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, packed, now in zip(*(batch.column(c).to_pylist() for c in ("ids", "vectors", "nearest"))):
                points, cluster = np.frombuffer(packed, np.int32).reshape(-1, size), np.frombuffer(now, np.int16)
                names = pa.ipc.open_stream(ids).read_all().column("id").combine_chunks()
                yield pa.RecordBatch.from_arrays([names, pa.array(cluster.astype(np.int32)), pa.array(_squared(points, final[cluster]))], names=["id", "cluster", "distance"])

    kind = source.schema["id"].dataType.simpleString()
    rows = state.select("ids", "vectors", "nearest").mapInArrow(spread, f"id {kind}, cluster int, distance bigint")
    summary = [(number, [int(x) for x in final[number]], int(sums[number][0]), int(sums[number][1])) for number in range(k)]
    return rows.withColumnRenamed("id", id_column), spark.createDataFrame(summary, "cluster int, centroid array<bigint>, vectors bigint, inertia bigint")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding under `root`, with the inertia and a digest of its centroid."""
    rows, clusters = clustered_vectors(table(spark, root, "embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    whole = clusters.agg(F.sum("inertia").alias("inertia"))
    named = clusters.select("cluster", F.col("inertia").alias("cluster_inertia"), digest.alias("centroid_sha256")).join(F.broadcast(whole))
    return rows.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
