"""Exact k-means in whole numbers, with heaps of bounds that say which vectors to look at again.

Between rounds a vector keeps its cluster as long as the other centroids cannot
have come closer than its own.  Its gap is the distance to the second nearest
centroid less that to the nearest.  When centroids move, the gaps of a cluster
shrink by at most its own move plus the largest move of another centroid.  This
drift is added up per cluster, so a gap is stored once, offset by the drift so
far, and each cluster keeps its vectors in a heap of these numbers.  A round
pops the vectors whose gap the drift has used up and compares only them with
all centroids.

Vectors are held in blocks, one table row each, written anew every round.  Only
sums per cluster and component reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize, read_table
from .common import map_arrow

LARGEST = 1 << 22  # up to here double precision holds squared distances of 64 components exactly
ROUNDING = 1e-6  # far above the rounding errors of distances
BLOCK_SCHEMA = "ids binary, vectors binary, heaps binary, sizes array<long>, sums array<long>"
HEAP_ENTRY = np.dtype([("due", "<f8"), ("row", "<i4")])


def usable(vectors: DataFrame, id_col: str, vector_col: str, dimensions: int) -> DataFrame:
    """Columns vec_id and vector of the rows with exactly that many finite components."""
    v = F.col(vector_col).cast("array<double>")
    finite = (F.array_max(v) < float("inf")) & (F.array_min(v) > float("-inf"))
    whole = (F.size(v) == dimensions) & (F.size(F.array_compact(v)) == dimensions)
    return vectors.where(whole & finite).select(F.col(id_col).cast("long").alias("vec_id"), v.alias("vector"))


def to_whole(components: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(scale * components)
    if np.abs(whole).max(initial=0) >= LARGEST:
        raise ValueError(f"components times {scale} must stay below {LARGEST} for exact distances")
    return whole


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equals, and the gap to the next."""
    if not len(vectors):
        return np.zeros(0, np.int64), np.zeros(0)
    squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ centroids.T + (centroids**2).sum(1)
    cluster = squares.argmin(1)
    if len(centroids) == 1:
        return cluster, np.full(len(vectors), np.inf)
    two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
    return cluster, two[:, 1] - two[:, 0]


def reassign(vectors: np.ndarray, heaps: list[list[tuple[float, int]]], centroids: np.ndarray, drift: np.ndarray) -> None:
    """Pop the vectors whose gap has expired and push each onto the heap of its nearest centroid."""
    popped = []
    for heap, used in zip(heaps, drift.tolist(), strict=True):
        while heap and heap[0][0] <= used:
            popped.append(heappop(heap)[1])
    for at in range(0, len(popped), 10_000):
        rows = popped[at : at + 10_000]
        cluster, gap = nearest(vectors[rows], centroids)
        due = gap - ROUNDING + drift[cluster]
        for row, c, key in zip(rows, cluster.tolist(), due.tolist(), strict=True):
            heappush(heaps[c], (key, row))


def _block(ids: np.ndarray, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]) -> pa.RecordBatch:
    sums = [vectors[[row for _, row in heap]].sum(0).astype(np.int64) for heap in heaps]
    entries = np.array([entry for heap in heaps for entry in heap], HEAP_ENTRY)
    values = [
        pa.array([ids.astype("<i8").tobytes()], pa.binary()),
        pa.array([vectors.astype("<i4").tobytes()], pa.binary()),
        pa.array([entries.tobytes()], pa.binary()),
        pa.array([[len(heap) for heap in heaps]], pa.list_(pa.int64())),
        pa.array([np.concatenate(sums)], pa.list_(pa.int64())),
    ]
    return pa.RecordBatch.from_arrays(values, ["ids", "vectors", "heaps", "sizes", "sums"])


def _opened(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, list[list[tuple[float, int]]]]]:
    """(ids, vectors, heaps) of every block."""
    for ids, vectors, heaps, sizes in zip(*(batch.column(i) for i in range(4)), strict=True):
        ids = np.frombuffer(ids.as_buffer(), "<i8")
        entries = np.frombuffer(heaps.as_buffer(), HEAP_ENTRY).tolist()
        ends = np.cumsum(sizes.as_py()).tolist()
        split = [entries[a:b] for a, b in zip([0, *ends[:-1]], ends, strict=True)]
        yield ids, np.frombuffer(vectors.as_buffer(), "<i4").reshape(len(ids), -1).astype(float), split


def first_centroids(vectors: DataFrame, clusters: int, seed: str, scale: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes, in the order of these."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    rows = vectors.orderBy(order.asc_nulls_last(), "vector").limit(clusters).collect()
    return to_whole(np.array([r["vector"] for r in rows], float), scale)


def cluster_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    clusters: int = 40,
    rounds: int = 5,
    dimensions: int = 64,
    scale: int = 256,
    seed: str = "2",
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's cluster and squared distance, and the final centroids.

    Columns: vec_id, cluster, distance.  Components x become floor(scale * x).
    Vectors of another width, or holding null or non-finite components, take no
    part.  Centroids start as the vectors whose ids hash lowest; with fewer
    vectors than clusters, each vector starts one.  A round assigns all vectors
    (ties go to the smaller number) and moves every centroid to the floor of its
    vectors' mean; an empty cluster stays where it is.  Equal vectors and ids
    may repeat.  Components too large for exact distances raise an error.
    """
    kept = usable(vectors, id_col, vector_col, dimensions)
    centroids = first_centroids(kept, clusters, seed, scale)
    k = len(centroids)
    if not k:
        return kept.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")), centroids

    def pack(batches: Iterator[pa.RecordBatch], start: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            ids = batch.column(0).fill_null(np.iinfo(np.int64).min).to_numpy(zero_copy_only=False)
            whole = to_whole(batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(ids), dimensions), scale)
            heaps: list[list[tuple[float, int]]] = [[] for _ in range(k)]
            heaps[0] = [(-np.inf, row) for row in range(len(ids))]  # nothing is known yet
            heapify(heaps[0])
            reassign(whole, heaps, start, np.zeros(k))
            yield _block(ids, whole, heaps)

    blocks = materialize(map_arrow(kept, pack, BLOCK_SCHEMA), "clusters")
    drift = np.zeros(k)
    for _ in range(rounds):
        moved = _means(blocks, centroids)
        steps = np.sqrt(((moved - centroids) ** 2).sum(1))
        others = np.array([np.delete(steps, c).max(initial=0) for c in range(k)])
        drift, centroids = drift + steps + others, moved

        def again(batches: Iterator[pa.RecordBatch], now: np.ndarray = centroids, used: np.ndarray = drift) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids, whole, heaps in _opened(batch):
                    reassign(whole, heaps, now, used)
                    yield _block(ids, whole, heaps)

        blocks = materialize(map_arrow(blocks, again, BLOCK_SCHEMA), "clusters")

    def unpack(batches: Iterator[pa.RecordBatch], final: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, whole, heaps in _opened(batch):
                cluster = np.empty(len(ids), np.int32)
                for c, heap in enumerate(heaps):
                    cluster[[row for _, row in heap]] = c
                distance = ((whole - final[cluster]) ** 2).sum(1).astype(np.int64)
                named = pa.array(ids, mask=ids == np.iinfo(np.int64).min)
                yield pa.RecordBatch.from_arrays([named, pa.array(cluster), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return map_arrow(blocks, unpack, "vec_id long, cluster int, distance long"), centroids


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The floors of the clusters' means; an empty cluster keeps its centroid."""
    k, dimensions = centroids.shape
    totals = np.zeros(k * (dimensions + 1), np.int64)
    both = blocks.select(F.posexplode(F.concat("sizes", "sums")).alias("at", "part"))
    for row in both.groupBy("at").agg(F.sum("part").alias("total")).collect():  # one row per component and cluster
        totals[row["at"]] = row["total"]
    sizes, sums = totals[:k, None], totals[k:].reshape(k, dimensions)
    return np.where(sizes > 0, sums // np.maximum(sizes, 1), centroids).astype(float)


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster all embeddings, with each cluster's and the total sum of squared distances."""
    found, centroids = cluster_vectors(read_table(spark, tables_dir, "embeddings"))
    return with_inertia(found, centroids)


def with_inertia(found: DataFrame, centroids: np.ndarray) -> DataFrame:
    """Add cluster_inertia, inertia and centroid_sha256, a digest of the centroid's components."""
    assigned = materialize(found, "assigned")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(str(int(x)) for x in c).encode()).hexdigest() for c in centroids]
    rows = [(c, total, sum(sums.values()), digests[c]) for c, total in sums.items()]
    report = found.sparkSession.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(report), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
