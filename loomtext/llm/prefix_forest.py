"""Approximate nearest neighbours with a hash-prefix forest.

Each tree gives a vector a string of 64 hash bits, the sides of random
hyperplanes it lies on, and keeps the strings as a sorted array.  Vectors that
share a prefix with a query lie side by side in it.  A search descends to the
longest matching prefixes and then shortens them in all trees at once until
enough candidates share one; those are compared exactly.

The vectors are dealt into blocks of bounded size with a forest each.  Every
query searches every block, and the best of all blocks are its neighbours.  A
block takes part whatever its vectors look like, so neither copies of one
vector nor crowded regions make a task larger than others.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, read_table, ship_package

BITS = 64
BLOCK_VECTORS = 10_000
BLOCK_QUERIES = 20_000


class PrefixForest:
    """The trees over one block of vectors."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int = 7):
        planes = np.random.default_rng(seed).standard_normal((trees, vectors.shape[1], BITS))
        self._planes = planes
        self.size = len(vectors)
        hashes = self._hashes(vectors)
        self._order = np.argsort(hashes, axis=1, kind="stable")
        self._sorted = np.take_along_axis(hashes, self._order, axis=1)

    def _hashes(self, vectors: np.ndarray) -> np.ndarray:
        weights = np.uint64(1) << np.arange(BITS - 1, -1, -1, dtype=np.uint64)
        return np.stack([((vectors @ p) > 0) @ weights for p in self._planes]).astype(np.uint64)

    def _ranges(self, hashes: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query: the span of entries that share the first ``depth`` bits."""
        rest = np.where(depth > 0, (np.uint64(1) << (BITS - np.maximum(depth, 1)).astype(np.uint64)) - np.uint64(1), np.uint64(2**64 - 1))
        low = np.stack([np.searchsorted(s, h & ~rest, "left") for s, h in zip(self._sorted, hashes, strict=True)])
        high = np.stack([np.searchsorted(s, h | rest, "right") for s, h in zip(self._sorted, hashes, strict=True)])
        return low, high

    def candidates(self, queries: np.ndarray, wanted: int):
        """Yield for each query the entries of the longest prefixes that ``wanted`` entries, over all trees, share."""
        hashes = self._hashes(queries)
        shallow, deep = np.zeros(len(queries), np.int64), np.full(len(queries), BITS)
        while (shallow < deep).any():
            middle = (shallow + deep + 1) // 2
            low, high = self._ranges(hashes, middle)
            enough = (high - low).sum(axis=0) >= wanted
            shallow, deep = np.where(enough, middle, shallow), np.where(enough, deep, middle - 1)
        low, high = self._ranges(hashes, shallow)
        for query in range(len(queries)):
            found = np.zeros(self.size, bool)
            for order, a, b in zip(self._order, low[:, query], high[:, query], strict=True):
                found[order[a:b]] = True
            yield np.flatnonzero(found)


def _usable(vector: str) -> Column:
    def odd(x: Column) -> Column:
        return x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))

    return F.col(vector).isNotNull() & ~F.exists(vector, odd) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray, rows: int) -> np.ndarray:
    values = np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks])
    return values.reshape(rows, -1).astype(np.float64)


def nearest(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    trees: int = 32,
    candidates: int = 6_000,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows by cosine that the forests find for every row that ``is_query`` selects.

    Columns: query_id, rank (from 1), vec_id, score; ties go to the smaller
    id.  ``candidates`` counts the entries, over all trees, that a query has to
    meet in each block of about 10,000 vectors; smaller tables are searched
    exactly.  Vectors that are null, zero or hold a null or non-finite
    component take no part, nor do rows without an id.  A row is never its own
    neighbour, but rows that repeat it are, and vectors of different lengths
    are never compared.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    rows = materialize(
        vectors.where(_usable(vector_col) & F.col(id_col).isNotNull()).select(
            F.monotonically_increasing_id().alias("row_no"),
            F.col(id_col).cast("long").alias("vec_id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.size(vector_col).alias("length"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
        ),
        "vectors",
    )
    totals = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.col("asks").cast("int")), F.lit(0))).first()
    blocks, query_blocks = (-(-n // size) or 1 for n, size in zip(totals, (BLOCK_VECTORS, BLOCK_QUERIES), strict=True))

    def dealt(into: int) -> Column:
        return F.pmod(F.xxhash64("row_no"), F.lit(into))

    def everywhere(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    key = ["length", "block", "query_block"]
    held = rows.withColumn("block", dealt(blocks)).withColumn("query_block", everywhere(query_blocks))
    asked = rows.where("asks").withColumn("query_block", dealt(query_blocks)).withColumn("block", everywhere(blocks))

    def search(entries: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int, float]] = []
        if entries.num_rows and queries.num_rows:
            entries = entries.sort_by("vec_id")
            x, q = (_matrix(t.column("vector"), t.num_rows) for t in (entries, queries))
            norms, query_norms = np.sqrt((x * x).sum(axis=1)), np.sqrt((q * q).sum(axis=1))
            unit = x / norms[:, None]
            ids, row_nos = entries.column("vec_id").to_numpy(), entries.column("row_no").to_numpy()
            forest = PrefixForest(x, trees)
            asking = zip(queries.column("row_no").to_pylist(), queries.column("vec_id").to_pylist(), strict=True)
            for n, ((row_no, query_id), near) in enumerate(zip(asking, forest.candidates(q, candidates), strict=True)):
                near = near[row_nos[near] != row_no]
                rough = unit[near] @ (q[n] / query_norms[n])
                if len(near) > k:
                    near = near[rough >= np.partition(rough, -k)[-k] - 1e-9]
                # Summed row by row, so that equal vectors get equal scores.
                scores = (x[near] * q[n]).sum(axis=1) / (norms[near] * query_norms[n])
                for i in np.lexsort((ids[near], -scores))[:k]:
                    found.append((row_no, query_id, int(ids[near[i]]), float(scores[i])))
        columns = list(zip(*found, strict=True)) or [[], [], [], []]
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["row_no", "query_id", "vec_id", "score"])

    schema = "row_no long, query_id long, vec_id long, score double"
    best = held.groupBy(*key).cogroup(asked.groupBy(*key)).applyInArrow(search, schema)
    order = Window.partitionBy("row_no").orderBy(F.desc("score"), "vec_id")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search all embeddings for the neighbours of every fiftieth one."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
