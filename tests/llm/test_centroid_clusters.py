"""Clusters of vectors against plain k-means in whole numbers."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import pytest

from loomtext.llm.centroid_clusters import cluster_vectors, with_inertia

SCHEMA = "vec_id long, embedding array<float>, cluster int, distance string, ids binary"


def table(spark, rows):
    """The rows with extra columns whose names the job uses for its own."""
    return spark.createDataFrame([(i, v, 7, "x", b"y") for i, v in rows], SCHEMA).repartition(3)


def brute_force(rows, clusters, rounds, dimensions) -> tuple[Counter, list]:
    kept = []
    for i, v in rows:
        if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v):
            kept.append((i, [math.floor(256 * x) for x in v]))
    order = sorted(kept, key=lambda r: (r[0] is None, hashlib.sha256(f"2:{r[0]}".encode()).hexdigest(), r[1]))
    centroids = [v for _, v in order[:clusters]]

    def assign():
        far = [[sum((a - b) ** 2 for a, b in zip(v, c, strict=True)) for c in centroids] for _, v in kept]
        return [(d.index(min(d)), min(d)) for d in far]

    for _ in range(rounds):
        now = assign()
        for c in range(len(centroids)):
            own = [v for (_, v), (at, _) in zip(kept, now, strict=True) if at == c]
            if own:
                centroids[c] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    return Counter((i, *found) for (i, _), found in zip(kept, assign(), strict=True)), centroids


@pytest.mark.parametrize(("count", "clusters", "spread"), [(600, 12, 1.0), (300, 5, 0.01), (4, 9, 1.0), (50, 1, 1.0)])
def test_clusters(spark, count, clusters, spread):
    rng = random.Random(count)
    rows = [(i, [rng.gauss(i % 7, spread) / 4 for _ in range(6)]) for i in range(count)]
    rows += rows[:3] + [(7, [0.5] * 6), (-1, [0.5] * 6), (None, [0.25] * 6)]
    rows += [(900, None), (901, []), (902, [1.0] * 5), (903, [float("nan")] * 6), (904, [None] + [1.0] * 5), (905, [float("inf")] * 6)]
    # Single precision is what the table holds.
    rows = [(r.vec_id, r.embedding) for r in table(spark, rows).select("vec_id", "embedding").collect()]
    got, centroids = cluster_vectors(table(spark, rows), clusters=clusters, dimensions=6)
    want, want_centroids = brute_force(rows, clusters, 5, 6)
    assert centroids.tolist() == want_centroids
    assert Counter(map(tuple, got.collect())) == want


def test_inertia_adds_up(spark):
    rows = [(i, [i % 5 / 4, i % 3 / 4]) for i in range(100)]
    got = with_inertia(*cluster_vectors(table(spark, rows), clusters=4, dimensions=2)).collect()
    assert len(got) == 100
    assert {r.inertia for r in got} == {sum(r.distance for r in got)}
    assert all(r.cluster_inertia == sum(x.distance for x in got if x.cluster == r.cluster) for r in got)


def test_no_vectors(spark):
    assert with_inertia(*cluster_vectors(table(spark, [(1, None), (2, [1.0])]))).count() == 0


def test_too_large_components_are_refused(spark):
    with pytest.raises(ValueError, match="exact distances"):
        cluster_vectors(table(spark, [(1, [1e30] * 64)]))
