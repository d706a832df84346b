"""Property checks of the training set over random class sizes and seeds."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from loomtext.plans.splits import training_set


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    st.lists(st.integers(min_value=1, max_value=90), min_size=1, max_size=5),
    st.integers(min_value=0, max_value=10_000),
)
def test_training_set_laws(spark, sizes, seed):
    rows = [(gid, f"c{k}") for k, n in enumerate(sizes) for gid in range(k * 1000, k * 1000 + n)]
    corpus = spark.createDataFrame(rows, "gid long, label string").withColumn("text", F.lit("t"))
    table = training_set(corpus, seed=seed).collect()
    assert len(table) == len(rows)
    for k, n in enumerate(sizes):
        mine = [r for r in table if r.label == f"c{k}"]
        assert sum(r.split == "test" for r in mine) == math.floor(0.2 * n)
    for split in ("train", "test"):
        part = [r for r in table if r.split == split]
        batched = [r for r in part if r.batch_id is not None]
        assert len(batched) == len(part) // 16 * 16
        positions = sorted((r.batch_id, r.batch_pos) for r in batched)
        assert positions == [(b, p) for b in range(len(part) // 16) for p in range(16)]
