"""The live feed: a stream equals the batch filter, across a restart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loomtext.streaming import live


def test_intake_equals_batch_across_restart(spark, scratch):
    t0 = dt.datetime(2026, 7, 1)
    # made up for the test: feed lines, a late one, a repeat and the sentinel
    lines = [
        (1, t0, "天气很好"),
        (2, t0 + dt.timedelta(hours=1), "ab"),
        (3, t0 + dt.timedelta(hours=2), "exit"),
        (4, t0 - dt.timedelta(hours=5), " 　abc "),
        (5, t0 + dt.timedelta(hours=3), "天气很好"),
        (6, t0 + dt.timedelta(hours=4), "Exit"),
        (7, t0 + dt.timedelta(hours=5), "   "),
    ]
    feed = spark.createDataFrame(lines, live.LIVE_SCHEMA)
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck"
    feed.where("line_id <= 3").write.parquet(landing)
    first = live.run_intake(spark, landing, sink, ck)
    assert sorted(r.line_id for r in first.collect()) == [1]
    feed.where("line_id > 3").write.mode("append").parquet(landing)
    final = live.run_intake(spark, landing, sink, ck)
    batch = feed.where(live.scorable(F.col("text")))
    assert sorted(final.collect()) == sorted(batch.collect())
    assert sorted(r.line_id for r in final.collect()) == [1, 4, 5, 6]


def test_hourly_predictions_count_late_lines(spark, scratch):
    t0 = dt.datetime(2026, 7, 1, 10)
    # made up for the test: lines with arrival times, one arriving five hours late
    lines = [
        (1, t0, "aaa"),
        (2, t0 + dt.timedelta(minutes=30), "bbb"),
        (3, t0 + dt.timedelta(hours=6), "aaa"),
        (4, t0 + dt.timedelta(minutes=10), "aaa"),
        (5, t0 + dt.timedelta(hours=6, minutes=5), "exit"),
    ]

    def score(df):
        return df.withColumn("predicted", F.when(F.col("text") == "aaa", "A").otherwise("B"))

    feed = spark.createDataFrame(lines, live.LIVE_SCHEMA)
    landing, sink, ck = f"{scratch}/landing", f"{scratch}/sink", f"{scratch}/ck"
    feed.where("line_id <= 3").write.parquet(landing)
    live.run_hourly_predictions(spark, landing, sink, ck, score)
    feed.where("line_id > 3").write.mode("append").parquet(landing)
    got = live.run_hourly_predictions(spark, landing, sink, ck, score)
    rows = sorted((r.window_start.hour, r.predicted, r.n) for r in got.collect())
    assert rows == [(10, "A", 2), (10, "B", 1), (16, "A", 1)]
