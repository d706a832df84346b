"""Hot keys: results stay exact when one group holds most rows."""

from __future__ import annotations
from pyspark.sql import functions as F
from loomtext.plans.corpus import repeated_copies


def test_copies_of_a_hot_row_are_emitted_in_chunks(spark):
    hot = spark.range(0, 1000).select(F.lit(7).cast("long").alias("gid"), F.lit("a").alias("label"), F.lit("t").alias("text"))
    cold = spark.createDataFrame([(1, "b", "x"), (1, "b", "x"), (2, "c", None)], "gid long, label string, text string")
    df = hot.unionByName(cold)
    out = repeated_copies(df, ["gid", "label", "text"], chunk=7)
    counts = {(r.gid, r.label): r.n for r in out.groupBy("gid", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    assert counts == {(7, "a"): 999, (1, "b"): 1}


def _hot_id(spark):
    """Half of all rows share an id, and half of these are equal throughout."""
    hot = spark.range(0, 4000).selectExpr("5000L AS gid", "'h' AS label", "if(id < 2000, 'same', string(id)) AS text")
    return hot.unionByName(spark.range(3000, 7000).selectExpr("id AS gid", "if(id % 3 = 0, null, 'c') AS label", "'t' AS text"))
