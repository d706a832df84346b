"""Training-set jobs: exact stratified splits, shuffles, caps and batches.

Split sizes depend only on per-label counts (test = floor(test_size * n) in
double precision), so reports about them run on the count table; only jobs
that tag rows touch the corpus rows, through the two-phase rank.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lab
from ..operators import sampling
from ..session import materialize, new_work_path, read_table, small_table
from ..sources.csv import read_labeled_csv

log = logging.getLogger(__name__)

TEST_SIZE = 0.2
SPLIT_SEED = 1
BATCH_SIZE = 16
CAP = 7000


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "headlines").select("gid", "label", "text")


def _split_counts(counts: DataFrame, test_size: float, cap: int | None = None) -> DataFrame:
    """Per label: test and train row counts from n (and an optional cap)."""
    n_test = F.floor(F.lit(float(test_size)) * F.col("n").cast("double")).cast("bigint")
    if cap is not None:
        kept = F.least(F.col("n"), F.lit(cap)).cast("bigint")
        n_test = F.least(kept, n_test)
    else:
        kept = F.col("n")
    return counts.withColumn("test", n_test).withColumn("train", kept - F.col("test"))


def stratified_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag each labelled row train or test, 80/20 per label, repeatably."""
    # Rows equal in gid and label are interchangeable in the output, so the
    # text column is never read.
    split = sampling.stratified_split(
        _corpus(spark, tables_dir).select("gid", "label"), test_size=TEST_SIZE, seed=SPLIT_SEED
    )
    return split.select("gid", "label", "split")


STRATIFIED_SPLIT_SQL = """
SELECT gid, label,
  CASE WHEN row_number() OVER (PARTITION BY label
         ORDER BY md5(concat_ws(':', '1', 'split', CAST(gid AS VARCHAR), label)), gid,
                  label NULLS FIRST, text NULLS FIRST)
       <= floor(CAST(0.2 AS DOUBLE) * count(*) OVER (PARTITION BY label))
  THEN 'test' ELSE 'train' END AS split
FROM headlines WHERE label IS NOT NULL
"""


def holdout(spark: SparkSession, tables_dir: str, n_test: int = 1000, seed: int = 0) -> DataFrame:
    """Exactly n_test rows (or all rows, if fewer) become test; the rest train."""
    return sampling.holdout(
        _corpus(spark, tables_dir), n_test, seed=seed, key_cols=["gid", "label"]
    ).select("gid", "label", "text", "split")


HOLDOUT_SQL = """
SELECT gid, label, text,
  CASE WHEN row_number() OVER (
         ORDER BY md5(concat_ws(':', '0', 'holdout', CAST(gid AS VARCHAR), label)), gid,
                  label NULLS FIRST, text NULLS FIRST) <= 1000
  THEN 'test' ELSE 'train' END AS split
FROM headlines
"""


def seeded_shuffle(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Stratified split, then a seeded position 1..m within each split."""
    rows = _corpus(spark, tables_dir).select("gid", "label").where(F.col("label").isNotNull())
    digits = sampling.key_digits(rows, None)
    split = materialize(
        sampling.stratified_split(rows, test_size=TEST_SIZE, seed=SPLIT_SEED, hex_digits=digits), "split"
    )
    shuffled = sampling.seeded_shuffle(split, ["split"], seed=seed, key_cols=["gid", "label"])
    return shuffled.select("gid", "label", "split", F.col("pos").cast("bigint"))


_SPLIT_CTE = """
s AS (
  SELECT gid, label,
    CASE WHEN row_number() OVER (PARTITION BY label
           ORDER BY md5(concat_ws(':', '1', 'split', CAST(gid AS VARCHAR), label)), gid)
         <= floor(CAST(0.2 AS DOUBLE) * count(*) OVER (PARTITION BY label))
    THEN 'test' ELSE 'train' END AS split
  FROM headlines WHERE label IS NOT NULL),
p AS (
  SELECT gid, label, split,
    row_number() OVER (PARTITION BY split
      ORDER BY md5(concat_ws(':', '1', 'shuffle', CAST(gid AS VARCHAR), label)), gid, label) AS pos,
    count(*) OVER (PARTITION BY split) AS m
  FROM s)
"""

SEEDED_SHUFFLE_SQL = "WITH " + _SPLIT_CTE + "SELECT gid, label, split, pos FROM p"


def assign_batches(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """All rows ordered by gid, label, text, cut into full batches of 16."""
    batched = sampling.assign_batches(
        _corpus(spark, tables_dir), ["gid", "label", "text"], batch_size, drop_last=True
    )
    return batched.select("gid", "label", "batch_id", "batch_pos")


ASSIGN_BATCHES_SQL = """
WITH r AS (SELECT gid, label,
             row_number() OVER (ORDER BY gid, label NULLS FIRST, text NULLS FIRST) AS r,
             count(*) OVER () AS n
           FROM headlines)
SELECT gid, label, (r - 1) // 16 AS batch_id, CAST((r - 1) % 16 AS INTEGER) AS batch_pos
FROM r WHERE r <= n // 16 * 16
"""


def cap_per_label(spark: SparkSession, tables_dir: str, cap: int = CAP) -> DataFrame:
    """The first 7000 rows of each label by gid, then text."""
    order = [F.col("gid").asc_nulls_first(), F.col("text").asc_nulls_first()]
    return sampling.cap_per_label(_corpus(spark, tables_dir), cap, "label", order)


CAP_PER_LABEL_SQL = """
SELECT gid, label, text FROM (
  SELECT *, row_number() OVER (PARTITION BY label ORDER BY gid, text NULLS FIRST) AS r
  FROM headlines WHERE label IS NOT NULL) WHERE r <= 7000
"""


def split_summary(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Rows, full batches and rows covered by full batches, per split."""
    counts = lab.label_counts(_corpus(spark, tables_dir).select("label"))
    per_label = _split_counts(counts, TEST_SIZE)
    totals = per_label.agg(F.sum("train").alias("train"), F.sum("test").alias("test"))
    rows = totals.select(
        F.explode(
            F.array(
                F.struct(F.lit("train").alias("split"), F.col("train").alias("n_rows")),
                F.struct(F.lit("test").alias("split"), F.col("test").alias("n_rows")),
            )
        ).alias("s")
    ).select("s.split", F.coalesce("s.n_rows", F.lit(0)).cast("bigint").alias("n_rows"))
    n_batches = F.floor(F.col("n_rows") / batch_size).cast("bigint")
    return rows.select(
        "split", "n_rows", n_batches.alias("n_batches"), (n_batches * batch_size).alias("n_batch_rows")
    )


SPLIT_SUMMARY_SQL = """
WITH c AS (SELECT count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT CAST(sum(floor(CAST(0.2 AS DOUBLE) * n)) AS BIGINT) AS test, sum(n) AS n FROM c),
s AS (SELECT 'train' AS split, CAST(n - test AS BIGINT) AS n_rows FROM t
      UNION ALL SELECT 'test', test FROM t)
SELECT split, n_rows, n_rows // 16 AS n_batches, n_rows // 16 * 16 AS n_batch_rows FROM s
"""


def class_split_report(
    spark: SparkSession, tables_dir: str, min_count: int = 0, cap: int | None = None
) -> DataFrame:
    """Per label after the rare-label filter: id, count, train and test rows, weight."""
    dictionary = lab.label_dictionary(_corpus(spark, tables_dir).select("label"), min_count=min_count)
    report = _split_counts(dictionary, TEST_SIZE, cap)
    return report.select("label", "label_id", "n", "train", "test", "weight")


CLASS_SPLIT_REPORT_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label)
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS label_id, n,
       CAST(n - floor(CAST(0.2 AS DOUBLE) * n) AS BIGINT) AS train,
       CAST(floor(CAST(0.2 AS DOUBLE) * n) AS BIGINT) AS test,
       CAST(min(n) OVER () AS DOUBLE) / n AS weight
FROM c
"""


def training_set(
    corpus: DataFrame,
    min_count: int = 0,
    test_size: float = TEST_SIZE,
    seed: int = SPLIT_SEED,
    cap: int | None = None,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Label ids and weights, an exact stratified split, a seeded shuffle and batches.

    One row per labelled row that survives ``min_count``: gid, label, label_id,
    weight, split, batch_id, batch_pos (null batch columns for the remainder
    that does not fill a batch).
    """
    labelled, _ = lab.split_null_labels(corpus.select("gid", "label"))
    kept, _ = lab.drop_rare_labels(labelled, "label", min_count)
    dictionary = lab.label_dictionary(kept, min_count=0)
    digits = sampling.key_digits(kept, None)
    split = materialize(
        sampling.stratified_split(kept, test_size=test_size, seed=seed, cap=cap, hex_digits=digits), "split"
    )
    shuffled = sampling.seeded_shuffle(
        split, ["split"], seed=seed, key_cols=["gid", "label"], pos_col="_pos", total_col="_m"
    )
    batched = sampling.batch_columns(shuffled, "_pos", "_m", batch_size, drop_last=True)
    dictionary = small_table(dictionary.select("label", "label_id", "weight"), "label_dictionary")
    return batched.join(dictionary, "label").select(
        "gid", "label", "label_id", "weight", "split", "batch_id", "batch_pos"
    )


def report_corpus(corpus: DataFrame, min_count: int, report_path: str) -> None:
    """Write what the rare-label filter does to a corpus, as two tables below ``report_path``.

    ``labels``: label, n, outcome (kept, removed, or set_aside for null labels).
    ``shape``: stage (before, after), n_rows, n_columns, n_labels; null-label rows count in both.
    """
    removed = F.col("n") < min_count
    outcome = F.when(F.col("label").isNull(), "set_aside").when(removed, "removed").otherwise("kept")
    counts = corpus.groupBy("label").agg(F.count(F.lit(1)).alias("n"))
    counts.withColumn("outcome", outcome).write.parquet(f"{report_path}/labels")
    labels = corpus.sparkSession.read.parquet(f"{report_path}/labels")

    def shape(stage: str, rows: DataFrame) -> DataFrame:
        n_rows = F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows")
        return rows.agg(F.lit(stage).alias("stage"), n_rows, F.lit(len(corpus.columns)).alias("n_columns"), F.count("label").alias("n_labels"))

    both = shape("before", labels).unionByName(shape("after", labels.where(F.col("outcome") != "removed")))
    both.write.parquet(f"{report_path}/shape")
    log.info("corpus report: %s", report_path)


def build_training_set(
    spark: SparkSession,
    corpus_csv: str,
    out_path: str | None = None,
    min_count: int = 0,
    cap: int | None = None,
    report_path: str | None = None,
) -> DataFrame:
    """Read the corpus CSV, report it, and write the split and batch table.

    The CSV is parsed once into a Parquet table below the shared folder;
    the report and the split read that table, so later passes scan only the
    columns they need.  Rows with a null label are set aside.  The
    tables of :func:`report_corpus` go to ``report_path``, by default a new
    folder below the shared one.  The result is written as Parquet (below the shared folder, or at
    ``out_path``) and read back, so later stages start from a table.
    """
    work = new_work_path(spark, "training_set")
    read_labeled_csv(spark, corpus_csv).write.parquet(f"{work}/corpus")
    corpus = spark.read.parquet(f"{work}/corpus")
    report_corpus(corpus, min_count, report_path or f"{work}/report")
    table = training_set(corpus, min_count=min_count, cap=cap)
    path = out_path or f"{work}/table"
    table.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


BUILD_TRAINING_SET_SQL = (
    "WITH "
    + _SPLIT_CTE
    + """,
d AS (SELECT label, count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label),
dd AS (SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS label_id,
              CAST(min(n) OVER () AS DOUBLE) / n AS weight FROM d)
SELECT p.gid, p.label, dd.label_id, dd.weight, p.split,
       CASE WHEN pos <= m // 16 * 16 THEN (pos - 1) // 16 END AS batch_id,
       CASE WHEN pos <= m // 16 * 16 THEN CAST((pos - 1) % 16 AS INTEGER) END AS batch_pos
FROM p JOIN dd ON p.label = dd.label
"""
)


def split_label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a training set of the headlines and audit how each label is shared out over its splits."""
    stored = materialize(training_set(read_table(spark, tables_dir, "headlines")), "training_set")
    return lab.split_label_balance(stored)


SPLIT_LABEL_BALANCE_SQL = """
WITH c AS (SELECT label, count(*) AS c FROM headlines WHERE label IS NOT NULL GROUP BY label),
t AS (SELECT label, c, CAST(floor(CAST(0.2 AS DOUBLE) * c) AS BIGINT) AS test FROM c),
n AS (SELECT label, c, 'test' AS split, test AS n FROM t UNION ALL SELECT label, c, 'train', c - test FROM t),
s AS (SELECT *, CAST(n AS DOUBLE) / nullif(sum(n) OVER (PARTITION BY split), 0) AS share,
             CAST(c AS DOUBLE) / (SELECT sum(c) FROM c) AS corpus_share FROM n)
SELECT label, split, n, share, corpus_share, share / corpus_share AS ratio FROM s
"""
