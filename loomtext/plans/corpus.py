"""Corpus jobs: label statistics, label filters and corpus checks on ``headlines``.

``headlines`` is the labelled corpus (gid, label, text).  Labels compare
exactly, so a trailing space or a case change makes a different label.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank
from ..operators import labels as lab
from ..operators import sampling
from ..session import new_work_path, read_table

log = logging.getLogger(__name__)

CORPUS = "headlines"

# Labels kept by the keep_labels job when no list is given: the largest class
# and a class that differs from a junk label only in case.
DEFAULT_KEPT_LABELS = ("法治", "数码", "vlog")
DEFAULT_HOLDOUT_SIZE = 1000


def _corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CORPUS).select("gid", "label", "text")


def label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per label, largest first, with rank 1.. (ties by label)."""
    return lab.label_counts(_corpus(spark, tables_dir).select("label"))


LABEL_COUNTS_SQL = """
SELECT label, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) AS INTEGER) AS rank
FROM headlines WHERE label IS NOT NULL GROUP BY label
"""


def label_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label ids 0..K-1 by descending frequency, ties by label."""
    return lab.label_index(_corpus(spark, tables_dir).select("label"))


LABEL_INDEX_SQL = """
SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS label_id,
       count(*) AS n
FROM headlines WHERE label IS NOT NULL GROUP BY label
"""


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weight = rarest label's count / own count."""
    return lab.class_weights(_corpus(spark, tables_dir).select("label"))


CLASS_WEIGHTS_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label)
SELECT label, n, CAST(min(n) OVER () AS DOUBLE) / n AS weight FROM c
"""


def label_dictionary(spark: SparkSession, tables_dir: str, min_count: int = 0) -> DataFrame:
    """Id, count and weight of each label that survives the rare-label filter."""
    return lab.label_dictionary(_corpus(spark, tables_dir).select("label"), min_count=min_count)


LABEL_DICTIONARY_SQL = """
WITH c AS (SELECT label, count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label
           HAVING count(*) >= 0)
SELECT label, CAST(row_number() OVER (ORDER BY n DESC, label) - 1 AS INTEGER) AS label_id, n,
       CAST(min(n) OVER () AS DOUBLE) / n AS weight
FROM c
"""


def _write_report(report: DataFrame, name: str, path: str | None) -> None:
    path = path or new_work_path(report.sparkSession, name)
    report.write.parquet(path)
    log.info("%s: %s", name.replace("_", " "), path)


def drop_rare_labels(
    spark: SparkSession, tables_dir: str, min_count: int = 0, report_path: str | None = None
) -> DataFrame:
    """Corpus rows whose label has at least ``min_count`` rows.

    The removed labels are written to ``report_path`` (by default a new folder
    below the shared one) as a table: label, n.
    """
    kept, removed = lab.drop_rare_labels(_corpus(spark, tables_dir), "label", min_count)
    if min_count <= 1:
        removed = removed.limit(0)  # known without counting
    _write_report(removed, "removed_labels", report_path)
    return kept


DROP_RARE_LABELS_SQL = """
SELECT gid, label, text FROM headlines
WHERE label IS NULL OR label IN (SELECT label FROM headlines WHERE label IS NOT NULL
                                 GROUP BY label HAVING count(*) >= 0)
"""


def keep_labels(
    spark: SparkSession, tables_dir: str, labels: Iterable[str] = DEFAULT_KEPT_LABELS
) -> DataFrame:
    """Corpus rows whose label is one of ``labels`` exactly."""
    return lab.keep_labels(_corpus(spark, tables_dir), labels)


KEEP_LABELS_SQL = """
SELECT gid, label, text FROM headlines WHERE label IN ('法治', '数码', 'vlog')
"""


def encode_labels(spark: SparkSession, tables_dir: str, report_path: str | None = None) -> DataFrame:
    """Corpus rows with their label id; null-label rows are set aside.

    Their number is written to ``report_path`` (by default a new folder below
    the shared one) as a table of one row: rows_without_label.
    """
    corpus = _corpus(spark, tables_dir)
    labelled, null_rows = lab.split_null_labels(corpus)
    index = lab.label_index(labelled.select("label"))
    _write_report(null_rows.agg(F.count(F.lit(1)).alias("rows_without_label")), "rows_set_aside", report_path)
    return lab.encode_labels(labelled, index).select("gid", "label", "label_id", "text")


ENCODE_LABELS_SQL = """
WITH idx AS (
  SELECT label, CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS INTEGER) AS label_id
  FROM headlines WHERE label IS NOT NULL GROUP BY label)
SELECT h.gid, h.label, idx.label_id, h.text FROM headlines h JOIN idx ON h.label = idx.label
"""


def profile_corpus(spark: SparkSession, tables_dir: str, min_count: int = 0) -> DataFrame:
    """Rows, columns and distinct labels before and after dropping rare labels."""
    corpus = _corpus(spark, tables_dir)
    kept, _ = lab.drop_rare_labels(corpus, "label", min_count)
    return lab.profile(corpus, stage="before").unionByName(lab.profile(kept, stage="after"))


PROFILE_CORPUS_SQL = """
SELECT 'before' AS stage, count(*) AS n_rows, 3 AS n_columns, count(DISTINCT label) AS n_labels
FROM headlines
UNION ALL
SELECT 'after', count(*), 3, count(DISTINCT label) FROM headlines
WHERE label IS NULL OR label IN (SELECT label FROM headlines WHERE label IS NOT NULL
                                 GROUP BY label HAVING count(*) >= 0)
"""


def conflicting_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headline ids carrying more than one distinct label."""
    return lab.conflicting_labels(_corpus(spark, tables_dir).select("gid", "label"))


CONFLICTING_LABELS_SQL = """
SELECT gid, count(*) AS n_rows, list_sort(list_distinct(list(label))) AS labels
FROM headlines GROUP BY gid HAVING count(DISTINCT label) >= 2
"""


def unlisted_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus labels missing from the class list, and listed classes never used."""
    return lab.unlisted_labels(
        _corpus(spark, tables_dir).select("label"), read_table(spark, tables_dir, "class_list")
    )


UNLISTED_LABELS_SQL = """
WITH used AS (SELECT label, count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label),
listed AS (SELECT DISTINCT label FROM class_list WHERE label IS NOT NULL)
SELECT label, 'not_listed' AS status, n AS n_rows FROM used WHERE label NOT IN (SELECT label FROM listed)
UNION ALL
SELECT label, 'not_used', CAST(0 AS BIGINT) FROM listed WHERE label NOT IN (SELECT label FROM used)
"""


COPY_CHUNK = 100_000


def repeated_copies(df: DataFrame, cols: list[str], chunk: int = COPY_CHUNK) -> DataFrame:
    """One row for each exact copy of a row beyond its first occurrence.

    Copies are counted by a hash aggregate on the whole row (map-side
    combined, so a row repeated a billion times costs one counter per task).
    The n - 1 copies are then emitted in two levels: one row per chunk of at
    most ``chunk`` copies, dealt across tasks, and each chunk is exploded
    where it lands, so no single task emits a hot row's copies alone.
    """
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    extra = F.col("_n") - 1
    chunks = counts.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((extra - 1) / chunk).cast("bigint")))
    )
    spread = chunks.repartition(df.sparkSession.sparkContext.defaultParallelism, "_chunk", *cols)
    size = F.least(F.lit(chunk).cast("bigint"), extra - F.col("_chunk") * chunk)
    return spread.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("bigint"), size))).select(*cols)


def validate(corpus: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(failing rows with a reason each, rows that pass every check).

    Reasons: null_label, blank_text, repeated_row (each exact copy beyond the
    first), conflicting_gid (the gid carries two or more distinct labels).
    Copies are found by grouping on the whole row, so map-side combining
    collapses repeated rows before the shuffle.
    """
    cols = ["gid", "label", "text"]
    # Row-level checks share one pass: each row explodes into its failed checks.
    row_checks = F.filter(
        F.array(
            F.when(F.col("label").isNull(), F.lit("null_label")),
            F.when(is_blank(F.col("text")), F.lit("blank_text")),
        ),
        lambda reason: reason.isNotNull(),
    )
    row_level = corpus.select(*cols, F.explode(row_checks).alias("reason"))
    copies = repeated_copies(corpus, cols).withColumn("reason", F.lit("repeated_row"))
    bad_gids = lab.conflicting_labels(corpus.select("gid", "label")).select("gid")
    conflicting = corpus.join(bad_gids, "gid", "left_semi").withColumn(
        "reason", F.lit("conflicting_gid")
    )
    failing = row_level.unionByName(copies).unionByName(conflicting)
    passing = (
        corpus.where(F.col("label").isNotNull() & ~is_blank(F.col("text")))
        .dropDuplicates(cols)
        .join(bad_gids, "gid", "left_anti")
    )
    return failing.select(*cols, "reason"), passing.select(*cols)


def validate_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rows that cannot be trained on.

    The quarantine and the rows that pass are written side by side, as the
    tables ``failing`` and ``passing`` of one folder; the quarantine is returned.
    """
    failing, passing = validate(_corpus(spark, tables_dir))
    path = new_work_path(spark, "validated")
    passing.write.parquet(f"{path}/passing")
    failing.write.parquet(f"{path}/failing")
    return spark.read.parquet(f"{path}/failing")


_WS = "[\\x09-\\x0D\\x20\\x85\\xA0\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"

VALIDATE_CORPUS_SQL = f"""
WITH conflicting AS (SELECT gid FROM headlines GROUP BY gid HAVING count(DISTINCT label) >= 2),
copies AS (SELECT gid, label, text, count(*) AS n FROM headlines GROUP BY ALL HAVING count(*) > 1)
SELECT gid, label, text, 'null_label' AS reason FROM headlines WHERE label IS NULL
UNION ALL
SELECT gid, label, text, 'blank_text' FROM headlines
WHERE text IS NULL OR length(regexp_replace(text, '^{_WS}+|{_WS}+$', '', 'g')) = 0
UNION ALL
SELECT gid, label, text, 'repeated_row' FROM copies, range(CAST(n - 1 AS BIGINT))
UNION ALL
SELECT gid, label, text, 'conflicting_gid' FROM headlines WHERE gid IN (SELECT gid FROM conflicting)
"""


def preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first five corpus rows by gid, label, text."""
    return sampling.preview(_corpus(spark, tables_dir), ["gid", "label", "text"], n)


PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gid, label NULLS FIRST, text NULLS FIRST) AS INTEGER) AS pos,
       gid, label, text
FROM headlines ORDER BY gid, label NULLS FIRST, text NULLS FIRST LIMIT 5
"""


def text_label_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identical headline texts filed under different labels."""
    return lab.text_label_conflicts(_corpus(spark, tables_dir).select("label", "text"))


TEXT_LABEL_CONFLICTS_SQL = """
SELECT text, count(*) AS n_rows, list_sort(list_distinct(list(label))) AS labels
FROM headlines WHERE text IS NOT NULL GROUP BY text HAVING count(DISTINCT label) >= 2
"""
