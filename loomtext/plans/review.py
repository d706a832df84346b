"""Jobs over the review sheet (``review_rows``) and the class list (``class_list``)."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import review as rv
from ..session import materialize, new_work_path, read_table
from ..sources.csv import read_labeled_csv, write_table_csv
from ..sources.text_files import read_vocab, write_lines
from ..sources.workbook import (
    CLASS_LIST_HEADER,
    CLASS_LIST_SCHEMA,
    CLASS_LIST_SHEET,
    REVIEW_SHEET,
    read_review_workbooks,
    read_workbook_sheet,
)

log = logging.getLogger(__name__)


def review_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per assigned class: rows reviewed, rows flagged wrong and the error share."""
    return rv.review_error_rates(read_table(spark, tables_dir, "review_rows"))


REVIEW_ERROR_RATES_SQL = """
SELECT assigned, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce(flag = '否', false)) AS n_flagged,
       CAST(count(*) FILTER (WHERE NOT coalesce(flag = '否', false)) AS DOUBLE) / count(*) * 100 AS error_pct
FROM review_rows GROUP BY assigned
"""


def correction_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How review moved headlines between classes."""
    return rv.correction_changes(read_table(spark, tables_dir, "review_rows"))


CORRECTION_CHANGES_SQL = """
WITH f AS (SELECT assigned, CASE WHEN flag = '否' THEN assigned ELSE corrected END AS label FROM review_rows)
SELECT assigned, label, count(*) AS n FROM f WHERE assigned IS DISTINCT FROM label GROUP BY ALL
"""


def training_corpus(review: DataFrame) -> DataFrame:
    """gid, label, text of every review row, with the reviewer's class where not confirmed."""
    return rv.select_training_columns(rv.correct_labels(review))


PREPARE_TRAINING_CORPUS_SQL = """
SELECT gid, CASE WHEN flag = '否' THEN assigned ELSE corrected END AS label, title AS text FROM review_rows
"""


def prepare_training_corpus(spark: SparkSession, workbooks_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read every review workbook in a folder and turn it into the labelled corpus.

    Writes the corrected sheet (all columns plus the final label) and the
    corpus (gid, label, text) as headed, quoted UTF-8 CSV below ``out_dir``
    (by default a new folder below the shared folder), and rows per assigned
    class as the Parquet table ``assigned_classes`` (assigned, n) beside them.
    Returns the corpus read back from its CSV.  Every workbook is parsed once.
    """
    review = materialize(read_review_workbooks(spark, workbooks_dir, REVIEW_SHEET), "review_rows")
    corrected = rv.correct_labels(review)
    out = out_dir or new_work_path(spark, "training_corpus")
    write_table_csv(corrected, f"{out}/corrected_sheet")
    write_table_csv(rv.select_training_columns(corrected), f"{out}/corpus")
    review.groupBy("assigned").agg(F.count(F.lit(1)).alias("n")).write.parquet(f"{out}/assigned_classes")
    log.info("training corpus and rows per assigned class: %s", out)
    return read_labeled_csv(spark, f"{out}/corpus")


def export_class_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class-list sheet as a headerless one-label-per-line text file, in sheet order."""
    lines = rv.class_list_lines(read_table(spark, tables_dir, "class_list"))
    path = new_work_path(spark, "class_list")
    write_lines(lines, "label", "line_no", path)
    return lines


EXPORT_CLASS_LIST_SQL = """
SELECT row_number() OVER (ORDER BY row_no) AS line_no, label FROM class_list WHERE label IS NOT NULL
"""


def workbook_error_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review workbook (one per week): rows reviewed, rows flagged wrong, error share."""
    return rv.workbook_error_rates(read_table(spark, tables_dir, "review_rows"))


WORKBOOK_ERROR_RATES_SQL = """
SELECT file_name, count(*) AS n_rows, count(*) FILTER (WHERE NOT coalesce(flag = '否', false)) AS n_flagged,
       CAST(count(*) FILTER (WHERE NOT coalesce(flag = '否', false)) AS DOUBLE) / count(*) * 100 AS error_pct
FROM review_rows GROUP BY file_name
"""


def review_rereviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Headlines reviewed more than once, and whether their final labels disagree."""
    return rv.rereviews(read_table(spark, tables_dir, "review_rows"))


REVIEW_REREVIEWS_SQL = """
WITH f AS (SELECT gid, file_name, CASE WHEN flag = '否' THEN assigned ELSE corrected END AS label FROM review_rows),
g AS (SELECT gid, count(*) AS n_rows, count(DISTINCT file_name) AS n_files,
             list_sort(list_distinct(list(label))) AS labels,
             count(DISTINCT coalesce(label, chr(0))) AS n_final
      FROM f GROUP BY gid)
SELECT gid, n_rows, n_files, labels, n_final > 1 AS changed FROM g WHERE n_rows > 1
"""


def refresh_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The corpus with every reviewed headline replaced by one row of its newest verdict.

    Written as a headed, quoted UTF-8 CSV as well.
    """
    fresh = rv.refresh_corpus(read_table(spark, tables_dir, "headlines"), read_table(spark, tables_dir, "review_rows"))
    fresh = materialize(fresh, "refreshed_corpus")
    write_table_csv(fresh, new_work_path(spark, "refreshed_corpus_csv"))
    return fresh


REFRESH_CORPUS_SQL = """
WITH newest AS (
  SELECT * FROM review_rows QUALIFY row_number() OVER (PARTITION BY gid ORDER BY file_name DESC, row_no DESC) = 1)
SELECT gid, CASE WHEN flag = '否' THEN assigned ELSE corrected END AS label, title AS text FROM newest
UNION ALL
SELECT gid, label, text FROM headlines WHERE gid NOT IN (SELECT gid FROM review_rows)
"""


def write_label_file(spark: SparkSession, workbooks_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the classes of a workbook's class-list sheet to a text file, one per line, in sheet order.

    Returns the lines of the file with their numbers from 1.  Empty cells give
    no line; a class that is listed twice gives two.
    """
    sheet = read_workbook_sheet(spark, workbooks_dir, CLASS_LIST_SHEET, CLASS_LIST_SCHEMA, CLASS_LIST_HEADER)
    lines = rv.class_list_lines(sheet.where("label != ''"))
    path = out_path or new_work_path(spark, "label_file")
    write_lines(lines, "label", "line_no", path)
    return read_vocab(spark, path).select((F.col("token_id") + 1).cast("long").alias("line_no"), F.col("token").alias("label"))
