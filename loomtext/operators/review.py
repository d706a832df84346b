"""Review-sheet operators: corrected labels and review statistics.

A review row holds the class assigned by the first classifier, a flag
answering "is it wrong?" and the reviewer's class.  Only the exact answer
"no" (``否``) confirms the assigned class; anything else, a null flag or a
padded variant included, takes the reviewer's class.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The flag value that confirms the assigned class ("no, it is not wrong").
CONFIRMED = "否"


def corrected_label(assigned: Column, flag: Column, corrected: Column, ok_value: str = CONFIRMED) -> Column:
    """assigned where the flag equals ``ok_value`` exactly, else corrected."""
    return F.when(flag == F.lit(ok_value), assigned).otherwise(corrected)


def correct_labels(
    df: DataFrame,
    assigned: str = "assigned",
    flag: str = "flag",
    corrected: str = "corrected",
    out_col: str = "label",
    ok_value: str = CONFIRMED,
) -> DataFrame:
    """Add the final label of every review row."""
    return df.withColumn(out_col, corrected_label(F.col(assigned), F.col(flag), F.col(corrected), ok_value))


def select_training_columns(
    df: DataFrame, id_col: str = "gid", label_col: str = "label", text_col: str = "title"
) -> DataFrame:
    """Project to the corpus shape gid, label, text."""
    return df.select(F.col(id_col).alias("gid"), F.col(label_col).alias("label"), F.col(text_col).alias("text"))


def review_error_rates(df: DataFrame) -> DataFrame:
    """Per assigned class: rows, rows flagged as wrong and the error share in percent."""
    flagged = ~F.coalesce(F.col("flag") == F.lit(CONFIRMED), F.lit(False))
    agg = df.groupBy("assigned").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(flagged).alias("n_flagged"))
    return agg.withColumn("error_pct", F.col("n_flagged").cast("double") / F.col("n_rows").cast("double") * 100)


def correction_changes(df: DataFrame) -> DataFrame:
    """Counts of (assigned, final label) pairs where review changed the class."""
    final = correct_labels(df)
    changed = final.where(~F.col("label").eqNullSafe(F.col("assigned")))
    return changed.groupBy("assigned", "label").agg(F.count(F.lit(1)).alias("n"))


def class_list_lines(class_list: DataFrame, order_col: str = "row_no", label_col: str = "label") -> DataFrame:
    """The class-list sheet as numbered lines: empty cells skipped, repeats kept."""
    rows = class_list.where(F.col(label_col).isNotNull())
    w = Window.orderBy(order_col)
    return rows.select(F.row_number().over(w).cast("bigint").alias("line_no"), F.col(label_col).alias("label"))


def workbook_error_rates(df: DataFrame) -> DataFrame:
    """Per workbook: rows reviewed, rows flagged as wrong and the error share in percent."""
    flagged = ~F.coalesce(F.col("flag") == F.lit(CONFIRMED), F.lit(False))
    agg = df.groupBy("file_name").agg(F.count(F.lit(1)).alias("n_rows"), F.count_if(flagged).alias("n_flagged"))
    return agg.withColumn("error_pct", F.col("n_flagged").cast("double") / F.col("n_rows").cast("double") * 100)


def rereviews(df: DataFrame) -> DataFrame:
    """Headline ids reviewed more than once: rows, workbooks, final labels, and
    whether the reviews disagree (two or more distinct final labels, null counting as one)."""
    final = correct_labels(df)
    per_label = final.groupBy("gid", "label").agg(
        F.count(F.lit(1)).alias("_n"), F.collect_set("file_name").alias("_files")
    )
    per_gid = per_label.groupBy("gid").agg(
        F.sum("_n").alias("n_rows"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_files")))).cast("bigint").alias("n_files"),
        F.sort_array(F.collect_list("label")).alias("labels"),
        F.count(F.lit(1)).alias("_n_final"),
    )
    return per_gid.where(F.col("n_rows") > 1).select(
        "gid", "n_rows", "n_files", "labels", (F.col("_n_final") > 1).alias("changed")
    )


def newest_verdicts(review: DataFrame) -> DataFrame:
    """The review row of every gid that stands last in its latest workbook, by name and row number."""
    row = F.struct("file_name", "row_no", *[c for c in review.columns if c not in ("gid", "file_name", "row_no")])
    return review.groupBy("gid").agg(F.max(row).alias("row")).select("gid", "row.*")


def refresh_corpus(corpus: DataFrame, review: DataFrame) -> DataFrame:
    """gid, label, text: the newest verdict of each reviewed gid and all corpus rows of the others."""
    newest = select_training_columns(correct_labels(newest_verdicts(review)))
    return corpus.select("gid", "label", "text").join(newest.select("gid"), "gid", "left_anti").unionByName(newest)
