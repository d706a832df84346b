"""Label dictionaries and label filters.

Counting is a hash aggregate with map-side partial counts, so a class holding
a third of the corpus costs no more than any other.  Everything ordered by
label (ids, ranks, weights) runs on the per-label count table, which has one
row per class, never on corpus rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize, small_table


def label_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows per non-null label with ``rank`` 1.. by count descending, then label.

    Columns: label, n, rank.  Labels compare exactly (case and spaces count).
    """
    counts = (
        df.where(F.col(label_col).isNotNull())
        .groupBy(F.col(label_col).alias("label"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    w = Window.orderBy(F.desc("n"), F.asc("label"))
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def label_index(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Ids 0..K-1 by descending count, ties by label.  Columns: label, label_id, n."""
    return label_counts(df, label_col).select(
        "label", (F.col("rank") - 1).cast("int").alias("label_id"), "n"
    )


def with_weights(counts: DataFrame) -> DataFrame:
    """Add ``weight`` = smallest n / n, so the rarest label weighs 1."""
    return counts.withColumn(
        "weight", F.min("n").over(Window.partitionBy()).cast("double") / F.col("n").cast("double")
    )


def class_weights(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Columns: label, n, weight."""
    counts = label_counts(df, label_col).select("label", "n")
    return with_weights(counts)


def label_dictionary(df: DataFrame, label_col: str = "label", min_count: int = 0) -> DataFrame:
    """The trainer's dictionary: label, label_id, n, weight after the rare-label filter."""
    counts = label_counts(df, label_col).where(F.col("n") >= F.lit(min_count))
    w = Window.orderBy(F.desc("n"), F.asc("label"))
    indexed = counts.select(
        "label", (F.row_number().over(w) - 1).cast("int").alias("label_id"), "n"
    )
    return with_weights(indexed)


def rare_labels(df: DataFrame, label_col: str = "label", min_count: int = 0) -> DataFrame:
    """Labels whose count is strictly below ``min_count``: label, n."""
    return label_counts(df, label_col).where(F.col("n") < F.lit(min_count)).select("label", "n")


def drop_rare_labels(
    df: DataFrame, label_col: str = "label", min_count: int = 0
) -> tuple[DataFrame, DataFrame]:
    """Remove rows of labels with fewer than ``min_count`` rows.

    Returns (kept rows, removed labels with their counts).  Null-label rows are
    kept, since no count applies to them.  With ``min_count`` of 0 or 1 nothing
    can be removed and the input is returned as is, without a job.
    """
    rare = rare_labels(df, label_col, min_count)
    if min_count <= 1:
        return df, rare
    kept = df.join(rare.select(F.col("label").alias(label_col)), label_col, "left_anti")
    return kept.select(*df.columns), rare


def keep_labels(df: DataFrame, labels: Iterable[str], label_col: str = "label") -> DataFrame:
    """Rows whose label equals one of ``labels`` exactly; the filter reaches the scan."""
    wanted = sorted({label for label in labels if label is not None})
    return df.where(F.col(label_col).isin(wanted))


def split_null_labels(df: DataFrame, label_col: str = "label") -> tuple[DataFrame, DataFrame]:
    """(rows with a label, rows set aside because their label is null)."""
    return df.where(F.col(label_col).isNotNull()), df.where(F.col(label_col).isNull())


def encode_labels(df: DataFrame, index: DataFrame, label_col: str = "label") -> DataFrame:
    """Add ``label_id`` from a label index; a label missing from it fails the job.

    ``index`` is a per-label table (label, label_id).  It is computed first and
    broadcast by its exact size, so corpus rows are not shuffled by label.
    """
    idx = small_table(index.select(F.col("label").alias("_idx_label"), F.col("label_id").alias("_idx_id")), "label_index")
    joined = df.join(idx, df[label_col] == idx["_idx_label"], "left")
    label_id = F.when(
        F.col("_idx_id").isNull(),
        F.raise_error(F.concat(F.lit("label missing from the index: "), F.col(label_col))),
    ).otherwise(F.col("_idx_id"))
    return joined.withColumn("label_id", label_id.cast("int")).drop("_idx_label", "_idx_id")


def profile(df: DataFrame, label_col: str = "label", stage: str = "all") -> DataFrame:
    """One row: stage, n_rows, n_columns, n_labels (distinct non-null labels)."""
    return df.agg(
        F.lit(stage).alias("stage"),
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(len(df.columns)).cast("int").alias("n_columns"),
        F.count_distinct(F.col(label_col)).alias("n_labels"),
    )


def conflicting_labels(df: DataFrame, id_col: str = "gid", label_col: str = "label") -> DataFrame:
    """Ids carrying two or more distinct non-null labels: gid, n_rows, labels (sorted)."""
    per_label = df.groupBy(id_col, label_col).agg(F.count(F.lit(1)).alias("_n"))
    per_id = per_label.groupBy(id_col).agg(
        F.sum("_n").alias("n_rows"),
        F.sort_array(F.collect_list(F.col(label_col))).alias("labels"),
    )
    return per_id.where(F.size("labels") >= 2).select(
        F.col(id_col).alias("gid"), "n_rows", "labels"
    )


def unlisted_labels(corpus: DataFrame, listed: DataFrame, label_col: str = "label") -> DataFrame:
    """Labels used but not listed ('not_listed') and listed but unused ('not_used')."""
    used = label_counts(corpus, label_col).select("label", "n")
    names = listed.where(F.col(label_col).isNotNull()).select(F.col(label_col).alias("label")).distinct()
    not_listed = used.join(names, "label", "left_anti").select(
        "label", F.lit("not_listed").alias("status"), F.col("n").alias("n_rows")
    )
    not_used = names.join(used, "label", "left_anti").select(
        "label", F.lit("not_used").alias("status"), F.lit(0).cast("bigint").alias("n_rows")
    )
    return not_listed.unionByName(not_used)


def text_label_conflicts(df: DataFrame, text_col: str = "text", label_col: str = "label") -> DataFrame:
    """Texts filed under two or more distinct non-null labels: text, n_rows, labels (sorted).

    Grouping first by (text, label) collapses copies map-side, so a text
    repeated across a third of the corpus still reaches the second grouping
    as one row per label.
    """
    per_label = df.where(F.col(text_col).isNotNull()).groupBy(text_col, label_col).agg(F.count(F.lit(1)).alias("_n"))
    per_text = per_label.groupBy(text_col).agg(
        F.sum("_n").alias("n_rows"), F.sort_array(F.collect_list(label_col)).alias("labels")
    )
    return per_text.where(F.size("labels") >= 2).select(F.col(text_col).alias("text"), "n_rows", "labels")


def split_label_balance(rows: DataFrame) -> DataFrame:
    """Per label and split: rows, share of the split, share of the whole and the ratio of both."""
    splits = ("train", "test")
    counts = materialize(rows.groupBy("label").agg(*[F.count_if(F.col("split") == s).alias(s) for s in splits]), "split_counts")
    totals = counts.agg(*[F.coalesce(F.sum(s), F.lit(0)).alias(s) for s in splits]).first()

    def share(n: Column, total: int) -> Column:
        return F.try_divide(n.cast("double"), F.lit(float(total)))

    n_of = F.explode(F.array(*[F.struct(F.lit(s).alias("split"), F.col(s).alias("n"), F.lit(totals[s]).alias("total")) for s in splits]))
    corpus_share = share(F.col("train") + F.col("test"), totals["train"] + totals["test"])
    long = counts.select("label", corpus_share.alias("corpus_share"), n_of.alias("part")).select("label", "corpus_share", "part.*")
    long = long.withColumn("share", F.try_divide(F.col("n").cast("double"), F.col("total").cast("double")))
    return long.select("label", "split", "n", "share", "corpus_share", (F.col("share") / F.col("corpus_share")).alias("ratio"))
