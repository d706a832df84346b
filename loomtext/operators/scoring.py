"""Scoring and evaluation operators over rows that carry logits.

A classifier head is a fixed, small artefact (K classes x d weights): its
label list is collected after a size check and travels with the plan as
literals, so scoring and evaluation are map-only stages; only the final
metrics aggregate.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..functions import scoring as sx
from ..session import small_table, collect_bounded, ship_package

MAX_CLASSES = 100_000
# Largest head (classes x weights) collected to the driver and broadcast.
MAX_HEAD_WEIGHTS = 50_000_000


@dataclass
class Head:
    """A linear classifier head: labels in id order, weights and biases."""

    labels: list[str]
    weights: list[list[float]] | None = None
    biases: list[float] | None = None

    @property
    def n_classes(self) -> int:
        return len(self.labels)

    def label_array(self) -> Column:
        return F.array(*[F.lit(x) for x in self.labels]).cast("array<string>")

    def label_of(self, idx: Column) -> Column:
        """Label at a 0-based class id; null for a null or out-of-range id."""
        return F.try_element_at(self.label_array(), (idx + 1).cast("int"))

    def id_of(self, label: Column) -> Column:
        """Class id of a label compared exactly; null when it is not a head label."""
        pos = F.array_position(self.label_array(), label)
        return F.when(pos > 0, (pos - 1).cast("int"))


def load_head(head_df: DataFrame, with_weights: bool = True) -> Head:
    """Collect a head table (label_id, label[, weight, bias]) in label_id order."""
    cols = ["label_id", "label"] + (["weight", "bias"] if with_weights else [])
    if with_weights:
        n_weights = head_df.agg(F.sum(F.size("weight"))).collect()[0][0] or 0
        if n_weights > MAX_HEAD_WEIGHTS:
            raise ValueError(f"classifier head has {n_weights} weights, more than {MAX_HEAD_WEIGHTS}")
    rows = collect_bounded(head_df.select(*cols), MAX_CLASSES, "classifier head")
    rows = sorted(rows, key=lambda r: r["label_id"])
    ids = [r["label_id"] for r in rows]
    if ids != list(range(len(rows))):
        raise ValueError("classifier head label_id must run 0..K-1 without gaps")
    head = Head([r["label"] for r in rows])
    if with_weights:
        head.weights = [list(map(float, r["weight"])) for r in rows]
        head.biases = [float(r["bias"]) for r in rows]
    return head


def with_prediction(df: DataFrame, head: Head, logits: str = "logits") -> DataFrame:
    """Add predicted_id and predicted (label) from the largest logit, ties to the lowest id."""
    pid = sx.argmax(F.col(logits))
    return df.withColumn("predicted_id", pid).withColumn("predicted", head.label_of(F.col("predicted_id")))


def top_class(df: DataFrame, logits: str = "logits") -> DataFrame:
    """Add predicted_id and top_logit; null logits give nulls."""
    return df.withColumn("predicted_id", sx.argmax(F.col(logits))).withColumn(
        "top_logit", F.array_max(F.col(logits))
    )


def decode_labels(df: DataFrame, head: Head, logits: str = "logits", target: str = "target") -> DataFrame:
    """predicted_id, predicted label and target_id of each row."""
    return with_prediction(df, head, logits).withColumn("target_id", head.id_of(F.col(target)))


def class_probabilities(df: DataFrame, head: Head, logits: str = "logits") -> DataFrame:
    """probs (softmax in id order) and label_probs (the same keyed by label)."""
    probs = sx.softmax(F.col(logits))
    out = df.withColumn("probs", probs)
    return out.withColumn(
        "label_probs",
        F.when(F.col("probs").isNull(), None).otherwise(F.map_from_arrays(head.label_array(), F.col("probs"))),
    )


def top_probability(logits: Column) -> Column:
    """Softmax probability of the top class: 1 / sum exp(z - max z)."""
    m = F.array_max(logits)
    s = F.aggregate(logits, F.lit(0.0).cast("double"), lambda acc, x: acc + F.exp(x - m))
    return F.lit(1.0) / s


def accuracy(scored: DataFrame) -> DataFrame:
    """n_rows, hits, accuracy (percent, null for no rows) and n_bad of predicted rows.

    Expects ``predicted`` and ``target``; a null target never hits.
    """
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("predicted") == F.col("target")).alias("hits"),
    )
    return agg.select(
        "n_rows",
        "hits",
        (F.try_divide(F.col("hits").cast("double"), F.col("n_rows").cast("double")) * 100).alias("accuracy"),
        (F.col("n_rows") - F.col("hits")).alias("n_bad"),
    )


def bad_cases(scored: DataFrame, logits: str = "logits") -> DataFrame:
    """Rows whose prediction differs from the target (a null target differs).

    ``prob`` is the predicted class's probability rounded to 4 places.
    """
    wrong = scored.where(F.col("target").isNull() | (F.col("predicted") != F.col("target")))
    return wrong.withColumn("prob", F.round(top_probability(F.col(logits)), 4))


def row_losses(scored: DataFrame, head: Head, logits: str = "logits", target: str = "target") -> DataFrame:
    """Rows whose target is a head label, with y and the cross-entropy ``row_loss``."""
    y = head.id_of(F.col(target))
    rows = scored.where(F.col(logits).isNotNull()).withColumn("_y", y).where(F.col("_y").isNotNull())
    return rows.withColumn("row_loss", sx.cross_entropy(F.col(logits), F.col("_y")))


def batch_loss(scored: DataFrame, head: Head, weights: DataFrame | None = None) -> DataFrame:
    """Mean (or class-weighted mean) cross-entropy per batch_id: batch_id, n_rows, loss.

    ``weights`` is a per-label table (label, weight); the weighted loss is
    sum(w * loss) / sum(w).
    """
    rows = row_losses(scored, head)
    if weights is None:
        return rows.groupBy("batch_id").agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg("row_loss").alias("loss")
        )
    w = small_table(weights.select(F.col("label").alias("target"), F.col("weight").alias("_w")), "label_weights")
    rows = rows.join(w, "target")
    return rows.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.sum(F.col("_w") * F.col("row_loss")) / F.sum("_w")).alias("loss"),
    )


def confusion_counts(scored: DataFrame) -> DataFrame:
    """Rows per (target, predicted) pair that occurs; a null target is its own group."""
    return scored.groupBy("target", "predicted").agg(F.count(F.lit(1)).alias("n"))


def per_class_recall(scored: DataFrame, head: Head) -> DataFrame:
    """Per head label: n_target, n_predicted, hits, recall and precision in percent.

    Computed from the confusion table, which has at most one row per pair of
    classes, so no corpus row is joined.
    """
    pairs = confusion_counts(scored)
    spark = scored.sparkSession
    labels = spark.createDataFrame([(x,) for x in head.labels], "label string")
    by_target = pairs.groupBy(F.col("target").alias("label")).agg(F.sum("n").alias("n_target"))
    by_pred = pairs.groupBy(F.col("predicted").alias("label")).agg(F.sum("n").alias("n_predicted"))
    hits = pairs.where(F.col("target") == F.col("predicted")).select(
        F.col("target").alias("label"), F.col("n").alias("hits")
    )
    out = labels.join(by_target, "label", "left").join(by_pred, "label", "left").join(hits, "label", "left")
    out = out.select(
        "label",
        F.coalesce("n_target", F.lit(0)).cast("bigint").alias("n_target"),
        F.coalesce("n_predicted", F.lit(0)).cast("bigint").alias("n_predicted"),
        F.coalesce("hits", F.lit(0)).cast("bigint").alias("hits"),
    )
    return out.select(
        "*",
        (F.try_divide(F.col("hits").cast("double"), F.col("n_target").cast("double")) * 100).alias("recall"),
        (F.try_divide(F.col("hits").cast("double"), F.col("n_predicted").cast("double")) * 100).alias(
            "precision"
        ),
    )


def full_batches(scored: DataFrame, batch_size: int = 16) -> DataFrame:
    """Rows of batches holding exactly ``batch_size`` rows.

    Batch sizes come from a hash aggregate (map-side combined); the rows are
    then semi-joined with the ids of full batches, so an oversized batch id
    is dropped before it can weigh on any task.
    """
    sizes = scored.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_batch_rows"))
    full = sizes.where(F.col("_batch_rows") == batch_size).select("batch_id")
    return scored.join(full, "batch_id", "left_semi")


def linear_logits(df: DataFrame, head: Head, vector: str = "vector") -> DataFrame:
    """Add logits z = W v + b (double precision); a null vector gives null.

    The head is shipped once and applied with NumPy on Arrow batches.  A vector
    of another width than the head fails the job.
    """
    ship_package(df.sparkSession)
    bc = df.sparkSession.sparkContext.broadcast(
        (np.asarray(head.weights, dtype=np.float64), np.asarray(head.biases, dtype=np.float64))
    )

    @F.pandas_udf(ArrayType(DoubleType()))
    def logits_batch(vectors: pd.Series) -> pd.Series:
        w, b = bc.value
        out = [None] * len(vectors)
        idx = [i for i, v in enumerate(vectors) if v is not None]
        wrong = next((len(vectors.iloc[i]) for i in idx if len(vectors.iloc[i]) != w.shape[1]), None)
        if wrong is not None:
            raise ValueError(f"a vector has {wrong} components, but the classifier head takes {w.shape[1]}")
        if idx:
            x = np.stack([np.asarray(vectors.iloc[i], dtype=np.float64) for i in idx])
            # Accumulate left to right, so the result doesn't depend on the batch.
            z = np.zeros((len(idx), w.shape[0]))
            for j in range(w.shape[1]):
                z += x[:, j : j + 1] * w[:, j]
            z += b
            for i, row in zip(idx, z):
                out[i] = row.tolist()
        return pd.Series(out)

    return df.withColumn("logits", logits_batch(F.col(vector)))


def predict(df: DataFrame, head: Head, vector: str = "vector") -> DataFrame:
    """predicted label, its probability, probs and label_probs of each vector."""
    scored = linear_logits(df, head, vector)
    scored = with_prediction(scored, head)
    scored = class_probabilities(scored, head)
    return scored.withColumn("prob", F.when(F.col("logits").isNotNull(), top_probability(F.col("logits"))))
