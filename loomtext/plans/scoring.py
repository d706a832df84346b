"""Evaluation jobs over ``scored_rows`` (gid, batch_id, text, target, logits)
and scoring jobs over ``text_vectors`` with the stored head ``head_weights``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import labels as lab
from ..operators import scoring as sc
from ..session import new_work_path, read_table
from ..sources.csv import write_bad_cases

BATCH_SIZE = 16


def _scored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_rows")


def _head(spark: SparkSession, tables_dir: str, with_weights: bool = False) -> sc.Head:
    return sc.load_head(read_table(spark, tables_dir, "head_weights"), with_weights)


def _predicted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored rows with non-null logits and their predicted label."""
    rows = _scored(spark, tables_dir).where(F.col("logits").isNotNull())
    return sc.with_prediction(rows, _head(spark, tables_dir))


# Shared SQL: scored rows with the arg-max class id and its label.
_PREDICTED_CTE = """
p AS (
  SELECT s.*, CAST(list_position(s.logits, list_max(s.logits)) - 1 AS INTEGER) AS predicted_id
  FROM scored_rows s),
q AS (
  SELECT p.*, h.label AS predicted FROM p LEFT JOIN head_weights h ON h.label_id = p.predicted_id)
"""


def top_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top-scoring class id and its logit for every scored row."""
    out = sc.top_class(_scored(spark, tables_dir))
    return out.select("gid", "batch_id", "predicted_id", "top_logit")


TOP_CLASS_SQL = """
SELECT gid, batch_id, CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS predicted_id,
       list_max(logits) AS top_logit
FROM scored_rows
"""


def decode_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class id and label, and the target's class id, of every scored row."""
    out = sc.decode_labels(_scored(spark, tables_dir), _head(spark, tables_dir))
    return out.select("gid", "batch_id", "target", "target_id", "predicted_id", "predicted")


DECODE_LABELS_SQL = (
    "WITH "
    + _PREDICTED_CTE
    + """
SELECT q.gid, q.batch_id, q.target, t.label_id AS target_id, q.predicted_id, q.predicted
FROM q LEFT JOIN head_weights t ON t.label = q.target
"""
)


def accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy in percent over scored rows with logits, and the number of misses."""
    return sc.accuracy(_predicted(spark, tables_dir))


_ACCURACY_SELECT = """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE predicted = target) AS hits,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE predicted = target) AS DOUBLE) / count(*) * 100 END AS accuracy,
       count(*) - count(*) FILTER (WHERE predicted = target) AS n_bad
"""

ACCURACY_SQL = "WITH " + _PREDICTED_CTE + _ACCURACY_SELECT + "FROM q WHERE logits IS NOT NULL"


def bad_cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Misclassified rows with predicted label, target, text and top probability."""
    out = sc.bad_cases(_predicted(spark, tables_dir))
    return out.select("gid", "predicted", "target", "text", "prob")


_TOP_PROB = "1.0 / list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))"

BAD_CASES_SQL = (
    "WITH "
    + _PREDICTED_CTE
    + f"""
SELECT gid, predicted, target, text, round({_TOP_PROB}, 4) AS prob
FROM q WHERE logits IS NOT NULL AND (target IS NULL OR predicted <> target)
"""
)


def batch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean cross-entropy per batch over rows whose target is a head label."""
    return sc.batch_loss(_scored(spark, tables_dir), _head(spark, tables_dir))


_ROW_LOSS_CTE = """
l AS (
  SELECT s.batch_id, s.target,
         list_max(s.logits) + ln(list_sum(list_transform(s.logits, lambda x: exp(x - list_max(s.logits)))))
           - s.logits[h.label_id + 1] AS row_loss
  FROM scored_rows s JOIN head_weights h ON h.label = s.target
  WHERE s.logits IS NOT NULL)
"""

BATCH_LOSS_SQL = "WITH " + _ROW_LOSS_CTE + "SELECT batch_id, count(*) AS n_rows, avg(row_loss) AS loss FROM l GROUP BY batch_id"


def weighted_batch_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-weighted mean cross-entropy per batch; weights from the corpus label counts."""
    weights = lab.class_weights(read_table(spark, tables_dir, "headlines").select("label"))
    return sc.batch_loss(_scored(spark, tables_dir), _head(spark, tables_dir), weights)


WEIGHTED_BATCH_LOSS_SQL = (
    "WITH "
    + _ROW_LOSS_CTE
    + """,
c AS (SELECT label, count(*) AS n FROM headlines WHERE label IS NOT NULL GROUP BY label),
w AS (SELECT label, CAST(min(n) OVER () AS DOUBLE) / n AS weight FROM c)
SELECT batch_id, count(*) AS n_rows, sum(w.weight * row_loss) / sum(w.weight) AS loss
FROM l JOIN w ON w.label = l.target GROUP BY batch_id
"""
)


def confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per (target, predicted) pair."""
    return sc.confusion_counts(_predicted(spark, tables_dir))


CONFUSION_COUNTS_SQL = (
    "WITH " + _PREDICTED_CTE + "SELECT target, predicted, count(*) AS n FROM q WHERE logits IS NOT NULL GROUP BY ALL"
)


def per_class_recall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per head label: rows, predictions, hits, recall and precision."""
    return sc.per_class_recall(_predicted(spark, tables_dir), _head(spark, tables_dir))


PER_CLASS_RECALL_SQL = (
    "WITH "
    + _PREDICTED_CTE
    + """,
r AS (SELECT * FROM q WHERE logits IS NOT NULL),
a AS (SELECT h.label,
        (SELECT count(*) FROM r WHERE r.target = h.label) AS n_target,
        (SELECT count(*) FROM r WHERE r.predicted = h.label) AS n_predicted,
        (SELECT count(*) FROM r WHERE r.target = h.label AND r.predicted = h.label) AS hits
      FROM head_weights h)
SELECT label, n_target, n_predicted, hits,
       CASE WHEN n_target = 0 THEN NULL ELSE CAST(hits AS DOUBLE) / n_target * 100 END AS recall,
       CASE WHEN n_predicted = 0 THEN NULL ELSE CAST(hits AS DOUBLE) / n_predicted * 100 END AS precision
FROM a
"""
)


def class_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Softmax of every scored row, as an array and as a map keyed by label."""
    out = sc.class_probabilities(_scored(spark, tables_dir), _head(spark, tables_dir))
    return out.select("gid", "batch_id", "probs", "label_probs")


_PROBS = "list_transform(logits, lambda x: exp(x - list_max(logits)) / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))"

CLASS_PROBABILITIES_SQL = f"""
WITH s AS (SELECT gid, batch_id, {_PROBS} AS probs FROM scored_rows)
SELECT gid, batch_id, probs,
       CASE WHEN probs IS NULL THEN NULL
            ELSE map((SELECT list(label ORDER BY label_id) FROM head_weights), probs) END AS label_probs
FROM s
"""


def evaluate_test_split(spark: SparkSession, tables_dir: str, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Test mode: accuracy over full batches, with the bad cases written as CSV.

    n_rows counts every row of a full batch; rows without logits have no
    prediction and count as neither hit nor bad case.
    """
    head = _head(spark, tables_dir)
    rows = sc.full_batches(_scored(spark, tables_dir), batch_size)
    scored = sc.with_prediction(rows, head)
    predicted = scored.where(F.col("logits").isNotNull())
    write_bad_cases(sc.bad_cases(predicted), new_work_path(spark, "bad_cases"))
    return scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("predicted") == F.col("target")).alias("hits"),
        F.count_if(F.col("logits").isNotNull() & ~F.coalesce(F.col("predicted") == F.col("target"), F.lit(False))).alias(
            "n_bad"
        ),
    ).select(
        "n_rows",
        "hits",
        (F.try_divide(F.col("hits").cast("double"), F.col("n_rows").cast("double")) * 100).alias("accuracy"),
        "n_bad",
    )


EVALUATE_TEST_SPLIT_SQL = (
    "WITH "
    + _PREDICTED_CTE
    + """,
f AS (SELECT *, count(*) OVER (PARTITION BY batch_id) AS b FROM q)
SELECT count(*) AS n_rows, count(*) FILTER (WHERE predicted = target) AS hits,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE predicted = target) AS DOUBLE) / count(*) * 100 END AS accuracy,
       count(*) FILTER (WHERE logits IS NOT NULL AND NOT coalesce(predicted = target, false)) AS n_bad
FROM f WHERE b = 16
"""
)


def _vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "text_vectors")


def linear_logits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logits of the stored head for every text vector."""
    head = _head(spark, tables_dir, with_weights=True)
    return sc.linear_logits(_vectors(spark, tables_dir), head).select("gid", "logits")


_LOGITS_CTE = """
hw AS (SELECT list(struct_pack(w := weight, b := bias) ORDER BY label_id) AS head FROM head_weights),
lg AS (
  SELECT gid, CASE WHEN vector IS NULL THEN NULL ELSE list_transform((SELECT head FROM hw),
           lambda h: list_reduce(list_transform(range(1, len(vector) + 1),
                                   lambda j: CAST(vector[j] AS DOUBLE) * CAST(h.w[j] AS DOUBLE)),
                     lambda a, c: a + c) + h.b) END AS logits
  FROM text_vectors)
"""

LINEAR_LOGITS_SQL = "WITH " + _LOGITS_CTE + "SELECT gid, logits FROM lg"


def predict_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class distribution, top class and its probability for every text vector."""
    head = _head(spark, tables_dir, with_weights=True)
    out = sc.predict(_vectors(spark, tables_dir), head)
    return out.select("gid", "predicted", "prob", "probs", "label_probs")


PREDICT_LABELS_SQL = (
    "WITH "
    + _LOGITS_CTE
    + f""",
s AS (SELECT gid, logits, {_PROBS} AS probs,
             CAST(list_position(logits, list_max(logits)) - 1 AS INTEGER) AS pid FROM lg)
SELECT s.gid, h.label AS predicted, CASE WHEN s.logits IS NULL THEN NULL ELSE {_TOP_PROB} END AS prob,
       s.probs,
       CASE WHEN s.probs IS NULL THEN NULL
            ELSE map((SELECT list(label ORDER BY label_id) FROM head_weights), s.probs) END AS label_probs
FROM s LEFT JOIN head_weights h ON h.label_id = s.pid
"""
)
