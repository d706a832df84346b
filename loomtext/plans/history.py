"""Jobs over ``train_history``, the per-step training log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import history as hist
from ..session import read_table

COLUMNS = ["run_id", "step", "epoch", "batch_id", "loss", "accuracy", "logged_at"]


def _history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "train_history").select(*COLUMNS)


def latest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One authoritative row per run and step: the one logged last."""
    return hist.latest_per_step(_history(spark, tables_dir)).select(*COLUMNS)


_LATEST_CTE = """
l AS (SELECT run_id, step, epoch, batch_id, loss, accuracy, logged_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, step ORDER BY logged_at DESC) AS r
        FROM train_history) WHERE r = 1)
"""

LATEST_HISTORY_SQL = "WITH " + _LATEST_CTE + "SELECT * FROM l"


def loss_report(spark: SparkSession, tables_dir: str, every: int = 10) -> DataFrame:
    """Mean loss over each complete run of ten batches within an epoch."""
    return hist.loss_report(_history(spark, tables_dir), every)


LOSS_REPORT_SQL = (
    "WITH "
    + _LATEST_CTE
    + """,
g AS (SELECT run_id, epoch, batch_id // 10 AS g, count(*) AS n, avg(loss) AS loss FROM l GROUP BY ALL)
SELECT run_id, epoch, g * 10 + 10 AS batch, loss FROM g WHERE n = 10
"""
)


def best_checkpoints(spark: SparkSession, tables_dir: str, every: int = 100) -> DataFrame:
    """Evaluations at which each run saved a checkpoint, with the checkpoint name."""
    return hist.best_checkpoints(_history(spark, tables_dir), every)


BEST_CHECKPOINTS_SQL = (
    "WITH "
    + _LATEST_CTE
    + """,
e AS (SELECT run_id, step, accuracy FROM l WHERE accuracy IS NOT NULL AND step > 0 AND step % 100 = 0),
p AS (SELECT *, max(accuracy) OVER (PARTITION BY run_id ORDER BY step
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM e)
SELECT run_id, step, accuracy,
       '_Accuracy_' || replace(CAST(round(accuracy, 4) AS VARCHAR), '.', '_') || '_step_' || step AS name
FROM p WHERE prev IS NULL OR accuracy > prev
"""
)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: steps, restarts, best accuracy and when, and the span of its log."""
    return hist.run_summary(_history(spark, tables_dir))


RUN_SUMMARY_SQL = (
    "WITH "
    + _LATEST_CTE
    + """,
d AS (SELECT DISTINCT ON (run_id, step, logged_at) * FROM train_history),
o AS (SELECT *, lag(step) OVER (PARTITION BY run_id ORDER BY logged_at, step) AS prev FROM d),
r AS (SELECT run_id, count(DISTINCT step) AS n_steps, max(step) AS last_step,
             count(*) FILTER (WHERE prev IS NOT NULL AND step <= prev) AS n_restarts,
             min(logged_at) AS started_at, max(logged_at) AS ended_at
      FROM o GROUP BY run_id),
b AS (SELECT run_id, max(accuracy) AS best FROM l WHERE accuracy IS NOT NULL GROUP BY run_id),
bs AS (SELECT l.run_id, min(l.step) AS best_step FROM l JOIN b ON l.run_id = b.run_id AND l.accuracy = b.best
       GROUP BY l.run_id)
SELECT r.run_id, n_steps, last_step, n_restarts, b.best AS best_accuracy, bs.best_step, started_at, ended_at
FROM r LEFT JOIN b ON b.run_id = r.run_id LEFT JOIN bs ON bs.run_id = r.run_id
"""
)
