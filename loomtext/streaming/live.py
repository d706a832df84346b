"""Live text feed: scorable-line intake, scoring and running prediction counts.

Lines arrive as Parquet files in a landing folder.  Each job reads the folder
as a stream with a declared schema, keeps its progress in a checkpoint
folder, and writes to a sink whose commits are tied to that checkpoint, so a
stopped and restarted query neither loses nor repeats a line.  Scoring is
stateless; the prediction counts keep per-class state in the state store.

``trigger(availableNow=True)`` processes everything that has arrived and
stops, which suits scheduled runs; drop it for a continuously running query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..functions.text import strip_ws

LIVE_SCHEMA = StructType(
    [
        StructField("line_id", LongType(), False),
        StructField("arrived_at", TimestampType(), False),
        StructField("text", StringType(), False),
    ]
)

# The line that ended the interactive session; it is never scored.
EXIT_SENTINEL = "exit"
MIN_CHARS = 3


def scorable(text: Column, min_chars: int = MIN_CHARS, sentinel: str | None = EXIT_SENTINEL) -> Column:
    """Text with at least ``min_chars`` code points once stripped, other than the sentinel."""
    ok = text.isNotNull() & (F.length(strip_ws(text)) >= min_chars)
    if sentinel is not None:
        ok = ok & (text != F.lit(sentinel))
    return ok


def read_feed(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The landing folder as a stream of (line_id, arrived_at, text)."""
    reader = spark.readStream.schema(LIVE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


# Partitions of the per-class count state: one counter per (window, class),
# tiny at any input volume; map-side partial counts shrink the exchange too.
STATE_PARTITIONS = 8


def _start_with_state_partitions(writer, spark: SparkSession, partitions: int):
    """Start a stateful query whose state has ``partitions`` partitions.

    A streaming query copies the session's settings when it starts, and a
    restart takes the partition count from its checkpoint, so the setting is
    changed only around ``start()``.
    """
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_table(stream: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = True) -> None:
    """Append a stream to a Parquet table with exactly-once commits; wait when ``available_now``."""
    writer = stream.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint_dir)
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = writer.start(sink_dir)
    if available_now:
        _run(query)


def scorable_lines(feed: DataFrame) -> DataFrame:
    """The feed's scorable lines, unchanged; late and repeated lines are kept."""
    return feed.where(scorable(F.col("text"))).select("line_id", "arrived_at", "text")


def run_intake(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str) -> DataFrame:
    """Pass the scorable lines that have arrived to the sink table; returns the table."""
    append_to_table(scorable_lines(read_feed(spark, landing_dir)), sink_dir, checkpoint_dir)
    return spark.read.schema(LIVE_SCHEMA).parquet(sink_dir)


def run_scoring(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, score
) -> DataFrame:
    """Score the scorable lines that have arrived with ``score`` (a DataFrame
    function adding predicted, prob and label_probs) and append them."""
    scored = score(scorable_lines(read_feed(spark, landing_dir)))
    cols = ["line_id", "predicted", "prob", "label_probs"]
    append_to_table(scored.select(*cols), sink_dir, checkpoint_dir)
    return spark.read.parquet(sink_dir)


def run_prediction_counts(
    spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str, score
) -> DataFrame:
    """Running count of predicted classes over the feed.

    The count per class lives in the state store; every micro-batch rewrites
    the small per-class table with the complete counts.
    """
    scored = score(scorable_lines(read_feed(spark, landing_dir)))
    counts = scored.groupBy("predicted").agg(F.count(F.lit(1)).alias("n"))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.select("predicted", F.col("n").cast("bigint"), F.lit(epoch_id).cast("bigint").alias("epoch")).coalesce(
            1
        ).write.mode("overwrite").parquet(sink_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
    )
    _run(_start_with_state_partitions(writer, spark, STATE_PARTITIONS))
    return spark.read.parquet(sink_dir).select("predicted", "n")


def run_hourly_predictions(
    spark: SparkSession,
    landing_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    score,
    window: str = "1 hour",
    lateness: str = "7 hours",
) -> DataFrame:
    """Predicted classes per arrival-time window, with late lines counted.

    An event-time window over ``arrived_at`` with a watermark of ``lateness``
    keeps each open window's counts in the state store and drops state once
    the watermark passes it, so state stays bounded on an endless feed.  Every
    micro-batch appends the windows it updated, tagged with its batch id; the
    newest row per (window, class) is the count, and a replayed batch writes
    the same rows again, which changes nothing.
    """
    scored = score(scorable_lines(read_feed(spark, landing_dir)))
    counts = (
        scored.withWatermark("arrived_at", lateness)
        .groupBy(F.window("arrived_at", window).alias("w"), "predicted")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.select(
            F.col("w.start").alias("window_start"),
            F.col("w.end").alias("window_end"),
            "predicted",
            F.col("n").cast("bigint"),
            F.lit(epoch_id).cast("bigint").alias("epoch"),
        ).write.mode("append").parquet(sink_dir)

    writer = (
        counts.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(publish)
        .trigger(availableNow=True)
    )
    _run(_start_with_state_partitions(writer, spark, STATE_PARTITIONS))
    return latest_counts(spark.read.parquet(sink_dir))


def latest_counts(changelog: DataFrame) -> DataFrame:
    """The newest count of every (window, class) in a changelog of updates."""
    latest = changelog.groupBy("window_start", "window_end", "predicted").agg(
        F.max(F.struct("epoch", "n")).alias("_last")
    )
    return latest.select("window_start", "window_end", "predicted", F.col("_last.n").alias("n"))
