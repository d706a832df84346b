"""One-value-per-line text files: vocabularies and class lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_vocab(spark: SparkSession, path: str) -> DataFrame:
    """token_id (0-based line number) and token for a one-token-per-line file.

    A vocabulary is one file of fixed size, read whole so that line numbers
    are exact; the empty piece after the final newline is not a token.
    """
    whole = spark.read.text(path, wholetext=True)
    value = F.col("value")
    pieces = F.split(value, "\r?\n", -1)
    lines = F.when(value.endswith("\n"), F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)
    out = whole.select(F.posexplode(lines).alias("token_id", "token"))
    return out.select(F.col("token_id").cast("int"), "token")


def write_lines(df: DataFrame, value_col: str, order_col: str, path: str) -> None:
    """Write one value per line, no header, in ``order_col`` order, as one text file.

    Meant for short lists (class lists, vocabularies): they are written by a
    single task so that the file keeps its order.
    """
    df.select(order_col, value_col).coalesce(1).sortWithinPartitions(order_col).select(
        F.col(value_col).cast("string")
    ).write.mode("errorifexists").text(path)
