"""Small document tables with the odd rows that every job has to take, and plain-Python texts."""

from __future__ import annotations

import random
import string

from pyspark.sql import DataFrame, SparkSession

FOLD = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size int, member string, slice int, text_sha256 string"


def prose(seed: int, words: int) -> str:
    """Made-up words, different for every seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 8))) for _ in range(words))


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Made-up rows: copies, near copies, shared passages, nulls, empty and very long texts, repeated ids and rows."""
    base, passage = prose(1, 120), prose(2, 60)
    words = base.split(" ")
    near = [" ".join([*words[:i], f"changed{i}", *words[i + 1 :]]) for i in (5, 40, 80)]
    return [
        (1, base), (2, base.upper()), (3, base), (3, base), (None, base), *((10 + i, t) for i, t in enumerate(near)),
        (20, prose(3, 30) + " " + passage), (21, passage + "\n" + prose(4, 30)), (22, passage + " " + passage),
        (30, None), (31, None), (32, ""), (33, " \n\t "), (34, "two words"), (35, "Two  Words"), (36, "É é ▁ 日本語 😀"),
        (40, prose(5, 9000)), (41, "z" * 5000), (42, prose(6, 40)), (42, prose(7, 40)), (None, None),
    ]


def table(spark: SparkSession, rows: list[tuple[int | None, str | None]]) -> DataFrame:
    """The rows as documents, with extra columns whose names the jobs use for their own."""
    filled = [(i, t, "en", "s", len(t or ""), "x", -1, "y", 5, "z") for i, t in rows]
    return spark.createDataFrame(filled, SCHEMA).repartition(3)
