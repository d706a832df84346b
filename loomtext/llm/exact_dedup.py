"""Exact deduplication of documents by content-defined chunk recipes.

A text is cut at sentence ends into chunks of about half a kilobyte, so equal
passages give equal chunks wherever they stand.  A chunk is named by a 64-bit
hash.  Chunk contents are shuffled once, with copies combined before the
shuffle, to prove that no name stands for two contents; a name that does is
extended by the number of the content.  After that, two texts are equal when
their ordered lists of names are equal, and whole texts never move.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, read_table
from .common import ascii_lower, text_or_empty

# At least 512 characters up to a sentence or line end, at most 4096.
CHUNK_PATTERN = r"(?s).{512,4095}?[\n.!?]|.{1,4096}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK_PATTERN), F.lit(0))


def _chunk_name(chunk: Column, name_bits: int) -> Column:
    return F.shiftright(F.xxhash64(chunk), 64 - name_bits)


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", name_bits: int = 64) -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: ``id_col``, keep_id, group_size, kept, text_sha256.  Texts are
    equal when identical after lower-casing A-Z; a null text equals the empty
    one.  Of equal texts the row with the largest id stays; null ids come
    last, and of rows that repeat the id as well exactly one stays.  An empty
    input gives an empty result, and other columns are ignored.

    ``name_bits`` shortens the chunk names; the result does not depend on it.
    """
    texts = docs.select(F.col(id_col).alias("id"), ascii_lower(text_or_empty(text_col)).alias("text"))
    recipes = materialize(
        texts.select(
            "id",
            F.monotonically_increasing_id().alias("row_no"),
            F.sha2("text", 256).alias("text_sha256"),
            F.transform(_chunks(F.col("text")), lambda c: _chunk_name(c, name_bits)).alias("recipe"),
        ),
        "recipes",
    )
    named = recipes.join(_variants(texts, name_bits), "text_sha256", "left").withColumn(
        "variant", F.coalesce("variant", F.array().cast("array<int>"))
    )
    key = ["recipe", "variant"]
    groups = materialize(
        named.groupBy(*key)
        .agg(F.max(F.struct("id", "row_no")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"),
        "copy_groups",
    )
    return named.join(groups, key, "left").select(
        F.col("id").alias(id_col),
        F.when(F.col("keep").isNull(), F.col("id")).otherwise(F.col("keep.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keep.row_no") == F.col("row_no"), F.lit(True)).alias("kept"),
        "text_sha256",
    )


def _variants(texts: DataFrame, name_bits: int) -> DataFrame:
    """For texts with a chunk whose name is shared by other contents: which contents they hold.

    With 64-bit names there are hardly ever any, and then nothing below the
    first aggregate runs.
    """
    chunks = texts.select("text", F.posexplode(_chunks(F.col("text"))).alias("pos", "chunk")).withColumn(
        "name", _chunk_name(F.col("chunk"), name_bits)
    )
    shared = materialize(
        chunks.groupBy("name").agg(F.count_distinct("chunk").alias("contents")).where("contents > 1").select("name"),
        "shared_chunk_names",
    )
    unclear = chunks.join(shared, "name", "left_semi")
    numbered = unclear.select("name", "chunk").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("name").orderBy("chunk"))
    )
    return (
        unclear.select(F.sha2("text", 256).alias("text_sha256"), "pos", "name", "chunk")
        .distinct()
        .join(numbered, ["name", "chunk"])
        .groupBy("text_sha256")
        .agg(F.transform(F.sort_array(F.collect_list(F.struct("pos", "number"))), lambda x: x["number"]).alias("variant"))
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without exact copies, by the rule of :func:`find_copies`; all columns are kept."""
    dropped = materialize(find_copies(docs, id_col, text_col).where(~F.col("kept")), "dropped_copies")
    same_row = F.col(id_col).eqNullSafe(F.col("keep_id"))
    key = dropped.select(F.col(id_col).alias("_drop_id"), F.col("text_sha256").alias("_drop_text"), same_row.alias("_repeat")).distinct()
    marked = docs.withColumn("_text_key", F.sha2(ascii_lower(text_or_empty(text_col)), 256))
    hit = (F.col("_text_key") == F.col("_drop_text")) & F.col(id_col).eqNullSafe(F.col("_drop_id"))
    others = marked.join(key, hit, "left_anti")
    repeats = key.where("_repeat")
    if not repeats.isEmpty():  # rows that repeat the id and the text of the row that stays
        once = marked.join(repeats, hit, "left_semi").dropDuplicates([id_col, "_text_key"])
        others = others.unionByName(once)
    return others.select(*docs.columns)


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact copies among all documents: which row of equal texts stays."""
    return find_copies(read_table(spark, tables_dir, "documents"))
