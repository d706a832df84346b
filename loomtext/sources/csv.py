"""Headed UTF-8 CSV files with a declared schema.

Text may hold commas, double quotes, tabs, newlines and outer spaces, so
fields holding a delimiter, quote or line break are written quoted with
doubled inner quotes, white space is never trimmed, and reading keeps quoted
multi-line fields whole.  A null is written as a bare empty field and an
empty string as ``""``, and both read back as they were.

Spark's reader gives a file with quoted line breaks to one task.  Files beyond
``SPLIT_FROM_BYTES`` are therefore read as lines, by many tasks.  A line starts
a record if an even number of quotes stands before it in the file, so a count
of the quotes in each part of a file tells every task where its records start.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from ..session import materialize, ship_package, small_table

SPLIT_FROM_BYTES = 128 << 20

CORPUS_SCHEMA = StructType(
    [
        StructField("gid", LongType(), True),
        StructField("label", StringType(), True),
        StructField("text", StringType(), True),
    ]
)

# Header of the bad-case file: predicted, target, title, probability.
BAD_CASE_HEADER = ("预测", "标注", "标题", "概率")

_READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    # A bare empty field is a missing value; a quoted "" is an empty string.
    # Spark would turn both into null unless the null marker is something
    # else, so it is set to a character that never occurs in text.
    "nullValue": "\u0000",
    "mode": "FAILFAST",
}

_WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_labeled_csv(
    spark: SparkSession,
    path: str,
    schema: StructType = CORPUS_SCHEMA,
    multi_line: bool = True,
    split_from_bytes: int = SPLIT_FROM_BYTES,
) -> DataFrame:
    """Read a headed CSV file or folder with a declared (never inferred) schema.

    If any file is larger than ``split_from_bytes``, many tasks share each file.
    """
    if multi_line:
        largest = spark.read.format("binaryFile").load(path).agg(F.max("length")).first()[0]
        if (largest or 0) > split_from_bytes:
            return _read_in_parts(spark, path, schema)
    options = dict(_READ_OPTIONS, multiLine=str(multi_line).lower())
    return spark.read.options(**options).schema(schema).csv(path)


def _read_in_parts(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of CSV files whose records are put together from lines."""
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("part"),
        F.monotonically_increasing_id().alias("line"),
        "value",
    )
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"')))
    before = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = lines.groupBy("file", "part").agg(F.sum(quotes).alias("quotes")).select(
        "file", "part", (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted")
    )
    # Parts are cut by the size of the cluster; another cut between the two passes must not go unseen.
    known = F.coalesce("quoted", F.raise_error(F.lit("file parts changed while reading; set spark.sql.files.minPartitionNum")))
    marked = lines.join(small_table(parts, "csv_parts"), ["file", "part"], "left").withColumn("quoted", known.cast("boolean"))
    ship_package(spark)
    ordered = marked.select("file", "part", "line", "quoted", "value").sortWithinPartitions("line")
    records = materialize(ordered.mapInArrow(_records, "file string, part long, piece int, record string"), "csv_records")

    # A record that runs over the end of a part: its opening piece and all that follow up to the next opening one.
    order = Window.partitionBy("file").orderBy("part", F.desc("piece"))
    cut = records.where(F.col("piece") > WHOLE).withColumn("opened", F.count_if(F.col("piece") == OPENING).over(order))
    pieces = F.sort_array(F.collect_list(F.struct("part", "record")))
    mended = cut.groupBy("file", "opened").agg(F.array_join(pieces["record"], "\n").alias("record"))
    whole = records.where(F.col("piece") == WHOLE).select("record").unionByName(mended.select("record"))

    options = {k: v for k, v in _READ_OPTIONS.items() if k not in ("header", "encoding")}
    text = F.regexp_replace("record", "\\r\\z", "")  # files with \r\n line ends
    return whole.where(text != "").select(F.from_csv(text, schema.toDDL(), options).alias("row")).select("row.*")


WHOLE, OPENING, FOLLOWING = 0, 1, 2  # what part of a record a piece is


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join lines to records: (file, part, piece, record), without the header of each file."""
    place: tuple[str, int] | None = None
    quoted = False  # whether the next line starts within quotes
    held: list[str] = []  # the lines of a record that has not ended
    piece, header = WHOLE, False

    def cut_off() -> pa.RecordBatch:
        return _piece_batch(place, [OPENING if piece == WHOLE else piece], pa.array(["\n".join(held)]))

    for batch in batches:
        files, parts = batch.column(0), batch.column(1).to_numpy()
        names = files.dictionary_encode().indices.to_numpy()
        edges = np.flatnonzero((np.diff(parts) != 0) | (np.diff(names) != 0)) + 1
        for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), batch.num_rows], strict=True):
            if start == stop:
                continue
            here = files[start].as_py(), int(parts[start])
            if here != place:
                if held and not header:
                    yield cut_off()
                place, held = here, []
                quoted = batch.column(3)[start].as_py()
                piece, header = FOLLOWING if quoted else WHOLE, here[1] == 0
            values = batch.column(4).slice(start, stop - start)
            after = (np.cumsum(pc.count_substring(values, '"').to_numpy()) + quoted) % 2 == 1
            ends = np.flatnonzero(~after) + 1  # one past the last line of each record that ends here
            quoted = bool(after[-1])
            if len(ends):
                lists = pa.ListArray.from_arrays(pa.array([0, *ends.tolist()], pa.int32()), values.slice(0, int(ends[-1])))
                texts = pc.binary_join(lists, "\n")
                if held:
                    texts = pa.concat_arrays([pa.array(["\n".join([*held, texts[0].as_py()])]), texts.slice(1)])
                kinds = [piece, *[WHOLE] * (len(texts) - 1)]
                yield _piece_batch(place, kinds[header:], texts.slice(int(header)))
                held, piece, header = [], WHOLE, False
            held += values.slice(int(ends[-1]) if len(ends) else 0).to_pylist()
    if held and not header:
        yield cut_off()


def _piece_batch(place: tuple[str, int], kinds: list[int], texts: pa.Array) -> pa.RecordBatch:
    columns = [pa.array([place[0]] * len(texts), pa.string()), pa.array([place[1]] * len(texts), pa.int64()), pa.array(kinds, pa.int32()), texts]
    return pa.RecordBatch.from_arrays(columns, ["file", "part", "piece", "record"])


def write_table_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a headed, fully quoted UTF-8 CSV folder (one file per task)."""
    df.write.options(**_WRITE_OPTIONS).mode(mode).csv(path)


def write_bad_cases(bad: DataFrame, path: str) -> None:
    """Overwrite the bad-case CSV: predicted, target, text, prob under the review header."""
    cols = ["predicted", "target", "text", "prob"]
    renamed = bad.select(*[bad[c].alias(h) for c, h in zip(cols, BAD_CASE_HEADER)])
    write_table_csv(renamed, path, mode="overwrite")
