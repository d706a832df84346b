"""Sharding by a consistent-hash ring with virtual nodes and bounded loads.

The ring has a fixed number of cells.  Every shard owns many of them (its
virtual nodes), and a document belongs to the first virtual node at or after
the cell its id hashes to.  A shard takes no more than its capacity: documents
of a full shard go on clockwise to the next virtual node whose shard has room.
Capacities differ by at most one document, so the shards are balanced exactly,
and only the overflow leaves its place on the ring.

Where the overflow goes is decided from the document counts of the cells, a
table of fixed size.  Documents are then numbered within parts of a cell of
bounded size, and each takes the shard and slot that its number falls to.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, read_table
from .common import text_or_empty

CELLS = 1 << 14
ROWS_PER_PART = 50_000


def _cell(*key: Column) -> Column:
    return F.pmod(F.xxhash64(*key), F.lit(CELLS)).cast("int")


def virtual_nodes(spark: SparkSession, shards: int, per_shard: int) -> list[tuple[int, int]]:
    """The ring: (cell, shard) of every virtual node, in ring order.

    Where two nodes hash to one cell, the one with the smaller hash has it.
    """
    nodes = spark.range(shards * per_shard).select(
        _cell(F.lit("node"), F.col("id")).alias("cell"),
        F.struct(F.xxhash64("id").alias("hash"), (F.col("id") % shards).cast("int").alias("shard")).alias("node"),
    )
    owners = nodes.groupBy("cell").agg(F.min("node").alias("node"))
    return sorted((row["cell"], row["node"]["shard"]) for row in owners.collect())


def bounded_loads(nodes: list[tuple[int, int]], loads: dict[int, int], shards: int) -> dict[int, list[tuple[int, int]]]:
    """Which shards take the documents of each cell: {cell: [(shard, documents), ...]}.

    A shard serves its own cells first, in ring order; what exceeds its
    capacity walks clockwise.
    """
    cells = [cell for cell, _ in nodes]
    home = {cell: bisect_right(cells, cell - 1) % len(nodes) for cell in loads}
    own = [0] * shards
    for cell, load in loads.items():
        own[nodes[home[cell]][1]] += load
    base, extra = divmod(sum(loads.values()), shards)
    room = [base] * shards
    for shard in sorted(range(shards), key=lambda s: (-own[s], s))[:extra]:
        room[shard] += 1
    takers: dict[int, list[tuple[int, int]]] = {}
    waiting = {}
    for cell in sorted(loads):
        shard = nodes[home[cell]][1]
        taken = min(loads[cell], room[shard])
        room[shard] -= taken
        takers[cell] = [(shard, taken)] if taken else []
        if taken < loads[cell]:
            waiting[cell] = loads[cell] - taken
    for cell, left in waiting.items():
        at = home[cell]
        while left:
            at = (at + 1) % len(nodes)
            shard = nodes[at][1]
            taken = min(left, room[shard])
            if taken:
                room[shard] -= taken
                left -= taken
                takers[cell].append((shard, taken))
    return takers


def assign_shards(
    docs: DataFrame, shards: int = 16, nodes_per_shard: int = 128, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The shard and the slot of every row.

    Columns: ``id_col``, size (UTF-8 bytes + 1), text_crc32, law ("rows": the
    row counts of shards differ by at most one), shard, slot (gapless from 0 in
    a shard) and grown_shard (null: under this law a further shard also takes
    rows from between the others).  Null texts count as empty, null ids and
    repeated rows are placed like others, an empty input gives an empty
    result, and other columns are ignored.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_col)
    placed = materialize(
        docs.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            _cell(F.lit("document"), F.col(id_col)).alias("cell"),
            F.monotonically_increasing_id().alias("row_no"),
        ),
        "ring_documents",
    )
    # Rows that repeat an id meet in one cell; their row number spreads them over its parts.
    parts = placed.count() // ROWS_PER_PART + 1
    placed = placed.withColumn("part", F.pmod(F.xxhash64("row_no"), F.lit(parts)))
    by_part = materialize(placed.groupBy("cell", "part").agg(F.count(F.lit(1)).alias("rows")), "ring_counts")
    loads = {r["cell"]: r["rows"] for r in by_part.groupBy("cell").agg(F.sum("rows").alias("rows")).collect()}

    slots = [0] * shards
    shares = []
    takers = bounded_loads(virtual_nodes(spark, shards, nodes_per_shard), loads, shards)
    for cell, taken_by in takers.items():
        start = 0
        for shard, taken in taken_by:
            shares.append((cell, start, start + taken, shard, slots[shard]))
            start += taken
            slots[shard] += taken
    share_rows = spark.createDataFrame(shares, "cell int, start long, stop long, shard int, slot long")
    cell_shares = share_rows.groupBy("cell").agg(F.collect_list(F.struct("start", "stop", "shard", "slot")).alias("shares"))

    before = Window.partitionBy("cell").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("cell", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"))
    in_part = Window.partitionBy("cell", "part").orderBy("id", "text_crc32", "row_no")
    numbered = placed.withColumn("nth", F.row_number().over(in_part) - 1).join(starts, ["cell", "part"])
    number = F.col("before") + F.col("nth")
    return (
        numbered.withColumn("number", number)
        .join(F.broadcast(cell_shares), "cell")  # one row per cell of the ring
        .withColumn("share", F.filter("shares", lambda s: (s["start"] <= F.col("number")) & (F.col("number") < s["stop"]))[0])
        .select(
            F.col("id").alias(id_col),
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            F.col("share.shard").alias("shard"),
            (F.col("share.slot") + F.col("number") - F.col("share.start")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents into 16 shards of equal row counts that change little as documents come and go."""
    return assign_shards(read_table(spark, tables_dir, "documents"))
