"""Near copies by the Jaccard similarity of their word shingles.

Two documents link when the sets of their 5-word shingles overlap enough.  A
prefix of a set, taken in an order shared by all documents, must then hold a
shingle of the partner's prefix.  The order puts rare shingles first.  Most
documents have a prefix of shingles that occur nowhere else, so they have no
partner and drop out before anything but counts is shuffled.

Documents with equal sets are one member from then on, and members with equal
prefixes and sizes are one group.  Groups are joined on the shingles of their
prefixes, pairs of groups are filtered by size and position, and what is left is
expanded to members and verified on the whole sets.

Thousands of near copies of one text would make millions of pairs.  So each
member is first compared with a few likely partners, which joins most of them
into components.  After that, members of different components that may still
link are compared in blocks.  No link that matters to a component is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import materialize, read_table, ship_package
from .common import map_arrow
from .components import connected_components
from .repeated_keys import RepeatedKeys, count_repeated
from .text_hash import mix, text_blocks, word_hashes

SHINGLE_WORDS = 5
LEADERS = 3
BLOCK_SHINGLES = 500_000
_PLACE = mix(np.arange(1, SHINGLE_WORDS + 2, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Blocks of (first row, per text the sorted hashes of its distinct shingles)."""
    for first, end, data, offsets in text_blocks(texts):
        words, starts = word_hashes(data, offsets)
        n = len(words) - SHINGLE_WORDS + 1
        runs = sum((words[i : i + n] * _PLACE[i] for i in range(SHINGLE_WORDS)), np.zeros(max(n, 0), np.uint64)) if n > 0 else words[:0]
        runs = mix(runs)
        sets = []
        for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if b - a >= SHINGLE_WORDS:
                sets.append(np.unique(runs[a : b - SHINGLE_WORDS + 1]))
            elif b > a:  # a short text is one shingle, told apart by its length
                sets.append(mix((words[a:b] * _PLACE[: b - a]).sum(keepdims=True) + _PLACE[SHINGLE_WORDS:] * np.uint64(b - a)))
            else:
                sets.append(words[:0])
        yield first, sets


def _shingles(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, sets in shingle_sets(texts):
        yield np.concatenate(sets)


def describe_sets(docs: DataFrame, repeated: RepeatedKeys, percent: int) -> DataFrame:
    """Per row: set size, a 128-bit signature, and for rows that may have a partner their repeated shingles.

    ``shared`` holds the hashes of the repeated shingles, rarest first, and
    ``in_prefix`` how many of them belong to the prefix.  It is null when the
    prefix has no repeated shingle.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sets in shingle_sets(batch.column(2)):
                sizes = np.array([len(s) for s in sets])
                edges = np.concatenate([[0], np.cumsum(sizes)])
                hashes = np.concatenate(sets)
                numbers, counts = repeated.find(hashes)
                sums = [np.concatenate([[0], np.cumsum(mix(hashes ^ p))]).astype(np.uint64) for p in _PLACE[:2]]
                left, right = ((s[edges[1:]] - s[edges[:-1]]).view(np.int64) for s in sums)
                shared, in_prefix = [], []
                for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
                    n = b - a
                    found = numbers[a:b] >= 0
                    once = n - int(found.sum())
                    prefix = n + (-percent * n // 100) + 1 - once
                    if n and prefix > 0:
                        own, times = hashes[a:b][found].view(np.int64), counts[a:b][found]
                        shared.append(own[np.lexsort((own, times))])
                        in_prefix.append(prefix)
                    else:
                        shared.append(None)
                        in_prefix.append(0)
                rows = slice(first, first + len(sets))
                columns = [
                    batch.column(0)[rows],
                    batch.column(1)[rows],
                    pa.array(sizes),
                    pa.array(left),
                    pa.array(right),
                    pa.array(in_prefix, pa.int32()),
                    pa.array(shared, pa.list_(pa.int64())),
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    names = ["row_no", "id", "size", "left", "right", "in_prefix", "shared"]
    schema = "row_no long, id long, size long, left long, right long, in_prefix int, shared array<long>"
    return map_arrow(docs.select(F.monotonically_increasing_id(), "id", "text"), work, schema)


def _prefix_rows(sets: DataFrame) -> DataFrame:
    """One row per group and shingle of its prefix: shingle, place in the whole order, group, size.

    Shingles in the prefix of one group only link no two groups and are left
    out; exact copies, which are in one group, leave many of them.
    """
    groups = sets.groupBy("group", "size").agg(F.first("prefix").alias("prefix"), F.first("once").alias("once"))
    rows = groups.select("group", "size", "once", F.posexplode("prefix").alias("nth", "shingle")).select(
        "shingle", (F.col("once") + F.col("nth")).alias("place"), "group", "size"
    )
    rows = materialize(rows, "prefixes")
    several = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("shingle")
    return materialize(rows.join(several, "shingle"), "shared_prefixes")


def _prefixes_meet(percent: int) -> Column:
    """Whether a shingle at these places lies in both prefixes that a link of sets of these sizes needs."""
    rest = F.least(F.col("a.size") - F.col("a.place"), F.col("b.size") - F.col("b.place"))
    return rest * (100 + percent) >= percent * (F.col("a.size") + F.col("b.size"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs of members (a, b) whose whole sets overlap enough.

    Pairs are written first, so that the planner knows their size.  Both joins
    read the sets by member under the same names, so one shuffle of the sets
    serves both.
    """
    pairs = materialize(pairs, "likely_pairs")
    asking = pairs.join(sets, F.col("a") == F.col("member")).select("a", "b", F.col("size").alias("a_size"), F.col("shared").alias("a_shared"))
    both = asking.join(sets, F.col("b") == F.col("member"))
    common = F.size(F.array_intersect("a_shared", "shared"))
    return both.where(common * (100 + percent) >= percent * (F.col("a_size") + F.col("size"))).select("a", "b")


def _leader_pairs(rows: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs of members that are likely to link, a few for each.

    Every shingle has ``LEADERS`` leaders, chosen by hash, so the first member
    of a group meets a bounded number of them; it is paired with those that
    share most of its prefix.  The other members of a group are paired with
    its first one.
    """
    firsts = materialize(members.groupBy("group", "size").agg(F.min("member").alias("member"), F.count(F.lit(1)).alias("n")), "first_members")
    tagged = materialize(rows.join(firsts.drop("n"), ["group", "size"]), "tagged_prefixes")
    chosen = [F.min(F.struct(F.xxhash64("member", F.lit(i)), "member", "place", "size")) for i in range(LEADERS)]
    leaders = tagged.groupBy("shingle").agg(F.array_distinct(F.array(*chosen)).alias("leads"))
    leaders = materialize(leaders.select("shingle", F.explode("leads").alias("lead")).select("shingle", "lead.*"), "leaders")
    met = tagged.alias("a").join(leaders.alias("b"), "shingle").where((F.col("a.member") != F.col("b.member")) & _prefixes_meet(percent))
    shares = met.groupBy(F.col("a.member").alias("a"), F.col("b.member").alias("b")).agg(F.count(F.lit(1)).alias("n"))
    nearest = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("n"), "b"))
    across = shares.withColumn("nth", nearest).where(F.col("nth") <= LEADERS).select("a", "b")
    within = members.join(firsts.where("n > 1").select("group", "size", F.col("member").alias("b")), ["group", "size"])
    return across.unionByName(within.where("member != b").select(F.col("member").alias("a"), "b"))


def _mixed_prefixes(tagged: DataFrame, percent: int) -> DataFrame:
    """The rows of shingles at which components may link, with the flags ``asks`` and ``held``.

    At each shingle, everything outside its largest component asks, and what an
    asking set may link with is held.  Two sets can link at their first common
    shingle only if the ``reach`` of each covers the size of the other.
    """
    largest = tagged.groupBy("shingle").agg(
        F.max(F.struct("members", "component")).alias("largest"), F.min("component").alias("low"), F.max("component").alias("high")
    )
    largest = materialize(largest.where("low < high").select("shingle", F.col("largest.component").alias("largest")), "mixed_shingles")
    rows = tagged.join(largest, "shingle").withColumn("asks", F.col("component") != F.col("largest")).drop("largest")
    best = rows.groupBy("shingle").agg(
        F.min("size").alias("least"),
        F.max("reach").alias("most"),
        F.min(F.when(F.col("asks"), F.col("size"))).alias("least_asking"),
        F.max(F.when(F.col("asks"), F.col("reach"))).alias("most_asking"),
    )

    def meets(least: str, most: str) -> Column:
        return (F.col("reach") >= percent * F.col(least)) & (F.col(most) >= percent * F.col("size"))

    rows = rows.join(materialize(best, "best_cases"), "shingle")
    rows = rows.withColumn("asks", F.col("asks") & meets("least", "most")).withColumn("held", meets("least_asking", "most_asking"))
    return materialize(rows.where("asks or held").drop("least", "most", "least_asking", "most_asking"), "mixed_prefixes")


def _remaining_links(rows: DataFrame, members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join all components which still link.

    Members meet at the shingles of their prefixes, in blocks of bounded size.
    A task compares the sets of two blocks and returns only links that join
    components, so neither many near copies of one text nor many components
    at one shingle make rows for their pairs.
    """
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("members"))
    units = materialize(members.select("group", "size", "component").distinct().join(sizes, "component"), "units")
    # The members of a group also meet at the hash of their prefix: its shingles may occur in no other group.
    own = units.select(F.col("group").alias("shingle"), F.lit(0).cast("long").alias("place"), "group", "size").distinct()
    rows = rows.select("shingle", "place", "group", "size").unionByName(own)
    reach = (F.col("size") - F.col("place")) * (100 + percent) - percent * F.col("size")
    tagged = materialize(rows.join(units, ["group", "size"]).withColumn("reach", reach).drop("place"), "tagged_prefixes")
    # The second pass no longer counts the best cases of what the first one left out.
    tagged = _mixed_prefixes(_mixed_prefixes(tagged, percent).drop("asks", "held"), percent)
    met = tagged.select("shingle", "group", "size", "component", "asks", "held")
    met = materialize(met.join(members.select("group", "size", "component", "member"), ["group", "size", "component"]), "met_members")

    def parts(flag: str) -> Column:
        return F.ceil(F.sum(F.when(F.col(flag), F.col("size"))) / BLOCK_SHINGLES)

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("member"), F.col(of))

    def each(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    blocks = met.groupBy("shingle").agg(parts("held").alias("blocks"), parts("asks").alias("turns")).where("blocks > 0 and turns > 0")
    met = met.drop("group", "size").join(materialize(blocks, "blocks"), "shingle")
    met = met.join(materialize(sets.join(met.select("member").distinct(), "member"), "met_sets"), "member")
    held = met.where("held").withColumn("block", part("blocks")).withColumn("turn", each("turns"))
    asking = met.where("asks").withColumn("turn", part("turns")).withColumn("block", each("blocks"))
    keys, columns = ["shingle", "block", "turn"], ["member", "component", "size", "shared"]

    def compare(entries: pa.Table, questions: pa.Table) -> pa.Table:
        links = _joining_links(entries, questions, percent) if entries.num_rows and questions.num_rows else []
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    asking = asking.select(*[F.col(c).alias(f"own_{c}") for c in keys + columns]).groupBy(*[f"own_{c}" for c in keys])
    return held.select(*keys, *columns).groupBy(*keys).cogroup(asking).applyInArrow(compare, "a long, b long")


def _joining_links(entries: pa.Table, questions: pa.Table, percent: int) -> list[tuple[int, int]]:
    """Links between questions and entries whose sets overlap enough, as few as join their components."""
    lists = entries.column("shared").combine_chunks()
    owner = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    shingles = lists.flatten().to_numpy()
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    sizes, members = entries.column("size").to_numpy(), entries.column("member").to_numpy()
    components = np.concatenate([entries.column("component").to_numpy(), questions.column("own_component").to_numpy()])
    names, components = np.unique(components, return_inverse=True)
    joined = np.arange(len(names))
    links = []
    asking = zip(*[questions.column(c).to_pylist() for c in ("own_member", "own_size")], questions.column("own_shared"), strict=True)
    for (member, size, shared), component in zip(asking, components[len(sizes) :], strict=True):
        own = shared.values.to_numpy()
        low, high = np.searchsorted(shingles, own, "left"), np.searchsorted(shingles, own, "right")
        many = high - low
        found = owner[np.arange(many.sum()) + np.repeat(low - np.cumsum(many) + many, many)]
        common = np.bincount(found, minlength=len(sizes))
        hits = np.flatnonzero(common * (100 + percent) >= percent * (sizes + size))
        others, first = np.unique(joined[components[hits]], return_index=True)
        new = others != joined[component]
        if new.any():
            links += [(member, int(members[hit])) for hit in hits[first[new]]]
            joined[np.isin(joined, others)] = joined[component]
    return links


def _labelled(members: DataFrame, links: DataFrame) -> DataFrame:
    components = connected_components(links).select(F.col("node").alias("member"), "component")
    labelled = members.join(components, "member", "left").withColumn("component", F.coalesce("component", "member"))
    return materialize(labelled, "labelled_sets")


def link_near_copies(
    docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text", slices: int | None = None
) -> DataFrame:
    """The near-copy class of every row.

    Columns: ``id_col``, n_shingles, component_id: the smallest id that links
    lead to, the row's own included.  Words are runs of other characters than
    ASCII white space, with A-Z lower-cased; two rows link when the Jaccard
    similarity of their distinct 5-word shingles is at least ``percent`` / 100.
    A text of fewer words is one shingle.  Null and empty texts have none and
    link with nothing.  Repeated rows link with each other; a null id never
    names a class that has another id.
    """
    spark = docs.sparkSession
    ship_package(spark)
    typed = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    splits = slices or max(8, 4 * typed.rdd.getNumPartitions())
    repeated = count_repeated(typed.select("text"), _shingles, splits, "shingles")
    described = materialize(describe_sets(typed, repeated, percent), "shingle_sets")

    same_set = ["size", "left", "right"]
    firsts = described.where("shared is not null").groupBy(*same_set).agg(F.min("row_no").alias("member"), F.min("id").alias("id"))
    sets = (
        described.where("shared is not null")
        .withColumnRenamed("row_no", "member")
        .withColumn("prefix", F.expr("slice(shared, 1, in_prefix)"))
        .withColumn("group", F.xxhash64("prefix"))
        .withColumn("once", F.col("size") - F.size("shared"))
    )
    rows = _prefix_rows(sets)
    # Of equal sets only the first row is a member; the sets themselves stay where they are until pairs ask for them.
    members = materialize(sets.select("member", "group").join(materialize(firsts, "first_rows"), "member"), "members")
    sets = sets.select("member", "size", "shared")
    links = materialize(_verified(_leader_pairs(rows, members, percent), sets, percent), "links")
    likely = _labelled(members, links)
    links = links.unionByName(materialize(_remaining_links(rows, likely, sets, percent), "links"))
    labelled = _labelled(members, links)
    smallest = labelled.groupBy("component").agg(F.min("id").alias("component_id"))
    classes = materialize(labelled.select(*same_set, "component").join(smallest, "component").drop("component"), "classes")
    own = described.select("id", *same_set).join(classes, same_set, "left")
    return own.select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))


def drop_near_copies(docs: DataFrame, percent: int = 75, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each near-copy class, the one with the smallest id; all columns are kept.

    Rows that share an id stay or go together.
    """
    classes = link_near_copies(docs, percent, id_col, text_col)
    leads = F.max(F.col(id_col).eqNullSafe(F.col("component_id"))).alias("leads")
    gone = materialize(classes.groupBy(F.col(id_col).alias("_copy")).agg(leads).where(~F.col("leads")).select("_copy"), "near_copies")
    return docs.join(gone, F.col(id_col).eqNullSafe(F.col("_copy")), "left_anti")


def near_copy_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class all documents by near copies: a Jaccard similarity of 0.75 or more over 5-word shingles."""
    return link_near_copies(read_table(spark, tables_dir, "documents"))
