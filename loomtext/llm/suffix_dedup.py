"""Removal of repeated passages with distributed difference-cover suffix sorting.

Every string of 100 bytes that occurs a second time is to go.  To compare all
of them, suffixes are sorted, and equal strings are neighbours then.  The work
is cut into independent parts by content.  Each string of 100 bytes has an
anchor: of its 40-byte substrings, the leftmost with the smallest hash.  Equal
strings have equal anchors, so

1. the anchors of all texts are counted, and one that occurs once belongs to
   strings that occur once;
2. neighbouring strings with one repeated anchor form a segment; segments are
   dealt to tasks by anchor, equal ones combined before, and each task sorts the
   suffixes of its segments by a difference cover: it sorts the triples at two
   of three positions, recurses on their names, merges the remaining suffixes
   and compares the prefixes of neighbours;
3. what was found is saved as sorted arrays, and each text looks up its own
   segments and drops the bytes they cover.

Texts are read three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path, read_table, ship_package
from .array_store import held_array, joined, runs_of, save_array, slice_of
from .common import map_arrow
from .repeated_keys import RepeatedKeys, count_repeated
from .text_hash import RangeHash, mix, text_blocks

LENGTH = 100
ANCHOR = 40  # at most 64 strings share an anchor, one bit each
SORT_BYTES = 1 << 18
FLUSH_BYTES = 8 << 20
BLOCK_BYTES = 1 << 19
NO_ID = np.iinfo(np.int64).max  # a null id comes last


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The segments of a block of texts: anchor hash, first string, number of strings, content hash, text."""
    width = LENGTH - ANCHOR + 1
    strings = len(data) - LENGTH + 1
    if strings <= 0:
        empty = np.zeros(0, np.int64)
        return empty.astype(np.uint64), empty, empty, empty.astype(np.uint64), empty
    ranges = RangeHash(data)
    grams = ranges.windows(ANCHOR)
    ranked = np.full(-(-len(grams) // width) * width, np.uint64(2**64 - 1))
    ranked[: len(grams)] = grams >> np.uint64(32) << np.uint64(32) | np.arange(len(grams), dtype=np.uint64)
    # The smallest of each run of ``width`` values, from running minima of fixed blocks.
    blocks = ranked.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backward[:strings], forward[width - 1 : width - 1 + strings]) & np.uint64(2**32 - 1)).astype(np.int64)
    whole = np.zeros(strings + 1, np.int64)  # strings within one text
    starts, stops = offsets[:-1], offsets[1:] - LENGTH + 1
    long_enough = stops > starts
    np.add.at(whole, starts[long_enough], 1)
    np.add.at(whole, stops[long_enough], -1)
    inside = np.cumsum(whole[:-1]) > 0
    first = inside.copy()
    first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1])
    first[offsets[:-1][long_enough]] = True
    begin = np.flatnonzero(first)
    last = inside.copy()
    last[:-1] &= first[1:] | ~inside[1:]
    count = np.flatnonzero(last) + 1 - begin
    text = np.searchsorted(offsets, begin, "right") - 1
    # Smallest hashes crowd at the low end; scrambled again, they spread evenly over slices.
    return mix(grams[anchor[begin]]), begin, count, ranges.of(begin, begin + count + LENGTH - 1), text


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes in order, by the difference cover {1, 2} modulo 3."""
    n = len(text)
    if n < 4:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    s = np.zeros(n + 3, np.int64)
    s[:n] = text.astype(np.int64) + 1
    ones, twos = np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)
    sampled = np.concatenate([ones, twos])
    _, pair = np.unique(s[sampled] << 32 | s[sampled + 1], return_inverse=True)
    distinct, names = np.unique(pair << 32 | s[sampled + 2], return_inverse=True)
    order = np.argsort(names) if len(distinct) == len(names) else suffix_array(names)
    in_order = sampled[order]
    rank = np.zeros(n + 3, np.int64)
    rank[in_order] = np.arange(1, len(in_order) + 1)
    in_order = in_order[in_order < n]

    rest = np.arange(0, n, 3)
    by_one = s[rest] << 32 | rank[rest + 1]
    sort = np.argsort(by_one)
    rest, by_one = rest[sort], by_one[sort]
    # A remaining suffix is compared with a sampled one after one or two letters, where both are ranked.
    is_one = in_order % 3 == 1
    first, second = in_order[is_one], in_order[~is_one]
    below_first = np.searchsorted(by_one, s[first] << 32 | rank[first + 1])
    letters = np.unique(np.concatenate([s[rest] << 32 | s[rest + 1], s[second] << 32 | s[second + 1]]), return_inverse=True)[1]
    by_two = letters[: len(rest)] << 32 | rank[rest + 2]
    below_second = np.searchsorted(by_two, letters[len(rest) :] << 32 | rank[second + 2])
    place = np.arange(len(in_order))
    place[is_one] += below_first
    place[~is_one] += below_second
    result = np.empty(n, np.int64)
    taken = np.zeros(n, bool)
    result[place], taken[place] = in_order, True
    result[~taken] = rest
    return result


def equal_strings(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A class number for each start: equal when the ``LENGTH`` bytes from there are equal."""
    wanted = np.zeros(len(text), bool)
    wanted[starts] = True
    order = suffix_array(text)
    order = order[wanted[order]]
    equal = np.arange(1, len(order))
    for at in range(0, LENGTH, 4):  # neighbours stay while their prefixes agree
        same = np.ones(len(equal), bool)
        for byte in range(at, min(at + 4, LENGTH)):
            same &= text[order[equal] + byte] == text[order[equal - 1] + byte]
        equal = equal[same]
    new = np.ones(len(order), np.int64)
    new[equal] = 0
    classes = np.empty(len(text), np.int64)
    classes[order] = np.cumsum(new)
    return classes[starts]


def repeated_bits(content: np.ndarray, offsets: np.ndarray, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """For distinct segments, a bit for each string that occurs earlier in another of them.

    ``ids`` and ``begins`` say where each segment occurs first.
    """
    counts = np.diff(offsets) - LENGTH + 1
    segment = np.repeat(np.arange(len(counts)), counts)
    nth = np.arange(len(segment)) - np.repeat(np.cumsum(counts) - counts, counts)
    classes = equal_strings(content, offsets[segment] + nth)
    order = np.lexsort((begins[segment] + nth, ids[segment], classes))
    leads = np.concatenate([[True], classes[order][1:] != classes[order][:-1]])
    lead = order[np.maximum.accumulate(np.where(leads, np.arange(len(order)), 0))]
    own, other = segment[order], segment[lead]
    later = (ids[own] != ids[other]) | (begins[own] + nth[order] != begins[other] + nth[lead])
    bits = np.zeros(len(counts), np.uint64)
    np.bitwise_or.at(bits, own[later], np.uint64(1) << nth[order][later].astype(np.uint64))
    return bits


def _gather(data: np.ndarray, begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The bytes of all ranges, one after another."""
    shift = np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    return data[np.arange(len(shift)) + shift]


def _first_of_each(keys: np.ndarray, ids: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Per distinct key, in order, the row with the smallest id and start."""
    order = np.lexsort((begins, ids, keys))
    return order[np.concatenate([[True], keys[order][1:] != keys[order][:-1]])] if len(keys) else order


def find_repeats(typed: DataFrame, anchors: RepeatedKeys) -> str:
    """Compare all segments with repeated anchors; returns the folder of what was found.

    Per slice of content hashes it holds, sorted, the hash of every segment,
    where it occurs first and which of its strings occur earlier elsewhere.
    """
    folder = new_work_path(typed.sparkSession, "repeated_strings")
    slices = anchors.slices
    columns = (("anchors", "<u8"), ("contents", "<u8"), ("ids", "<i8"), ("begins", "<i8"), ("sizes", "<i8"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                anchor, begin, count, content, text = segments(data, offsets)
                chosen = np.flatnonzero(anchors.find(anchor)[0] >= 0)
                if not len(chosen):
                    continue
                where = ids[first + text[chosen]], begin[chosen] - offsets[text[chosen]]
                chosen_once = _first_of_each(content[chosen], *where)
                rows = chosen[chosen_once]
                sizes = count[rows] + LENGTH - 1
                found = (anchor[rows], content[rows], where[0][chosen_once], where[1][chosen_once], sizes)
                held.append((*found, _gather(data, begin[rows], sizes)))
                size += len(held[-1][-1])
                if size > FLUSH_BYTES:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    def flush(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        *values, data = (np.concatenate(x) for x in zip(*held, strict=True))
        starts = np.cumsum(values[4]) - values[4]
        rows = _first_of_each(values[1], values[2], values[3])
        rows = rows[np.argsort(values[0][rows], kind="stable")]
        runs = list(runs_of(slice_of(values[0][rows], slices)))
        out = [pa.array([s for s, _, _ in runs], pa.int32())]
        for value, (_, kind) in zip(values, columns, strict=True):
            out.append(pa.array([value[rows[a:b]].astype(kind).tobytes() for _, a, b in runs], pa.binary()))
        texts = [_gather(data, starts[rows[a:b]], values[4][rows[a:b]]).tobytes() for _, a, b in runs]
        return pa.RecordBatch.from_arrays([*out, pa.array(texts, pa.binary())], names)

    def compare(table: pa.Table) -> pa.Table:
        s = table.column("slice")[0].as_py()
        anchor, content, ids, begins, sizes = (joined(table, name, kind) for name, kind in columns)
        data = joined(table, "data", "u1")
        starts = np.cumsum(sizes) - sizes
        rows = _first_of_each(content, ids, begins)
        rows = rows[np.argsort(anchor[rows], kind="stable")]
        bits = np.zeros(len(rows), np.uint64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(anchor[rows])) + 1, [len(rows)]])
        several = np.repeat(np.diff(edges) > 1, np.diff(edges))  # a segment alone with its anchor has no partner
        todo = np.flatnonzero(several)
        while len(todo):  # parts of bounded size, whole anchors each
            part = int(np.searchsorted(np.cumsum(sizes[rows[todo]]), SORT_BYTES)) + 1
            part = int(np.searchsorted(anchor[rows[todo]], anchor[rows[todo[min(part, len(todo)) - 1]]], "right"))
            now, todo = todo[:part], todo[part:]
            own = rows[now]
            offsets = np.concatenate([[0], np.cumsum(sizes[own])])
            bits[now] = repeated_bits(_gather(data, starts[own], sizes[own]), offsets, ids[own], begins[own])
        order = np.argsort(content[rows])
        rows = rows[order]
        save_array(folder, f"content-{s}", content[rows])
        save_array(folder, f"id-{s}", ids[rows])
        save_array(folder, f"begin-{s}", begins[rows])
        save_array(folder, f"bits-{s}", bits[order])
        return pa.table({"segments": [len(rows)]})

    names = ["slice", *(name for name, _ in columns), "data"]
    collected = map_arrow(typed, collect, "slice int, " + ", ".join(f"{name} binary" for name in names[1:]))
    collected.groupBy("slice").applyInArrow(compare, "segments long").agg(F.sum("segments")).collect()
    return folder


FOUND = (("content", "<u8"), ("id", "<i8"), ("begin", "<i8"), ("bits", "<u8"))


def repeated_bytes(data: np.ndarray, offsets: np.ndarray, ids: np.ndarray, anchors: RepeatedKeys, folder: str) -> np.ndarray:
    """Which bytes of a block of texts belong to a string that also starts earlier."""
    change = np.zeros(len(data) + 1, np.int64)
    anchor, begin, count, content, text = segments(data, offsets)
    chosen = np.flatnonzero(anchors.find(anchor)[0] >= 0)
    chosen = chosen[np.argsort(anchor[chosen], kind="stable")]
    for s, a, b in runs_of(slice_of(anchor[chosen], anchors.slices)):
        rows = chosen[a:b]
        contents, first_ids, first_begins, bits = (held_array(folder, f"{name}-{s}", kind) for name, kind in FOUND)
        at = np.searchsorted(contents, content[rows])
        own = (first_ids[at] == ids[text[rows]]) & (first_begins[at] == begin[rows] - offsets[text[rows]])
        size = count[rows]
        whole = rows[~own]
        np.add.at(change, begin[whole], 1)
        np.add.at(change, begin[whole] + count[whole] + LENGTH - 1, -1)
        partly = np.flatnonzero(own & (bits[at] > 0))
        if len(partly):
            nth = np.arange(LENGTH - ANCHOR + 1)
            hit = (bits[at[partly], None] >> nth.astype(np.uint64) & np.uint64(1)).astype(bool) & (nth < size[partly, None])
            starts = (begin[rows[partly], None] + nth)[hit]
            np.add.at(change, starts, 1)
            np.add.at(change, starts + LENGTH, -1)
    return np.cumsum(change[:-1]) > 0


def cut_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", splits: int | None = None) -> DataFrame:
    """Per row what is left of its text once repeated passages are gone.

    Columns: doc_id, n_bytes, n_removed, n_spans, kept (binary UTF-8, which a
    cut can leave broken within a character).  A byte goes if any 100-byte
    string over it also starts earlier: in a text of a smaller id or further
    ahead in its own.  Null texts are empty, null ids come last, and of rows
    that repeat an id and a text neither is earlier, so both keep the same.
    """
    typed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    anchors, folder = _compared(typed, splits)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column(1), BLOCK_BYTES):
                gone = repeated_bytes(data, offsets, ids[first:end], anchors, folder)
                rows = []
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    own = gone[a:b]
                    spans = int(own[:1].sum()) + int((own[1:] & ~own[:-1]).sum())
                    rows.append((b - a, int(own.sum()), spans, data[a:b][~own].tobytes()))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
                values = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), *values], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
                )

    return map_arrow(typed, work, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def _compared(typed: DataFrame, splits: int | None = None) -> tuple[RepeatedKeys, str]:
    ship_package(typed.sparkSession)
    # Several slices to an input split, since a task holds the segments of one slice.
    splits = splits or max(8, 4 * typed.rdd.getNumPartitions())
    anchors = count_repeated(typed.select("text"), _anchors, splits, "anchors")
    return anchors, find_repeats(typed, anchors)


def without_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents with repeated passages cut from their texts, by the rule of :func:`cut_repeats`.

    All rows and columns are kept.  Where a cut runs through a character, the
    rest of that character goes too; null texts stay null.
    """
    anchors, folder = _compared(docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")))
    id_place, text_place = docs.columns.index(id_col), docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(id_place).cast(pa.int64()).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            texts = batch.column(text_place)
            kept: list[str | None] = []
            for first, end, data, offsets in text_blocks(texts, BLOCK_BYTES):
                gone = repeated_bytes(data, offsets, ids[first:end], anchors, folder)
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    kept.append(data[a:b][~gone[a:b]].tobytes().decode(errors="ignore"))
            column = pa.array([None if null else text for text, null in zip(kept, texts.is_null().to_pylist(), strict=True)], texts.type)
            yield batch.set_column(text_place, batch.schema.field(text_place), column)

    return map_arrow(docs, work, docs.schema)


def _anchors(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_blocks(texts, BLOCK_BYTES):
        yield segments(data, offsets)[0]


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 100 bytes and more that repeat across or within all documents."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
