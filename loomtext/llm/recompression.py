"""Removal of word passages that other documents share, found by recompression.

Equal passages should be found without comparing every window of words with
every other.  Each text is compressed in rounds.  A round names runs of one
repeated symbol, then pairs of neighbours; a name depends on nothing but the
symbols it stands for, so it is the same wherever a passage occurs.  After the
rounds a symbol covers several words, and a passage that occurs twice has the
same symbols inside both times.  So

1. the symbols of all texts are counted, and one that occurs once rules out
   every window that fixes it;
2. of the windows left, the smallest document id is found by their hashes of
   96 bits, which verify the words themselves;
3. each text looks up its windows and drops the words they cover.

Texts are read three times and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_work_path, read_table, ship_package
from .array_store import held_array, joined, runs_of, save_array, slice_of
from .common import map_arrow
from .repeated_keys import RepeatedKeys, count_repeated
from .text_hash import mix, text_blocks, window_hashes, word_hashes

WORDS = 50
ROUNDS = 6
WINDOWS_PER_FLUSH = 1_000_000
NO_ID = np.iinfo(np.int64).max  # a null id comes last
OUTSIDE = 1 << 40  # further than any window reaches
COLUMNS = (("key", "<u8"), ("check", "<u4"), ("id", "<i8"))


def _merged(names: np.ndarray, begin: np.ndarray, low: np.ndarray, high: np.ndarray, join: np.ndarray) -> tuple[np.ndarray, ...]:
    """Make one symbol of neighbours; ``join[i]`` says that symbol i+1 belongs to symbol i."""
    first = np.flatnonzero(np.concatenate([[True], ~join]))
    size = np.diff(np.append(first, len(names)))
    last = first + size - 1
    named = mix(names[first] * np.uint64(3) + mix(names[last] + size.astype(np.uint64)))
    return (
        np.where(size > 1, named, names[first]),
        begin[first],
        np.minimum.reduceat(low, first),
        np.maximum.reduceat(high, first),
    )


def _widened(
    own_low: np.ndarray, own_high: np.ndarray, low: np.ndarray, high: np.ndarray, before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Bounds that also fix the neighbour ``before`` or ``after`` where a symbol depends on it."""
    own_low, own_high = own_low.copy(), own_high.copy()
    own_low[1:] = np.where(before, np.minimum(own_low[1:], low[:-1]), own_low[1:])
    own_high[1:] = np.where(before, np.maximum(own_high[1:], high[:-1]), own_high[1:])
    own_low[:-1] = np.where(after, np.minimum(own_low[:-1], low[1:]), own_low[:-1])
    own_high[:-1] = np.where(after, np.maximum(own_high[:-1], high[1:]), own_high[:-1])
    return own_low, own_high


def symbols(words: np.ndarray, offsets: np.ndarray, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compress a block of texts, given as word hashes: names, and the words ``low..high`` that fix each of them.

    Any text with the same words from ``low`` to ``high`` has the same symbol
    there.  A symbol that the words beyond an end of its text could change
    gets bounds outside the text.
    """
    names, begin = words, np.arange(len(words))
    low, high = begin.copy(), begin + 1
    if not len(words):
        return names, low, high
    opens = np.zeros(len(words) + 1, bool)
    opens[offsets] = True
    for turn in range(rounds):
        # Runs: a symbol ends where its neighbour differs, which mostly the next word alone shows.
        end = np.append(begin[1:], len(words))
        before = words[begin[1:] - 1] == words[end[1:] - 1]
        after = words[begin[1:]] == words[begin[:-1]]
        border = opens[begin[1:]]
        low, high = _widened(np.minimum(low, begin - 1), np.maximum(high, end + 1), low, high, before, after)
        low[np.concatenate([[True], border])] = -OUTSIDE
        high[np.append(border, True)] = OUTSIDE
        names, begin, low, high = _merged(names, begin, low, high, (names[1:] == names[:-1]) & ~border)

        # Pairs: names are dealt to two sides; a left one joins a right one that follows it.
        left = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
        border = opens[begin[1:]]
        low, high = _widened(low, high, low, high, ~left[1:], left[:-1])
        low[np.concatenate([[True], border]) & ~left] = -OUTSIDE
        high[np.append(border, True) & left] = OUTSIDE
        names, begin, low, high = _merged(names, begin, low, high, left[:-1] & ~left[1:] & ~border)
    return names, low, high


def candidates(words: np.ndarray, offsets: np.ndarray, shared: RepeatedKeys) -> np.ndarray:
    """Starts of the windows of a block that hold no symbol of their own."""
    names, low, high = symbols(words, offsets)
    fixed = np.flatnonzero((high - low <= WORDS) & (low >= 0))
    alone = fixed[shared.find(names[fixed])[0] < 0]
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, np.maximum(high[alone] - WORDS, 0), 1)
    np.add.at(change, low[alone] + 1, -1)
    left = np.cumsum(change[:-1]) == 0
    for_text = np.repeat(offsets[1:], np.diff(offsets))
    return np.flatnonzero(left & (np.arange(len(words)) + WORDS <= for_text))


def _windows(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of the windows at ``starts``."""
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(0, "<u4")
    other = window_hashes(mix(words ^ np.uint64(0x5851F42D4C957F2D)), WORDS)[starts]
    return window_hashes(words, WORDS)[starts], (other >> np.uint64(32)).astype("<u4")


def _ranges(key: np.ndarray, check: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort by window and id: the order, and where each window begins in it."""
    order = np.lexsort((ids, check, key))
    key, check = key[order], check[order]
    new = (key[1:] != key[:-1]) | (check[1:] != check[:-1])
    return order, np.flatnonzero(np.concatenate([[True], new])) if len(order) else np.zeros(0, int)


def find_shared_windows(typed: DataFrame, shared: RepeatedKeys) -> str:
    """Save the windows that stand under several ids with the smallest of these; returns their folder."""
    folder = new_work_path(typed.sparkSession, "shared_windows")
    slices = shared.slices

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, _, data, offsets in text_blocks(batch.column(1)):
                words, offsets = word_hashes(data, offsets, folded=False)
                starts = candidates(words, offsets, shared)
                if len(starts):
                    text = np.searchsorted(offsets, starts, "right") - 1
                    held.append((*_windows(words, starts), ids[first + text]))
                    size += len(starts)
                if size > WINDOWS_PER_FLUSH:
                    yield flush(held)
                    held, size = [], 0
        if held:
            yield flush(held)

    def flush(held: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        values = [np.concatenate(x) for x in zip(*held, strict=True)]
        order, begin = _ranges(*values)
        end = np.append(begin[1:], len(order)) - 1
        both = np.unique(np.concatenate([begin, end]))  # the smallest and the largest id of each window
        values = [v[order[both]] for v in values]
        runs = list(runs_of(slice_of(values[0], slices)))
        out = [pa.array([s for s, _, _ in runs], pa.int32())]
        for value, (_, kind) in zip(values, COLUMNS, strict=True):
            out.append(pa.array([value[a:b].astype(kind).tobytes() for _, a, b in runs], pa.binary()))
        return pa.RecordBatch.from_arrays(out, ["slice", *(name for name, _ in COLUMNS)])

    def merge(table: pa.Table) -> pa.Table:
        s = table.column("slice")[0].as_py()
        values = [joined(table, name, kind) for name, kind in COLUMNS]
        order, begin = _ranges(*values)
        end = np.append(begin[1:], len(order)) - 1
        ids = values[2][order]
        rows = order[begin[ids[begin] < ids[end]]]
        for value, (name, _) in zip(values, COLUMNS, strict=True):
            save_array(folder, f"{name}-{s}", value[rows])
        return pa.table({"windows": [len(rows)]})

    collected = map_arrow(typed, collect, "slice int, key binary, check binary, id binary")
    collected.groupBy("slice").applyInArrow(merge, "windows long").agg(F.sum("windows")).collect()
    return folder


def repeated_words(words: np.ndarray, offsets: np.ndarray, ids: np.ndarray, shared: RepeatedKeys, folder: str) -> np.ndarray:
    """Which words of a block of texts lie in a window that also stands under a smaller id."""
    starts = candidates(words, offsets, shared)
    key, check = _windows(words, starts)
    order = np.argsort(key)
    starts, key, check = starts[order], key[order], check[order]
    own = ids[np.searchsorted(offsets, starts, "right") - 1]
    gone = np.zeros(len(starts), bool)
    for s, a, b in runs_of(slice_of(key, shared.slices)):
        keys, checks, first = (held_array(folder, f"{name}-{s}", kind) for name, kind in COLUMNS)
        at = np.searchsorted(keys, key[a:b])
        open_ = np.arange(b - a)
        while len(open_):  # windows with one key and different checks are neighbours
            open_ = open_[at[open_] < len(keys)]
            open_ = open_[keys[at[open_]] == key[a:b][open_]]
            same = checks[at[open_]] == check[a:b][open_]
            hit = open_[same]
            gone[a + hit] = first[at[hit]] < own[a + hit]
            open_ = open_[~same]
            at[open_] += 1
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, starts[gone], 1)
    np.add.at(change, starts[gone] + WORDS, -1)
    return np.cumsum(change[:-1]) > 0


def _symbol_names(texts: pa.Array) -> Iterator[np.ndarray]:
    for _, _, data, offsets in text_blocks(texts):
        names, low, high = symbols(*word_hashes(data, offsets, folded=False))
        yield names


def cut_shared_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", splits: int | None = None) -> DataFrame:
    """Per row what is left of its text once passages that stand under a smaller id are gone.

    Columns: doc_id, n_words, n_removed, kept (the words left, joined by one
    space).  Words are runs of anything but ASCII white space.  A word goes if
    any 50 consecutive words over it also occur in a row with a smaller id;
    repeats within one text, or under one id, stay.  Null texts have no words,
    null ids come last, and a text of fewer than 50 words stays whole.
    """
    typed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    ship_package(docs.sparkSession)
    splits = splits or max(8, 4 * typed.rdd.getNumPartitions())
    shared = count_repeated(typed.select("text"), _symbol_names, splits, "symbols")
    folder = find_shared_windows(typed, shared)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).fill_null(NO_ID).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch.column(1)):
                words, bounds = word_hashes(data, offsets, folded=False)
                gone = repeated_words(words, bounds, ids[first:end], shared, folder)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[bounds])
                kept = []
                for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
                    found = data[offsets[i] : offsets[i + 1]].tobytes().split()
                    kept.append(b" ".join(compress(found, (~gone[a:b]).tolist()) if removed[i] else found).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(np.diff(bounds)), pa.array(removed), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept"],
                )

    return map_arrow(typed, work, "doc_id long, n_words long, n_removed long, kept string")


def shared_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cut passages of 50 words and more that a document shares with an earlier one."""
    cut = cut_shared_passages(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
