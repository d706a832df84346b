"""Periodic runs of words: stretches that repeat one phrase again and again.

A run with period q starts over every q words.  Each run holds a Lyndon word of
q words: its smallest rotation, under the order of the words or under the
reverse order.  The first phase of Baier's suffix sorter groups suffixes by
exactly these words, so two passes of it, one per order, name the root of every
run.  Extending a root by longest common extensions to both sides gives the run.

Few texts hold runs.  A word inside a run comes again within one period, so
only stretches of words that all come again soon are looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import map_arrow
from .text_hash import mix, text_blocks, word_hashes

RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
NEVER = 1 << 40


def lyndon_lengths(letters: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position.

    Groups hold suffixes that begin with the same Lyndon word and are finished
    from the largest down.  Each suffix of a finished group lengthens the word
    of the nearest unfinished suffix before it, which moves to a group just
    above its old one.
    """
    n = len(letters)
    length = [1] * n
    before, after = list(range(-1, n)), list(range(1, n + 2))  # the unfinished positions, as a linked list
    members: list[list[int]] = []
    group = [0] * n
    places: dict[int, list[int]] = {}
    for i, letter in enumerate(letters):
        places.setdefault(letter, []).append(i)
    for letter in sorted(places):
        for i in places[letter]:
            group[i] = len(members)
        members.append(places[letter])
    below, above = list(range(-1, len(members) - 1)), [*range(1, len(members)), -1]
    top = len(members) - 1
    while top >= 0:
        suffixes = [i for i in members[top] if group[i] == top]
        added: dict[int, int] = {}
        for i in suffixes:
            left, right = before[i], after[i]
            before[right if right <= n else n] = left
            if left >= 0:
                after[left] = right
                added[left] = added.get(left, 0) + 1
        size = length[suffixes[0]] if suffixes else 0
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in added.items():
            length[i] += times * size
            moved.setdefault((-times, group[i]), []).append(i)
        top = below[top]
        if top >= 0:
            above[top] = -1
        for (_, old), positions in sorted(moved.items()):
            new = len(members)
            members.append(positions)
            for i in positions:
                group[i] = new
            upper = above[old]
            below.append(old)
            above.append(upper)
            above[old] = new
            if upper >= 0:
                below[upper] = new
            else:
                top = new
    return length


def _common(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words agree from ``a`` and ``b`` (a < b) onward, or backward for step -1."""
    room = len(words) - b if step > 0 else a + 1
    done, size = 0, 16
    while done < room:
        size = min(2 * size, room - done)
        if step > 0:
            differ = words[a + done : a + done + size] != words[b + done : b + done + size]
        else:
            differ = (words[a - done - size + 1 : a - done + 1] != words[b - done - size + 1 : b - done + 1])[::-1]
        if differ.any():
            return done + int(differ.argmax())
        done += size
    return done


def find_runs(words: np.ndarray, start: int, stop: int, min_words: int, min_periods: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs of a text that lie in ``start..stop``; words are numbers."""
    part = np.unique(words[start:stop], return_inverse=True)[1]
    found = set()
    for letters in (part, -part):
        periods = np.array(lyndon_lengths(letters.tolist()))
        root = np.arange(len(part))
        roots = root[root + periods < len(part)]
        roots = roots[part[roots] == part[roots + periods[roots]]]
        ends: dict[int, int] = {}
        for at, period in zip((roots + start).tolist(), periods[roots].tolist(), strict=True):
            if at + period < ends.get(period, 0):  # within the last run of this period
                continue
            end = at + period + _common(words, at, at + period, 1)
            begin = at - _common(words, at - 1, at + period - 1, -1)
            if end - begin >= 2 * period:
                ends[period] = end
                if end - begin >= max(min_words, min_periods * period):
                    found.add((begin, end - begin, period))
    return found


def repetitive_stretches(words: np.ndarray, offsets: np.ndarray, min_words: int, min_periods: int) -> Iterator[tuple[int, int, int]]:
    """(text, start, stop) of the stretches of a block that could hold runs, given word hashes.

    In a run of period q, every word but those of the last period comes again
    within q words.  Periods are tried by powers of two.
    """
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    keys = words ^ mix(text.astype(np.uint64))
    order = np.argsort(keys, kind="stable")
    again = np.full(len(words), NEVER)
    same = (keys[order[1:]] == keys[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    again[order[:-1][same]] = np.diff(order)[same]
    longest = int(np.diff(offsets).max(initial=0))
    change = np.zeros(len(words) + 1, np.int32)
    low, high = 1, 1
    while low * min_periods <= longest:
        need = max((min_periods - 1) * low, min_words - high)
        breaks = np.concatenate([[-1], np.flatnonzero(again > high), [len(words)]])
        wide = np.flatnonzero(np.diff(breaks) > need)
        first, last = breaks[wide] + 1, breaks[wide + 1]
        change[first] += 1  # stretches of one width do not meet
        np.add.at(change, np.minimum(last + high, len(words)), -1)
        low, high = high + 1, 2 * high
    inside = np.concatenate([[False], np.cumsum(change[:-1]) > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    for start, stop in edges.reshape(-1, 2).tolist():
        for t in range(int(text[start]), int(text[stop - 1]) + 1):
            a, b = max(start, int(offsets[t])), min(stop, int(offsets[t + 1]))
            if b - a >= min_words:
                yield t, a, b


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 6, min_periods: int = 4) -> DataFrame:
    """Find the runs of every text and keep only the first period of each.

    Columns: doc_id, runs (structs of start, length and period, by start, then
    period), kept (the words left, joined by one space).  Words are runs of
    anything but ASCII white space, numbered from 0.  A run has at least
    ``min_words`` words and ``min_periods`` (2 or more) times its smallest
    period, and no neighbouring word extends it.  A null text has no words.
    """
    typed = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch.column(1)):
                hashes, bounds = word_hashes(data, offsets, folded=False)
                stretches: dict[int, list[tuple[int, int]]] = {}
                for t, a, b in repetitive_stretches(hashes, bounds, min_words, min_periods):
                    stretches.setdefault(t, []).append((a - int(bounds[t]), b - int(bounds[t])))
                all_runs, kept = [], []
                for t in range(end - first):
                    words = data[offsets[t] : offsets[t + 1]].tobytes().split()
                    runs: set[tuple[int, int, int]] = set()
                    if t in stretches:
                        numbers: dict[bytes, int] = {}
                        text = np.array([numbers.setdefault(w, len(numbers)) for w in words])
                        for a, b in stretches[t]:
                            runs |= find_runs(text, a, b, min_words, min_periods)
                        stay = np.ones(len(words), bool)
                        for start, length, period in runs:
                            stay[start + period : start + length] = False
                        words = compress(words, stay.tolist())
                    all_runs.append([{"start": s, "length": n, "period": p} for s, n, p in sorted(runs, key=lambda r: (r[0], r[2]))])
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, end - first), pa.array(all_runs, pa.list_(RUN)), pa.array(kept, pa.string())],
                    ["doc_id", "runs", "kept"],
                )

    return map_arrow(typed, work, "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept string")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the longest one, and digests of all runs and of the words left."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("n"), (-r["start"]).alias("s"), (-r["period"]).alias("p"))))
    return (
        collapse_runs(docs)
        .withColumn("top", longest)
        .select(
            "doc_id",
            F.size("runs").cast("long").alias("n_runs"),
            (-F.col("top.s")).alias("start"),
            F.col("top.n").alias("length"),
            (-F.col("top.p")).alias("period"),
            F.floor(1000 * F.col("top.n") / -F.col("top.p")).alias("exponent_milli"),
            F.sha2(F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
            F.sha2("kept", 256).alias("collapsed_sha256"),
        )
    )
