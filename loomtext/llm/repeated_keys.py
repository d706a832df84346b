"""Which hashes occur more than once in a corpus of any size."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import new_work_path
from .array_store import held_array, joined, merge_counts, runs_of, save_array, slice_of
from .common import map_arrow

KEYS_PER_FLUSH = 4_000_000


@dataclass
class RepeatedKeys:
    """Saved numbers and counts of the hashes that occur at least twice.

    They are kept by slice and 32 further bits of the hash.  A rare clash only
    makes a key look less rare than it is.
    """

    folder: str
    slices: int
    first_number: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per hash its number, -1 if it occurs once, and its count."""
        order = np.argsort(hashes)
        hashes = hashes[order]
        numbers, counts = np.full(len(hashes), -1, np.int64), np.ones(len(hashes), np.int64)
        short = _short(hashes, self.slices)
        for s, a, b in runs_of(slice_of(hashes, self.slices)):
            keys = held_array(self.folder, f"key-{s}", "<u4")
            if len(keys):
                at = np.minimum(np.searchsorted(keys, short[a:b]), len(keys) - 1)
                hit = keys[at] == short[a:b]
                numbers[a:b] = np.where(hit, at + self.first_number[s], -1)
                counts[a:b] = np.where(hit, held_array(self.folder, f"count-{s}", "<u4")[at], 1)
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return numbers[back], counts[back]


def _short(hashes: np.ndarray, slices: int) -> np.ndarray:
    """32 bits below those that choose the slice, in the order of the hashes."""
    return (hashes << np.uint64(slices.bit_length() - 1) >> np.uint64(32)).astype("<u4")


def _packed(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, all first bytes before all second bytes: the last ones are zeros, which compress."""
    return np.diff(keys, prepend=keys.dtype.type(0)).view(np.uint8).reshape(len(keys), 4).T.tobytes()


def _unpacked(data: pa.Buffer) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel(), dtype=np.uint32)


def count_repeated(
    texts: DataFrame, hashes_of: Callable[[pa.Array], Iterator[np.ndarray]], splits: int, name: str
) -> RepeatedKeys:
    """Count the hashes that ``hashes_of`` finds in a column of texts and save the repeated ones.

    ``splits`` is about how many parts the key space is cut into.
    """
    folder = new_work_path(texts.sparkSession, name)
    slices = 1 << (splits - 1).bit_length()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for hashes in hashes_of(batch.column(0)):
                held.append(hashes)
                size += len(hashes)
                if size > KEYS_PER_FLUSH:
                    yield flush(held)
                    held, size = [], 0
        if size:
            yield flush(held)

    def flush(held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        short, runs = _short(hashes, slices), list(runs_of(slice_of(hashes, slices)))
        columns = [
            pa.array([s for s, _, _ in runs], pa.int32()),
            pa.array([_packed(short[a:b]) for _, a, b in runs], pa.binary()),
            pa.array([counts[a:b].astype("<u4").tobytes() for _, a, b in runs], pa.binary()),
        ]
        return pa.RecordBatch.from_arrays(columns, ["slice", "keys", "times"])

    def merge(table: pa.Table) -> pa.Table:
        s = table.column("slice")[0].as_py()
        keys = np.concatenate([_unpacked(x.as_buffer()) for x in table.column("keys")])
        keys, times = merge_counts(keys, joined(table, "times", "<u4").astype(np.int64))
        repeated = times > 1
        save_array(folder, f"key-{s}", keys[repeated])
        save_array(folder, f"count-{s}", np.minimum(times[repeated], 2**32 - 1).astype("<u4"))
        return pa.table({"slice": pa.array([s], pa.int32()), "repeated": [int(repeated.sum())]})

    counted = map_arrow(texts, count, "slice int, keys binary, times binary")
    sizes = np.zeros(slices, np.int64)
    for row in counted.groupBy("slice").applyInArrow(merge, "slice int, repeated long").collect():
        sizes[row["slice"]] = row["repeated"]
    return RepeatedKeys(folder, slices, np.concatenate([[0], np.cumsum(sizes)]))
