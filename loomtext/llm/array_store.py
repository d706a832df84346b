"""Sorted hash arrays: counted in slices, saved in the shared folder, mapped by workers.

Tasks turn what they read into blocks of sorted keys with counts, one block per
slice of the key space.  One task per slice merges its blocks and saves the
arrays.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs


def save_array(folder: str, name: str, values: np.ndarray) -> None:
    """Write raw values under ``name``; a task that runs again replaces the file as a whole."""
    system, path = fs.FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    own = f"{path}/{name}.{uuid.uuid4().hex}"
    with system.open_output_stream(own) as out:
        out.write(memoryview(np.ascontiguousarray(values)).cast("B") if values.size else b"")
    system.move(own, f"{path}/{name}")


def open_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """Map a saved array into memory where the folder is mounted; elsewhere read it."""
    system, path = fs.FileSystem.from_uri(f"{folder}/{name}")
    if not system.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(system, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with system.open_input_file(path) as file:
        return np.frombuffer(file.read(), dtype)


_held: dict[tuple[str, str], np.ndarray] = {}


def held_array(folder: str, name: str, dtype: str) -> np.ndarray:
    """As ``open_array``, opened once until :func:`release_arrays`."""
    if (folder, name) not in _held:
        _held[folder, name] = open_array(folder, name, dtype)
    return _held[folder, name]


def release_arrays() -> None:
    """Let go of all held arrays; workers outlive their tasks, and mapped files count as their memory."""
    _held.clear()


def merge_counts(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their counts added up."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, int)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def joined(table: pa.Table, name: str, dtype: str) -> np.ndarray:
    """The values of all blocks of a binary column."""
    return np.concatenate([np.frombuffer(x.as_buffer(), dtype) for x in table.column(name)])


def slice_of(hashes: np.ndarray, slices: int) -> np.ndarray:
    """The slice of every 64-bit hash; slices follow the order of the hashes."""
    return (hashes >> np.uint64(44)).astype(np.int64) * slices >> 20


def runs_of(slice_of_sorted: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """(slice, start, stop) of the runs of equal slices in a sorted array."""
    edges = np.flatnonzero(np.diff(slice_of_sorted)) + 1
    for start, stop in zip([0, *edges.tolist()], [*edges.tolist(), len(slice_of_sorted)], strict=True):
        if stop > start:
            yield int(slice_of_sorted[start]), start, stop
