"""Column helpers and Arrow plumbing shared by the training-data jobs."""

from __future__ import annotations

import ctypes
import string
import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import ship_package
from .array_store import release_arrays


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does the same on pure ASCII text and is much faster than the
    character table, which other text needs because ``lower`` would also
    change letters such as É.
    """
    table = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(table)


def text_or_empty(text: str = "text") -> Column:
    return F.coalesce(F.col(text), F.lit(""))


def fold_of(doc_id: str, folds: int) -> Column:
    """A fixed fold 0..folds-1 per document id; null ids fall into fold 0."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds, F.lit(0))


_kept: dict[object, object] = {}
_kept_for = ""


def kept_in_worker(key: object, make: Callable[[], object]) -> object:
    """What ``make`` returned to an earlier task of the same job on this worker, or returns now."""
    if key not in _kept:
        _kept[key] = make()
    return _kept[key]


def _return_free_memory() -> None:
    """Hand freed memory back to the system; otherwise a waiting worker goes on holding it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim is not None:
        trim(0)


def _start_task(job: str) -> None:
    """Let go of what other jobs left; workers outlive them."""
    global _kept_for
    if job != _kept_for:
        _kept.clear()
        _kept_for = job
        _return_free_memory()


def map_arrow(
    df: DataFrame, work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType
) -> DataFrame:
    """``mapInArrow`` with this package importable on every executor; saved arrays are released when a task ends."""
    ship_package(df.sparkSession)
    job = uuid.uuid4().hex

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _start_task(job)
        try:
            yield from work(batches)
        finally:
            release_arrays()
            _return_free_memory()

    return df.mapInArrow(task, schema)
