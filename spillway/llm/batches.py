"""Helpers for processing Arrow batches in Python workers."""

from __future__ import annotations

import threading
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

# Target text size per slice. Spark sizes batches by row count, and intermediate arrays are many times the text size.
SLICE_BYTES = 4 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors once per SparkContext, so they do not need it installed."""
    context = spark.sparkContext
    with _ship_lock:
        package = Path(__file__).resolve().parents[1]
        if context in _shipped_contexts or not package.is_dir():
            return
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{package.name}-library.zip"
        )
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w") as zip_file:
            for module in package.rglob("*.py"):
                zip_file.writestr(
                    zipfile.ZipInfo(module.relative_to(package.parent).as_posix()),
                    module.read_bytes(),
                )
        context.addPyFile(str(archive_path))
        _shipped_contexts.add(context)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library and cap Arrow batches at `SLICE_BYTES`, unless a limit is already configured.

    Several copies of each batch are held off-heap, where Spark neither tracks nor spills them.
    """
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, str(SLICE_BYTES))


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused, so each pool would otherwise retain its peak allocation."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str | StructType,
    sized_by: str = "text",
) -> DataFrame:
    """Apply `func` via `mapInArrow` to slices with about `SLICE_BYTES` of column `sized_by`, or one oversized row."""

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in _iter_slices(batch[sized_by]):
                yield func(batch[row_slice])
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def sliced_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls `func` with one array per argument, in slices sized by the first argument."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in _iter_slices(columns[0]):
                yield func(*(column[row_slice] for column in columns))
        _release_memory()

    _prepare_session(spark)
    return arrow_udf(process_batches, return_type)


def _iter_slices(values: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(values)])
    )


def as_list(values: pa.Array | pa.ChunkedArray) -> list:
    """Convert a string or binary array to a Python list. Several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def flatten_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `values`, and the `len(values) + 1` offsets into it."""
    values = values.cast(pa.binary())
    _, offset_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int32, len(values) + 1, 4 * values.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array by splitting `data` at `offsets`. Inverse of `flatten_binary`."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def explode_indices(counts: Iterable[int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's row index and position within its row, given the item count of each row."""
    counts = np.fromiter(counts, np.int64)
    row_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        row_indices,
        np.arange(len(row_indices)) - (np.cumsum(counts) - counts)[row_indices],
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
