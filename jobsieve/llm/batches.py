"""Utilities for running NumPy kernels on size-limited Arrow batches inside Spark tasks.

A ragged array is stored as flat values plus `bounds`: row `i` is `values[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Kernels need tens of bytes of working memory per byte of input text.
SLICE_BYTES = 4 << 20


class WorkerSingleton:
    """An object that is lazily initialized once per Python worker and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable, *arguments) -> None:
        self._build = factory
        self._slot = spark.sparkContext.broadcast({"arguments": arguments})

    def get(self):
        cache = self._slot.value
        if "built" not in cache:
            release_memory()
            cache["built"] = self._build(*cache["arguments"])
        return cache["built"]


def apply_kernel(
    kernel: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    limit: int = SLICE_BYTES
) -> Column:
    """Apply `kernel` as an Arrow UDF. The first column must be ragged and sets the slice sizes."""

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in iter_row_slices(get_row_bounds(arrays[0]), limit):
                yield kernel(*(array[row_slice] for array in arrays))
        release_memory()

    # Mark as nondeterministic so Catalyst does not duplicate the UDF in every filter on its result.
    return F.arrow_udf(process_batches, return_type).asNondeterministic()(*columns)


def release_memory() -> None:
    """Return unused memory to the OS, so reused workers do not stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    # The system pool is the C library's heap, which NumPy also uses.
    pa.system_memory_pool().release_unused()


def reuse_freed_memory() -> None:
    """Avoid repeated page faults in kernels that allocate many temporary arrays.

    glibc retains free memory up to twice the size of the largest freed block, so this allocates and
    frees a large block without touching its pages.
    """
    np.empty(30 << 20, np.uint8)


def iter_sliced_batches(
    batches: Iterable[pa.RecordBatch], column: str, limit: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about `limit` bytes of `column` (default `SLICE_BYTES`)."""
    for batch in batches:
        for row_slice in iter_row_slices(
            get_row_bounds(batch[column]), limit or SLICE_BYTES
        ):
            yield batch[row_slice]


def iter_row_slices(bounds: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of whole rows with up to `limit` values. An oversized row gets its own slice."""
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1, int(np.searchsorted(bounds, bounds[start] + limit, "right")) - 1
        )
        yield slice(start, stop)
        start = stop


def get_row_bounds(array: pa.Array) -> np.ndarray:
    """Return the row bounds of a string, binary or list array, relative to its first value."""
    offsets = _get_offsets(array)
    return offsets - offsets[0]


def flat_bytes(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view and the row bounds of a string or binary array without nulls."""
    offsets = _get_offsets(array)
    data = np.frombuffer(array.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Wrap the raw bytes of each row's values in a binary array without copying."""
    offsets = (
        pa.array(np.asarray(bounds) * values.itemsize).cast(pa.int32()).buffers()[1]
    )
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, data])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds).cast(pa.int32()), values)


def to_struct_array(**fields) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=bounds[1:], dtype=np.int64)
    return bounds


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices `start, ..., start + length - 1` of all ranges."""
    bounds = lengths_to_bounds(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the bounds of each run of consecutive rows that are equal in all columns."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def sliding_byte_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return the `dtype` value starting at each byte offset, zero-padding the end of the data."""
    padded = np.concatenate([data, np.zeros(np.dtype(dtype).itemsize, np.uint8)])
    return np.ndarray(len(data), dtype, padded, strides=1)


def _get_offsets(array: pa.Array) -> np.ndarray:
    if not len(array):
        return np.zeros(1, np.int64)
    is_large_type = array.type in (pa.large_string(), pa.large_binary())
    count = array.offset + len(array) + 1
    offsets = np.frombuffer(
        array.buffers()[1], np.int64 if is_large_type else np.int32, count
    )
    return offsets[array.offset :].astype(np.int64)
