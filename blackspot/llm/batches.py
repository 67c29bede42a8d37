"""Executor-side helpers for Arrow batches and NumPy arrays."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import wraps
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit


def encode_utf8(text: Column) -> Column:
    """Encode a string column as UTF-8 for processing in tasks. Null becomes empty bytes."""
    return coalesce(text.cast("binary"), lit(b""))


def with_memory_release(
    func: Callable[[Iterator], Iterator],
) -> Callable[[Iterator], Iterator]:
    """Wrap a ``mapInArrow`` function to release freed memory to the operating system when it finishes.

    Python workers are reused across tasks, and each allocator would otherwise retain its peak allocation.
    """

    @wraps(func)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        pa.default_memory_pool().release_unused()
        if sys.platform == "linux" and (
            malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
        ):
            malloc_trim(0)

    return wrapper


def iter_values(values: pa.Array) -> Iterator:
    """Convert values to Python objects lazily to avoid copying a whole batch of texts."""
    return (value.as_py() for value in values)


def iter_row_groups(
    batches: Iterable[pa.RecordBatch], n_keys: int = 1
) -> Iterator[list[tuple]]:
    """Yield rows grouped by their first ``n_keys`` columns. The batches must be sorted by those columns."""
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    return (list(group) for _, group in groupby(rows, itemgetter(*range(n_keys))))


def batch_by_size(
    items: Iterable, max_size: int, size: Callable = len
) -> Iterator[list]:
    """Batch consecutive items up to a total size of ``max_size``. An oversized item gets its own batch."""
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + size(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += size(item)
    if batch:
        yield batch


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the first element in each run of equal values."""
    is_run_start = np.ones(len(values), dtype=bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. On integers, sorting is several times faster than ``np.unique``'s hash table."""
    values = np.sort(values)
    return values[run_start_mask(values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer (Steele, Lea and Flood, 2014) to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """Build a zero-copy Arrow binary array from the raw bytes of the values between adjacent bounds."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(),
        len(bounds) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(values)],
    )


def get_binary_buffers(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes, and the value offsets into it."""
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, dtype=np.int32, count=len(values) + 1, offset=4 * values.offset
    )
    return (
        np.frombuffer(data_buffer, dtype=np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def matrix_row_offsets(matrix: np.ndarray) -> np.ndarray:
    """Return the row offsets into the flattened matrix."""
    return np.arange(len(matrix) + 1) * matrix.shape[1]
