"""Working on Arrow batches with NumPy, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

Batch = TypeVar("Batch", pa.Array, pa.RecordBatch)
Item = TypeVar("Item")

SLICE_BYTES = 2 << 20

# The increment and the two multipliers of SplitMix64.
_SPLITMIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def bounded_slices(batch: Batch, max_bytes: int = SLICE_BYTES) -> Iterator[Batch]:
    """Cut a batch into slices of at most so many bytes. A larger row is a slice of its own."""
    if batch.nbytes > max_bytes and len(batch) > 1:
        yield from bounded_slices(batch[: len(batch) // 2], max_bytes)
        yield from bounded_slices(batch[len(batch) // 2 :], max_bytes)
    elif len(batch):
        yield batch


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of some batches as Python values, converted a bounded slice at a time."""
    for batch in batches:
        for part in bounded_slices(batch):
            yield from zip(*(column.to_pylist() for column in part.columns))


def map_slices(
    function: Callable[[pa.Array], pa.Array], values: Column, result: pa.DataType
) -> Column:
    """Apply a function of Arrow arrays to a column, a bounded slice at a time."""

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(function, bounded_slices(batch))

    run.__name__ = getattr(function, "func", function).__name__
    return F.arrow_udf(run, from_arrow_type(result))(values)


def batch_by_size(
    items: Iterable[Item], size: Callable[[Item], int], limit: int
) -> Iterator[list[Item]]:
    """Gather consecutive items into lists whose sizes add up to at most the limit, or of one."""
    lot, total = [], 0
    for item in items:
        if lot and total + size(item) > limit:
            yield lot
            lot, total = [], 0
        lot.append(item)
        total += size(item)
    if lot:
        yield lot


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between them. Null is empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The values between consecutive offsets, without copying any."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def start_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of several runs begins when they are laid end to end."""
    return np.cumsum(sizes) - sizes


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of several ranges, one range after the other."""
    return np.repeat(starts - start_offsets(sizes), sizes) + np.arange(sizes.sum())


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and sizes of the runs of rows that are equal in all columns."""
    changes = np.ones(len(columns[0]), bool)
    changes[1:] = columns[0][1:] != columns[0][:-1]
    for column in columns[1:]:
        changes[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.concatenate([starts[1:], [len(changes)]])[: len(starts)] - starts


def splitmix64(numbers: np.ndarray) -> np.ndarray:
    """SplitMix64: well-mixed unsigned bits for each 64-bit number, and other bits for any other."""
    step, first, second = map(np.uint64, _SPLITMIX)
    bits = numbers.view(np.uint64) * step
    bits ^= bits >> 30
    bits *= first
    bits ^= bits >> 27
    bits *= second
    bits ^= bits >> 31
    return bits
