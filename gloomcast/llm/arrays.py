"""Helpers for running NumPy code over a column in size-limited batches, and for ragged arrays."""

from __future__ import annotations

from collections.abc import Callable
from typing import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

from gloomcast.llm.frames import text_or_empty

BLOCK_BYTES = 4 << 20


def utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return text_or_empty(text).cast("binary")


def batched_arrow_udf(
    make_batch_fn: Callable[[], Callable[..., pa.Array]], return_type: DataType | str
) -> Callable[..., Column]:
    """Build an Arrow UDF that processes its input a few megabytes at a time.

    Each task calls ``make_batch_fn`` once to set up any caches and get the function to apply.
    Batches are split by the byte size of the first argument, a string or binary column.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = make_batch_fn()
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            sizes = pc.binary_length(columns[0]).fill_null(0).to_numpy()
            for row_slice in bounded_slices(sizes, BLOCK_BYTES):
                yield batch_fn(*(column[row_slice] for column in columns))
            release_memory()

    # Mark as nondeterministic so the optimizer does not inline it into filters and run it twice.
    return arrow_udf(run, return_type).asNondeterministic()


def release_memory() -> None:
    """Release unused Arrow memory. Workers outlive tasks and would hold peak memory while idle."""
    pa.default_memory_pool().release_unused()


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + count)`` into arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(counts)), counts)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(counts)[:-1])[range_indices],
    )


def from_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and value offsets of a binary array."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose values are the bytes of ``items[offsets[i]:offsets[i + 1]]``."""
    byte_offsets = pa.array(offsets.astype(np.int64) * items.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concatenate_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate each group of binary values delimited by ``group_offsets``, without copying."""
    data, offsets = from_binary(values)
    return to_binary(data, offsets[group_offsets])
