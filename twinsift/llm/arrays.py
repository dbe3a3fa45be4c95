"""Helpers for converting between Arrow columns and flat NumPy arrays inside a task."""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

ASCII_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
ASCII_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
# Target size of a batch transferred between the JVM and Python, in either direction.
BATCH_BYTES = 1 << 20


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary column that has no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the slices of ``data`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert value lengths to offsets, running from 0 to the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into two parallel arrays: each integer's range index and the integer itself."""
    lengths = stops - starts
    range_indices = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_indices],
    )


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of each row that differs from the previous one in any column."""
    is_start = np.arange(len(columns[0])) == 0
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_start)


def true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop indices of the maximal runs of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Slice values into balanced chunks of at most ``chunk_size``, plus the one value that crosses a chunk's end."""
    target_offsets = np.linspace(
        0, offsets[-1], max(1, -(-offsets[-1] // chunk_size)), endpoint=False
    )
    boundaries = np.unique(
        [*np.searchsorted(offsets, target_offsets), len(offsets) - 1]
    )
    return (slice(start, stop) for start, stop in pairwise(boundaries.tolist()))


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 8 << 20
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches to about ``target_bytes``. A small batch has hit the row limit, so it triggers a flush."""

    def flush(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        return combined

    pending = []
    for batch in batches:
        pending.append(batch)
        if (
            batch.nbytes < BATCH_BYTES // 2
            or sum(part.nbytes for part in pending) > target_bytes - BATCH_BYTES // 2
        ):
            yield flush(pending)
    if pending:
        yield flush(pending)


def rebatch_table(table: pa.Table | pa.RecordBatch) -> pa.Table:
    """Split a table, without copying, into batches of at most ``BATCH_BYTES`` on average, or of a single row."""
    rows_per_batch = max(1, len(table) * BATCH_BYTES // max(table.nbytes, 1))
    return pa.Table.from_batches(
        pa.table(table).to_batches(rows_per_batch), table.schema
    )


def split_batches_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, using :func:`chunk_slices`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in chunk_slices(flatten_bytes(batch["text"])[1], target_bytes)
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight-byte window at every position as a little-endian integer, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(multiplier)
    values ^= values >> 31
    return values


def release_memory() -> None:
    """Release unused memory to the OS. A Python worker outlives its task and would otherwise retain it while idle.

    Arrow's default allocator still retains tens of megabytes, so switch Arrow to the system allocator that NumPy uses.
    """
    pa.default_memory_pool().release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    pa.system_memory_pool().release_unused()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Compress flat arrays for a shuffle. Values are split into byte planes so that high-order zeros compress well."""
    byte_planes = (
        np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
        for array in arrays
    )
    payloads = (
        pa.compress(planes.tobytes(), "zstd", asbytes=True) for planes in byte_planes
    )
    return pickle.dumps(
        [
            (array.dtype.str, array.nbytes, payload)
            for array, payload in zip(arrays, payloads, strict=True)
        ]
    )


def unpack_arrays(packed: bytes) -> list[np.ndarray]:
    """Deserialize arrays that were packed by :func:`pack_arrays` in the same job."""
    arrays = []
    for dtype, nbytes, payload in pickle.loads(packed):
        byte_planes = np.frombuffer(
            pa.decompress(payload, nbytes, "zstd"), np.uint8
        ).reshape(np.dtype(dtype).itemsize, -1)
        arrays.append(np.ascontiguousarray(byte_planes.T).ravel().view(dtype))
    return arrays
