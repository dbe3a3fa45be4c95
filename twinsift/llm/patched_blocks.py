"""Patched frame-of-reference (PFOR) encoding of unsigned 32-bit integers (Zukowski, Héman, Nes and Boncz, 2006).

Values are encoded in blocks of 128, with the last block padded with its final value. Each block contains, in order:

- its minimum (4 bytes, little-endian), which is subtracted from every value;
- the bit width, the number of exceptions and the bytes per exception (1 byte each);
- the low ``width`` bits of all values, as 16-byte bit planes, least significant first;
- the positions of the exceptions, the values that exceed the bit width (1 byte each);
- the remaining high bits of the exceptions, as byte planes, least significant first.

An index of block offsets allows each block to be decoded independently.
"""

from __future__ import annotations

import numpy as np

from twinsift.llm.arrays import lengths_to_offsets

BLOCK_VALUES = 128
# Each block uses the bit width of whichever percentile minimizes its encoded size.
PERCENTILES = (90, 95, 100)

_RANKS = [-(-BLOCK_VALUES * percentile // 100) - 1 for percentile in PERCENTILES]
_MAX_EXCEPTIONS = BLOCK_VALUES - 1 - _RANKS[0]
_HEADER_BYTES = 7
_PLANE_BYTES = BLOCK_VALUES // 8


def pack_blocks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode values and return the packed bytes and the block offset index, whose last entry is the total size."""
    if not len(values):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    values = np.pad(
        values.astype("<u4"), (0, -len(values) % BLOCK_VALUES), "edge"
    ).reshape(-1, BLOCK_VALUES)
    minima = values.min(axis=1, keepdims=True)
    values -= minima
    widths, counts, high_bytes = _choose_widths(values)

    high_bits = values >> widths[:, None]
    block, position = np.nonzero(high_bits)
    slot = np.arange(len(block)) - lengths_to_offsets(counts)[block]
    exceptions = np.zeros((len(values), 5, _MAX_EXCEPTIONS), np.uint8)
    exceptions[block, 0, slot] = position
    exceptions[block, 1:, slot] = (
        high_bits[block, position].view(np.uint8).reshape(-1, 4)
    )

    byte_planes = [
        (values >> shift).astype(np.uint8) for shift in range(0, widths.max(), 8)
    ]
    bit_planes = [
        np.packbits(byte_planes[bit // 8] & (1 << bit % 8), axis=1)
        for bit in range(widths.max())
    ]
    headers = np.column_stack([minima.view(np.uint8), widths, counts, high_bytes])
    mask = _used_byte_mask(headers)
    return np.hstack([headers, *bit_planes, exceptions.reshape(len(values), -1)])[
        mask
    ], lengths_to_offsets(mask.sum(axis=1))


def unpack_blocks(
    data: np.ndarray, index: np.ndarray, start: int, stop: int
) -> np.ndarray:
    """Decode the values in ``[start, stop)``, reading only the blocks that contain them."""
    if start >= stop:
        return np.empty(0, "<u4")
    index = index[start // BLOCK_VALUES : -(-stop // BLOCK_VALUES) + 1]
    headers = data[index[:-1, None] + np.arange(_HEADER_BYTES)]
    mask = _used_byte_mask(headers)
    blocks = np.zeros(mask.shape, np.uint8)
    blocks[mask] = data[index[0] : index[-1]]
    bit_planes = blocks[:, _HEADER_BYTES : -5 * _MAX_EXCEPTIONS]
    exceptions = blocks[:, -5 * _MAX_EXCEPTIONS :].reshape(len(blocks), 5, -1)

    byte_planes = np.zeros((4, len(blocks), BLOCK_VALUES), np.uint8)
    for bit in range(headers[:, 4].max()):
        plane = bit_planes[:, bit * _PLANE_BYTES : (bit + 1) * _PLANE_BYTES]
        byte_planes[bit // 8] |= np.unpackbits(plane, axis=1) * np.uint8(1 << bit % 8)
    values = np.stack(byte_planes, axis=2).view("<u4")[..., 0]
    block, slot = np.nonzero(np.arange(_MAX_EXCEPTIONS) < headers[:, 5:6])
    high_bits = np.ascontiguousarray(exceptions[block, 1:, slot]).view("<u4")[:, 0]
    values[block, exceptions[block, 0, slot]] |= high_bits << headers[block, 4]
    values += np.ascontiguousarray(headers[:, :4]).view("<u4")
    return values.ravel()[start % BLOCK_VALUES :][: stop - start]


def _choose_widths(values: np.ndarray) -> np.ndarray:
    """Return the bit width, exception count and bytes per exception for each block."""
    top_bit_lengths = np.frexp(np.sort(values, axis=1)[:, _RANKS[0] :])[1]
    widths = top_bit_lengths[:, np.subtract(_RANKS, _RANKS[0])]
    counts = (top_bit_lengths[:, None, :] > widths[:, :, None]).sum(axis=2)
    high_bytes = (top_bit_lengths[:, -1:] - widths + 7) // 8
    best_idx = (_PLANE_BYTES * widths + counts * (1 + high_bytes)).argmin(axis=1)
    return np.stack([widths, counts, high_bytes])[
        :, np.arange(len(values)), best_idx
    ].astype(np.uint8)


def _used_byte_mask(headers: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes each block uses when all blocks are padded to a common maximum size."""
    widths, counts, high_bytes = (
        headers[:, [field]].astype(np.int16) for field in (4, 5, 6)
    )
    planes_end = _HEADER_BYTES + _PLANE_BYTES * widths
    prefix_mask = np.arange(planes_end.max(), dtype=np.int16) < planes_end
    exception_mask = (np.arange(5) <= high_bytes)[:, :, None] & (
        np.arange(_MAX_EXCEPTIONS) < counts
    )[:, None, :]
    return np.hstack([prefix_mask, exception_mask.reshape(len(headers), -1)])
