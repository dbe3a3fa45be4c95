"""Prune candidate pairs within each block using bit sketches, inside the task that holds the block.

Each string is sketched as two 64-bit words. In the unigram sketch, each character flips one bit, so an edit changes at
most two bits. In the bigram sketch, each pair of adjacent characters flips one bit, so an edit changes at most four.
The Hamming distance between sketches therefore gives a lower bound on the edit distance: no true match is pruned, and
Spark computes the exact distance for the remaining candidates.

The module is pickled by value, so executors need NumPy and Arrow but not this package.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Target batch size, for both input rows and candidate pairs.
_BATCH = 20_000
_MIXER = np.uint64(0x9E3779B97F4A7C15)


def plausible_pairs(
    batches: Iterable[pa.RecordBatch],
    columns: Sequence[str],
    fields: Sequence[str],
    limit: int,
    total: int,
) -> Iterator[pa.RecordBatch]:
    """Yield candidate pairs that may be within ``limit`` edits per field and ``total`` edits overall.

    The input must be sorted by ``_block``. Each ``_is_left`` row is compared with every other ``_is_right`` row in
    its block. The output contains the ``columns`` of both rows, suffixed with ``_1`` and ``_2``.
    """
    output_columns = [f"{column}_{side}" for side in (1, 2) for column in columns]
    for table in _rebatch_by_block(batches):
        blocks, is_left, is_right = (
            table[column].to_numpy() for column in ("_block", "_is_left", "_is_right")
        )
        sketches = [
            _compute_sketches(table[field], salt) for salt, field in enumerate(fields)
        ]
        combined_unigrams = np.bitwise_xor.reduce(
            [unigrams for _, unigrams, _ in sketches]
        )
        for first, second in _iter_hamming_pairs(blocks, combined_unigrams, 2 * total):
            lower_bounds = np.array(
                [
                    _edit_distance_lower_bound(*sketch, first, second)
                    for sketch in sketches
                ]
            )
            is_candidate = (lower_bounds.max(axis=0) <= limit) & (
                lower_bounds.sum(axis=0) <= total
            )
            for left, right in ((first, second), (second, first)):
                mask = is_candidate & is_left[left] & is_right[right]
                arrays = [
                    table[column].take(indices[mask])
                    for indices in (left, right)
                    for column in columns
                ]
                yield from pa.table(arrays, names=output_columns).to_batches()


def _rebatch_by_block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables, splitting only at block boundaries."""
    buffered = []
    for batch in batches:
        blocks = batch["_block"].to_numpy()
        boundaries = np.flatnonzero(blocks[1:] != blocks[:-1]) + 1
        if len(boundaries) and sum(map(len, buffered)) + len(batch) >= _BATCH:
            yield pa.Table.from_batches(
                [*buffered, batch.slice(0, boundaries[-1])]
            ).combine_chunks()
            buffered, batch = [], batch.slice(boundaries[-1])
        buffered.append(batch)
    if sum(map(len, buffered)):
        yield pa.Table.from_batches(buffered).combine_chunks()


def _compute_sketches(
    texts: pa.ChunkedArray, salt: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the length, unigram sketch and bigram sketch of each string."""
    texts = texts.cast(pa.large_binary()).combine_chunks()
    byte_offsets = np.frombuffer(
        texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
    )
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8, byte_offsets[-1])
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    char_ends = np.append(char_starts, len(data))[1:] - 1
    char_offsets = np.searchsorted(char_starts, byte_offsets)
    # Pad each string with a zero on both sides so that its first and last characters also form boundary bigrams.
    codes = np.insert(
        data[char_starts].astype(np.uint64) * np.uint64(257) + data[char_ends],
        char_offsets,
        0,
    )
    padded_offsets = char_offsets + np.arange(len(char_offsets))

    def build_sketch(bits: np.ndarray) -> np.ndarray:
        return np.bitwise_xor.reduceat(np.uint64(1) << bits, padded_offsets[:-1])

    unigram_bits = (codes[:-1] + np.uint64(21 * salt)) & np.uint64(63)
    bigram_bits = (codes[:-1] * _MIXER + codes[1:]) * _MIXER >> np.uint64(58)
    return np.diff(char_offsets), build_sketch(unigram_bits), build_sketch(bigram_bits)


def _edit_distance_lower_bound(
    lengths: np.ndarray,
    unigrams: np.ndarray,
    bigrams: np.ndarray,
    first: np.ndarray,
    second: np.ndarray,
) -> np.ndarray:
    """Return a lower bound on each pair's edit distance. An insertion or deletion flips only one unigram bit."""
    unigram_diff = np.bitwise_count(unigrams[first] ^ unigrams[second]) + np.abs(
        lengths[first] - lengths[second]
    )
    return np.maximum(
        (unigram_diff + 1) // 2,
        (np.bitwise_count(bigrams[first] ^ bigrams[second]) + 3) // 4,
    )


def _iter_hamming_pairs(
    blocks: np.ndarray, words: np.ndarray, bits: int
) -> Iterator[np.ndarray]:
    """Yield batches of index pairs for rows in the same block whose ``words`` are within Hamming distance ``bits``."""
    _, block_ids, block_sizes = np.unique(
        blocks, return_inverse=True, return_counts=True
    )
    # Sort the largest blocks first so that the blocks with pairs at a given offset form a contiguous prefix.
    order = np.argsort(-block_sizes[block_ids], kind="stable")
    block_ids = block_ids[order]
    words = words[order]
    offsets = np.arange(1, block_sizes.max())
    pairs, pair_count = [], 0
    for offset, end in zip(
        offsets.tolist(),
        np.searchsorted(-block_sizes[block_ids], -offsets).tolist(),
        strict=True,
    ):
        (matches,) = (
            np.bitwise_count(words[: end - offset] ^ words[offset:end]) <= min(bits, 64)
        ).nonzero()
        if len(matches):
            matches = matches[block_ids[matches] == block_ids[matches + offset]]
            pairs.append((matches, matches + offset))
            pair_count += len(matches)
        if pair_count >= _BATCH or (pair_count and offset == len(offsets)):
            yield order[np.concatenate(pairs, axis=1)]
            pairs, pair_count = [], 0


cloudpickle.register_pickle_by_value(sys.modules[__name__])
