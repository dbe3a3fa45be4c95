"""Exact Jaccard similarity join of two bounded bundles of sets, using set relations to skip redundant work.

Index-level and answer-level skipping follow Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set
Similarity Join" (2017). Tokens are globally ordered, so the overlap of two sets is bounded by the number of tokens
remaining in each, starting from their first shared token.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from twinsift.llm.arrays import expand_ranges, pack_arrays, run_starts, unpack_arrays


class Postings(NamedTuple):
    """Inverted index entries: a token, its set, the set's size, and the remaining token count including this token."""

    token: np.ndarray
    owner: np.ndarray
    size: np.ndarray
    left: np.ndarray


def min_required_overlap(size_sums: np.ndarray, percent: int) -> np.ndarray:
    """Return the minimum overlap for two sets with combined size ``size_sums`` to meet the Jaccard threshold."""
    return -(-percent * size_sums // (100 + percent))


def probe_posting_lists(
    probes: Postings, postings: Postings, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return candidate (probe set, indexed set) pairs that share a token and both have enough tokens remaining.

    Each posting list is split into blocks by set size, and each block is sorted by position. A probe's required
    overlap is constant within a block, so it either skips the block or reads only the leading entries.
    """
    order = np.lexsort((-postings.left, postings.size, postings.token))
    tokens, set_ids, sizes, remaining = (column[order] for column in postings)
    block_starts = run_starts(tokens, sizes)
    probe_idx, block_idx = expand_ranges(
        *(
            np.searchsorted(tokens[block_starts], probes.token, side)
            for side in ("left", "right")
        )
    )
    min_overlap = min_required_overlap(
        probes.size[probe_idx] + sizes[block_starts[block_idx]], percent
    )
    should_scan = probes.left[probe_idx] >= min_overlap
    probe_idx = probe_idx[should_scan]
    block_idx = block_idx[should_scan]
    min_overlap = min_overlap[should_scan]

    entry_to_block = np.repeat(
        np.arange(len(block_starts)), np.diff(block_starts, append=len(tokens))
    )
    scan_ends = np.searchsorted(
        (entry_to_block << 32) - remaining, (block_idx << 32) - min_overlap, "right"
    )
    scan_idx, entry_idx = expand_ranges(block_starts[block_idx], scan_ends)
    return probes.owner[probe_idx[scan_idx]], set_ids[entry_idx]


class Bundle(NamedTuple):
    """A batch of mostly similar sets. ``holds[s, t]`` is true if set ``s`` contains ``tokens[t]``.

    Tokens unique to one set in the corpus sort first; they are not stored but are counted in ``sizes``.
    Sets with equal ``labels`` are known to be in the same connected component.
    """

    ids: np.ndarray
    labels: np.ndarray
    sizes: np.ndarray
    tokens: np.ndarray
    holds: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, sizes: np.ndarray, sets: Sequence[np.ndarray]
    ) -> Bundle:
        tokens, columns = np.unique(np.concatenate(sets), return_inverse=True)
        membership = np.zeros((len(sets), len(tokens)), bool)
        membership[
            np.repeat(np.arange(len(sets)), [len(token_set) for token_set in sets]),
            columns,
        ] = True
        return cls(ids, ids, sizes, tokens, membership)

    @classmethod
    def unpack(cls, packed: bytes) -> Bundle:
        ids, labels, sizes, tokens, bits = unpack_arrays(packed)
        membership = np.unpackbits(
            bits.reshape(len(ids), -1), axis=1, count=len(tokens)
        )
        return cls(ids, labels, sizes, tokens, membership.view(bool))

    def pack(self) -> bytes:
        return pack_arrays(
            self.ids,
            self.labels,
            self.sizes,
            self.tokens,
            np.packbits(self.holds, axis=1).ravel(),
        )

    def prefixes(self, percent: int) -> Postings:
        """Return each set's prefix-filter postings for the Jaccard threshold. ``owner`` is the set's row index."""
        rows, columns = np.nonzero(self.holds)
        remaining = np.cumsum(np.bincount(rows))[rows] - np.arange(len(rows))
        in_prefix = 100 * remaining >= percent * self.sizes[rows]
        return Postings(
            self.tokens[columns[in_prefix]],
            rows[in_prefix],
            self.sizes[rows[in_prefix]],
            remaining[in_prefix],
        )


def find_linked_sets(
    left: Bundle, right: Bundle, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the left row, right row and overlap of every similar pair across two bundles, or within one.

    Full overlaps are computed only for a *pivot* set. A set similar to the pivot reuses the pivot's overlaps,
    adjusted for the few tokens added or removed; any other set becomes the next pivot.
    """
    candidates = np.zeros((len(left.ids), len(right.ids)), bool)
    candidates[
        probe_posting_lists(left.prefixes(percent), right.prefixes(percent), percent)
    ] = True
    if left is right:
        candidates = np.triu(candidates, 1)
    _, left_columns, right_columns = np.intersect1d(
        left.tokens, right.tokens, assume_unique=True, return_indices=True
    )
    right_membership = np.ascontiguousarray(right.holds[:, right_columns].T)

    overlaps = np.zeros(candidates.shape, np.int64)
    pivot = np.zeros(len(left_columns), bool)
    pivot_overlaps = np.zeros(len(right.ids), np.int64)
    for row in np.flatnonzero(candidates.any(axis=1)):
        token_mask = left.holds[row, left_columns]
        is_candidate = candidates[row]
        if 2 * np.count_nonzero(token_mask ^ pivot) > np.count_nonzero(token_mask):
            pivot = token_mask
            pivot_overlaps = right_membership[token_mask].sum(axis=0)
        added = right_membership[token_mask & ~pivot][:, is_candidate]
        removed = right_membership[pivot & ~token_mask][:, is_candidate]
        overlaps[row, is_candidate] = (
            pivot_overlaps[is_candidate] + added.sum(axis=0) - removed.sum(axis=0)
        )
    similar_pairs = np.nonzero(
        overlaps >= min_required_overlap(left.sizes[:, None] + right.sizes, percent)
    )
    return *similar_pairs, overlaps[similar_pairs]
