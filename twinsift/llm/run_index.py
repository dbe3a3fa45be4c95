"""Run-length Burrows-Wheeler index and matching statistics for a bounded collection of byte strings.

The index stores the transform as runs of equal symbols and samples the suffix array only at both ends of each run
(Gagie, Navarro and Prezza, 2018). More repetitive input produces fewer runs.
"""

from __future__ import annotations

import numpy as np

from twinsift.llm.arrays import sliding_uint64, lengths_to_offsets, run_starts

# Each sort key packs two ranks and a position, using this many bits for each.
_POSITION_BITS = 21


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The last symbol must be unique."""
    if max(len(symbols), symbols.max()) >> _POSITION_BITS:
        raise ValueError(f"cannot index {len(symbols)} symbols at once")
    order = np.argsort(symbols.astype(np.min_scalar_type(symbols.max())), kind="stable")
    # A suffix's rank is the first row of its group of ties. Only tied rows are sorted again.
    ranks = lengths_to_offsets(np.bincount(symbols)).astype(np.int32)[symbols]
    rows = np.arange(len(order), dtype=np.int32)
    positions = order.copy()
    prefix_length = 1
    group_starts = ranks[positions]
    while len(rows):
        keys = group_starts.astype(np.int64)
        for key_part in (ranks[prefix_length:].take(positions, mode="clip"), positions):
            keys <<= _POSITION_BITS
            keys |= key_part
        keys.sort()
        np.bitwise_and(keys, (1 << _POSITION_BITS) - 1, out=positions)
        keys >>= _POSITION_BITS
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[positions] = group_starts = np.maximum.accumulate(rows * is_boundary[:-1])
        is_unique = is_boundary[:-1] & is_boundary[1:]
        unique_idx = np.flatnonzero(is_unique)
        tied_idx = np.flatnonzero(~is_unique)
        order[rows[unique_idx]] = positions[unique_idx]
        rows = rows[tied_idx]
        positions = positions[tied_idx]
        group_starts = group_starts[tied_idx]
        prefix_length = 2 * prefix_length
    return order


class RunIndex:
    """Run-length index of the strings in ``data`` delimited by ``offsets``, each repeated ``copy_counts`` times.

    Corresponding suffixes of a string's copies are adjacent in sorted order, so copies only lengthen runs. Matches
    never cross a string boundary.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, copy_counts: np.ndarray):
        self._offsets = offsets
        n_strings = len(offsets) - 1
        # String s ends with the unique terminator symbol s, so the empty suffixes sort first.
        symbols = np.insert(
            data.astype(np.int32) + n_strings, offsets[1:], np.arange(n_strings)
        )
        self._end_rows = lengths_to_offsets(copy_counts)[:-1].astype(np.int32)
        suffixes = suffix_array(symbols)
        bounds = np.append(run_starts(symbols[suffixes - 1]), len(symbols))
        run_offsets = lengths_to_offsets(
            np.repeat(copy_counts, np.diff(offsets) + 1)[suffixes]
        )[bounds]
        first_samples = suffixes[bounds[:-1]]
        last_samples = suffixes[bounds[1:] - 1]

        # The LF mapping (one step back in the text) maps the runs, sorted by symbol, to consecutive rows.
        order = np.argsort(
            symbols[first_samples - 1].astype(np.min_scalar_type(n_strings + 255)),
            kind="stable",
        )
        lf_starts, lcp_prev, lcp_next = np.zeros((3, len(order)), np.int32)
        lf_starts[order] = lengths_to_offsets(np.diff(run_offsets)[order])[:-1]
        suffix_lengths = np.repeat(
            offsets[1:] + np.arange(n_strings), np.diff(offsets) + 1
        ) - np.arange(len(symbols))
        adjacent_suffixes = last_samples[order[:-1]] - 1, first_samples[order[1:]] - 1
        lcp_next[order[:-1]] = lcp_prev[order[1:]] = _common_prefix_lengths(
            np.insert(data, offsets[1:], 0), suffix_lengths, *adjacent_suffixes
        )
        self._runs = np.stack(
            [
                run_offsets[:-1],
                run_offsets[1:] - 1,
                lf_starts - run_offsets[:-1],
                lcp_prev,
                lcp_next,
            ],
            axis=1,
            dtype=np.int32,
        )

    @property
    def runs(self) -> int:
        return len(self._runs)

    def matching_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's longest common prefix (LCP) lengths with the previous and next suffix in sorted order.

        Results cover each byte of a string's first copy. The larger value is the suffix's longest match at any other
        position. All strings are traversed backwards through the index in lockstep. Within a run, adjacent rows stay
        adjacent and both LCPs grow by one; at a run boundary, the LCP is with another run's boundary sample.
        """
        lengths = np.diff(self._offsets)
        order = np.argsort(-lengths)
        rows = self._end_rows[order]
        ends = self._offsets[1:][order]
        active_counts = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        row_to_run = np.repeat(
            np.arange(self.runs, dtype=np.int32),
            self._runs[:, 1] - self._runs[:, 0] + 1,
        )
        match_prev = match_next = np.zeros(len(rows), np.int32)
        lcp_prev, lcp_next = np.zeros((2, self._offsets[-1]), np.int32)
        for step, n_active in enumerate(active_counts.tolist(), 1):
            rows = rows[:n_active]
            first_row, last_row, shift, run_lcp_prev, run_lcp_next = self._runs.take(
                row_to_run.take(rows), axis=0
            ).T
            match_prev = np.where(
                rows == first_row, run_lcp_prev, match_prev[:n_active] + 1
            )
            match_next = np.where(
                rows == last_row, run_lcp_next, match_next[:n_active] + 1
            )
            rows = rows + shift
            positions = ends[:n_active] - step
            lcp_prev[positions], lcp_next[positions] = match_prev, match_next
        return lcp_prev, lcp_next


def _common_prefix_lengths(
    text: np.ndarray,
    suffix_lengths: np.ndarray,
    left_starts: np.ndarray,
    right_starts: np.ndarray,
) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of positions, capped by their ``suffix_lengths``."""
    chunks = sliding_uint64(text)
    limits = np.minimum(suffix_lengths[left_starts], suffix_lengths[right_starts])
    lengths = np.zeros(len(left_starts), np.int64)
    active_idx = np.flatnonzero(limits)
    while len(active_idx):
        n_matched = lengths[active_idx]
        diff_bits = (
            chunks[left_starts[active_idx] + n_matched]
            ^ chunks[right_starts[active_idx] + n_matched]
        )
        lengths[active_idx] = n_matched = (
            n_matched + np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // 8
        )
        active_idx = active_idx[(diff_bits == 0) & (n_matched < limits[active_idx])]
    return np.minimum(lengths, limits)
