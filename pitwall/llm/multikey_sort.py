"""Vectorized multikey quicksort (Bentley and Sedgewick, 1997) that splits all active partitions in each pass."""

import numpy as np

from pitwall.llm.batches import is_run_start

DIGIT_BYTES = 8


def view_as_digits(data: np.ndarray) -> np.ndarray:
    """View the eight bytes at each offset of `data` as a big-endian integer, preserving lexicographic order."""
    return np.ndarray(max(len(data) - DIGIT_BYTES + 1, 0), ">u8", data, strides=(1,))


def rank_strings(
    data: np.ndarray, offsets: np.ndarray, lengths: np.ndarray | int, groups: np.ndarray
) -> np.ndarray:
    """Return the zero-based rank of each string in `data`, ordered by group and then by bytes.

    Equal strings in a group share a rank. All strings in a group must have the same length, at least eight bytes.
    """
    ranks = np.empty(len(offsets), np.int64)
    digit_view = view_as_digits(data)
    rng = np.random.default_rng(0)

    # `indices` lists the strings of the active partitions, stored contiguously by partition. Each partition
    # tracks its size, its base rank, and its depth (the length of the known common prefix).
    indices = np.argsort(groups)
    base_ranks = np.flatnonzero(is_run_start(groups[indices]))
    sizes = np.diff(base_ranks, append=len(indices))
    ends = np.broadcast_to(lengths, len(indices))[indices[base_ranks]].astype(np.int64)
    depths = np.zeros(len(sizes), np.int64)
    digits = np.empty(0, np.uint64)

    while True:
        is_active = (sizes > 1) & (depths < ends)
        active_mask = np.repeat(is_active, sizes)
        ranks[indices[~active_mask]] = np.repeat(
            base_ranks[~is_active], sizes[~is_active]
        )
        indices = indices[active_mask]
        digits = digits[active_mask[: len(digits)]]
        sizes = sizes[is_active]
        base_ranks = base_ranks[is_active]
        ends = ends[is_active]
        depths = depths[is_active]
        if not len(indices):
            return ranks

        # Only the trailing partitions advanced in depth and need new digits. A string's last digit
        # overlaps the previous one to avoid reading past the end.
        starts = np.cumsum(sizes) - sizes
        needs_digits = starts >= len(digits)
        digit_offsets = np.repeat(
            np.minimum(depths, ends - DIGIT_BYTES)[needs_digits], sizes[needs_digits]
        )
        digits = np.concatenate(
            [digits, digit_view[offsets[indices[len(digits) :]] + digit_offsets]]
        )

        pivots = np.repeat(
            digits[starts + (rng.random(len(sizes)) * sizes).astype(np.int64)], sizes
        )
        below, above = digits < pivots, digits > pivots
        n_below, n_above = (
            np.add.reduceat(mask, starts, dtype=np.int64) for mask in (below, above)
        )
        unequal = np.concatenate([np.flatnonzero(below), np.flatnonzero(above)])
        indices = np.concatenate([indices[unequal], indices[~(below | above)]])
        digits = digits[unequal]
        base_ranks = np.concatenate(
            [base_ranks, base_ranks + sizes - n_above, base_ranks + n_below]
        )
        sizes = np.concatenate([n_below, n_above, sizes - n_below - n_above])
        depths = np.concatenate([depths, depths, depths + DIGIT_BYTES])
        ends = np.tile(ends, 3)
