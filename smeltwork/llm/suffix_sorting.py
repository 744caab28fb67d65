"""Suffix sorting for one block of a corpus, within a single task.

The difference cover follows Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from __future__ import annotations

import numpy as np

from smeltwork.llm.arrays import run_start_mask, sliding_uint64_view

# A minimum difference cover modulo 32: every residue is the difference of two of these numbers.
COVER_PERIOD = 32
DIFFERENCE_COVER = (1, 2, 3, 4, 8, 12, 20)

_IN_COVER = np.isin(np.arange(2 * COVER_PERIOD) % COVER_PERIOD, DIFFERENCE_COVER)
_COVER_LOOKAHEAD = np.lib.stride_tricks.sliding_window_view(_IN_COVER, COVER_PERIOD)[
    :COVER_PERIOD
]
# Lookup table from the residues of two positions to the offset that moves both into the cover.
_STEP_INTO_COVER = (_COVER_LOOKAHEAD[:, None] & _COVER_LOOKAHEAD[None]).argmax(axis=2)


class _PartialSuffixOrder:
    """Partially sorted suffixes. `opens` marks the start of each tie group, and `tied` lists the unresolved indices."""

    def __init__(self, suffixes: np.ndarray) -> None:
        self.suffixes = suffixes.copy()
        self.opens = np.zeros(len(suffixes) + 1, dtype=bool)
        self.opens[[0, -1]] = True
        self.tied = np.arange(len(suffixes))

    def refine(self, keys: np.ndarray) -> None:
        """Sort each tie group by an additional key. `keys` holds one value per index in `tied`."""
        is_group_start = self.opens[self.tied]
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(group_ids) + 1, dtype=bool)
        needs_sort[group_ids[run_start_mask(keys) & ~is_group_start]] = True
        indices = np.flatnonzero(needs_sort[group_ids])
        sorted_indices = indices[np.argsort(keys[indices])]
        sorted_indices = sorted_indices[
            np.argsort(group_ids[sorted_indices], kind="stable")
        ]
        self.suffixes[self.tied[indices]] = self.suffixes[self.tied[sorted_indices]]
        self.opens[self.tied[indices]] |= run_start_mask(keys[sorted_indices])
        self.tied = self.tied[~(self.opens[self.tied] & self.opens[self.tied + 1])]


def _rank_at(ranks: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Look up ranks by position. Positions past the end get decreasing ranks, so shorter suffixes sort first."""
    return np.where(
        positions < len(ranks),
        ranks.take(positions, mode="clip"),
        len(ranks) - 1 - positions,
    )


def _finish_by_prefix_doubling(
    order: _PartialSuffixOrder, size: int, prefix_len: int
) -> np.ndarray:
    """Finish sorting suffixes already ordered by their first `prefix_len` symbols, and return the ranks by position."""
    ranks = np.zeros(size, dtype=np.int32)
    indices = np.arange(len(order.suffixes))
    while len(indices):
        ranks[order.suffixes[indices]] = np.maximum.accumulate(
            indices * order.opens[indices]
        )
        indices = order.tied
        order.refine(_rank_at(ranks, order.suffixes[indices] + prefix_len))
        prefix_len *= 2
    return ranks


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of non-negative integers, in lexicographic order."""
    bits = int(symbols.max(initial=1)).bit_length()
    prefix_len = 63 // bits
    padded = np.concatenate([symbols, np.zeros(prefix_len, dtype=np.int64)])
    order = _PartialSuffixOrder(np.arange(len(symbols)))
    order.refine(
        sum(
            padded[k : k + len(symbols)] << bits * (prefix_len - 1 - k)
            for k in range(prefix_len)
        )
    )
    _finish_by_prefix_doubling(order, len(symbols), prefix_len)
    return order.suffixes


def sort_bucket(data: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Sort the given suffixes of a byte array lexicographically.

    The sample of suffixes that start in the difference cover is ranked first. The bucket is then sorted by its first
    `COVER_PERIOD` bytes only. Remaining ties are resolved by a quicksort that partitions all tie groups at once. It
    compares two suffixes in constant time, however long their common prefix, by advancing both to sampled positions.
    """
    sort_keys = sliding_uint64_view(
        np.concatenate([data, np.zeros(COVER_PERIOD + 8, dtype=np.uint8)]), ">"
    )

    def sort_by_prefix(starts: np.ndarray) -> _PartialSuffixOrder:
        order = _PartialSuffixOrder(starts)
        for depth in range(0, COVER_PERIOD, 8):
            order.refine(
                sort_keys[order.suffixes[order.tied] + depth].astype(np.uint64)
            )
        return order

    sample = np.flatnonzero(np.resize(_IN_COVER, len(data)))
    sample_ranks = _finish_by_prefix_doubling(
        sort_by_prefix(sample), len(data), COVER_PERIOD
    )

    bucket = sort_by_prefix(suffixes)
    rng = np.random.default_rng(0)
    while len(bucket.tied):
        tied = bucket.suffixes[bucket.tied]
        group_starts = np.flatnonzero(bucket.opens[bucket.tied])
        group_sizes = np.diff(group_starts, append=len(tied))
        pivots = np.repeat(tied[group_starts + rng.integers(group_sizes)], group_sizes)
        step = _STEP_INTO_COVER[tied % COVER_PERIOD, pivots % COVER_PERIOD]
        bucket.refine(
            np.sign(
                _rank_at(sample_ranks, tied + step)
                - _rank_at(sample_ranks, pivots + step)
            )
        )
    return bucket.suffixes
