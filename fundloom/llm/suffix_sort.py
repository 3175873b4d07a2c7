"""Blockwise suffix sorting with a difference-cover sample.

Only the ranks of the sampled suffixes are stored for the whole text. The suffix array itself is built
and yielded one bucket at a time, and no comparison reads more than one period of the text.
See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007).
"""

from collections.abc import Iterator

import numpy as np

from fundloom.llm.arrays import run_start_mask, sliding_uint64

# A difference cover: every residue modulo the period is a difference of two of these values.
PERIOD = 16
DIFFERENCE_COVER = (0, 1, 2, 5, 8)

# SHIFT[i, j] is the smallest offset that moves both residues into the cover.
STEP_REACHES_COVER = np.isin(
    np.add.outer(range(PERIOD), range(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
SHIFT = np.argmax(STEP_REACHES_COVER[:, None] & STEP_REACHES_COVER[None, :], axis=2)
COVER_INDEX = np.searchsorted(DIFFERENCE_COVER, np.arange(PERIOD))

SUFFIXES_PER_BUCKET = 1 << 17


class SuffixSorter:
    """Sorts the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._size = len(text)
        self._eight = sliding_uint64(text, ">")
        self._ranks = self._rank_sample()

    def buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in consecutive buckets.

        Suffixes with the same eight-byte prefix share a bucket.
        """
        sample = np.sort(self._bytes_at(suffixes[:: max(bucket_size // 64, 1)]))
        splitters = np.unique(sample[64::64])
        bucket_ids = np.searchsorted(splitters, self._bytes_at(suffixes)).astype(
            np.int32
        )
        for bucket in np.flatnonzero(np.bincount(bucket_ids)):
            yield self._break_ties(*self._sort_by_head(suffixes[bucket_ids == bucket]))

    def agree(self, left: np.ndarray, right: np.ndarray, length: int) -> np.ndarray:
        """Return a mask of suffix pairs whose first `length` bytes match. Requires `length` >= 8."""
        matches = np.ones(len(left), bool)
        for offset in [*range(0, length - 8, 8), length - 8]:
            matches[matches] = (
                self._eight[left[matches] + offset]
                == self._eight[right[matches] + offset]
            )
        return matches

    def _bytes_at(self, positions: np.ndarray) -> np.ndarray:
        return self._eight[positions].astype(np.uint64)

    def _sort_by_head(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the suffixes sorted by their first `PERIOD` bytes, and a mask of tie-group starts."""
        suffixes, is_group_start = suffixes.copy(), np.arange(len(suffixes)) == 0
        for offset in range(0, PERIOD, 8):
            tied = _find_tied_indices(is_group_start)
            _refine_groups(
                suffixes, is_group_start, tied, self._bytes_at(suffixes[tied] + offset)
            )
        return suffixes, is_group_start

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling; shifting by whole periods stays within the cover."""
        sample = (
            np.arange(0, self._size + 2 * PERIOD, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        # Ranks past the end are negative and decreasing, so a suffix sorts before any it is a prefix of.
        ranks = self._size - 1 - sample
        suffixes, is_group_start = self._sort_by_head(sample[sample < self._size])
        tied = np.arange(len(suffixes))
        prefix_length = PERIOD
        while True:
            ranks[_sample_index(suffixes[tied])] = np.maximum.accumulate(
                np.where(is_group_start[tied], tied, 0)
            )
            tied = tied[_find_tied_indices(is_group_start[tied])]
            if not len(tied):
                return ranks
            next_positions = suffixes[tied] + prefix_length
            next_ranks = np.where(
                next_positions < self._size,
                ranks.take(_sample_index(next_positions), mode="clip"),
                -next_positions,
            )
            _refine_groups(suffixes, is_group_start, tied, next_ranks)
            prefix_length *= 2

    def _break_ties(
        self, suffixes: np.ndarray, is_group_start: np.ndarray
    ) -> np.ndarray:
        """Quicksort all tie groups at once, using two sample ranks for each pivot comparison."""
        tied = _find_tied_indices(is_group_start)
        rng = np.random.default_rng(0)
        while len(tied):
            members = suffixes[tied]
            group_starts = np.flatnonzero(is_group_start[tied])
            group_sizes = np.diff(group_starts, append=len(tied))
            pivots = np.repeat(
                members[group_starts + rng.integers(group_sizes)], group_sizes
            )
            shift = SHIFT[members % PERIOD, pivots % PERIOD]
            member_ranks = self._ranks[_sample_index(members + shift)]
            pivot_ranks = self._ranks[_sample_index(pivots + shift)]
            _refine_groups(
                suffixes, is_group_start, tied, np.sign(member_ranks - pivot_ranks)
            )
            tied = tied[_find_tied_indices(is_group_start[tied])]
        return suffixes


def _sample_index(positions: np.ndarray) -> np.ndarray:
    return positions // PERIOD * len(DIFFERENCE_COVER) + COVER_INDEX[positions % PERIOD]


def _find_tied_indices(is_group_start: np.ndarray) -> np.ndarray:
    """Return the indices that belong to groups with at least two members."""
    return np.flatnonzero(~(is_group_start & np.append(is_group_start[1:], True)))


def _refine_groups(
    suffixes: np.ndarray, is_group_start: np.ndarray, tied: np.ndarray, keys: np.ndarray
) -> None:
    """Sort each group at the `tied` indices by `keys` in place, splitting it where the key changes."""
    key_order = np.argsort(keys)
    # Sorting group and rank packed into one integer is much faster than a stable sort by group.
    order = key_order[
        np.sort(np.cumsum(is_group_start[tied])[key_order] << 32 | np.arange(len(tied)))
        & 0xFFFFFFFF
    ]
    suffixes[tied] = suffixes[tied[order]]
    is_group_start[tied] |= run_start_mask(keys[order])
