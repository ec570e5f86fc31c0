"""Blockwise suffix sorting with a difference cover, for the text within a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Only a sample of
the suffixes is ranked up front: those whose position modulo the period is in the cover. For any two
positions, some shift smaller than the period maps both into the sample. Suffixes that tie on their
first period of bytes can therefore be ordered by comparing two ranks, regardless of the length of
their common prefix. The suffix array is built one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from dishledger.llm.workers import run_starts

# Every residue modulo 32 is the difference of two elements of the cover.
PERIOD = 32
DIFFERENCE_COVER = np.array([0, 1, 2, 3, 7, 11, 19])

_BUCKET_SUFFIXES = 1 << 14

_sampled_after = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
_SHIFTS = (_sampled_after[:, None] & _sampled_after).argmax(axis=2)
_COVER_INDEX = np.cumsum(_sampled_after[0]) - 1


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes (at least two periods)."""

    def __init__(self, text: np.ndarray, depth: int) -> None:
        self._text = np.concatenate([text, np.zeros(2 * PERIOD, np.uint8)])
        ranked_periods = depth // PERIOD - 1
        self._heads = self._strings(0, PERIOD)
        self._tails = self._strings(ranked_periods * PERIOD, depth)
        self._ranks = self._rank_sample(len(text), ranked_periods)

    def buckets(self, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Iterate over the suffix array of ``starts`` one bucket at a time.

        Each bucket comes with a mask of the suffixes that differ from their predecessor.
        """
        prefixes = np.ndarray(len(self._text) - 7, ">u8", self._text, strides=1)[starts]
        order = np.argsort(prefixes := prefixes.astype(np.uint64))
        prefixes = prefixes[order]
        boundaries = prefixes.searchsorted(np.unique(prefixes[::_BUCKET_SUFFIXES]))
        return map(self._sort_bucket, np.split(starts[order], boundaries)[1:])

    def _strings(self, start: int, end: int) -> np.ndarray:
        """Return a view of each suffix's bytes from ``start`` to ``end``."""
        count = len(self._text) - end + 1
        return np.ndarray(count, f"S{end - start}", self._text, offset=start, strides=1)

    def _rank_sample(self, length: int, periods: int) -> np.ndarray:
        """Rank the sampled suffixes by their first ``periods`` periods, using prefix doubling."""
        sample = np.add.outer(np.arange(0, length, PERIOD), DIFFERENCE_COVER).ravel()
        ranks = np.unique_inverse(self._heads[sample]).inverse_indices
        ranked_periods = 1
        while ranked_periods < periods:
            step = min(ranked_periods, periods - ranked_periods)
            shifted_ranks = np.roll(ranks, -step * len(DIFFERENCE_COVER))
            ranks = np.unique_inverse(
                ranks * len(ranks) + shifted_ranks
            ).inverse_indices
            ranked_periods += step
        return ranks

    def _sort_bucket(self, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sort by the first period, then break ties with a vectorized three-way quicksort."""
        starts = starts[np.argsort(self._heads[starts], kind="stable")]
        is_group_start = run_starts(self._heads[starts])
        tied = np.flatnonzero(~_is_singleton(is_group_start))
        rng = np.random.default_rng(0)
        while len(tied):
            group_ids = np.cumsum(is_group_start[tied]) - 1
            pivots = tied[is_group_start[tied]] + rng.integers(np.bincount(group_ids))
            comparison = self._compare_tied(starts[tied], starts[pivots][group_ids])
            order = np.argsort(3 * group_ids + comparison, kind="stable")
            starts[tied], comparison = starts[tied][order], comparison[order]
            is_group_start[tied] = run_starts(group_ids, comparison)
            tied = tied[(comparison != 0) & ~_is_singleton(is_group_start[tied])]
        return starts, is_group_start

    def _compare_tied(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first period, returning -1, 0 or 1."""

        def get_rank(positions: np.ndarray) -> np.ndarray:
            return self._ranks[
                positions // PERIOD * len(DIFFERENCE_COVER)
                + _COVER_INDEX[positions % PERIOD]
            ]

        shift = _SHIFTS[left % PERIOD, right % PERIOD]
        comparison = np.sign(get_rank(left + shift) - get_rank(right + shift))
        # Ranks stop up to two periods short of the depth so that no shift exceeds it. Break the
        # remaining ties on the tail bytes.
        tied = np.flatnonzero((comparison == 0) & (left != right))
        left_tails = self._tails[left[tied]]
        right_tails = self._tails[right[tied]]
        comparison[tied] = (left_tails > right_tails).astype(int) - (
            left_tails < right_tails
        )
        return comparison


def _is_singleton(is_group_start: np.ndarray) -> np.ndarray:
    return is_group_start & np.append(is_group_start[1:], True)
