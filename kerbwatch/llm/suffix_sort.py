"""Blockwise suffix sorting with a difference-cover sample, for the text within a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting", 2007. Only suffixes
that start at a residue in the cover are ranked up front. For any two suffixes, a common shift of
less than one period moves both to sampled positions, so a comparison takes constant time regardless
of their common prefix length. The remaining suffixes are then sorted one bucket at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from kerbwatch.llm.arrays import changes, sliding_byte_windows

# A perfect difference set: every residue modulo 21 is the difference of two of these.
PERIOD = 21
DIFFERENCE_COVER = (0, 1, 6, 8, 18)
BUCKET_SUFFIXES = 1 << 15

_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, DIFFERENCE_COVER
)
# For each pair of residues, the smallest shift that maps both into the cover.
_SHIFT = (_COVERED[:, None, :] & _COVERED[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of ``text`` by their first ``depth`` bytes. ``depth`` must be at least ``PERIOD``."""

    def __init__(self, text: np.ndarray, depth: int):
        self._text = text
        self._span = depth - PERIOD + 1
        self._heads = sliding_byte_windows(text, f"S{PERIOD - 1}")
        self._ranks = self._sample_ranks()

    def buckets(
        self, suffixes: np.ndarray, size: int = BUCKET_SUFFIXES
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the sorted ``suffixes`` bucket by bucket, with a mask of entries that differ from their predecessor.

        Each bucket covers a range of two-byte prefixes and holds about ``size`` suffixes.
        """
        bucket_keys = sliding_byte_windows(self._text, ">u2")[suffixes].astype(
            np.uint16
        )
        suffixes = suffixes[np.argsort(bucket_keys, kind="stable")]
        end_offsets = np.cumsum(np.bincount(bucket_keys))
        for bucket in np.split(suffixes, end_offsets[changes(end_offsets // size)]):
            prefixes = self._heads[bucket]
            order = np.argsort(prefixes, kind="stable")
            yield self._break_ties(bucket[order], changes(prefixes[order]))

    def _sample_ranks(self) -> np.ndarray:
        """Rank the sampled positions by their next ``_span`` bytes, using prefix doubling in whole periods."""
        positions = np.add.outer(
            np.arange(0, len(self._text), PERIOD), DIFFERENCE_COVER
        ).ravel()
        positions = positions[positions < len(self._text)]
        prefix_length = min(self._span, PERIOD + self._span % PERIOD)
        ranks = _dense_ranks(
            sliding_byte_windows(self._text, f"S{prefix_length}")[positions]
        )
        while prefix_length < self._span:
            periods = min(prefix_length, self._span - prefix_length) // PERIOD
            shifted_ranks = ranks[periods * len(DIFFERENCE_COVER) :]
            rank_pairs = ranks << 32
            rank_pairs[: len(shifted_ranks)] |= shifted_ranks
            ranks = _dense_ranks(rank_pairs)
            prefix_length = prefix_length + periods * PERIOD
        ranks_by_position = np.zeros(len(self._text), np.int32)
        ranks_by_position[positions] = ranks
        return ranks_by_position

    def _break_ties(
        self, suffixes: np.ndarray, is_run_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Sort each run of suffixes with equal prefixes, using a three-way quicksort vectorized across runs."""
        tied = np.flatnonzero(in_duplicate_run(is_run_start))
        while len(tied):
            tied_suffixes = suffixes[tied]
            run_starts = np.flatnonzero(is_run_start[tied])
            run_ids = np.cumsum(is_run_start[tied]) - 1
            pivots = tied_suffixes[
                run_starts + np.diff(run_starts, append=len(tied)) // 2
            ]
            comparison = self._compare(tied_suffixes, pivots[run_ids])
            order = np.argsort(sort_keys := 3 * run_ids + comparison, kind="stable")
            suffixes[tied], is_run_start[tied] = tied_suffixes[order], changes(
                sort_keys[order]
            )
            tied = tied[(comparison[order] != 0) & in_duplicate_run(is_run_start[tied])]
        return suffixes, is_run_start

    def _compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare suffixes with equal prefixes by sample rank, then by trailing bytes. Return -1, 0 or 1 per pair."""
        shift = _SHIFT[left % PERIOD, right % PERIOD]
        comparison = np.sign(self._ranks[left + shift] - self._ranks[right + shift])
        tied = np.flatnonzero((comparison == 0) & (left != right))
        left_tails = self._heads[left[tied] + self._span]
        right_tails = self._heads[right[tied] + self._span]
        differs = left_tails != right_tails
        comparison[tied[differs]] = np.where(
            left_tails[differs] < right_tails[differs], -1, 1
        )
        return comparison


def in_duplicate_run(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the entries in runs of two or more, given a mask of run starts."""
    is_duplicate = ~is_run_start
    is_duplicate[:-1] |= ~is_run_start[1:]
    return is_duplicate


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(changes(keys[order]))
    return ranks
