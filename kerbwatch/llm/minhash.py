"""Word n-gram sets, MinHash band hashes, and LSH parameter selection for a target recall."""

from __future__ import annotations

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from kerbwatch.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    changes,
    flatten_bytes,
    concat_ranges,
    mix64,
    sliding_byte_windows,
)

# Much larger than the rounding error of a similarity, so that bounds computed in floating point still hold.
_EPSILON = 1e-9


class Banding(NamedTuple):
    """LSH parameters. Two sets become candidates if all ``rows`` MinHash values match in any of ``bands`` bands."""

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity become candidates."""
        return 1 - (1 - similarity**self.rows) ** self.bands


def choose_banding(threshold: float, recall: float, max_hashes: int) -> Banding:
    """Choose the banding with the most rows per band that reaches ``recall`` at ``threshold`` within ``max_hashes`` hashes.

    More rows per band give fewer false positive candidates, but require more bands.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold must lie in (0, 1] and the recall in (0, 1)")
    for rows in range(max_hashes, 0, -1):
        if Banding(max_hashes // rows, rows).recall(threshold) >= recall:
            min_bands = (
                math.log1p(-recall) / math.log1p(-(threshold**rows))
                if threshold < 1
                else 1
            )
            return Banding(math.ceil(min_bands), rows)
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at a similarity of {threshold}"
    )


def compute_ngram_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word n-grams as sorted 64-bit hashes. A shorter text is a single n-gram."""
    word_hashes, word_offsets = _hash_words(*flatten_bytes(texts))
    word_counts = np.diff(word_offsets)
    ngram_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    ngram_starts = concat_ranges(word_offsets[:-1], ngram_counts)
    text_ends = np.repeat(word_offsets[1:], ngram_counts)
    ngrams = np.zeros(len(ngram_starts), np.uint64)
    for step in range(width):
        ngrams = ngrams * GOLDEN_GAMMA + word_hashes.take(
            ngram_starts + step, mode="clip"
        ) * (ngram_starts + step < text_ends)
    ngrams = mix64(ngrams)
    sorted_ngrams = (
        np.sort(ngrams[start:stop])
        for start, stop in pairwise(sizes_to_offsets(ngram_counts).tolist())
    )
    return [values[changes(values)] for values in sorted_ngrams]


def compute_band_hashes(sets: list[np.ndarray], banding: Banding) -> np.ndarray:
    """Return one signed 64-bit hash per set and band. Empty sets get zeros."""
    sizes = np.array([len(values) for values in sets])
    result = np.zeros((len(sets), banding.bands), np.uint64)
    if sizes.any():
        # Multiplying by an odd number permutes the odd 32-bit numbers.
        values = np.concatenate(sets).astype(np.uint32) | np.uint32(1)
        factors = (
            mix64(
                np.arange(1, banding.bands * banding.rows + 1, dtype=np.uint64)
            ).astype(np.uint32)
            | 1
        )
        starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
        permuted = np.empty_like(values)
        minhashes = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
        hashes = np.arange(banding.bands, dtype=np.uint64)[:, None]
        for row in np.reshape(minhashes, (banding.rows, banding.bands, -1)):
            hashes = mix64(hashes * GOLDEN_GAMMA + row)
        result[sizes > 0] = hashes.T
    return result.view(np.int64)


def compute_intersection_sizes(
    left: list[np.ndarray], right: list[np.ndarray], max_cells: int = 1 << 21
) -> np.ndarray:
    """Return the pairwise intersection sizes between the sets in ``left`` and those in ``right``.

    The result is the product of two incidence matrices over the shared values, built in chunks of
    ``max_cells`` entries. If both sides are the same list, the diagonal is left incomplete.
    """
    left_values, left_rows = _sort_by_value(left)
    right_values, right_rows = (
        (left_values, left_rows) if right is left else _sort_by_value(right)
    )
    if right is left:
        shared = left_values[~changes(left_values)]
    else:
        shared = left_values[
            right_values.take(np.searchsorted(right_values, left_values), mode="clip")
            == left_values
        ]
    shared = shared[changes(shared)]

    def build_incidence_matrix(
        values: np.ndarray, rows: np.ndarray, num_rows: int, columns: np.ndarray
    ) -> np.ndarray:
        value_slice = slice(
            np.searchsorted(values, columns[0]),
            np.searchsorted(values, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, values[value_slice])
        is_match = columns[column_indices] == values[value_slice]
        matrix = np.zeros((num_rows, len(columns)), np.float32)
        matrix[rows[value_slice][is_match], column_indices[is_match]] = 1
        return matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = max(1, max_cells // (len(left) + len(right)))
    for columns in (
        shared[start : start + chunk_size]
        for start in range(0, len(shared), chunk_size)
    ):
        left_matrix = build_incidence_matrix(left_values, left_rows, len(left), columns)
        right_matrix = (
            left_matrix
            if right is left
            else build_incidence_matrix(right_values, right_rows, len(right), columns)
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def compute_majority_set(sets: list[np.ndarray]) -> np.ndarray:
    """Return the values present in over half of the sets. For edited copies of a text, this approximates the original's set."""
    values, counts = np.unique(np.concatenate(sets), return_counts=True)
    return values[2 * counts > len(sets)]


def in_core(sets: list[np.ndarray], centre: np.ndarray, threshold: float) -> np.ndarray:
    """Return a mask of the sets so close to ``centre`` that any two have a similarity of at least ``threshold``.

    If two sets together have m missing and e extra values relative to a centre of size n, their
    intersection is at least n - m and their union at most n + e. The similarity reaches the threshold
    t when m + t e <= (1 - t) n, so each set is allowed half of that bound.
    """
    intersection_sizes = np.array(
        [len(np.intersect1d(values, centre, assume_unique=True)) for values in sets]
    )
    missing_counts = len(centre) - intersection_sizes
    extra_counts = np.array([len(values) for values in sets]) - intersection_sizes
    return (
        missing_counts + threshold * extra_counts
        < (1 - threshold - _EPSILON) * len(centre) / 2
    )


def _sort_by_value(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate(sets)
    order = np.argsort(values)
    return (
        values[order],
        np.repeat(np.arange(len(sets)), [len(members) for members in sets])[order],
    )


def _hash_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word in eight-byte chunks, and return the hashes with each text's offset into them."""
    data = np.insert(data, offsets, ord(" "))
    is_whitespace = (data == ord(" ")) | (
        data - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
    )
    word_boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = word_boundaries[::2]
    lengths = word_boundaries[1::2] - word_boundaries[::2]
    byte_windows = sliding_byte_windows(data, "<u8")

    def hash_chunks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        unused_bits = (8 * np.maximum(8 - remaining, 0)).astype(np.uint64)
        return mix64(
            (byte_windows[positions] << unused_bits)
            + remaining.astype(np.uint64) * GOLDEN_GAMMA
        )

    hashes = hash_chunks(starts, lengths)
    if len(long_words := np.flatnonzero(lengths > 8)):
        extra_chunks = (lengths[long_words] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, extra_chunks)
        chunk_hashes = hash_chunks(
            np.repeat(starts[long_words], extra_chunks) + chunk_offsets,
            np.repeat(lengths[long_words], extra_chunks) - chunk_offsets,
        )
        hashes[long_words] += np.add.reduceat(
            chunk_hashes, sizes_to_offsets(extra_chunks)[:-1]
        )
    return hashes, np.searchsorted(starts, offsets + np.arange(len(offsets)))
