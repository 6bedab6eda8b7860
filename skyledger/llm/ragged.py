"""Ragged arrays: variable-length rows stored in one flat array, for vectorized processing of blocks of texts."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """Variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths())

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        ]

    def keep_rows(self, mask: np.ndarray) -> RaggedArray:
        lengths = self.lengths()
        return RaggedArray(
            self.values[np.repeat(mask, lengths)], lengths_to_offsets(lengths[mask])
        )

    def keep_values(self, mask: np.ndarray) -> RaggedArray:
        indices = np.flatnonzero(mask)
        return RaggedArray(self.values[indices], np.searchsorted(indices, self.offsets))

    def as_sets(self) -> RaggedArray:
        """Return a copy with each row sorted and deduplicated."""
        sorted_array = RaggedArray(self.values.copy(), self.offsets)
        for row in sorted_array.rows():
            row.sort()
        is_first = run_start_mask(sorted_array.values)
        is_first[self.offsets[:-1][self.lengths() > 0]] = True
        return sorted_array.keep_values(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert rows of 64-bit values to an Arrow list array matching Spark's ``array<bigint>``."""
        return pa.ListArray.from_arrays(
            self.offsets.astype(np.int32), self.values.view(np.int64)
        )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def duplicate_mask(sorted_values: np.ndarray) -> np.ndarray:
    """Return a mask marking the values that occur more than once in a sorted array."""
    is_run_start = run_start_mask(sorted_values)
    return ~(is_run_start & np.roll(is_run_start, -1))


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit values."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> 30
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values starting at each index, zero-padding past the end."""
    hashes = values.astype(np.uint64)
    for shift in range(1, width):
        hashes *= GOLDEN_GAMMA
        hashes[:-shift] += values[shift:]
    return hashes


def shingles(sequences: RaggedArray, width: int) -> RaggedArray:
    """Hash each row's shingles of ``width`` values. Shorter rows yield one shingle and empty rows yield none."""
    starts = sequences.offsets[:-1]
    lengths = sequences.lengths()
    hashes = window_hashes(sequences.values, width)
    is_shingle_start = np.ones(len(hashes), bool)
    for shift in range(1, width):
        is_shingle_start[sequences.offsets[1:][lengths > shift] - shift] = False
    for length in np.unique(lengths[(lengths > 0) & (lengths < width)]).tolist():
        short_row_starts = starts[lengths == length]
        values = sequences.values[short_row_starts[:, None] + np.arange(length)].ravel()
        hashes[short_row_starts] = window_hashes(values, length)[::length]
    return RaggedArray(
        hashes[is_shingle_start],
        lengths_to_offsets(np.maximum(lengths - width + 1, lengths > 0)),
    )
