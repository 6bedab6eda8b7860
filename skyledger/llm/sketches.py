"""Fast similarity sketching (Dahlgaard, Knudsen and Thorup, FOCS 2017), a MinHash variant, with LSH banding."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from skyledger.llm.ragged import GOLDEN_GAMMA, RaggedArray, mix64, shingles

_UNFILLED = np.iinfo(np.uint64).max
_ROUND_BITS = 12

# Deduplicate set elements at this round, when few rows remain. Doing so for all rows is too expensive.
_LATE_ROUND = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """MinHash LSH settings. Two texts match if their shingle sets have Jaccard similarity of at least ``threshold``.

    ``units`` tokenizes texts into words or characters, and a shingle spans ``width`` tokens. Two texts are a
    candidate pair if their sketches agree in all ``rows`` coordinates of at least one of the ``bands``.
    """

    units: Callable[[list[str]], RaggedArray]
    width: int
    threshold: float
    bands: int
    rows: int

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")
        if (
            min(self.width, self.bands, self.rows) < 1
            or 2 * self.bands * self.rows >= 1 << _ROUND_BITS
        ):
            raise ValueError(
                "width, bands and rows must be positive, and bands times rows below 2048"
            )

    def shingles(self, texts: list[str]) -> RaggedArray:
        """Return the 64-bit shingle hashes of each text, including duplicates."""
        return shingles(self.units(texts), self.width)

    def buckets(self, sets: RaggedArray) -> RaggedArray:
        """Return one LSH bucket key per band for each set. Empty sets get no buckets."""
        non_empty = sets.lengths() > 0
        sketches = compute_sketches(sets.keep_rows(non_empty), self.bands * self.rows)
        salted = mix64(sketches + mix64(np.arange(sketches.shape[1], dtype=np.uint64)))
        keys = salted.reshape(-1, self.rows) @ np.ones(self.rows, np.uint64)
        return RaggedArray(
            keys, np.concatenate(([0], np.cumsum(non_empty))) * self.bands
        )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as an integer ratio, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that a pair with this similarity shares no bucket, assuming independent bands."""
        return (1 - jaccard**self.rows) ** self.bands


def compute_sketches(sets: RaggedArray, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` coordinates for each non-empty set.

    Two sets agree in each coordinate with probability equal to their Jaccard similarity. Each round
    hashes every element to a bin and a value. A bin keeps the minimum value from the earliest round
    that hit it, and a set is finished once all its bins are filled. The last ``size`` rounds send all
    elements to each bin in turn, so no bin stays empty. The fraction of matching coordinates obeys
    Chernoff bounds even for tiny sets, at a cost of about ``len(set) + size * log(size)`` hashes.
    """
    sketches = np.full((len(sets.offsets) - 1, size), _UNFILLED, np.uint64)
    active_rows = np.arange(len(sketches))
    start_round = 0
    while len(sets.values):
        end_round = (
            min(max(2 * start_round, 1), size) if start_round < size else 2 * size
        )
        rounds = np.arange(start_round, end_round, dtype=np.uint64)[:, None]
        hashes = mix64(sets.values + mix64(rounds * GOLDEN_GAMMA))
        bins = (
            (hashes & 0xFFFFFFFF) * size >> 32 if start_round < size else rounds - size
        )
        cells = np.repeat(active_rows * size, sets.lengths()) + bins.view(np.int64)
        np.minimum.at(
            sketches.ravel(),
            cells.ravel(),
            (rounds << 64 - _ROUND_BITS | hashes >> _ROUND_BITS).ravel(),
        )

        unfinished = sketches[active_rows].max(axis=1) == _UNFILLED
        active_rows = active_rows[unfinished]
        sets = sets.keep_rows(unfinished)
        start_round = end_round
        if start_round == _LATE_ROUND:
            sets = sets.as_sets()
    return sketches
