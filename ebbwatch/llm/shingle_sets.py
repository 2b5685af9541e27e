"""Word shingle sets and their exact Jaccard similarity."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa

from ebbwatch.llm.runs import mix64, sequence_indices, run_bounds, run_sums
from ebbwatch.llm.words import Words, shingles

Numbers = TypeVar("Numbers")

_CELLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Similarity:
    """Near-duplicate criterion: Jaccard similarity of at least ``threshold`` between ``width``-word shingle sets.

    The methods use integer arithmetic and accept either arrays or columns.
    """

    width: int = 5
    threshold: float = 0.75

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must lie in (0, 1]"
            )

    def covers(self, count: Numbers, total: Numbers) -> Numbers:
        """Check whether ``count / total`` meets the threshold."""
        ratio = Fraction(round(self.threshold * 10**6), 10**6)
        return count * ratio.denominator >= total * ratio.numerator

    def reached(self, overlap: Numbers, size: Numbers, other_size: Numbers) -> Numbers:
        """Check whether two sets that share ``overlap`` elements meet the Jaccard threshold."""
        return self.covers(overlap, size + other_size - overlap)


class ShingleSets:
    """The distinct shingles of several word spans, stored in one flat array as 64-bit hashes sorted per span."""

    def __init__(self, words: Words, first: np.ndarray, counts: np.ndarray, width: int):
        set_ids, starts, stops = shingles(first, counts, width)
        hashes = words.hashes(starts, stops)
        set_bounds = run_bounds(set_ids)
        for start, stop in pairwise(set_bounds.tolist()):
            hashes[start:stop].sort()
        is_distinct = hashes != np.roll(hashes, 1)
        is_distinct[set_bounds[:-1]] = True
        self.hashes = hashes[is_distinct]
        self.bounds = np.searchsorted(set_ids[is_distinct], np.arange(len(counts) + 1))
        self.sizes = np.diff(self.bounds)

    @classmethod
    def of_texts(cls, texts: pa.Array | pa.ChunkedArray, width: int) -> "ShingleSets":
        """Build one shingle set per text, splitting words on ASCII whitespace."""
        words = Words(texts)
        return cls(words, words.bounds[:-1], words.counts, width)

    def __len__(self) -> int:
        return len(self.sizes)

    def fingerprints(self, salt: int = 0) -> np.ndarray:
        """Return a signed 64-bit hash of each set."""
        return run_sums(
            mix64(self.hashes + np.uint64(salt)) if salt else self.hashes, self.bounds
        ).view(np.int64)

    def overlaps(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the intersection size for each pair of sets, using bitmaps of the shingles in two or more sets."""
        if not len(left):
            return np.zeros(0, np.int64)
        _, shingle_ids, frequencies = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        is_shared = frequencies[shingle_ids] > 1
        bit_index = np.cumsum(frequencies > 1)[shingle_ids[is_shared]].astype(np.uint64)
        bitmaps = np.zeros(
            (len(self), np.count_nonzero(frequencies > 1) // 64 + 1), np.uint64
        )
        np.add.at(
            bitmaps,
            (sequence_indices(self.sizes)[is_shared], bit_index // 64),
            np.uint64(1) << bit_index % 64,
        )
        batch_size = _CELLS_PER_BATCH // bitmaps.shape[1] + 1
        batches = (
            slice(start, start + batch_size)
            for start in range(0, len(left), batch_size)
        )
        intersections = (
            bitmaps[left[batch]] & bitmaps[right[batch]] for batch in batches
        )
        return np.concatenate(
            [
                np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
                for bits in intersections
            ]
        )
