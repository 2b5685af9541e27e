"""Splitting a block of texts into words and hashing stretches of them, without a Python step per word."""

import string
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from ebbwatch.llm.runs import (
    bounds_from_lengths,
    mix64,
    sequence_indices,
    concat_ranges,
    run_bounds,
    run_sums,
)
from ebbwatch.models.arrays import model_udf

BLOCK_BYTES = 2**20

_SPACE = ord(" ")
_HASH_BASE = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def _make_split_table(separators: bytes) -> bytes:
    capitals = string.ascii_uppercase.encode()
    return bytes.maketrans(
        capitals + separators, capitals.lower() + b" " * len(separators)
    )


# Two ways to find words. Both lower-case A to Z and leave every character beyond ASCII inside its word.
SPLIT_ON_WHITESPACE = _make_split_table(string.whitespace.encode())
SPLIT_ON_PUNCTUATION = _make_split_table(
    bytes(code for code in range(128) if not chr(code).isalnum())
)


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Cut texts into blocks of about ``block_bytes``, which bounds a task's working memory. No text is divided."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return [
        slice(*ends)
        for ends in pairwise(
            run_bounds(bounds_from_lengths(sizes)[:-1] // block_bytes).tolist()
        )
    ]


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in blocks that hold about ``block_bytes`` in their column ``text``."""
    return (
        batch[rows]
        for batch in batches
        for rows in block_slices(batch["text"], block_bytes)
    )


def text_udf(
    result_type: str, block_bytes: int = BLOCK_BYTES
) -> Callable[[Callable], Callable[..., Column]]:
    """Make a column function from a function of a block of texts and the same rows of any further columns."""

    def wrap(function: Callable[..., pa.Array]) -> Callable[..., Column]:
        def by_block(*columns: pa.Array) -> pa.Array:
            parts = block_slices(columns[0], block_bytes) or [slice(0, 0)]
            return pa.concat_arrays(
                [function(*(column[rows] for column in columns)) for rows in parts]
            )

        by_block.__name__ = function.__name__
        return model_udf(result_type)(by_block)

    return wrap


class Words:
    """The words of a block of texts, numbered through the block. A null text has none.

    Text ``t`` starts at byte ``origins[t]`` of ``raw`` and holds the words ``bounds[t]`` to ``bounds[t + 1]``.
    Word ``w`` is ``raw[starts[w]:stops[w]]``.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, splitting: bytes = SPLIT_ON_WHITESPACE
    ):
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.raw = b"\n".join([b"", *encoded, b" " * 8])
        self.origins = 1 + bounds_from_lengths([len(text) + 1 for text in encoded])
        self._normal = np.frombuffer(self.raw.translate(splitting), np.uint8)
        self._inside = self._normal != _SPACE
        edges = np.flatnonzero(self._inside[1:] != self._inside[:-1])
        self.starts = edges[::2] + 1
        self.stops = edges[1::2] + 1
        self.bounds = np.searchsorted(self.starts, self.origins)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def spellings(self) -> pa.Array:
        """Every word as normalised bytes."""
        buffers = [
            None,
            pa.py_buffer(bounds_from_lengths(self.stops - self.starts)),
            pa.py_buffer(self._normal[self._inside]),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def normalised(self) -> tuple[bytes, np.ndarray]:
        """All words with one space after each, and their bounds in those bytes."""
        return self._normal[
            self._inside | np.roll(self._inside, 1)
        ].tobytes(), bounds_from_lengths(self.stops - self.starts + 1)

    def line_bounds(self) -> np.ndarray:
        """The first word of every line that has one, followed by the number of words."""
        breaks = np.flatnonzero(np.frombuffer(self.raw, np.uint8) == ord("\n"))
        return np.unique(np.searchsorted(self.starts, breaks))

    def hashes(self, first: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """A 64-bit hash of each stretch of words. It depends on the words and their order, not on their place."""
        sums, inverse_powers = self._rolling
        return mix64((sums[stop] - sums[first]) * inverse_powers[first])

    @cached_property
    def _rolling(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverses = (
            np.full(len(self), base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )
        sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(self._word_hashes() * powers, out=sums[1:])
        return sums, inverses

    def _word_hashes(self) -> np.ndarray:
        """Hash words eight bytes at a time, each piece together with its distance from the word's end."""
        pieces = (self.stops - self.starts + 7) // 8
        bounds = bounds_from_lengths(pieces)
        places = np.repeat(self.starts - 8 * bounds[:-1], pieces) + 8 * np.arange(
            bounds[-1]
        )
        left = np.repeat(self.stops, pieces) - places
        eights = np.ndarray(len(self._normal) - 7, "<u8", self._normal, strides=(1,))
        content = eights[places] & _LOW_BYTE_MASKS[np.minimum(left, 8)]
        return run_sums(mix64(mix64(content) + left.view(np.uint64)), bounds)


def windows(
    first: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Every ``width`` consecutive words inside the given stretches, as the stretch's number and the first word."""
    fitting = np.maximum(counts - width + 1, 0)
    return sequence_indices(fitting), concat_ranges(first, fitting)


def shingles(
    first: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Like :func:`windows`, with each one's stop. A stretch of fewer words, but not none, is one shingle."""
    fitting = np.maximum(counts - width + 1, counts > 0)
    starts = concat_ranges(first, fitting)
    return (
        sequence_indices(fitting),
        starts,
        starts + np.repeat(np.minimum(counts, width), fitting),
    )
