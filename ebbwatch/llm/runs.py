"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

import numpy as np


def bounds_from_lengths(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the final end offset."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=bounds[1:])
    return bounds


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sequence_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    bounds = bounds_from_lengths(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or 0 for an empty sequence."""
    sums = np.zeros((len(bounds) - 1, *values.shape[1:]), values.dtype)
    non_empty = bounds[1:] > bounds[:-1]
    sums[non_empty] = np.add.reduceat(values, bounds[:-1][non_empty])
    return sums


def coverage_mask(
    starts: np.ndarray | list[int], stops: np.ndarray | list[int], size: int
) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by at least one half-open range."""
    start_counts, stop_counts = (
        np.bincount(np.asarray(offsets, np.int64), minlength=size + 1)
        for offsets in (starts, stops)
    )
    return np.cumsum(start_counts - stop_counts)[:size] > 0


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
