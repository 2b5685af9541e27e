"""Batched isolation forest fitting and scoring for many short series within one task.

When a series is no longer than the sample size, every tree uses all of its rows, so their depths are known as soon
as the trees are grown. Each series reads the same random stream at its own offset, so its scores exactly match those
from running :func:`~ebbwatch.models.isolation_trees.grow_trees` on that series alone.
"""

from itertools import count

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ebbwatch.models.isolation_trees import expected_path_length


class RandomBuffer:
    """Lazily buffers a random generator's output so that it can be read repeatedly."""

    def __init__(self, rng: np.random.Generator):
        self._random, self._known = rng, np.empty(0)

    def at(self, offsets: np.ndarray, width: int) -> np.ndarray:
        """Return ``width`` consecutive random numbers starting at each offset."""
        if (required_size := offsets.max(initial=0) + width) > len(self._known):
            self._known = np.append(
                self._known, self._random.random(2 * required_size - len(self._known))
            )
        return sliding_window_view(self._known, width)[offsets]


def score_series_batch(
    values: np.ndarray,
    lengths: np.ndarray,
    feature_mask: np.ndarray,
    rng_buffer: RandomBuffer,
) -> np.ndarray:
    """Score each row of the concatenated series, restricting each tree to its columns in ``feature_mask``."""
    sampler = _BatchSplitSampler(values, lengths, feature_mask, rng_buffer)
    n_trees = len(feature_mask)
    sizes = lengths.repeat(n_trees)
    tree_ids = np.arange(len(lengths) * n_trees)
    rows = np.arange(sizes.sum()) + (
        _start_offsets(lengths).repeat(n_trees) - _start_offsets(sizes)
    ).repeat(sizes)
    totals = np.zeros(len(values))
    path_lengths = expected_path_length(np.arange(lengths.max() + 1))
    for depth in count():
        is_split, goes_right = sampler.split(rows, sizes, tree_ids, depth)
        active = is_split.repeat(sizes)
        leaf_sizes = sizes[~is_split]
        totals += np.bincount(
            rows[~active],
            (depth + path_lengths[leaf_sizes]).repeat(leaf_sizes),
            len(totals),
        )
        if not is_split.any():
            break
        sizes = sizes[is_split]
        tree_ids = tree_ids[is_split]
        child = (
            np.arange(0, 2 * len(sizes), 2, np.min_scalar_type(2 * len(sizes))).repeat(
                sizes
            )
            + goes_right[active]
        )
        rows = rows[active].take(child.argsort(kind="stable"))
        sizes = np.bincount(child)
        tree_ids = tree_ids.repeat(2)
    expected_totals = n_trees * path_lengths[lengths].repeat(lengths)
    return -np.exp2(
        -np.divide(
            totals, expected_totals, out=np.ones(len(totals)), where=expected_totals > 0
        )
    )


class _BatchSplitSampler:
    """Samples splits for all trees, numbered consecutively across series. Non-constant columns are ordered first."""

    def __init__(
        self,
        values: np.ndarray,
        lengths: np.ndarray,
        feature_mask: np.ndarray,
        rng_buffer: RandomBuffer,
    ):
        is_varying = _varying_columns(values, lengths)
        self._n_varying = is_varying.sum(axis=1)
        self._n_trees = len(feature_mask)
        self._width = max(self._n_varying.max(), 1)
        columns = (~is_varying).argsort(axis=1, kind="stable")[:, : self._width]
        self._values = np.take_along_axis(
            values, columns.repeat(lengths, axis=0), axis=1
        )
        is_valid = (
            feature_mask.T[columns]
            & np.take_along_axis(is_varying, columns, axis=1)[:, :, None]
        )
        self._allowed = is_valid.transpose(0, 2, 1).reshape(-1, self._width)
        self._choices = np.flatnonzero(self._allowed)
        self._n_allowed = is_valid.sum(axis=1).ravel()
        self._max_depth = np.ceil(np.log2(lengths))
        self._draws = rng_buffer
        self._drawn = np.zeros(len(lengths), int)

    def split(
        self, rows: np.ndarray, sizes: np.ndarray, tree_ids: np.ndarray, depth: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return boolean masks of the nodes that split at this depth and the rows that go right."""
        series_ids = tree_ids // self._n_trees
        n_allowed = self._n_allowed[tree_ids]
        can_grow = depth < self._max_depth[series_ids]
        can_split = (sizes > 1) & (n_allowed > 0) & can_grow
        if not can_split.any():
            return can_split, np.zeros(len(rows), bool)
        choice_idx = _start_offsets(self._n_allowed)[tree_ids] + (
            self._draw(series_ids) * n_allowed
        ).astype(int)
        values, low, high = self._read(
            rows, sizes, self._choices.take(choice_idx, mode="clip") % self._width
        )

        retry = (sizes > 1) & ((low == high) | (n_allowed == 0)) & can_grow
        if len(nodes := np.flatnonzero(retry)):
            idx = np.flatnonzero(retry.repeat(sizes))
            is_valid = self._allowed[tree_ids[nodes]] & _varying_columns(
                self._values.take(rows[idx], axis=0), sizes[nodes]
            )
            priorities = is_valid + self._draws.at(
                self._places(series_ids[nodes], self._n_varying), self._width
            )
            values[idx], low[nodes], high[nodes] = self._read(
                rows[idx], sizes[nodes], priorities.argmax(axis=1)
            )
            can_split[nodes] = is_valid.any(axis=1)

        is_split = can_split & (low < high)
        split_value = np.zeros(len(sizes))
        nodes = np.flatnonzero(is_split)
        low = low[nodes]
        high = high[nodes]
        fraction = self._draw(series_ids[nodes])
        split_value[nodes] = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        return is_split, values > split_value.repeat(sizes)

    def _read(
        self, rows: np.ndarray, sizes: np.ndarray, cols: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each row's value in its node's split column, and each node's minimum and maximum."""
        values = self._values.take(rows * self._width + cols.repeat(sizes), mode="wrap")
        offsets = _start_offsets(sizes)
        return (
            values,
            np.minimum.reduceat(values, offsets),
            np.maximum.reduceat(values, offsets),
        )

    def _draw(self, series_ids: np.ndarray) -> np.ndarray:
        return self._draws.at(self._places(series_ids, np.ones_like(self._drawn)), 1)[
            :, 0
        ]

    def _places(self, series_ids: np.ndarray, draws_per_node: np.ndarray) -> np.ndarray:
        """Reserve random numbers for each node and return their buffer offsets. ``series_ids`` must be ascending."""
        consumed = (
            np.bincount(series_ids, minlength=len(draws_per_node)) * draws_per_node
        )
        offsets = (
            _start_offsets(draws_per_node[series_ids])
            + (self._drawn - _start_offsets(consumed))[series_ids]
        )
        self._drawn += consumed
        return offsets


def _varying_columns(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the non-constant columns in each segment of rows. Columns are reduced eight at a time."""
    n_features = values.shape[1]
    offsets = _start_offsets(sizes)
    changes = np.zeros((len(values), -(-n_features // 8) * 8), bool)
    changes[1:, :n_features] = values[1:] != values[:-1]
    changes[offsets] = False
    return np.bitwise_or.reduceat(changes.view(np.uint64), offsets).view(bool)[
        :, :n_features
    ]


def _start_offsets(sizes: np.ndarray) -> np.ndarray:
    return sizes.cumsum() - sizes
