"""Isolation forest routines that run within one task: growing trees on small samples and scoring rows.

The method is from Liu, Ting and Zhou, "Isolation Forest", ICDM 2008. All trees are processed together, one level
at a time, so the work is a few vectorised operations per level rather than Python code per node.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

LEAF = -1
# Path lengths are rounded to multiples of this, so their sums are exact in any order.
_RESOLUTION = 2.0**-32
_PAIRS_PER_BATCH = 2**15


def expected_path_length(sizes: np.ndarray | int) -> np.ndarray:
    """Return the average path length in a random tree for each sample size."""
    n = np.maximum(sizes, 3)
    estimate = 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n
    return (
        np.round(
            np.where(np.less(sizes, 3), np.subtract(sizes, 1), estimate) / _RESOLUTION
        )
        * _RESOLUTION
    )


@dataclass(frozen=True)
class Nodes:
    """The nodes of several trees as parallel arrays. The right child is at ``left + 1``; a leaf points to itself.

    A row goes right if its value in ``column`` is above ``threshold`` and at most ``ceiling``. The upper bound
    lets a node match a single category code.
    """

    depth: np.ndarray
    size: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    ceiling: np.ndarray | None = None

    def scores(self, values: np.ndarray) -> np.ndarray:
        """Return each row's anomaly score in [-1, 0), where -1 means that every tree isolates it immediately."""
        roots = np.flatnonzero(self.depth == 0)
        path_lengths = self.depth + expected_path_length(self.size)
        batch_size = max(1, _PAIRS_PER_BATCH // len(roots))
        totals = np.empty(len(values))
        for start in range(0, len(values), batch_size):
            *_, leaves = self._descend(roots, values[start : start + batch_size])
            totals[start : start + batch_size] = path_lengths[leaves].sum(axis=0)
        expected_total = len(roots) * expected_path_length(self.size[roots[0]])
        return (
            -np.exp2(-totals / expected_total)
            if expected_total
            else np.full(len(values), -0.5)
        )

    def credits(self, values: np.ndarray) -> np.ndarray:
        """Return feature contributions by row and column, as the mean reduction in path length per tree.

        An even split halves a node and contributes 0. A split that leaves the row in an eighth of the node equals
        three even splits and contributes 2; one that leaves it in the larger child contributes a negative amount.
        """
        roots = np.flatnonzero(self.depth == 0)
        contributions = np.zeros(values.shape)
        for parent, child in pairwise(self._descend(roots, values)):
            levels_saved = np.where(
                child == parent, 0, np.log2(self.size[parent] / self.size[child]) - 1
            )
            np.add.at(
                contributions,
                (np.arange(len(values)), self.column[parent]),
                levels_saved,
            )
        return contributions / len(roots)

    def _descend(self, roots: np.ndarray, values: np.ndarray) -> Iterator[np.ndarray]:
        """Traverse the trees level by level, yielding each row's current node in each tree."""
        flat_values = values.ravel()
        row_offsets = np.arange(len(values)) * values.shape[1]
        node_idx = np.repeat(roots[:, None], len(values), axis=1)
        yield node_idx
        for _ in range(self.depth.max()):
            value = flat_values.take(self.column.take(node_idx) + row_offsets)
            goes_right = value > self.threshold.take(node_idx)
            if self.ceiling is not None:
                goes_right &= value <= self.ceiling.take(node_idx)
            node_idx = self.left.take(node_idx) + goes_right
            yield node_idx


def grow_trees(
    values: np.ndarray,
    samples: np.ndarray,
    feature_mask: np.ndarray,
    rng: np.random.Generator,
) -> Nodes:
    """Grow one tree per row of ``samples``, using those rows of ``values`` and its columns in ``feature_mask``.

    A node splits on a random non-constant column at a uniformly sampled threshold. It becomes a leaf if all
    allowed columns are constant, or if it reaches the depth of a balanced tree over the sample.
    """
    n_trees, sample_size = samples.shape
    rows, sizes, tree_ids = (
        samples.ravel(),
        np.full(n_trees, sample_size),
        np.arange(n_trees),
    )
    sampled_values = values[np.unique(rows)]
    varying_cols = np.flatnonzero(
        sampled_values.min(axis=0) < sampled_values.max(axis=0)
    )
    values = values.take(varying_cols, axis=1)
    sampler = _SplitColumnSampler(values, feature_mask[:, varying_cols], rng)
    max_depth = math.ceil(math.log2(sample_size)) if len(varying_cols) else 0

    levels, offset = [], 0
    for depth in range(max_depth + 1):
        column = np.full(len(sizes), LEAF)
        threshold = np.full(len(sizes), np.nan)
        left = offset + np.arange(len(sizes))
        levels.append((np.full(len(sizes), depth), sizes, column, threshold, left))
        offset += len(sizes)
        if depth == max_depth:
            break
        split_cols, low, high = sampler.choose(rows, sizes, tree_ids)
        is_split = split_cols != LEAF
        if not is_split.any():
            break
        rows = rows[is_split.repeat(sizes)]
        sizes, tree_ids, split_cols, low, high = (
            arr[is_split] for arr in (sizes, tree_ids, split_cols, low, high)
        )
        fraction = rng.random(len(sizes))
        split_value = np.clip(
            low * (1 - fraction) + high * fraction, low, np.nextafter(high, low)
        )
        children = 2 * np.arange(len(sizes))
        column[is_split], threshold[is_split], left[is_split] = (
            varying_cols[split_cols],
            split_value,
            offset + children,
        )

        child = children.repeat(sizes) + (
            values[rows, split_cols.repeat(sizes)] > split_value.repeat(sizes)
        )
        sort_order = child.astype(np.min_scalar_type(2 * len(sizes))).argsort(
            kind="stable"
        )
        rows, sizes, tree_ids = rows[sort_order], np.bincount(child), tree_ids.repeat(2)
    return Nodes(*map(np.concatenate, zip(*levels, strict=True)))


class _SplitColumnSampler:
    """Samples a split column for each node."""

    def __init__(
        self, values: np.ndarray, feature_mask: np.ndarray, rng: np.random.Generator
    ):
        self._values = values
        self._allowed = feature_mask
        self._random = rng
        self._allowed_first = (~feature_mask).argsort(axis=1, kind="stable")
        self._n_allowed = feature_mask.sum(axis=1)

    def choose(
        self, rows: np.ndarray, sizes: np.ndarray, tree_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return a random allowed, non-constant column for each node, with its minimum and maximum.

        The first sampled column is usually valid; all columns are scanned only for the nodes where it isn't.
        """
        cols = self._allowed_first[
            tree_ids,
            (self._random.random(len(tree_ids)) * self._n_allowed[tree_ids]).astype(
                int
            ),
        ]
        low, high = _segment_min_max(self._values[rows, cols.repeat(sizes)], sizes)
        cols[(low == high) | (self._n_allowed[tree_ids] == 0)] = LEAF

        retry = (cols == LEAF) & (sizes > 1)
        if retry.any():
            lows, highs = _segment_min_max(
                self._values[rows[retry.repeat(sizes)]], sizes[retry]
            )
            is_valid = self._allowed[tree_ids[retry]] & (lows < highs)
            retry_cols = (is_valid + self._random.random(is_valid.shape)).argmax(axis=1)
            idx = np.arange(len(retry_cols)), retry_cols
            cols[retry], low[retry], high[retry] = (
                np.where(is_valid[idx], retry_cols, LEAF),
                lows[idx],
                highs[idx],
            )
        return cols, low, high


def _segment_min_max(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes.cumsum() - sizes
    return np.minimum.reduceat(values, offsets), np.maximum.reduceat(values, offsets)
