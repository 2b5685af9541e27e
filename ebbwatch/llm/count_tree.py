"""An R-tree over count vectors that generates candidates for set similarity search.

Based on Zhang et al., "An Efficient Framework for Exact Set Similarity Search Using Tree Structure Indexes"
(ICDE 2017). Elements are hashed into groups, and each set is represented by its vector of counts per group. The
overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper corner gives that
bound for every point inside it.
"""

from typing import NamedTuple

import numpy as np

from ebbwatch.llm.runs import sequence_indices, concat_ranges
from ebbwatch.llm.shingle_sets import ShingleSets, Similarity

FANOUT = 8

_PAIRS_PER_BATCH = 1024


def count_vectors(sets: ShingleSets, n_groups: int) -> np.ndarray:
    """Count each set's elements per hash group."""
    flat_idx = sequence_indices(sets.sizes) * n_groups + (
        sets.hashes % n_groups
    ).astype(np.int64)
    counts = np.bincount(flat_idx, minlength=len(sets) * n_groups).reshape(
        len(sets), n_groups
    )
    return counts.astype(np.min_scalar_type(counts.max(initial=0)))


class _Level(NamedTuple):
    upper_corners: np.ndarray
    smallest_sizes: np.ndarray


class CountTree:
    """A bulk-loaded R-tree. The children of node ``n`` start at index ``n * FANOUT`` in the next level."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _packing_order(points, sizes, np.arange(len(points)))
        self._levels = [_Level(points[self._order], sizes[self._order])]
        while len(self._levels[0].smallest_sizes) > FANOUT:
            corners, min_sizes = self._levels[0]
            starts = np.arange(0, len(min_sizes), FANOUT)
            self._levels.insert(
                0,
                _Level(
                    np.maximum.reduceat(corners, starts),
                    np.minimum.reduceat(min_sizes, starts),
                ),
            )

    def search(
        self, probes: np.ndarray, similarity: Similarity
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (probe, point) index pairs whose upper bound on overlap meets the similarity threshold."""
        sizes = probes.sum(axis=1, dtype=np.int64)
        probe_idx, node_idx = np.arange(len(probes)), np.zeros(len(probes), np.int64)
        for corners, min_sizes in self._levels:
            n_children = np.minimum(FANOUT, len(min_sizes) - node_idx * FANOUT)
            probe_idx, node_idx = np.repeat(probe_idx, n_children), concat_ranges(
                node_idx * FANOUT, n_children
            )
            bound = np.zeros(len(probe_idx), np.int64)
            for batch in (
                slice(i, i + _PAIRS_PER_BATCH)
                for i in range(0, len(probe_idx), _PAIRS_PER_BATCH)
            ):
                bound[batch] = np.minimum(
                    probes[probe_idx[batch]], corners[node_idx[batch]]
                ).sum(axis=1, dtype=np.uint32)
            is_candidate = similarity.reached(
                bound, sizes[probe_idx], np.maximum(min_sizes[node_idx], bound)
            )
            probe_idx, node_idx = probe_idx[is_candidate], node_idx[is_candidate]
        return probe_idx, self._order[node_idx]


def _packing_order(
    points: np.ndarray, sizes: np.ndarray, rows: np.ndarray
) -> np.ndarray:
    """Order rows to keep bounding boxes small by recursively splitting on the widest axis, including set size."""
    if len(rows) <= FANOUT:
        return rows
    coords = np.column_stack([sizes[rows], points[rows]])
    rows = rows[np.argsort(coords[:, np.ptp(coords, axis=0).argmax()], kind="stable")]
    split = 2 ** ((len(rows) - 1).bit_length() - 1)
    return np.concatenate(
        [
            _packing_order(points, sizes, rows[:split]),
            _packing_order(points, sizes, rows[split:]),
        ]
    )
