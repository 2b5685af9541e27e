"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

Uses the p-stable hash functions of Datar et al. (SoCG 2004) and the query-directed probing sequence of
Lv et al., "Multi-Probe LSH" (VLDB 2007): the smaller the squared distances from the query to the slot boundaries
crossed to reach a bucket, the more likely that bucket is to contain a neighbour.
"""

import heapq
from dataclasses import dataclass, replace
from itertools import product

import numpy as np

from ebbwatch.llm.runs import concat_ranges, run_bounds

MAX_PROBES = 512

_HASH_COUNT_CANDIDATES = (4, 6, 8, 10, 12, 16)
_WIDTH_CANDIDATES = (1.5, 2.0, 3.0, 4.0, 6.0)
# Approximate cost of a bucket lookup, relative to computing one candidate's distance.
_LOOKUP_COST = 0.5


@dataclass(frozen=True)
class HashFamily:
    """Random projections for each table, in units of the bucket width, and the perturbations used for probing.

    Each row of ``steps`` marks the slot boundaries that a probe crosses, ordered by distance from the query.
    A bucket key is the dot product of its slots and ``multipliers``, so each crossing adds or subtracts a multiplier.
    """

    projections: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    steps: np.ndarray

    @classmethod
    def random(
        cls,
        dimensions: int,
        n_tables: int,
        n_hashes: int,
        width: float,
        n_probes: int,
        seed: int,
    ) -> "HashFamily":
        """Sample ``n_hashes`` Gaussian projections for each table."""
        rng = np.random.default_rng(seed)
        return cls(
            rng.normal(0, 1, (n_tables, dimensions, n_hashes)) / width,
            rng.uniform(0, 1, (n_tables, 1, n_hashes)),
            rng.integers(-(2**63), 2**63, (n_tables, 1, n_hashes)) | 1,
            perturbation_sets(n_hashes, n_probes),
        )

    @classmethod
    def tuned(
        cls,
        queries: np.ndarray,
        neighbours: np.ndarray,
        n_rows: int,
        n_tables: int,
        recall: float,
        seed: int,
    ) -> "HashFamily":
        """Grid-search for the cheapest family over ``n_rows`` vectors that reaches ``recall`` on the ground-truth pairs.

        If none does, fall back to a single bucket, which makes the search exhaustive.
        """
        dimensions = queries.shape[1]
        best_family = cls.random(dimensions, 1, 1, np.inf, 1, seed)
        best_cost = np.inf
        is_distinct = (queries != neighbours).any(axis=1)
        if not is_distinct.any():
            return best_family
        radius = np.quantile(
            np.linalg.norm(queries - neighbours, axis=1)[is_distinct], 0.9
        )
        queries, query_ids = np.unique(
            queries[is_distinct], axis=0, return_inverse=True
        )
        permutation = np.random.default_rng(seed).permutation(len(query_ids))
        for n_hashes, width in product(_HASH_COUNT_CANDIDATES, _WIDTH_CANDIDATES):
            family = cls.random(
                dimensions, n_tables, n_hashes, width * radius, MAX_PROBES, seed
            )
            probes = family.probes(queries)
            keys = family.keys(neighbours[is_distinct])
            n_probes = (
                np.quantile(
                    _first_matching_probe(probes, query_ids, keys),
                    recall,
                    method="higher",
                )
                + 1
            )
            if n_probes <= len(family.steps):
                selectivity = np.mean(
                    _first_matching_probe(probes, query_ids, keys[:, permutation])
                    < n_probes
                )
                if (
                    cost := selectivity * n_rows + _LOOKUP_COST * n_tables * n_probes
                ) < best_cost:
                    best_family = replace(family, steps=family.steps[:n_probes])
                    best_cost = cost
        return best_family

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys, indexed by table and vector."""
        return (self._slots(vectors)[0] * self.multipliers).sum(axis=2)

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per table and query: the query's own, then by estimated hit probability."""
        slots, fractions = self._slots(vectors)
        boundary_order = np.argsort(
            np.concatenate([fractions, 1 - fractions], axis=2), axis=2
        )
        key_deltas = np.take_along_axis(
            np.concatenate([-self.multipliers, self.multipliers], axis=2),
            boundary_order,
            2,
        )
        return (slots * self.multipliers).sum(
            axis=2, keepdims=True
        ) + key_deltas @ self.steps.T

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        slots, fractions = np.divmod(
            np.clip(vectors @ self.projections + self.offsets, -(2.0**62), 2.0**62), 1
        )
        return slots.astype(np.int64), fractions


class HashTables:
    """An LSH index that groups vectors by bucket in each table of a hash family."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        self._family, self._size = family, len(vectors)
        self._table = np.arange(len(family.projections))[:, None]
        keys = (family.keys(vectors) + self._table).ravel()
        order = np.argsort(keys)
        self._rows = order % len(vectors)
        self._bounds = run_bounds(keys[order])
        self._keys = keys[order[self._bounds[:-1]]]

    def candidates(self, query: np.ndarray) -> np.ndarray:
        """Return the distinct row indices in the buckets probed for the query."""
        probes = (self._family.probes(query[None])[:, 0] + self._table).ravel()
        buckets = np.minimum(self._keys.searchsorted(probes), len(self._keys) - 1)
        buckets = buckets[self._keys[buckets] == probes]
        is_candidate = np.zeros(self._size, bool)
        is_candidate[
            self._rows[
                concat_ranges(
                    self._bounds[buckets],
                    self._bounds[buckets + 1] - self._bounds[buckets],
                )
            ]
        ] = True
        return np.flatnonzero(is_candidate)


def perturbation_sets(n_hashes: int, n_probes: int) -> np.ndarray:
    """Return the boundary sets with the lowest expected sum of squared distances, starting with the empty set.

    Of the ``2 * n_hashes`` sorted boundaries, the n-th from each end belong to one hash and are mutually exclusive.
    """
    rank = np.arange(1, n_hashes + 1)
    near_costs = rank * (rank + 1) / (4 * (n_hashes + 1) * (n_hashes + 2))
    costs = np.concatenate(
        [near_costs, (1 - rank / (n_hashes + 1) + near_costs)[::-1]]
    ).tolist()
    selected, heap = [()], [(costs[0], (0,))]
    while heap and len(selected) < n_probes:
        cost, boundaries = heapq.heappop(heap)
        last = boundaries[-1]
        is_valid = 2 * n_hashes - 1 - last not in boundaries
        if is_valid:
            selected.append(boundaries)
        if last + 1 < 2 * n_hashes:
            heapq.heappush(
                heap,
                (cost - costs[last] + costs[last + 1], (*boundaries[:-1], last + 1)),
            )
            if is_valid:
                heapq.heappush(heap, (cost + costs[last + 1], (*boundaries, last + 1)))
    steps = np.zeros((len(selected), 2 * n_hashes), np.int64)
    for row, boundaries in zip(steps, selected):
        row[list(boundaries)] = 1
    return steps


def _first_matching_probe(
    probes: np.ndarray, query_ids: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return, per key, the index of its query's first matching probe in any table, or the probe count if none match."""
    matches = np.zeros((len(query_ids), probes.shape[2] + 1), bool)
    matches[:, -1] = True
    for table_probes, table_keys in zip(probes, keys):
        matches[:, :-1] |= table_probes[query_ids] == table_keys[:, None]
    return matches.argmax(axis=1)
