"""MinHash LSH banding (Broder, 1997; Leskovec, Rajaraman and Ullman, "Mining of Massive Datasets")."""

import math
from dataclasses import dataclass

import numpy as np

from ebbwatch.llm.runs import mix64
from ebbwatch.llm.shingle_sets import ShingleSets

_CELLS_PER_BATCH = 2**18


@dataclass(frozen=True)
class Banding:
    """LSH banding scheme: two sets collide when all ``rows`` MinHash values match in at least one of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def tuned(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``."""
        for rows in range(max_hashes, 0, -1):
            bands = (
                math.ceil(math.log1p(-recall) / math.log1p(-(threshold**rows)))
                if threshold < 1
                else 1
            )
            if bands * rows <= max_hashes:
                return cls(bands, rows)
        raise ValueError(
            f"{max_hashes} hashes can't reach a recall of {recall} at a similarity of {threshold}"
        )

    def recall(self, similarity: float) -> float:
        """Return the collision probability for two sets with the given Jaccard similarity."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, sets: ShingleSets) -> np.ndarray:
        """Compute a 64-bit bucket key per set and band. All sets must be non-empty."""
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))[
            :, None
        ]
        multipliers = seeds.astype(np.uint32) | 1
        elements = sets.hashes.astype(np.uint32)
        batch_size = _CELLS_PER_BATCH // (len(elements) + 1) + 1
        permuted = (
            multipliers[start : start + batch_size] * elements
            for start in range(0, len(seeds), batch_size)
        )
        signatures = np.concatenate(
            [
                np.minimum.reduceat(values, sets.bounds[:-1], axis=1)
                for values in permuted
            ]
        )
        return (
            mix64(signatures + seeds)
            .reshape(self.bands, self.rows, len(sets))
            .sum(axis=1)
            .T
        )

    def colliding(
        self, sets: ShingleSets, probes: np.ndarray, indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate pairs that share a band key, as positions in ``probes`` and ``indexed``."""
        collisions = np.zeros((len(probes), len(indexed)), bool)
        for band_keys in self.keys(sets).T:
            collisions |= band_keys[probes, None] == band_keys[indexed]
        return np.nonzero(collisions)
