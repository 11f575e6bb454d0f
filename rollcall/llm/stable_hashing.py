"""Locality-sensitive hashing (LSH) of unit vectors using quantised Gaussian projections.

Datar, Immorlica, Indyk and Mirrokni, "Locality-sensitive hashing scheme based on p-stable
distributions" (2004). Unit vectors with cosine similarity ``c`` have Euclidean distance
``sqrt(2 - 2c)``.
"""

import math
from dataclasses import dataclass

import numpy as np

from rollcall.llm.arrays import GOLDEN_RATIO_64, mix64

# Quantisation cell width, as a multiple of the near-neighbour distance threshold.
_CELL_WIDTH = 4


def _collision_probability(distance: float, width: float) -> float:
    """Return the probability that a projection maps two points ``distance`` apart to one cell."""
    ratio = width / distance
    boundary_term = math.sqrt(2 / math.pi) / ratio * -math.expm1(-(ratio**2) / 2)
    return math.erf(ratio / math.sqrt(2)) - boundary_term


@dataclass(frozen=True)
class StableHashing:
    """P-stable LSH with ``tables`` tables, each keyed by ``projections`` quantised projections."""

    width: float
    projections: int
    tables: int
    seed: int

    @classmethod
    def tuned(
        cls,
        min_cosine: float,
        recall: float,
        unrelated_cosine: float,
        max_bucket_fraction: float,
        seed: int,
    ) -> "StableHashing":
        """Choose enough projections to limit a bucket to about ``max_bucket_fraction`` of the
        unrelated vectors, and enough tables to reach ``recall`` for pairs at ``min_cosine``.
        """
        distances = [
            math.sqrt(2 - 2 * cosine) for cosine in (min_cosine, unrelated_cosine)
        ]
        width = _CELL_WIDTH * distances[0]
        p_near, p_unrelated = (
            _collision_probability(distance, width) for distance in distances
        )
        num_projections = max(math.ceil(math.log(max_bucket_fraction, p_unrelated)), 1)
        num_tables = math.ceil(
            math.log1p(-recall) / math.log1p(-(p_near**num_projections))
        )
        return cls(width, num_projections, num_tables, seed)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each row's bucket per table. Different dimensionalities get different buckets."""
        dimensions = unit_vectors.shape[1]
        total_projections = self.tables * self.projections
        rng = np.random.default_rng([self.seed, dimensions])
        projected = unit_vectors @ rng.standard_normal((dimensions, total_projections))
        cells = np.floor(projected / self.width + rng.random(total_projections)).astype(
            np.int64
        )
        keys = np.full((len(unit_vectors), self.tables), dimensions, np.uint64)
        for cell in np.split(cells.view(np.uint64), self.projections, axis=1):
            keys = mix64(keys * GOLDEN_RATIO_64 + cell)
        return keys.view(np.int64)
