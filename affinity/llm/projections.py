"""Approximate nearest neighbor search by collision counting on one-dimensional random projections.

On a random Gaussian projection, the difference between two unit vectors at distance ``d`` is normally distributed
with standard deviation ``d``. A candidate *collides* with a query if it falls in the window centred on the query.
Similar pairs collide on most projections and dissimilar pairs on few, so the binomial distribution gives the
collision threshold for a target recall (Huang, Feng, Zhang, Fang and Ng, "Query-aware locality-sensitive hashing
for approximate nearest neighbor search", 2015).

A window contains a fixed fraction of all vectors, so counting over a whole table would be quadratic. Collisions are
instead counted within *cells*: LSH buckets defined by the signs of additional projections. Bucketing is repeated
over enough independent *trials* that a similar pair is likely to share a cell in at least one.
"""

import math
from dataclasses import dataclass
from typing import Self

import numpy as np

# Window half-width, as a multiple of the distance between two vectors at the similarity threshold.
_WINDOW_SPREADS = 1.5
_MIN_CELL_BITS = 3
# Quantization steps per standard deviation, used to round the bucketing directions to integers.
_DIRECTION_STEPS = 1024


@dataclass(frozen=True)
class CollisionSearch:
    threshold: float
    projections: int
    half_window: float
    min_collisions: int
    cell_bits: int
    trials: int
    seed: int

    @classmethod
    def calibrated(
        cls, threshold: float, recall: float, projections: int, cells: float, seed: int
    ) -> Self:
        """Choose parameters so that a pair exactly at the cosine ``threshold`` is found with probability ``recall``.

        The false negative budget is split evenly between bucketing and collision counting. More similar pairs are
        missed far less often.
        """
        if not (0 < threshold < 1 and 0 < recall < 1 and 0 < projections < 256):
            raise ValueError(
                "threshold and recall lie between 0 and 1, and projections between 0 and 256"
            )
        p_miss = (1 - recall) / 2
        p_hit = math.erf(_WINDOW_SPREADS / math.sqrt(2))
        pmf = [
            math.comb(projections, n) * p_hit**n * (1 - p_hit) ** (projections - n)
            for n in range(projections)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), p_miss, side="right"))
        cell_bits = max(math.ceil(math.log2(max(cells, 1))), _MIN_CELL_BITS)
        p_same_cell = (1 - math.acos(threshold) / math.pi) ** cell_bits
        trials = math.ceil(math.log(p_miss) / math.log1p(-p_same_cell))
        half_window = _WINDOW_SPREADS * math.sqrt(2 - 2 * threshold)
        return cls(
            threshold, projections, half_window, min_collisions, cell_bits, trials, seed
        )

    def cells(self, sketches: np.ndarray) -> np.ndarray:
        """Return each vector's cell id per trial. Integer inputs avoid rounding error, so all tasks agree."""
        directions = self._directions(
            sketches.shape[1], self.trials * self.cell_bits, stream=0
        )
        signs = sketches @ np.rint(_DIRECTION_STEPS * directions) > 0
        return signs.reshape(len(sketches), self.trials, self.cell_bits) @ (
            1 << np.arange(self.cell_bits)
        )

    def collisions(self, queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Count, for each query-candidate pair, the projections on which the candidate is in the query's window."""
        centres, values = (
            self._project(vectors, self.projections, stream=1).T
            for vectors in (queries, candidates)
        )
        counts = np.zeros((len(queries), len(candidates)), np.uint8)
        ranks = np.empty(len(candidates), np.min_scalar_type(len(candidates)))
        for centre, value in zip(centres, values):
            order = np.argsort(value)
            ranks[order] = np.arange(len(order))
            start = np.searchsorted(
                value[order], centre - self.half_window, side="left"
            ).astype(ranks.dtype)
            stop = np.searchsorted(
                value[order], centre + self.half_window, side="right"
            ).astype(ranks.dtype)
            # Unsigned subtraction wraps around for ranks below the window, so one comparison checks both bounds.
            counts += (ranks - start[:, None] < (stop - start)[:, None]).view(np.uint8)
        return counts

    def _project(self, unit_vectors: np.ndarray, count: int, stream: int) -> np.ndarray:
        return unit_vectors @ self._directions(unit_vectors.shape[1], count, stream)

    def _directions(self, dim: int, count: int, stream: int) -> np.ndarray:
        return np.random.default_rng([self.seed, stream]).standard_normal((dim, count))
