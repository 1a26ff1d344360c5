"""Candidate pruning for groups of similar queries.

A candidate can enter a query's top k only if the dot product of their projections reaches the query's threshold.
Equivalently, the *augmented query* (projection, -threshold) and the *augmented candidate* (projection, 1) must have a
non-negative dot product. An ellipsoid enclosing a group's augmented queries bounds that product for all its members.
Thresholds never decrease, so the bound stays valid as they are updated.
Ellipsoids use reduced projections; surviving candidates are checked against the full projections before scoring.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from affinity.functions import arrays, envelopes, sketches
from affinity.functions.leaders import TopKMatches

_QUERY_GROUP_SIZE = 192
_GROUPS_PER_SUPERGROUP = 24
# If this fraction of candidates passes an ellipsoid, projections are not selective enough to check individually.
_SELECTIVITY_THRESHOLD = 0.9
# Refitting the ellipsoids pays off once this fraction of the thresholds has increased.
_STALE_FRACTION = 0.5
# Exceeds the float32 rounding error in the dot product of an augmented query and candidate.
_MARGIN = 1e-5


class _Supergroup(NamedTuple):
    """Similar query groups as row indices, with one bounding ellipsoid per group and one for all of them."""

    parties: list[np.ndarray]
    inner: np.ndarray
    outer: np.ndarray


class QueryGroups:
    """Group the queries of ``top_k`` by their normalized ``projections``. Zero queries are handled separately."""

    def __init__(self, projections: np.ndarray, top_k: TopKMatches):
        self._demands = _append_coordinate(projections, 0)
        self._leaders = top_k
        is_zero = ~top_k.rough.any(axis=1)
        self._members = np.flatnonzero(~is_zero)
        self._zero = np.flatnonzero(is_zero)
        self._wings: list[_Supergroup] = []
        self._scale = 0.0
        self._blocks_met = 0
        self._enclosed_bars = np.empty(0)

    def meetings(
        self, projections: np.ndarray, scale: float, error_bound: float = 0.0
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield query groups with a block's candidates that may reach their thresholds, both as sorted row indices.

        The candidate ``projections`` must already be divided by ``scale``, so their norms are at most 1, and then be
        accurate to within ``error_bound``. The first block is not pruned, and initializes every query's threshold.
        """
        block_idx, self._blocks_met = self._blocks_met, self._blocks_met + 1
        yield self._zero, np.arange(len(projections))
        if not block_idx or not len(self._members):
            yield self._members, np.arange(len(projections))
            return
        # Thresholds are clipped based on the maximum candidate norm, so a larger norm requires new ellipsoids.
        scale_exceeded = scale > self._scale
        self._scale = 2 * scale if scale_exceeded else self._scale
        projections, cutoff = projections * (
            scale / self._scale
        ), -_MARGIN - error_bound * (scale / self._scale)
        augmented_candidates, reduced_candidates = (
            _append_coordinate(points, 1)
            for points in (projections, envelopes.reduce_to_principal_axes(projections))
        )
        thresholds = self._leaders.bars(self._scale)
        self._demands[:, -1] = -thresholds
        # Thresholds increase more slowly over time, so check for stale groups only when the block count doubles.
        if scale_exceeded or (
            (block_idx + 1).bit_count() == 1
            and np.mean(thresholds > self._enclosed_bars) > _STALE_FRACTION
        ):
            self._wings, self._enclosed_bars = (
                list(self._formed(reduced_candidates)),
                thresholds,
            )
        features = envelopes.to_quadratic_features(reduced_candidates)
        dim = reduced_candidates.shape[1]
        outer_mask = (
            envelopes.reach(
                np.array([supergroup.outer for supergroup in self._wings]),
                features,
                dim,
            )
            >= cutoff
        )
        unpruned_rows = np.flatnonzero(outer_mask.any(axis=0))
        features = np.ascontiguousarray(features.T[unpruned_rows])
        for supergroup, outer_hits in zip(
            self._wings, map(np.flatnonzero, outer_mask.take(unpruned_rows, axis=1))
        ):
            inner_mask = (
                envelopes.reach(
                    supergroup.inner, features.take(outer_hits, axis=0).T, dim
                )
                >= cutoff
            )
            outer_hits = unpruned_rows[outer_hits]
            for group_idx in np.flatnonzero(inner_mask.any(axis=1)):
                query_rows = supergroup.parties[group_idx]
                candidate_rows = outer_hits.compress(inner_mask[group_idx])
                if len(candidate_rows) < _SELECTIVITY_THRESHOLD * len(
                    augmented_candidates
                ):
                    candidate_rows = candidate_rows[
                        arrays.max_dot_products(
                            augmented_candidates,
                            candidate_rows,
                            self._demands[query_rows],
                        )
                        >= cutoff
                    ]
                yield query_rows, candidate_rows

    def may_gain(self, quantized: np.ndarray, scale: float, axes: np.ndarray) -> bool:
        """Return whether any candidate may enter a query's top k.

        ``quantized`` holds the embedded candidates, divided by ``scale`` and then quantized.
        """
        if len(self._zero):
            return True
        approx_candidates = sketches.dequantize(quantized)
        error_bound = sketches.quantization_error_bound(quantized)
        augmented_candidates = _append_coordinate(approx_candidates, 1)
        thresholds = self._leaders.bars(scale)
        return any(
            arrays.max_dot_products(
                augmented_candidates,
                candidate_rows,
                _append_coordinate(
                    self._leaders.rough[query_rows], -thresholds[query_rows]
                ),
            ).max()
            >= -error_bound
            for query_rows, candidate_rows in self.meetings(
                envelopes.project_onto_axes(approx_candidates, axes), scale, error_bound
            )
            if len(query_rows) and len(candidate_rows)
        )

    def _formed(self, reduced_candidates: np.ndarray) -> Iterator[_Supergroup]:
        """Group queries whose reduced augmented vectors have similar dot products with ``reduced_candidates``."""
        augmented_queries = self._demands.astype(np.float64)
        augmented_queries = np.column_stack(
            [
                envelopes.reduce_to_principal_axes(augmented_queries[:, :-1]),
                augmented_queries[:, -1],
            ]
        )
        eigenvalues, axes = np.linalg.eigh(
            reduced_candidates.T.astype(np.float64) @ reduced_candidates
        )
        points = augmented_queries @ (axes * np.sqrt(np.maximum(eigenvalues, 0)))

        def split_into_groups(rows: np.ndarray, group_size: int) -> list[np.ndarray]:
            return [
                np.sort(rows[indices])
                for indices in envelopes.partition_points(
                    points[rows], math.ceil(len(rows) / group_size)
                )
            ]

        for members in split_into_groups(
            self._members, _QUERY_GROUP_SIZE * _GROUPS_PER_SUPERGROUP
        ):
            groups = split_into_groups(members, _QUERY_GROUP_SIZE)
            ellipsoids = np.array(
                [
                    envelopes.fit_bounding_ellipsoid(augmented_queries[rows])
                    for rows in (*groups, members)
                ],
                np.float32,
            )
            yield _Supergroup(groups, ellipsoids[:-1], ellipsoids[-1])


def _append_coordinate(
    points: np.ndarray, coordinate: np.ndarray | float
) -> np.ndarray:
    """Return ``points`` in float32 with ``coordinate`` appended as the last column."""
    augmented = np.empty((len(points), points.shape[1] + 1), np.float32)
    augmented[:, :-1], augmented[:, -1] = points, coordinate
    return augmented
