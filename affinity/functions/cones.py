"""Cone-based candidate pruning within a task, for queries clustered by direction.

Decompose a query and a candidate into components parallel and orthogonal to an axis. Their dot product is at most
the product of the parallel components plus the product of the orthogonal norms. The bound holds for any axis, so
pruning never drops a match; its effectiveness depends on how tightly the queries cluster around their axis.
"""

from collections.abc import Callable, Iterator

import numpy as np

from affinity.functions.arrays import row_dots, iter_group_slices, unit_rows

QUERIES_PER_CONE = 1024
# Number of candidates scored first to set the pruning thresholds, chosen by largest projection onto the cone's axis.
SHORTLIST_SIZE = 2048

_AXIS_ITERATIONS = 4
_ORTHOGONAL_STEPS = 64
# Queries with a smaller projection onto the axis are compared with every candidate.
_MIN_AXIS_PROJECTION = 0.1


def prune_candidates(
    queries: np.ndarray,
    candidates: np.ndarray,
    threshold_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield query batches with all candidates that may reach their thresholds, both as sorted row indices.

    Each query appears in exactly one batch. All vectors must have norm at most 1. ``threshold_fn`` takes query and
    candidate row indices and returns, for each query, a lower bound on the scores of its top matches.
    """
    candidates = candidates.astype(np.float64)
    squared_norms = row_dots(candidates, candidates)
    bucket_norms = np.arange(_ORTHOGONAL_STEPS + 2) / _ORTHOGONAL_STEPS
    for axis, members in _cluster_by_direction(queries):
        parallel, orthogonal = _parts(candidates, squared_norms, axis)
        norm_buckets = np.ceil(orthogonal * _ORTHOGONAL_STEPS).astype(np.intp)
        thresholds = threshold_fn(
            members,
            np.sort(np.argpartition(parallel, -SHORTLIST_SIZE)[-SHORTLIST_SIZE:]),
        )
        cone_queries = queries[members].astype(np.float64)
        query_parallel, query_orthogonal = _parts(
            cone_queries, row_dots(cone_queries, cone_queries), axis
        )
        # Minimum projection onto the axis that a candidate needs, per query and orthogonal norm bucket.
        min_parallel = (
            thresholds[:, None] - np.outer(query_orthogonal, bucket_norms)
        ) / np.maximum(query_parallel, _MIN_AXIS_PROJECTION)[:, None]
        min_parallel[query_parallel < _MIN_AXIS_PROJECTION] = -np.inf
        order = np.argsort(min_parallel[:, int(norm_buckets.mean())])
        for batch in np.array_split(order, -(-len(members) // batch_size)):
            yield np.sort(members[batch]), np.flatnonzero(
                parallel >= min_parallel[batch].min(axis=0)[norm_buckets]
            )


def _cluster_by_direction(
    queries: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each cluster's axis (a unit or zero vector) and the row indices of the queries closest to it."""
    axes = queries[::QUERIES_PER_CONE]
    for _ in range(_AXIS_ITERATIONS):
        labels = (queries @ axes.T).argmax(axis=1)
        order = np.argsort(labels, kind="stable")
        cones = [order[run] for run in iter_group_slices(labels[order])]
        axes = unit_rows(np.array([queries[members].sum(axis=0) for members in cones]))
    return zip(unit_rows(axes.astype(np.float64)), cones)


def _parts(
    vectors: np.ndarray, squared_norms: np.ndarray, axis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    parallel = vectors @ axis
    return parallel, np.sqrt(np.maximum(squared_norms - parallel**2, 0))
