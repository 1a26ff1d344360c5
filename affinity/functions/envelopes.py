"""Bounding ellipsoids that give an upper bound on the scores of a cluster of vectors.

A dot product is at most its component along a few leading axes plus the product of the two residual norms. That
bound is itself the dot product of two low-dimensional *projections* (axis coordinates plus residual norm), so an
ellipsoid enclosing many projections bounds them all at once. This holds for any choice of axes and clusters,
which affects only performance, never results.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from affinity.functions.arrays import row_dots, unit_rows

_NUM_AXES = 22
# An ellipsoid's cost is quadratic in its number of axes, so it uses only the top principal axes.
_NUM_PRINCIPAL_AXES = 8
_FIT_ITERATIONS = 10
# Ellipsoids are padded by more than the float32 rounding error of evaluating them.
_PADDING = 1e-5


class Frame(NamedTuple):
    """Projection basis with the leading ``axes`` as columns, in ascending eigenvalue order."""

    axes: np.ndarray

    @classmethod
    def of(cls, queries: np.ndarray, candidates: np.ndarray) -> "Frame":
        """Fit principal axes to the query and candidate samples, and keep the set with the smaller residual."""
        decompositions = [
            np.linalg.eigh(sample.T @ sample / len(sample))
            for sample in map(unit_rows, (queries, candidates))
        ]
        axes = min(
            decompositions, key=lambda eig: eig.eigenvalues[:-_NUM_PRINCIPAL_AXES].sum()
        ).eigenvectors[:, -_NUM_AXES:]
        return cls(axes)

    @property
    def chief_axes(self) -> np.ndarray:
        return self.axes[:, -_NUM_PRINCIPAL_AXES:]


def project_onto_axes(vectors: np.ndarray, axes: np.ndarray) -> np.ndarray:
    """Return each vector's coordinates along ``axes``, followed by its residual norm."""
    coordinates = vectors @ axes
    residuals = coordinates @ axes.T
    residuals -= vectors
    return np.column_stack([coordinates, np.sqrt(row_dots(residuals, residuals))])


def reduce_to_principal_axes(points: np.ndarray) -> np.ndarray:
    """Reduce full projections to ``Frame.chief_axes``, absorbing the other coordinates into the residual norm."""
    minor, principal = np.hsplit(points[:, :-1], [-_NUM_PRINCIPAL_AXES])
    return np.column_stack(
        [principal, np.sqrt(row_dots(minor, minor) + points[:, -1] ** 2)]
    )


def partition_points(points: np.ndarray, count: int) -> Iterator[np.ndarray]:
    """Yield row indices for up to ``count`` balanced partitions, recursively splitting on the highest-variance axis."""
    count = min(count, len(points))
    if count <= 1:
        yield np.arange(len(points))
        return
    centred = points - points.mean(axis=0)
    order = np.argsort(
        centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
    )
    splits = np.split(order, [len(points) * (count // 2) // count])
    for split, num_partitions in zip(splits, (count // 2, count - count // 2)):
        yield from (
            split[rows] for rows in partition_points(points[split], num_partitions)
        )


def fit_bounding_ellipsoid(points: np.ndarray) -> np.ndarray:
    """Fit an ellipsoid enclosing ``points`` and return its centre followed by the upper triangle of its shape matrix.

    Each iteration shifts weight to the outermost points, approaching the minimum-volume enclosing ellipsoid.
    """
    weights = np.full(len(points), 1 / len(points))
    dim = points.shape[1]
    for _ in range(_FIT_ITERATIONS):
        centre = weights @ points
        centred = points - centre
        shape_matrix = (centred.T * weights) @ centred
        shape_matrix += np.eye(dim) * _PADDING * (shape_matrix.trace() + _PADDING)
        distances = row_dots(centred @ np.linalg.inv(shape_matrix), centred)
        weights = weights * (1 + distances) / (1 + weights @ distances)
    shape_matrix = distances.max() * (
        shape_matrix + np.eye(dim) * _PADDING * shape_matrix.trace()
    )
    return np.append(centre, shape_matrix[np.triu_indices(dim)])


def to_quadratic_features(points: np.ndarray) -> np.ndarray:
    """Build the features for ``reach``: one column per point, holding its coordinates and their pairwise products."""
    values, (rows, columns) = points.T.astype(np.float32, order="C"), np.triu_indices(
        points.shape[1]
    )
    features = np.empty((len(values) + len(rows), len(points)), np.float32)
    features[: len(values)], doubled = values, 2 * values
    for row, column, product in zip(rows, columns, features[len(values) :]):
        np.multiply(
            values[row], (values if row == column else doubled)[column], out=product
        )
    return features


def reach(ellipsoids: np.ndarray, features: np.ndarray, dim: int) -> np.ndarray:
    """Return the maximum dot product of each point in ``features`` with any point inside each ellipsoid.

    Points have ``dim`` coordinates. The result has one row per ellipsoid and one column per point.
    """
    bounds = ellipsoids[:, dim:] @ features[dim:]
    np.sqrt(bounds, out=bounds)
    bounds += ellipsoids[:, :dim] @ features[:dim]
    return bounds
