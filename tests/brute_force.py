"""Brute-force reference implementations of the numeric steps, using dicts of vectors keyed by id."""

from collections import defaultdict

import numpy as np


def transpose_ratings(ratings):
    """Re-key ratings from (user, movie) to (movie, user)."""
    return {(movie, user): rating for (user, movie), rating in ratings.items()}


def solve_factors(ratings, fixed_factors, reg_lambda=0.01, priors=None):
    """Solve an ALS half-step on ``ratings`` keyed by (id, fixed id). Return matched counts and vectors by id."""
    observations = defaultdict(list)
    for (entity_id, fixed_id), rating in ratings.items():
        if fixed_id in fixed_factors:
            observations[entity_id].append((fixed_factors[fixed_id], rating))
    counts, vectors = {}, {}
    for entity_id, rows in observations.items():
        features, targets = map(np.array, zip(*rows))
        weight = np.sqrt(reg_lambda * len(rows))
        prior = np.zeros(features.shape[1]) if priors is None else priors[entity_id]
        design_matrix = np.vstack([features, weight * np.eye(len(prior))])
        counts[entity_id] = len(rows)
        vectors[entity_id] = np.linalg.lstsq(
            design_matrix, np.append(targets, weight * prior)
        )[0]
    return counts, vectors


def compute_residuals(ratings, users, movies):
    """Return rating minus prediction for each pair that has both a user and a movie vector."""
    scorable_pairs = (
        (user, movie) for user, movie in ratings if user in users and movie in movies
    )
    return np.array(
        [
            ratings[user, movie] - users[user] @ movies[movie]
            for user, movie in scorable_pairs
        ]
    )


def objective(ratings, users, movies, reg_lambda=0.01):
    l2_penalty = sum(
        users[user] @ users[user] + movies[movie] @ movies[movie]
        for user, movie in ratings
    )
    return (
        np.sum(compute_residuals(ratings, users, movies) ** 2) + reg_lambda * l2_penalty
    )


def root_mean_square(values):
    return float(np.sqrt(np.mean(np.square(values))))


def dot(left, right):
    return float(np.sum(left * right))


def cosine(left, right):
    return round(
        dot(left, right) / float(np.linalg.norm(left) * np.linalg.norm(right)), 9
    )


def squared_distance(left, right):
    return float(np.sum((np.asarray(left) - right) ** 2))


def top_k(scores, count, lowest=False):
    """Return (rank, id, score) for the top ``count`` scores, breaking ties by ascending id."""
    ranked_ids = sorted(
        scores, key=lambda key: (scores[key] if lowest else -scores[key], key)
    )
    return [
        (rank, key, scores[key]) for rank, key in enumerate(ranked_ids[:count], start=1)
    ]


def assign(vectors, centroids):
    """Map each id to the cluster id of its nearest centroid and the squared distance to it."""

    def find_nearest_centroid(vector):
        distances = {
            cluster_id: squared_distance(centroid, vector)
            for cluster_id, centroid in centroids.items()
        }
        return top_k(distances, 1, lowest=True)[0][1:]

    return {key: find_nearest_centroid(vector) for key, vector in vectors.items()}


def update_centres(vectors, centroids):
    """Recompute each centroid as the mean of its cluster. Empty clusters keep their centroid."""
    members = defaultdict(list)
    for key, (cluster_id, _) in assign(vectors, centroids).items():
        members[cluster_id].append(vectors[key])
    return {
        cluster_id: np.mean(members.get(cluster_id, [centroid]), axis=0)
        for cluster_id, centroid in centroids.items()
    }


def split_vectors_by_side(rows):
    """Split rows of ``side``, ``id`` and ``features`` into user and movie vectors keyed by id."""
    sides = [
        {row.id: np.array(row.features) for row in rows if row.side == side}
        for side in ("user", "movie")
    ]
    assert sum(map(len, sides)) == len(rows)
    return sides


def assert_same_vectors(actual, expected, tolerance=1e-8):
    """Assert that the ids match and each vector is within ``tolerance``, relative to the expected L2 norm."""
    assert actual.keys() == expected.keys()
    for key, vector in expected.items():
        assert (
            np.linalg.norm(actual[key] - vector)
            <= tolerance * np.linalg.norm(vector) + 1e-12
        ), key
