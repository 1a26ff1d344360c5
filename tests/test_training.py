"""Tests for train/test splitting, model fitting and hyperparameter tuning."""

import math

import numpy as np
import pytest
from affinity.operators.ratings import mean_per_pair, with_train_test_split
from affinity.plans import similar_movies
from affinity.sources.tables import Tables
from tests import brute_force, datasets
from tests.brute_force import (
    assert_same_vectors,
    split_vectors_by_side,
    transpose_ratings,
    root_mean_square,
)
from tests.support import (
    assert_same_rows,
    mean_ratings,
    read_vectors,
)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory):
    """Write synthetic ratings from an exact rank-2 matrix, using IDs that need more than 32 bits."""
    rng = np.random.default_rng(3)
    rating_matrix = rng.uniform(0.3, 1.6, (60, 2)) @ rng.uniform(0.3, 1.6, (2, 40))
    rows = [
        (user << 32, movie << 40, rating, 0)
        for (user, movie), rating in np.ndenumerate(rating_matrix)
    ]
    return datasets.write_tables(tmp_path_factory.mktemp("planted"), ratings=rows)


def test_split_depends_on_seed_but_not_row_order(spark, odd_dir):
    pairs_df = mean_per_pair(Tables(spark, odd_dir).ratings)
    split_rows = set(with_train_test_split(pairs_df).collect())
    assert (
        set(
            with_train_test_split(
                pairs_df.repartition(5).sortWithinPartitions("rating")
            ).collect()
        )
        == split_rows
    )
    assert set(with_train_test_split(pairs_df, seed=1).collect()) != split_rows


def test_new_movies_are_matched_to_known_movies(spark, odd_dir):
    known_factors = read_vectors(odd_dir, "movie")
    _, fitted_factors = brute_force.solve_factors(
        transpose_ratings(mean_ratings(odd_dir)), read_vectors(odd_dir, "user")
    )
    expected = [
        (movie_id, *match)
        for movie_id, vector in fitted_factors.items()
        if movie_id not in known_factors and vector.any()
        for match in brute_force.top_k(
            {
                known_id: brute_force.cosine(vector, known_vector)
                for known_id, known_vector in known_factors.items()
                if known_vector.any()
            },
            10,
        )
    ]
    assert expected
    assert_same_rows(
        similar_movies.similar_to_new_movies(spark, odd_dir).collect(), expected
    )


def check_warm_start(rows, data_dir, iterations):
    ratings, movie_factors = mean_ratings(data_dir), read_vectors(data_dir, "movie")
    known_movie_ratings = {
        pair: rating for pair, rating in ratings.items() if pair[1] in movie_factors
    }
    for _ in range(iterations):
        user_counts, user_factors = brute_force.solve_factors(
            known_movie_ratings, movie_factors
        )
        movie_counts, movie_factors = brute_force.solve_factors(
            transpose_ratings(known_movie_ratings), user_factors
        )
    for actual, expected in zip(
        split_vectors_by_side(rows), (user_factors, movie_factors)
    ):
        assert_same_vectors(actual, expected)
    counts = {"user": user_counts, "movie": movie_counts}
    assert all(row.pair_count == counts[row.side][row.id] for row in rows)


def subset_rmse(rows, subset):
    scored_rows = [
        row for row in rows if row.subset == subset and row.prediction is not None
    ]
    return root_mean_square([row.rating - row.prediction for row in scored_rows])
