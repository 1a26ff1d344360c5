"""Check that approximate jobs stay within their error bounds and return only correctly scored matches."""

import math
from collections import defaultdict

import numpy as np
import pytest

from affinity import limits
from affinity.operators.hashed_pairs import choose_hashing
from affinity.plain_sql import get_job_sql
from affinity.plans import evaluation, friends, rating_stats, similar_movies
from tests.support import assert_same_rows, spark_settings, sql_rows, read_vectors

VALID_RATINGS_SQL = "(SELECT * FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating))"


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def ids_and_matrix(data_dir, side):
    vectors = read_vectors(data_dir, side)
    return np.array(list(vectors)), np.array(list(vectors.values()))


def check_matches_and_get_recall(
    df, query_ids, candidate_ids, exact_scores, count, sign
):
    """Check top-k length, order and scores, then return the recall. ``sign`` is -1 if lower scores are better."""
    ids, ranks, match_ids, actual_scores = (
        column.to_numpy().reshape(len(query_ids), count)
        for column in df.orderBy(*df.columns[:2]).toArrow().columns
    )
    assert (ids == query_ids[:, None]).all() and (
        ranks == np.arange(1, count + 1)
    ).all()
    assert np.allclose(
        actual_scores,
        np.take_along_axis(
            exact_scores, np.searchsorted(candidate_ids, match_ids), axis=1
        ),
    )
    score_diffs = sign * np.diff(actual_scores)
    assert (
        (score_diffs < 0) | (score_diffs == 0) & (match_ids[:, 1:] > match_ids[:, :-1])
    ).all()
    kth_best_scores = np.sort(sign * exact_scores)[:, [-count]]
    return np.mean(sign * actual_scores >= kth_best_scores - 1e-9)


def test_approx_nearest_users_meets_recall_target(spark, data_dir):
    ids, user_vectors = ids_and_matrix(data_dir, "user")
    distances = np.array(
        [np.sum((user_vectors - vector) ** 2, axis=1) for vector in user_vectors]
    )
    np.fill_diagonal(distances, np.inf)
    nearest_df = friends.nearest_users_approx(spark, data_dir)
    assert (
        check_matches_and_get_recall(nearest_df, ids, ids, distances, 10, sign=-1)
        >= 0.8
    )


def test_approx_nearest_users_is_unchanged_when_centroids_are_split_across_tasks(
    spark, odd_dir
):
    expected = friends.nearest_users_approx(spark, odd_dir, count=2).collect()
    with spark_settings(spark, {limits.TILE_CANDIDATES.setting: 1}):
        assert_same_rows(
            friends.nearest_users_approx(spark, odd_dir, count=2).collect(), expected
        )


def assert_nearly_all_pairs(rows, expected_rows):
    actual, expected = (
        {(left_id, right_id): score for left_id, right_id, score in pairs}
        for pairs in (rows, expected_rows)
    )
    assert len(actual) == len(rows) >= 0.95 * len(expected) > 0
    assert all(
        math.isclose(similarity, expected[pair], abs_tol=2e-9)
        for pair, similarity in actual.items()
    )


@pytest.mark.parametrize("folder", ["small_dir", "medium_dir", "large_dir", "odd_dir"])
def test_lsh_finds_nearly_all_similar_movies(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    rows = similar_movies.similar_movies_approx(spark, data_dir).collect()
    assert_nearly_all_pairs(
        rows, sql_rows(data_dir, get_job_sql(similar_movies.similar_movies_export))
    )
    assert set(rows) == {
        (right_id, left_id, similarity) for left_id, right_id, similarity in rows
    }


def test_lsh_candidate_fraction_decreases_as_catalogue_grows():
    schemes = [
        choose_hashing(num_buckets, 50, 0.6, 0.98) for num_buckets in (1e2, 1e4, 1e6)
    ]
    fractions = [scheme.tables / scheme.buckets for scheme in schemes]
    assert fractions == sorted(fractions, reverse=True) and fractions[-1] < 0.01


@pytest.mark.parametrize("rank", [1, 2, 3, 6, 10, 50])
def test_lsh_table_count_is_bounded_across_vector_dimensions(rank):
    assert all(
        choose_hashing(num_buckets, rank, 0.6, 0.98).tables < 300
        for num_buckets in (0, 500)
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    query = f"""
        SELECT if(grouping(period), 'all', period), count(*), count(DISTINCT user_id), count(DISTINCT movie_id)
        FROM (
            SELECT *, coalesce(strftime(make_timestamp(rated_at * 1000000), '%Y-%m'), 'undated') AS period
            FROM {VALID_RATINGS_SQL}
        )
        GROUP BY ROLLUP (period)
    """
    approx_rows = rating_stats.approx_distinct_counts(spark, data_dir).collect()
    exact_rows = sql_rows(data_dir, query)
    for approx_row, exact_row in zip(
        sorted(approx_rows), sorted(exact_rows), strict=True
    ):
        assert approx_row[:2] == exact_row[:2]
        assert approx_row[2:] == pytest.approx(exact_row[2:], rel=0.05, abs=2)


def test_approx_error_quantiles_are_within_rank_tolerance(spark, data_dir):
    query = f"""
        SELECT rating, abs(rating - list_dot_product(u.features, m.features)) AS error
        FROM {VALID_RATINGS_SQL} JOIN user_factors u USING (user_id) JOIN movie_factors m USING (movie_id)
        ORDER BY error
    """
    errors = defaultdict(list)
    for rating, error in sql_rows(data_dir, query):
        errors[rating].append(error)
    rows = evaluation.approx_error_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (rating, len(group)) for rating, group in errors.items()
    )
    for rating, count, *estimates in rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(math.floor((quantile - 0.005) * count), 1)
            max_rank = min(math.ceil((quantile + 0.005) * count), count)
            assert (
                errors[rating][min_rank - 1] - 1e-9
                <= estimate
                <= errors[rating][max_rank - 1] + 1e-9
            )
