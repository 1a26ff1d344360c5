"""K-means initialization is unspecified, so each job is compared with brute force using its own centroids."""

from collections import Counter, defaultdict
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pytest

from affinity.plans import clustering, friends
from tests import brute_force, datasets
from tests.support import (
    assert_same_rows,
    fan_pairs,
    mean_ratings,
    sql_rows,
    read_vectors,
    read_titles,
)


class Clusters(NamedTuple):
    vectors: dict
    centres: dict

    def members(self):
        """Map each non-empty cluster to its members and their squared distances from the centroid."""
        members = defaultdict(dict)
        for key, (cluster_id, distance) in brute_force.assign(
            self.vectors, self.centres
        ).items():
            members[cluster_id][key] = distance
        return members

    def cost(self):
        return sum(sum(members.values()) for members in self.members().values())

    def assert_settled(self, k):
        members = self.members()
        updated_centroids = brute_force.update_centres(self.vectors, self.centres)
        assert sorted(members) == list(range(k))
        updated_cost = sum(
            brute_force.squared_distance(
                updated_centroids[cluster_id], self.vectors[key]
            )
            for cluster_id, keys in members.items()
            for key in keys
        )
        assert updated_cost >= 0.97 * self.cost() - 1e-12


def centres_by_cluster(rows):
    return {row.cluster_id: row.centre for row in rows}


def assert_rows_and_centres(df, clusters, expected):
    rows = df.collect()
    assert expected
    assert all(
        np.allclose(row.centre, clusters.centres[row.cluster_id]) for row in rows
    )
    assert_same_rows(
        [[row[name] for name in df.columns if name != "centre"] for row in rows],
        expected,
    )


@pytest.fixture(scope="module")
def costs(spark, odd_dir):
    return clustering.cluster_costs(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def movies(costs, odd_dir):
    return Clusters(
        read_vectors(odd_dir, "movie"),
        centres_by_cluster(row for row in costs if row.side == "movie"),
    )


@pytest.fixture(scope="module")
def users(costs, odd_dir):
    return Clusters(
        read_vectors(odd_dir, "user"),
        centres_by_cluster(row for row in costs if row.side == "user"),
    )


@pytest.fixture(scope="module")
def genre_names(odd_dir):
    return dict(sql_rows(odd_dir, "SELECT genre_idx, genre FROM genres ORDER BY 1"))


@pytest.fixture(scope="module")
def genres_of(odd_dir, genre_names):
    rows = sql_rows(odd_dir, "SELECT movie_id, coalesce(genre_flags, []) FROM movies")
    return {
        movie: [idx for idx in genre_names if flags[idx : idx + 1] == ["1"]]
        for movie, flags in rows
    }


@pytest.fixture(scope="module")
def profiles(odd_dir):
    rows = sql_rows(odd_dir, "SELECT user_id, age, occupation FROM user_profiles")
    return {user: (age, occupation) for user, age, occupation in rows}


def test_movie_and_user_cluster_costs(costs, movies, users):
    expected = []
    for side, clusters in (("movie", movies), ("user", users)):
        clusters.assert_settled(5)
        expected += [
            (
                side,
                cluster_id,
                clusters.centres[cluster_id],
                len(members),
                sum(members.values()),
                clusters.cost(),
            )
            for cluster_id, members in clusters.members().items()
        ]
    assert_same_rows(costs, expected)


def test_kmeans_converges_on_sample_tables(spark, medium_dir):
    rows = clustering.cluster_costs(spark, medium_dir).collect()
    for side in ("movie", "user"):
        centroids = centres_by_cluster(row for row in rows if row.side == side)
        Clusters(read_vectors(medium_dir, side), centroids).assert_settled(5)


def test_movies_are_assigned_to_nearest_centroid(spark, odd_dir, movies, reports):
    assignments = brute_force.assign(*movies)
    expected = [(movie, *assignment) for movie, assignment in assignments.items()]
    assert_rows_and_centres(clustering.movie_clusters(spark, odd_dir), movies, expected)
    assert reports.figures("Cluster of movie 1") == pytest.approx([1, *assignments[1]])


def test_user_profiles_are_joined_with_cluster_assignments(
    spark, odd_dir, users, profiles
):
    assignments = brute_force.assign(*users)
    expected = [
        (user, *profiles[user], *assignments[user])
        for user in assignments.keys() & profiles.keys()
    ]
    assert_rows_and_centres(clustering.user_clusters(spark, odd_dir), users, expected)


def test_occupations_and_ages_per_cluster(spark, odd_dir, users, profiles):
    assignments = brute_force.assign(*users)
    user_rows = [
        (assignments[user][0], *profiles[user])
        for user in assignments.keys() & profiles.keys()
    ]
    cluster_sizes = Counter(cluster_id for cluster_id, _, _ in user_rows)
    occupation_counts = Counter(occupation for _, _, occupation in user_rows)
    ages = defaultdict(list)
    for cluster_id, age, occupation in user_rows:
        ages[cluster_id, occupation].append(age)
    expected = []
    for (cluster_id, occupation), group in ages.items():
        valid_ages = [age for age in group if age is not None and 1 <= age <= 120]
        lift = (len(group) / cluster_sizes[cluster_id]) / (
            occupation_counts[occupation] / len(user_rows)
        )
        mean_age = sum(valid_ages) / len(valid_ages) if valid_ages else None
        expected.append(
            (
                cluster_id,
                occupation,
                len(group),
                cluster_sizes[cluster_id],
                mean_age,
                lift,
            )
        )
    assert_same_rows(
        clustering.user_cluster_demographics(spark, odd_dir).collect(), expected
    )


def test_report_lists_catalogued_movies_nearest_each_centroid(
    spark, odd_dir, movies, users, genres_of, genre_names, reports
):
    titles, cost = read_titles(odd_dir), movies.cost()
    expected = [
        (
            cluster_id,
            rank,
            movie,
            titles[movie],
            " ".join(map(genre_names.get, genres_of[movie])),
            distance,
            cost,
        )
        for cluster_id, members in movies.members().items()
        for rank, movie, distance in brute_force.top_k(
            {movie: members[movie] for movie in members.keys() & titles.keys()},
            10,
            lowest=True,
        )
    ]
    assert_rows_and_centres(
        clustering.movie_cluster_report(spark, odd_dir), movies, expected
    )
    [reported_costs] = reports.rows("Within-cluster sums of squares")
    assert list(map(float, reported_costs)) == pytest.approx([cost, users.cost()])


def test_genre_mix_per_cluster(spark, odd_dir, movies, genres_of, genre_names):
    def count_in_genre(members, idx):
        return sum(idx in genres_of[movie] for movie in members)

    movie_ids = movies.vectors.keys() & genres_of.keys()
    expected = []
    for cluster_id, members in movies.members().items():
        members = movie_ids & members.keys()
        for idx, name in genre_names.items():
            baseline_count = (
                len(members) * count_in_genre(movie_ids, idx) / len(movie_ids)
            )
            lift = (
                count_in_genre(members, idx) / baseline_count
                if baseline_count
                else None
            )
            expected.append(
                (
                    cluster_id,
                    idx,
                    name,
                    len(members),
                    count_in_genre(members, idx),
                    lift,
                )
            )
    assert_rows_and_centres(
        clustering.movie_cluster_genre_mix(spark, odd_dir), movies, expected
    )


def test_favourites_per_cluster(spark, odd_dir, users):
    titles = read_titles(odd_dir)
    top_rated_pairs = fan_pairs(odd_dir)
    expected = [
        (cluster_id, rank, movie, titles[movie], fan_count, len(members))
        for cluster_id, members in users.members().items()
        for rank, movie, fan_count in brute_force.top_k(
            Counter(
                movie
                for user, movie in top_rated_pairs
                if user in members and movie in titles
            ),
            10,
        )
    ]
    assert_rows_and_centres(
        clustering.user_cluster_favourites(spark, odd_dir), users, expected
    )


def test_friends_come_from_the_same_cluster(spark, odd_dir, profiles, either_route):
    rows = friends.friends_same_cluster(spark, odd_dir, count=3).collect()
    vectors = read_vectors(odd_dir, "user")
    eligible_users = {
        user
        for user, (age, occupation) in profiles.items()
        if occupation == "programmer" and age in range(15, 36)
    }
    candidates = {
        user
        for user, movie in fan_pairs(odd_dir)
        if movie == 1 and user in eligible_users
    }
    expected = []
    for cluster_id, members in (
        Clusters(vectors, centres_by_cluster(rows)).members().items()
    ):
        for user in members:
            other_users = (candidates & members.keys()) - {user}
            distances = {
                other: brute_force.squared_distance(vectors[user], vectors[other])
                for other in other_users
            }
            expected.append(
                (
                    user,
                    cluster_id,
                    [key for _, key, _ in brute_force.top_k(distances, 3, lowest=True)],
                )
            )
    assert any(friend_ids for *_, friend_ids in expected)
    assert_same_rows([row[:3] for row in rows], expected)


def test_users_are_clustered_by_genre_shares(spark, odd_dir, genres_of, genre_names):
    flags_by_user = defaultdict(list)
    for user, movie in mean_ratings(odd_dir):
        if movie in genres_of:
            flags_by_user[user].append([idx in genres_of[movie] for idx in genre_names])
    genre_shares = {
        user: np.mean(flags, axis=0) for user, flags in flags_by_user.items()
    }
    rows = clustering.genre_taste_clusters(spark, odd_dir).collect()
    clusters = Clusters(genre_shares, centres_by_cluster(rows))
    clusters.assert_settled(5)
    expected = [
        (user, genre_shares[user].tolist(), *assignment)
        for user, assignment in brute_force.assign(*clusters).items()
    ]
    assert_same_rows([row[:4] for row in rows], expected)


def test_sweep_fits_a_model_for_each_k(spark, odd_dir):
    rows = clustering.cluster_count_sweep(spark, odd_dir).collect()
    vectors = read_vectors(odd_dir, "movie")
    costs, expected = [], []
    for k in range(2, 11):
        clusters = Clusters(
            vectors, centres_by_cluster(row for row in rows if row.k == k)
        )
        clusters.assert_settled(k)
        costs.append(clusters.cost())
        expected += [
            (k, cluster_id, clusters.centres[cluster_id], len(members), costs[-1])
            for cluster_id, members in clusters.members().items()
        ]
    assert_same_rows(rows, expected)
    assert costs[-1] < costs[0]


def test_fixed_initialization_is_deterministic_across_partitionings(
    spark, odd_dir, either_route
):
    vectors = read_vectors(odd_dir, "user")
    centroids = dict(zip(range(5), vectors.values()))
    for _ in range(10):
        centroids = brute_force.update_centres(vectors, centroids)
    expected = [
        (user, *assignment)
        for user, assignment in brute_force.assign(vectors, centroids).items()
    ]
    assert_same_rows(clustering.kmeans_repeatable(spark, odd_dir).collect(), expected)


@pytest.mark.parametrize(
    ("distinct", "copies", "rank"),
    [(1, 3000, 2), (3, 3000, 2), (5, 3000, 2), (3, 1, 50)],
)
def test_up_to_k_distinct_vectors_get_separate_clusters(
    spark, tmp_path, distinct, copies, rank
):
    first_coords = [1.0] * copies + [
        1.0 + 10.0**-exponent for exponent in range(distinct - 1)
    ]
    vectors = [[coord] + [1.0] * (rank - 1) for coord in first_coords]
    data_dir = datasets.write_tables(tmp_path, movie_factors=list(enumerate(vectors)))
    rows = clustering.movie_clusters(spark, data_dir).collect()
    assert {row.cluster_id for row in rows} == set(range(distinct))
    assert sum(row.sq_dist for row in rows) == pytest.approx(0)


def test_rating_differences_match_pairwise_brute_force(spark, odd_dir, users, profiles):
    cluster_by_user = {
        user: cluster for user, (cluster, _) in brute_force.assign(*users).items()
    }
    raters = defaultdict(list)
    for (user, movie), rating in mean_ratings(odd_dir).items():
        age, occupation = profiles.get(user, (None, None))
        if user in cluster_by_user:
            raters[movie].append(
                (
                    cluster_by_user[user],
                    occupation if 15 <= (age or 0) <= 35 else None,
                    rating,
                )
            )
    rating_diffs = {
        (match_type, cluster_id): []
        for match_type in ("anyone", "peers")
        for cluster_id in range(-1, 5)
    }
    for group in raters.values():
        for (cluster_a, occupation_a, rating), (
            cluster_b,
            occupation_b,
            other_rating,
        ) in combinations(group, 2):
            for match_type in ["anyone"] + ["peers"] * (
                occupation_a is not None and occupation_a == occupation_b
            ):
                for cluster_id in [-1] + [cluster_a] * (cluster_a == cluster_b):
                    rating_diffs[match_type, cluster_id].append(rating - other_rating)
    expected = [
        (
            *key,
            len(diffs),
            brute_force.root_mean_square(diffs) if diffs else None,
            users.centres.get(key[1]),
        )
        for key, diffs in rating_diffs.items()
    ]
    assert_same_rows(friends.friend_match_quality(spark, odd_dir).collect(), expected)


def test_taste_map_projects_onto_first_two_principal_components(
    spark, odd_dir, profiles, either_route
):
    expected = []
    for side, labels in (
        ("movie", read_titles(odd_dir)),
        ("user", {user: occupation for user, (_, occupation) in profiles.items()}),
    ):
        vectors = read_vectors(odd_dir, side)
        centred = np.array([*vectors.values()]) - np.mean([*vectors.values()], axis=0)
        _, singular_values, axes = np.linalg.svd(centred)
        points = centred @ np.transpose(
            [axis * np.sign(max(axis, key=abs)) for axis in axes[:2]]
        )
        variance_ratio = float(
            np.sum(singular_values[:2] ** 2) / np.sum(singular_values**2)
        )
        expected += [
            (side, key, labels.get(key), *point, variance_ratio)
            for key, point in zip(vectors, points.tolist())
        ]
    assert_same_rows(clustering.taste_map(spark, odd_dir).collect(), expected)


def test_taste_map_handles_identical_vectors_and_large_offsets(spark, tmp_path):
    identical_vectors = [(key, [0.1, 0.7]) for key in range(3)]
    offset_vectors = [(key, [1e9 - 3 * key, 1e9 + 4 * key]) for key in range(3)]
    rows = clustering.taste_map(
        spark,
        datasets.write_tables(
            tmp_path, movie_factors=identical_vectors, user_factors=offset_vectors
        ),
    ).collect()
    expected = [("movie", key, None, 0.0, 0.0, None) for key in range(3)]
    assert_same_rows(
        rows,
        expected + [("user", key, None, 5.0 * (key - 1), 0.0, 1.0) for key in range(3)],
    )
