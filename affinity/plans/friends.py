"""Friend recommendations based on age, occupation and movie preferences.

A *fan* of a movie has given it the maximum rating at least once. *Peers* are users within the age range
who have exactly the same occupation. Ties are broken by ascending id.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.measures import COSINE, SCORE_DECIMALS, SQUARED_DISTANCE
from affinity.functions.ratings import MAX_RATING
from affinity.operators.catalog import GenreDictionary, with_titles
from affinity.operators.friends import (
    FRIEND_COUNT,
    MAX_AGE,
    MIN_AGE,
    MOVIE_ID,
    OCCUPATION,
    filter_movie_fans,
    filter_if_catalogued,
    filter_profiles,
    rating_gaps,
)
from affinity.operators.joins import lookup_join, union_by_name
from affinity.operators.kmeans import CLUSTER_COUNT, Clustering
from affinity.operators.overlap import top_overlaps
from affinity.operators.ranking import collect_in_rank_order, top_n_per_group
from affinity.operators.ratings import get_fan_pairs, mean_per_pair
from affinity.operators.search import as_vectors, limit_duplicate_vectors, top_matches
from affinity.operators.shortlists import approximate_matches
from affinity.operators.tastes import genre_counts
from affinity.reporting import show_report
from affinity.runtime import run_concurrently, create_local_dataframe, materialize
from affinity.sources.tables import Tables

_ANY_CLUSTER = -1


def friend_suggestions(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    movie_id: int = MOVIE_ID,
    min_rating: float = MAX_RATING,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    occupation: str = OCCUPATION,
) -> DataFrame:
    """Return users in the model who match the age range and occupation and rated a catalogued movie highly."""
    tables = Tables(spark, data_dir, model_dir)
    profiles = filter_profiles(tables.user_profiles, min_age, max_age, occupation)
    fans = filter_movie_fans(
        profiles, tables.ratings, tables.user_factors, movie_id, min_rating
    )
    friends = filter_if_catalogued(fans, tables.movies, movie_id).select(
        "user_id", "age"
    )
    show_report(
        "Suggested friends", friends.select("user_id").orderBy("user_id"), FRIEND_COUNT
    )
    return friends


def friends_per_movie(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    count: int = FRIEND_COUNT,
) -> DataFrame:
    """Return the number of suggested friends and the ``count`` lowest user ids per movie and occupation."""
    tables = Tables(spark, data_dir, model_dir)
    profiles = filter_profiles(tables.user_profiles, min_age, max_age)
    model_users = profiles.join(tables.user_factors, "user_id", "left_semi")
    group_keys = ["movie_id", "occupation"]
    fans = materialize(
        lookup_join(get_fan_pairs(tables.ratings), model_users, "user_id").select(
            *group_keys, "user_id"
        )
    )
    friend_counts = fans.groupBy(*group_keys).agg(F.count("*").alias("friend_count"))
    top_friends = top_n_per_group(fans, group_keys, ["user_id"], count)
    friend_lists = top_friends.groupBy(*group_keys).agg(
        collect_in_rank_order("user_id").alias("friend_ids")
    )
    return with_titles(
        friend_counts.join(friend_lists, group_keys), tables.movies, "inner"
    ).select("movie_id", "title", "occupation", "friend_count", "friend_ids")


def friends_same_cluster(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    movie_id: int = MOVIE_ID,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    occupation: str = OCCUPATION,
    k: int = CLUSTER_COUNT,
    count: int = FRIEND_COUNT,
) -> DataFrame:
    """Find each user's nearest same-cluster neighbours among a movie's fans who match the profile filters."""
    tables = Tables(spark, data_dir, model_dir)
    profiles = filter_profiles(tables.user_profiles, min_age, max_age, occupation)
    users = tables.user_factors
    fans = filter_movie_fans(users, tables.ratings, profiles, movie_id)
    clustering, fans = run_concurrently(
        spark, partial(Clustering.fit, users, k), partial(materialize, fans)
    )
    assignments, candidates = run_concurrently(
        spark,
        *(
            partial(materialize, clustering.assign(df, keep_features=True))
            for df in (users, fans)
        ),
    )
    neighbours = top_matches(
        as_vectors(assignments, "user_id", group="cluster_id"),
        as_vectors(candidates, "user_id", group="cluster_id"),
        count,
        SQUARED_DISTANCE,
        skip_self=True,
    )
    friend_lists = (
        neighbours.groupBy("id")
        .agg(collect_in_rank_order("match_id"))
        .toDF("user_id", "friend_ids")
    )
    friend_ids = F.coalesce("friend_ids", F.array()).alias("friend_ids")
    suggestions = assignments.join(friend_lists, "user_id", "left").select(
        "user_id", "cluster_id", friend_ids
    )
    return clustering.with_centre(suggestions)


def friends_shared_favourites(
    spark: SparkSession,
    data_dir: str,
    *,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    count: int = FRIEND_COUNT,
) -> DataFrame:
    """Return each user's top peers, ranked by the number of movies both are fans of."""
    tables = Tables(spark, data_dir)
    peers = filter_profiles(tables.user_profiles, min_age, max_age)
    fan_pairs = lookup_join(get_fan_pairs(tables.ratings), peers, "user_id")
    memberships = fan_pairs.select(
        F.col("user_id").alias("owner"), "occupation", "movie_id"
    )
    top_peers = top_overlaps(materialize(memberships), count)
    return top_peers.toDF("user_id", "place", "friend_id", "shared_movies")


def friends_by_genre_taste(
    spark: SparkSession,
    data_dir: str,
    *,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    count: int = FRIEND_COUNT,
) -> DataFrame:
    """Return each user's top peers by cosine similarity of the genre counts of their favourite movies."""
    tables = Tables(spark, data_dir)
    peers = filter_profiles(tables.user_profiles, min_age, max_age)
    user_genre_counts = genre_counts(
        get_fan_pairs(tables.ratings), tables.movies, GenreDictionary.of(tables.genres)
    )
    vectors = materialize(
        as_vectors(
            user_genre_counts.join(peers, "user_id"), "user_id", group="occupation"
        )
    )
    # Cap duplicates: many users are fans of only the most popular movie, so their vectors are identical.
    candidates = materialize(limit_duplicate_vectors(vectors, count + 1))
    min_positive_score = 0.5 / 10**SCORE_DECIMALS
    top_peers = top_matches(
        vectors,
        candidates,
        count,
        COSINE,
        skip_self=True,
        min_cosine=min_positive_score,
    )
    return top_peers.toDF("user_id", "place", "friend_id", "similarity")


def nearest_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = FRIEND_COUNT,
    recall: float = 0.9,
) -> DataFrame:
    """Find each user's approximate nearest neighbours by searching only a subset of the user vectors."""
    users = as_vectors(Tables(spark, data_dir, model_dir).user_factors, "user_id")
    neighbours = approximate_matches(
        users, users, count, SQUARED_DISTANCE, recall, skip_self=True
    )
    return neighbours.toDF("user_id", "place", "friend_id", "sq_dist")


def friend_match_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    k: int = CLUSTER_COUNT,
) -> DataFrame:
    """Measure rating agreement among users in the same cluster, peers, and peers in the same cluster.

    Returns one row per ``matching`` strategy ('anyone' or 'peers') and cluster, where cluster -1 compares
    users regardless of cluster. A lower ``rating_gap`` indicates a better matching strategy.
    """
    tables = Tables(spark, data_dir, model_dir)
    clustering = Clustering.fit(tables.user_factors, k)
    peers = filter_profiles(tables.user_profiles, min_age, max_age)
    users = clustering.assign(tables.user_factors).join(peers, "user_id", "left")
    strategies = F.explode(F.lit(["anyone", "peers"]))
    is_peer_strategy = F.col("matching") == "peers"
    ratings = (
        lookup_join(mean_per_pair(tables.ratings), users, "user_id")
        .withColumn("matching", strategies)
        .filter(~is_peer_strategy | F.isnotnull("occupation"))
        .withColumn("cluster_id", F.explode(F.array("cluster_id", F.lit(_ANY_CLUSTER))))
    )
    gaps = rating_gaps(
        ratings,
        ["matching", "cluster_id"],
        alike_in=F.when(is_peer_strategy, F.col("occupation")),
    )
    clusters = union_by_name(
        clustering.table(spark),
        create_local_dataframe(spark, [{"cluster_id": _ANY_CLUSTER}], "cluster_id int"),
    )
    metrics = clusters.withColumn("matching", strategies).join(
        gaps, ["matching", "cluster_id"], "left"
    )
    return metrics.fillna(0, "comparisons").select(
        "matching", "cluster_id", "comparisons", "rating_gap", "centre"
    )
