"""Candidate filters and rating similarity metrics for friend recommendations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.ratings import MAX_RATING
from affinity.operators.ratings import get_fan_pairs

# Default search criteria: programmers aged 15 to 35 who are fans of movie 1.
MOVIE_ID = 1
MIN_AGE = 15
MAX_AGE = 35
OCCUPATION = "programmer"
FRIEND_COUNT = 10


def filter_profiles(
    profiles: DataFrame, min_age: int, max_age: int, occupation: str | None = None
) -> DataFrame:
    """Filter profiles by inclusive age range and exact occupation, or any non-null occupation if none is given."""
    occupation_col = F.col("occupation")
    matches_occupation = (
        occupation_col.isNotNull()
        if occupation is None
        else occupation_col == occupation
    )
    matching = profiles.filter(
        F.col("age").between(min_age, max_age) & matches_occupation
    )
    return matching.select("user_id", "age", "occupation")


def filter_movie_fans(
    users: DataFrame,
    ratings: DataFrame,
    known_users: DataFrame,
    movie_id: int,
    min_rating: float = MAX_RATING,
) -> DataFrame:
    """Return the ``users`` who are also in ``known_users`` and rated the movie at least ``min_rating``."""
    movie_fans = get_fan_pairs(
        ratings.filter(F.col("movie_id") == movie_id), min_rating
    )
    return users.join(movie_fans, "user_id", "left_semi").join(
        known_users, "user_id", "left_semi"
    )


def filter_if_catalogued(df: DataFrame, movies: DataFrame, movie_id: int) -> DataFrame:
    """Return all rows if the movie is in the catalogue, otherwise an empty DataFrame."""
    return df.filter(movies.filter(F.col("movie_id") == movie_id).exists())


def rating_gaps(
    ratings: DataFrame, group_cols: list[str], alike_in: Column
) -> DataFrame:
    """Per group, compare the ratings of user pairs who share an ``alike_in`` value and rated the same movie.

    ``comparisons`` is the pair count and ``rating_gap`` is the root mean squared rating difference. Pairs are never
    materialized: the squared differences over all pairs of n values sum to n squared times their variance.
    """
    n_raters = F.count("*")
    cohort_stats = ratings.groupBy(*group_cols, "movie_id", alike_in).agg(
        F.shiftright(n_raters * (n_raters - 1), 1).alias("comparisons"),
        (F.var_pop("rating") * n_raters * n_raters).alias("squares"),
    )
    rms_diff = F.sqrt(F.try_divide(F.sum("squares"), F.sum("comparisons")))
    return cohort_stats.groupBy(group_cols).agg(
        F.sum("comparisons").alias("comparisons"), rms_diff.alias("rating_gap")
    )
