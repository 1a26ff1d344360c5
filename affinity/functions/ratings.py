"""Predicates and aggregates over rows of ``user_id``, ``movie_id`` and ``rating``."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RATING = 5.0
STAR_VALUES = [half_stars / 2 for half_stars in range(1, 11)]


def is_valid_rating() -> Column:
    """Check that both ids are non-null and the rating is finite. Fully supports Parquet predicate pushdown."""
    rating = F.col("rating")
    not_null = (
        F.col("user_id").isNotNull()
        & F.col("movie_id").isNotNull()
        & rating.isNotNull()
    )
    # Spark orders NaN above infinity, so the upper bound rejects it too.
    return not_null & (rating > -math.inf) & (rating < math.inf)


def error() -> Column:
    return F.col("rating") - F.col("prediction")


def root_mean_square(value: Column) -> Column:
    """Return the root mean square of the non-null values, or null if there are none."""
    return F.sqrt(F.avg(F.pow(value, 2)))


def total(count: Column | str) -> Column:
    """Sum the counts, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))
