"""Rating log statistics: counts, totals, activity over time and data quality.

Unless noted otherwise, jobs count every row with non-null ids and a finite rating, including duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.dates import utc_month
from affinity.functions.ratings import STAR_VALUES, is_valid_rating, total
from affinity.operators.joins import union_by_name
from affinity.operators.ranking import compute_medians, add_exclusive_prefix_sum
from affinity.operators.ratings import (
    PAIR_KEYS,
    summarize_rating_matrix,
    totals_per_movie,
    filter_valid_ratings,
    votes_per_pair,
)
from affinity.runtime import materialize
from affinity.sources.tables import Tables

# 2^14 registers per HyperLogLog sketch give a standard error of about 0.8%.
SKETCH_PRECISION = 14


def rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the rating count, distinct user, movie and pair counts, and matrix density."""
    return summarize_rating_matrix(votes_per_pair(Tables(spark, data_dir).ratings))


def movie_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rating count, sum and mean per rated movie, including movies not in the catalog."""
    tables = Tables(spark, data_dir)
    totals = totals_per_movie(votes_per_pair(tables.ratings))
    return tables.movies.select("movie_id", "title").join(totals, "movie_id", "right")


def user_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's rating count, mean, median and time range, including users with no ratings."""
    tables = Tables(spark, data_dir)
    ratings = filter_valid_ratings(tables.ratings)
    histogram = materialize(
        ratings.groupBy("user_id", "rating").agg(
            F.count("*").alias("votes"),
            F.min("rated_at").alias("first"),
            F.max("rated_at").alias("last"),
        )
    )
    activity = histogram.groupBy("user_id").agg(
        F.sum("votes").alias("rating_count"),
        (F.sum(F.col("rating") * F.col("votes")) / F.sum("votes")).alias("rating_mean"),
        F.min("first").alias("first_rated_at"),
        F.max("last").alias("last_rated_at"),
    )
    movie_counts = ratings.groupBy("user_id").agg(
        F.count_distinct("movie_id").alias("movie_count")
    )
    metric_cols = (
        "rating_count",
        "movie_count",
        "rating_mean",
        "rating_median",
        "first_rated_at",
        "last_rated_at",
    )
    return (
        activity.join(movie_counts, "user_id")
        .join(
            compute_medians(histogram, "user_id", "rating", "votes").toDF(
                "user_id", "rating_median"
            ),
            "user_id",
        )
        .join(tables.user_profiles, "user_id", "full")
        .fillna(0, ["rating_count", "movie_count"])
        .select("user_id", "age", "occupation", *metric_cols)
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of ratings and users by rating value, including off-scale values."""
    histogram = materialize(
        filter_valid_ratings(Tables(spark, data_dir).ratings)
        .groupBy("rating")
        .agg(
            F.count("*").alias("rating_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
    )
    rating_count = F.col("rating_count")
    total_count = histogram.agg(F.sum("rating_count")).first()[0] or 1
    return add_exclusive_prefix_sum(histogram, [], "rating", "rating_count").select(
        *histogram.columns,
        (rating_count / total_count).alias("share"),
        ((F.col("before") + rating_count) / total_count).alias("cumulative_share"),
    )


def monthly_rating_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rating count, mean rating, and active and new users per UTC month, excluding null timestamps."""
    ratings = filter_valid_ratings(Tables(spark, data_dir).ratings).filter(
        F.col("rated_at").isNotNull()
    )
    with_month = ratings.withColumn("month_start", utc_month("rated_at"))
    # Grouping sets aggregate by (month, user) and by (month, movie) in a single pass.
    grouped = with_month.groupingSets(
        [["month_start", key] for key in PAIR_KEYS], "month_start", *PAIR_KEYS
    )
    is_user_row = F.col("user_id").isNotNull()
    # In both windows, each partition has at most one row per month.
    first_month = F.min("month_start").over(Window.partitionBy(*PAIR_KEYS))
    return (
        grouped.agg(F.count("*").alias("votes"), F.sum("rating").alias("stars"))
        .withColumn("is_first", F.col("month_start") == first_month)
        .groupBy("month_start")
        .agg(
            F.sum(F.when(is_user_row, F.col("votes"))).alias("rating_count"),
            (F.sum("stars") / F.sum("votes")).alias("rating_mean"),
            F.count("user_id").alias("active_users"),
            F.count("movie_id").alias("rated_movies"),
            F.count_if(is_user_row & F.col("is_first")).alias("new_users"),
        )
        .withColumn(
            "users_so_far", F.sum("new_users").over(Window.orderBy("month_start"))
        )
    )


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users and movies per period: each month (e.g. '2016-03'), 'undated' and 'all'.

    Only fixed-size HyperLogLog sketches are shuffled. Overall estimates merge the per-period sketches.
    """
    month = F.substring(F.col("month").cast("string"), 1, len("yyyy-mm"))
    sketches = (
        filter_valid_ratings(Tables(spark, data_dir).ratings)
        .groupBy(utc_month("rated_at").alias("month"))
        .agg(
            F.count("*").alias("rating_count"),
            *(F.hll_sketch_agg(key, SKETCH_PRECISION).alias(key) for key in PAIR_KEYS),
        )
        .withColumn("period", F.coalesce(month, F.lit("undated")))
    )
    overall = sketches.agg(
        F.lit("all").alias("period"),
        total("rating_count").alias("rating_count"),
        *(F.hll_union_agg(key, True).alias(key) for key in PAIR_KEYS),
    )
    return union_by_name(sketches, overall).select(
        "period",
        "rating_count",
        F.hll_sketch_estimate("user_id").alias("user_estimate"),
        F.hll_sketch_estimate("movie_id").alias("movie_estimate"),
    )


def rating_integrity_audit(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return one row counting invalid, off-scale and duplicate ratings, and those that joins would drop.

    Except for the first two, each column counts only valid rows. A row may be counted in several columns.
    """
    tables = Tables(spark, data_dir, model_dir)
    reference_tables = {
        "no_profile_rows": ("user_id", tables.user_profiles),
        "no_catalog_rows": ("movie_id", tables.movies),
        "no_user_vector_rows": ("user_id", tables.user_factors),
        "no_movie_vector_rows": ("movie_id", tables.movie_factors),
    }
    per_pair = _count_rows_per_pair(tables.ratings)
    count_cols = [name for name in per_pair.columns if name not in PAIR_KEYS]
    # Explode each pair into a user row and a movie row, then aggregate them together with the reference
    # table ids. This scans the log once and avoids joins.
    id_map = F.map_from_arrays(F.lit(PAIR_KEYS), F.array(*PAIR_KEYS))
    reference_ids = (
        table.select(
            F.lit(key).alias("key"), F.col(key).alias("id"), F.lit(True).alias(name)
        )
        for name, (key, table) in reference_tables.items()
    )
    per_id = (
        union_by_name(
            per_pair.select(F.explode(id_map).alias("key", "id"), *count_cols),
            *reference_ids,
        )
        .groupBy("key", "id")
        .agg(
            *(F.sum(name).alias(name) for name in count_cols),
            *(F.count(name).alias(name) for name in reference_tables),
        )
    )
    is_movie_row = F.col("key") == "movie_id"
    has_ids = F.col("id").isNotNull()

    def sum_valid(count_col: str) -> Column:
        return total(F.when(is_movie_row & has_ids, F.col(count_col)))

    def count_unmatched(name: str, key: str) -> Column:
        return total(
            F.when((F.col("key") == key) & has_ids & (F.col(name) == 0), F.col("rows"))
        )

    return per_id.agg(
        total(F.when(is_movie_row, F.col("rows"))).alias("total_rows"),
        total(F.when(is_movie_row & ~has_ids, F.col("rows"))).alias("unusable_rows"),
        sum_valid("off_scale").alias("off_scale_rows"),
        sum_valid("undated").alias("undated_rows"),
        (sum_valid("rows") - sum_valid("distinct")).alias("copied_rows"),
        (sum_valid("rows") - sum_valid("pairs")).alias("extra_pair_rows"),
        *(
            count_unmatched(name, key).alias(name)
            for name, (key, _) in reference_tables.items()
        ),
    )


def _count_rows_per_pair(ratings: DataFrame) -> DataFrame:
    """Return row counts per (user, movie) pair, grouping all invalid rows under a pair of null ids."""
    masked_ratings = ratings.withColumns(
        {key: F.when(is_valid_rating(), F.col(key)) for key in PAIR_KEYS}
    )
    row_count = F.col("count")
    return (
        masked_ratings.groupBy(*ratings.columns)
        .count()
        .groupBy(*PAIR_KEYS)
        .agg(
            F.lit(1).alias("pairs"),
            F.count("*").alias("distinct"),
            F.sum(row_count).alias("rows"),
            F.sum(F.when(~F.col("rating").isin(STAR_VALUES), row_count)).alias(
                "off_scale"
            ),
            F.sum(F.when(F.coalesce("rated_at", F.lit(0)) == 0, row_count)).alias(
                "undated"
            ),
        )
    )
