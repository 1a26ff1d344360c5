"""Genre statistics for movies, users and audience segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.operators.catalog import GenreDictionary
from affinity.operators.ranking import top_n_per_group
from affinity.operators.ratings import mean_per_pair, filter_valid_ratings
from affinity.operators.tastes import (
    ALL_GENRES,
    explode_genres,
    explode_genres_with_overall,
)
from affinity.sources.tables import Tables

# Round means before ranking so that floating-point summation order cannot affect tie-breaking.
MEAN_DECIMALS = 9


def movie_genre_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each catalogued movie's genre flags into names and count the set flags that have no name."""
    tables = Tables(spark, data_dir)
    genres = GenreDictionary.of(tables.genres)
    return tables.movies.withColumn("genre_list", genres.names_set()).select(
        "movie_id",
        "title",
        "genre_list",
        F.array_join("genre_list", " ").alias("genre_names"),
        genres.unnamed_flag_count().alias("unknown_flags"),
    )


def top_movies_per_genre(
    spark: SparkSession, data_dir: str, *, count: int = 10, min_raters: int = 20
) -> DataFrame:
    """Return each genre's top-rated movies with at least ``min_raters`` raters, weighting raters equally."""
    tables = Tables(spark, data_dir)
    genres = GenreDictionary.of(tables.genres)
    candidates = (
        mean_per_pair(tables.ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rater_count"),
            F.round(F.avg("rating"), MEAN_DECIMALS).alias("rating_mean"),
        )
        .filter(F.col("rater_count") >= min_raters)
        .join(tables.movies, "movie_id")
        .withColumn("genre_idx", F.explode(genres.offsets_set()))
    )
    order_by = [F.desc("rating_mean"), F.desc("rater_count"), "movie_id"]
    top_movies = genres.with_name(
        top_n_per_group(candidates, ["genre_idx"], order_by, count)
    )
    return top_movies.select(
        "genre_idx", "genre", "place", "movie_id", "title", "rater_count", "rating_mean"
    )


def genre_ratings_by_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each genre's ratings by occupation and age decade, by each dimension alone, and overall."""
    tables = Tables(spark, data_dir)
    genres = GenreDictionary.of(tables.genres)
    age = F.col("age")
    decade = F.when(age >= 0, age - age % 10).alias("age_decade")
    # Each user is in exactly one segment at the finest grain, so distinct user counts are additive in subtotals.
    segment_totals = (
        explode_genres(filter_valid_ratings(tables.ratings), tables.movies, genres)
        .groupBy("user_id", "genre_idx")
        .agg(F.count("*").alias("votes"), F.sum("rating").alias("stars"))
        .join(tables.user_profiles.select("user_id", "occupation", decade), "user_id")
        .groupBy("genre_idx", "occupation", "age_decade")
        .agg(
            F.sum("votes").alias("votes"),
            F.sum("stars").alias("stars"),
            F.count("*").alias("users"),
        )
    )
    breakdowns = {
        "both": ["occupation", "age_decade"],
        "occupation": ["occupation"],
        "age": ["age_decade"],
        "all": [],
    }
    grouping_sets = [["genre_idx", *columns] for columns in breakdowns.values()]
    subtotals = segment_totals.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.get(F.lit(list(breakdowns)), F.grouping_id().cast("int")).alias("breakdown"),
        F.sum("votes").alias("rating_count"),
        F.sum("users").alias("user_count"),
        (F.sum("stars") / F.sum("votes")).alias("rating_mean"),
    )
    metric_cols = ["rating_count", "user_count", "rating_mean"]
    return genres.with_name(subtotals).select(
        "genre_idx", "genre", "breakdown", "occupation", "age_decade", *metric_cols
    )


def user_genre_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each user's genres by the number of catalogued movies they rated in each."""
    tables = Tables(spark, data_dir)
    genres = GenreDictionary.of(tables.genres)
    counts = (
        explode_genres_with_overall(
            mean_per_pair(tables.ratings), tables.movies, genres
        )
        .groupBy("user_id", "genre_idx")
        .agg(F.count("*").alias("movie_count"), F.avg("rating").alias("rating_mean"))
    )
    # Each user's window partition has at most one row per genre, and the ALL_GENRES row sorts first.
    user_window = Window.partitionBy("user_id").orderBy(
        F.desc("movie_count"), "genre_idx"
    )
    ranked = counts.withColumns(
        {
            "share": F.col("movie_count") / F.first("movie_count").over(user_window),
            "place": F.row_number().over(user_window) - 1,
        }
    )
    return genres.with_name(ranked.filter(F.col("genre_idx") != ALL_GENRES)).select(
        "user_id", "genre_idx", "genre", "movie_count", "rating_mean", "share", "place"
    )
