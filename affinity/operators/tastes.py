"""User genre preferences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.catalog import GenreDictionary
from affinity.operators.joins import lookup_join

ALL_GENRES = -1


def explode_genres(
    df: DataFrame, movies: DataFrame, genres: GenreDictionary
) -> DataFrame:
    """Explode each row into one row per ``genre_idx`` of its movie, dropping movies that are not in the catalog."""
    return _join_and_explode_genres(df, genres.by_movie(movies), F.col("genre_idxs"))


def explode_genres_with_overall(
    df: DataFrame, movies: DataFrame, genres: GenreDictionary
) -> DataFrame:
    """Like ``explode_genres``, with an extra ``ALL_GENRES`` row per input row so one aggregation also yields totals."""
    return _join_and_explode_genres(
        df, genres.by_movie(movies), F.array_append("genre_idxs", ALL_GENRES)
    )


def genre_counts(
    pairs: DataFrame, movies: DataFrame, genres: GenreDictionary
) -> DataFrame:
    """Count each user's catalog movies, in total (``movie_count``) and for each genre in the
    dictionary (``features``). ``pairs`` must be distinct."""
    counts = F.col("counts")
    features = F.transform(
        genres.all_offsets(), lambda idx: F.coalesce(counts[idx], F.lit(0.0))
    )
    return (
        explode_genres_with_overall(pairs, movies, genres)
        .groupBy("user_id", "genre_idx")
        .count()
        .groupBy("user_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("genre_idx", "count"))).alias(
                "counts"
            )
        )
        .select(
            "user_id",
            counts[ALL_GENRES].alias("movie_count"),
            features.alias("features"),
        )
    )


def _join_and_explode_genres(
    df: DataFrame, genres_by_movie: DataFrame, genre_indices: Column
) -> DataFrame:
    joined = lookup_join(df, genres_by_movie, "movie_id")
    return joined.withColumn("genre_idx", F.explode(genre_indices)).drop("genre_idxs")
