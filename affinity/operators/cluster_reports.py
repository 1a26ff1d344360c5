"""Summary reports for movie clusters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.operators.catalog import GenreDictionary
from affinity.operators.ranking import top_n_per_group

TYPICAL_COUNT = 10


def typical_movies(
    assignments: DataFrame,
    movies: DataFrame,
    genres: GenreDictionary,
    count: int = TYPICAL_COUNT,
) -> DataFrame:
    """Return each cluster's ``count`` catalogued movies nearest its centroid, with titles and genre names."""
    nearest = top_n_per_group(
        assignments.join(movies, "movie_id"),
        ["cluster_id"],
        ["sq_dist", "movie_id"],
        count,
    )
    genre_names = F.array_join(genres.names_set(), " ").alias("genre_names")
    return nearest.select(
        "cluster_id", "place", "movie_id", "title", genre_names, "sq_dist"
    )


def total_cost(assignments: DataFrame, output_col: str) -> DataFrame:
    """Return a single row with the within-cluster sum of squares in ``output_col``."""
    return assignments.agg(F.coalesce(F.sum("sq_dist"), F.lit(0.0)).alias(output_col))
