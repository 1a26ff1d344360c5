"""Movie similarity jobs. Vectors are compared by cosine similarity, rounded to nine decimal places."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.measures import COSINE
from affinity.operators import als, similarity
from affinity.operators.catalog import GenreDictionary
from affinity.operators.hashed_pairs import find_approximate_pairs
from affinity.operators.joins import lookup_join
from affinity.operators.overlap import top_overlaps
from affinity.operators.ratings import get_fan_pairs
from affinity.operators.search import as_vectors, top_matches
from affinity.operators.similarity import MIN_SIMILARITY
from affinity.runtime import create_local_dataframe, materialize
from affinity.sources.similarities import publish_similarities
from affinity.sources.storage import DEFAULT_RUN_DATE
from affinity.sources.tables import MODEL, Tables

SIMILAR_MOVIE_COUNT = 10


def similar_movies_export(
    spark: SparkSession,
    data_dir: str,
    run_date: str = DEFAULT_RUN_DATE,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Export all similar pairs, in both directions, as text for the run date and read them back."""
    vectors = _load_movie_vectors(spark, data_dir, model_dir)
    return publish_similarities(
        Tables(spark, data_dir, model_dir).outputs(
            out_dir, run_date, MODEL, min_similarity=min_similarity
        ),
        lambda: similarity.both_directions(
            similarity.similar_pairs(vectors, min_similarity)
        ),
    )


def similar_movies_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
    recall: float = 0.98,
) -> DataFrame:
    """Find similar pairs, in both directions, using locality-sensitive hashing. Some may be missed."""
    pairs = find_approximate_pairs(
        _load_movie_vectors(spark, data_dir, model_dir), min_similarity, recall
    )
    return similarity.both_directions(pairs).withColumnRenamed("id", "movie_id")


def nearest_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = SIMILAR_MOVIE_COUNT,
) -> DataFrame:
    """Return each movie's nearest neighbors and their titles for 'more like this' recommendations."""
    vectors = _load_movie_vectors(spark, data_dir, model_dir)
    matches = top_matches(vectors, vectors, count, COSINE, skip_self=True)
    neighbors = matches.toDF("movie_id", "place", "other_id", "similarity")
    titles = (
        Tables(spark, data_dir)
        .movies.select("movie_id", "title")
        .toDF("other_id", "other_title")
    )
    return lookup_join(neighbors, titles, "other_id", "left").select(
        "movie_id", "place", "other_id", "other_title", "similarity"
    )


def similar_to_new_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = SIMILAR_MOVIE_COUNT,
) -> DataFrame:
    """Fold in movies missing from the model using their ratings, and return their nearest known movies."""
    tables = Tables(spark, data_dir, model_dir)
    new_vectors = materialize(
        as_vectors(als.fold_in(tables.ratings, tables.model, "movie_id"), "movie_id")
    )
    matches = top_matches(
        new_vectors, as_vectors(tables.movie_factors, "movie_id"), count, COSINE
    )
    return matches.toDF("movie_id", "place", "other_id", "similarity")


def similar_movie_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Group related movies, such as series, by connected components of the similarity graph."""
    groups = similarity.linked_groups(
        _load_movie_vectors(spark, data_dir, model_dir), min_similarity
    )
    return groups.withColumnRenamed("id", "movie_id")


def similarity_threshold_profile(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    thresholds: Sequence[float] = (0.5, 0.6, 0.7, 0.8, 0.9),
) -> DataFrame:
    """Count the pairs, movies and pairs sharing a genre that are retained at each similarity threshold."""
    tables = Tables(spark, data_dir, model_dir)
    genres = GenreDictionary.of(tables.genres).by_movie(tables.movies)
    tagged_vectors = tables.movie_factors.join(genres, "movie_id", "left").select(
        F.col("movie_id").alias("id"),
        "features",
        F.coalesce("genre_idxs", F.array()).alias("tags"),
    )
    # Each pair is counted once for each of its two movies, so halve the sums.
    counts = (
        similarity.link_counts(tagged_vectors, thresholds)
        .groupBy("threshold")
        .agg(
            F.expr("sum(links) div 2").alias("pair_count"),
            F.count("*").alias("movie_count"),
            F.expr("sum(tagged_links) div 2").alias("same_genre_pairs"),
        )
    )
    thresholds_df = create_local_dataframe(
        spark, [{"threshold": value} for value in thresholds], "threshold double"
    )
    return thresholds_df.join(counts, "threshold", "left").fillna(0)


def fans_also_liked(
    spark: SparkSession, data_dir: str, *, count: int = SIMILAR_MOVIE_COUNT
) -> DataFrame:
    """For each movie, return the movies with the most shared fans (users who gave both the top rating).

    ``jaccard`` is the number of fans of both movies divided by the number of fans of either.
    """
    fan_pairs = materialize(get_fan_pairs(Tables(spark, data_dir).ratings))
    overlaps = top_overlaps(fan_pairs.withColumnRenamed("movie_id", "owner"), count)
    fan_counts = fan_pairs.groupBy("movie_id").count()
    movie_pairs = overlaps.toDF("movie_id", "place", "other_id", "shared_fans").join(
        fan_counts, "movie_id"
    )
    movie_pairs = lookup_join(
        movie_pairs, fan_counts.toDF("other_id", "other_count"), "other_id"
    )
    union_size = F.col("count") + F.col("other_count") - F.col("shared_fans")
    jaccard = (F.col("shared_fans") / union_size).alias("jaccard")
    return movie_pairs.select("movie_id", "place", "other_id", "shared_fans", jaccard)


def _load_movie_vectors(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> DataFrame:
    return as_vectors(Tables(spark, data_dir, model_dir).movie_factors, "movie_id")
