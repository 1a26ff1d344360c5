"""Emit new friend candidates from the rating stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from affinity.functions.ratings import MAX_RATING
from affinity.operators.catalog import with_titles
from affinity.operators.friends import MAX_AGE, MIN_AGE, OCCUPATION, filter_profiles
from affinity.operators.joins import lookup_join
from affinity.operators.ratings import PAIR_KEYS, filter_valid_ratings
from affinity.runtime import materialize
from affinity.sources.storage import Folder, resolve_output_folder
from affinity.sources.tables import Tables
from affinity.sources.versioned import VersionedTable
from affinity.streaming.feeds import BATCHES, batchwise, catch_up, replay

CANDIDATES_SCHEMA = "movie_id long, title string, user_id long, age int"


def stream_friend_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = BATCHES,
    min_age: int = MIN_AGE,
    max_age: int = MAX_AGE,
    occupation: str = OCCUPATION,
) -> DataFrame:
    """Emit a matching user as a friend candidate for a movie when they first give it a top rating."""
    tables = Tables(spark, data_dir, model_dir)
    out = resolve_output_folder(spark, out_dir)
    profiles = filter_profiles(tables.user_profiles, min_age, max_age, occupation)
    eligible_profiles = profiles.join(tables.user_factors, "user_id", "left_semi")
    writer, table = build_friend_candidates_writer(
        replay(tables, "ratings", out, batches), eligible_profiles, tables.movies, out
    )
    catch_up(writer)
    return table.read()


def build_friend_candidates_writer(
    ratings: DataFrame, profiles: DataFrame, movies: DataFrame, out: Folder
) -> tuple[DataStreamWriter, VersionedTable]:
    """Build a writer that appends first-time top ratings of catalogued movies by users in ``profiles``.

    The state store tracks the first micro-batch for each (user, movie) key, so batch cost does not grow with
    history. Deduplication uses an aggregation because ``dropDuplicates`` would shuffle all of a hot user's
    duplicate ratings to a single task.
    """
    table = VersionedTable(out / "friend_candidates", CANDIDATES_SCHEMA)
    # In a stream, current_timestamp() is the batch timestamp, which is unchanged on replay after a restart.
    top_ratings = (
        filter_valid_ratings(ratings)
        .filter(F.col("rating") >= MAX_RATING)
        .withColumn("batch", F.current_timestamp())
    )
    flagged_pairs = top_ratings.groupBy(*PAIR_KEYS).agg(
        (F.min("batch") == F.max("batch")).alias("is_new")
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the full batch so state is updated even if it is already committed or the joins skip it.
        new_pairs = materialize(batch_df).filter("is_new")
        table.upsert(
            batch_id,
            lambda: with_titles(
                lookup_join(new_pairs, profiles, "user_id"), movies, "inner"
            ),
        )

    return (
        batchwise(flagged_pairs, out, table.folder.name, write_batch).outputMode(
            "update"
        ),
        table,
    )
