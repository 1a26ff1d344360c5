"""Streaming recommendations for cold-start users who are not yet in the model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from affinity.functions.measures import ROUNDED_DOT
from affinity.model import Model
from affinity.operators.als import REG_LAMBDA
from affinity.operators.joins import lookup_join
from affinity.operators.least_squares import best_vectors
from affinity.operators.ratings import PAIR_KEYS, votes_per_pair
from affinity.operators.recommend import LIST_LENGTH, best_movies
from affinity.runtime import materialize
from affinity.sources.storage import Folder, resolve_output_folder
from affinity.sources.tables import Tables
from affinity.sources.versioned import VersionedTable
from affinity.streaming.feeds import BATCHES, batchwise, catch_up, replay

VOTES_SCHEMA = "user_id long, movie_id long, votes long, stars double"
RECOMMENDATIONS_SCHEMA = (
    "user_id long, picks array<struct<place int, movie_id long, score double>>"
)


def stream_recommendation_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = BATCHES,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Refresh recommendations for users missing from the model whenever they rate a movie."""
    tables = Tables(spark, data_dir, model_dir)
    out = resolve_output_folder(spark, out_dir)
    writer, recs_table = build_new_user_recommendations_writer(
        replay(tables, "ratings", out, batches), tables.model, out, count
    )
    catch_up(writer)
    return recs_table.read().select("user_id", F.inline("picks"))


def build_new_user_recommendations_writer(
    ratings: DataFrame, model: Model, out: Folder, count: int = LIST_LENGTH
) -> tuple[DataStreamWriter, VersionedTable]:
    """Build a writer that accumulates new users' ratings. For the new users in each micro-batch, it
    refits their factors on their full rating history and replaces their recommendations of unrated movies.
    """
    votes_table = VersionedTable(out / "newcomer_votes", VOTES_SCHEMA)
    recs_table = VersionedTable(
        out / "newcomer_lists", RECOMMENDATIONS_SCHEMA, ["user_id"]
    )

    def aggregate_new_user_votes(batch_df: DataFrame) -> DataFrame:
        new_user_ratings = lookup_join(batch_df, model.users, "user_id", "left_anti")
        return votes_per_pair(
            lookup_join(new_user_ratings, model.movies, "movie_id", "left_semi")
        )

    def compute_recommendations(active_users: DataFrame) -> DataFrame:
        history_by_pair = lookup_join(
            votes_table.read(), active_users, "user_id", "left_semi"
        ).groupBy(*PAIR_KEYS)
        mean_ratings = materialize(
            history_by_pair.agg((F.sum("stars") / F.sum("votes")).alias("rating"))
        )
        user_factors = materialize(
            best_vectors(mean_ratings, "user_id", model, REG_LAMBDA)
        )
        top_movies = best_movies(
            Model(user_factors, model.movies),
            count,
            seen=mean_ratings,
            measure=ROUNDED_DOT,
        )
        ranked_recs = F.sort_array(
            F.collect_list(F.struct("place", "movie_id", "score"))
        ).alias("picks")
        # The left join keeps users who have rated every movie, so their stale recommendations are cleared.
        return active_users.join(
            top_movies.groupBy("user_id").agg(ranked_recs), "user_id", "left"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_votes = votes_table.upsert(
            batch_id, lambda: aggregate_new_user_votes(batch_df)
        )
        recs_table.upsert(
            batch_id,
            lambda: compute_recommendations(new_votes.select("user_id").distinct()),
        )

    return batchwise(ratings, out, recs_table.folder.name, write_batch), recs_table
