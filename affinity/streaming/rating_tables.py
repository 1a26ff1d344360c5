"""Tables maintained incrementally from the rating stream.

These streams have no watermark because ratings can arrive weeks late and must not be dropped. Each
``build_*_writer`` function takes any rating stream and returns an unstarted writer and its target table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from affinity.functions.dates import utc_day
from affinity.functions.ratings import error
from affinity.model import Model
from affinity.operators.joins import union_by_name
from affinity.operators.ratings import (
    PAIR_KEYS,
    RECENCY_ORDER,
    latest_per_pair,
    filter_valid_ratings,
)
from affinity.operators.scoring import predict
from affinity.sources.storage import Folder, resolve_output_folder
from affinity.sources.tables import SCHEMAS, Tables
from affinity.sources.versioned import VersionedTable
from affinity.streaming.feeds import BATCHES, batchwise, catch_up, replay

TOTALS_SCHEMA = "movie_id long, rating_count long, rating_sum double, rating_mean double, last_rated_at long"
DAILY_ERROR_SCHEMA = "rating_day date, rating_count long, scored_count long, squared_error double, rmse double"


def stream_movie_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Update each movie's rating count, sum and mean as ratings arrive."""
    out = resolve_output_folder(spark, out_dir)
    writer, table = build_movie_totals_writer(
        replay(Tables(spark, data_dir), "ratings", out, batches), out
    )
    catch_up(writer)
    return table.read()


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Maintain the latest rating for each (user, movie) pair as new and updated ratings arrive."""
    out = resolve_output_folder(spark, out_dir)
    writer, table = build_latest_ratings_writer(
        replay(Tables(spark, data_dir), "ratings", out, batches), out
    )
    catch_up(writer)
    return table.read()


def stream_daily_model_error(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    out_dir: str | None = None,
    batches: int = BATCHES,
) -> DataFrame:
    """Monitor the model's error and coverage per UTC day to detect when it needs retraining."""
    tables = Tables(spark, data_dir, model_dir)
    out = resolve_output_folder(spark, out_dir)
    writer, table = build_daily_error_writer(
        replay(tables, "ratings", out, batches), tables.model, out
    )
    catch_up(writer)
    return table.read().drop("squared_error")


def build_movie_totals_writer(
    ratings: DataFrame, out: Folder
) -> tuple[DataStreamWriter, VersionedTable]:
    """Build a writer that upserts the totals changed by each micro-batch. State holds one row per movie."""
    table = VersionedTable(out / "movie_totals", TOTALS_SCHEMA, ["movie_id"])
    totals = (
        filter_valid_ratings(ratings)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("rating_count"),
            F.sum("rating").alias("rating_sum"),
            F.avg("rating").alias("rating_mean"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id < table.next_version():
            # The batch was committed before a restart, but must still be evaluated to update the state store.
            batch_df.write.format("noop").mode("append").save()
        table.upsert(batch_id, lambda: batch_df)

    return (
        batchwise(totals, out, table.folder.name, write_batch).outputMode("update"),
        table,
    )


def build_latest_ratings_writer(
    ratings: DataFrame, out: Folder
) -> tuple[DataStreamWriter, VersionedTable]:
    """Build a writer that upserts each micro-batch's latest ratings without reading the table. The table's
    precedence order stops late-arriving rows from replacing newer ones, so no table-sized state is needed.
    """
    table = VersionedTable(
        out / "latest_ratings", SCHEMAS["ratings"], PAIR_KEYS, precedence=RECENCY_ORDER
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, lambda: latest_per_pair(batch_df))

    return (
        batchwise(filter_valid_ratings(ratings), out, table.folder.name, write_batch),
        table,
    )


def build_daily_error_writer(
    ratings: DataFrame, model: Model, out: Folder
) -> tuple[DataStreamWriter, VersionedTable]:
    """Build a writer that adds each micro-batch's error totals to a table with one row per day.
    Scoring runs as a batch query so that joins skewed by a hot movie can be split."""
    table = VersionedTable(out / "daily_error", DAILY_ERROR_SCHEMA, ["rating_day"])
    aggregations = {
        "rating_count": F.count("*"),
        "scored_count": F.count("prediction"),
        "squared_error": F.sum(F.pow(error(), 2)),
    }

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        by_day = predict(batch_df, model, "left").groupBy(
            utc_day("rated_at").alias("rating_day")
        )
        batch_totals = by_day.agg(
            *(expr.alias(name) for name, expr in aggregations.items())
        )
        daily_metrics = (
            union_by_name(batch_totals, table.read(before=batch_id))
            .groupBy("rating_day")
            .agg(*(F.sum(name).alias(name) for name in aggregations))
            .withColumn("rmse", F.sqrt(F.try_divide("squared_error", "scored_count")))
        )
        table.replace(batch_id, lambda: daily_metrics)

    timestamped_ratings = filter_valid_ratings(ratings).filter(
        F.col("rated_at").isNotNull()
    )
    return batchwise(timestamped_ratings, out, table.folder.name, write_batch), table
