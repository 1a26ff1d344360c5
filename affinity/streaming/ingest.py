"""Streaming ingestion of rating files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.operators.joins import union_by_name
from affinity.sources.layouts import CSV_RATINGS
from affinity.sources.storage import resolve_output_folder
from affinity.sources.tables import Tables
from affinity.streaming.feeds import (
    BATCHES,
    appending,
    catch_up,
    read_appended,
    replay_lines,
)


def stream_rating_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    batches: int = BATCHES
) -> DataFrame:
    """Append each CSV rating line exactly once to either a typed table or a quarantine table.

    Returns per-file totals of the records written so far.
    """
    out = resolve_output_folder(spark, out_dir)
    lines = replay_lines(Tables(spark, data_dir), CSV_RATINGS, out, batches)
    outputs = {
        "ingested_ratings": CSV_RATINGS.parse(lines),
        "quarantine/ingested_ratings": CSV_RATINGS.rejects(lines),
    }
    catch_up(*(appending(stream, out, name) for name, stream in outputs.items()))
    written_df = union_by_name(
        *(read_appended(stream, out, name) for name, stream in outputs.items())
    )
    return written_df.groupBy("file_name").agg(
        F.count("rating").alias("loaded_lines"),
        F.count("reason").alias("quarantined_lines"),
        F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum"),
    )
