"""Join helpers that handle skewed keys."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity import limits


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join ``df``, whose join key may be heavily skewed, to a lookup table.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution splits
    skewed partitions across tasks, but only if both sides come directly from a shuffle and no later
    step relies on the join's partitioning. Adding the key's hash to the join keys ensures both,
    even when the lookup table was just aggregated by that key or the result is about to be.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Hashes depend on the data type, so cast both sides to the common type used for the comparison.
    key_schema = df.select(keys).union(lookup_df.select(keys)).schema
    key_hash = F.hash(*(F.col(field.name).cast(field.dataType) for field in key_schema))
    left, right = (side.withColumn("_key_hash", key_hash) for side in (df, lookup_df))
    return left.join(right, [*keys, "_key_hash"], how).drop("_key_hash")


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if ``size_bytes`` is within the limit; otherwise return ``df`` unchanged."""
    return (
        F.broadcast(df)
        if size_bytes <= limits.BROADCAST_BYTES.of(df.sparkSession)
        else df
    )


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(*summaries)
    return unioned.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in unioned.columns)
    )
