"""Ranking within groups without shuffling an entire group into one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from affinity.operators.joins import lookup_join
from affinity.runtime import materialize


def top_n_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows of each group, with their one-based rank in ``place``.

    Spark applies the limit in every input partition before the shuffle (for counts up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so skewed groups are pruned map-side.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= count)


def max_row_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values in each group, treating null as lowest."""
    return top_n_per_group(
        df, group_by, [F.desc_nulls_last(name) for name in order_by], 1
    ).drop("place")


def number_rows(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add ``position``, the one-based row number within each group, for groups of any size.

    Unlike a window function, this sorts a group across many tasks. ``group_by`` columns must be non-null.
    """
    ordered = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    runs = ordered.withColumn("_partition", F.spark_partition_id())
    return number_across_runs(runs, group_by, "_partition", "position").drop(
        "_partition"
    )


def number_across_runs(
    df: DataFrame, group_by: Sequence[str], run_col: str, output_col: str
) -> DataFrame:
    """Number each group's rows from 1, assuming they are already arranged in sorted runs.

    A run is a contiguous sequence of rows in one partition, and a group's runs are ordered by
    ``run_col``. The window is applied only to the per-run row counts.
    """
    indexed = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    runs = indexed.groupBy(*group_by, run_col).agg(
        F.max("_serial").alias("last"), F.count("*").alias("rows")
    )
    running_count = F.sum("rows").over(Window.partitionBy(*group_by).orderBy(run_col))
    offsets = runs.select(
        *group_by, run_col, (running_count - F.col("last")).alias("_shift")
    )
    numbered = lookup_join(indexed, offsets, [*group_by, run_col]).withColumn(
        output_col, F.col("_serial") + F.col("_shift")
    )
    return numbered.drop("_serial", "_shift")


def add_exclusive_prefix_sum(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str = "before",
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows of each group, ordered by ``order_by``.

    Rows are range-partitioned, and each row's sum is its local prefix sum plus the totals of earlier partitions.
    Large groups are therefore spread across tasks. ``group_by`` columns must be non-null.
    """
    # Range boundaries are resampled on every execution, so materialize before anything depends on them.
    partitioned = materialize(
        df.repartitionByRange(*group_by, order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def sum_preceding(keys: Sequence[str], sort_col: str) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(sort_col)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value_col).over(window) - F.col(value_col)

    range_keys = [*group_by, "_range"]
    totals = partitioned.groupBy(range_keys).agg(F.sum(value_col).alias(value_col))
    offsets = totals.select(
        *range_keys, sum_preceding(group_by, "_range").alias("_offset")
    )
    summed = partitioned.join(offsets, range_keys).withColumn(
        output_col, F.col("_offset") + sum_preceding(range_keys, order_by)
    )
    return summed.drop("_range", "_offset")


def compute_medians(
    value_counts: DataFrame, group_by: str, value_col: str, count: str
) -> DataFrame:
    """Compute each group's exact ``median`` from one row per distinct value, with its frequency in ``count``."""
    sizes = value_counts.groupBy(group_by).agg(F.sum(count).alias("_size"))
    cumulative = lookup_join(
        add_exclusive_prefix_sum(value_counts, [group_by], value_col, count, "_before"),
        sizes,
        group_by,
    )
    preceding, size = F.col("_before"), F.col("_size")
    median_rows = cumulative.filter(
        (2 * preceding <= size) & (size <= 2 * (preceding + F.col(count)))
    )
    return median_rows.groupBy(group_by).agg(
        (F.min(value_col) / 2 + F.max(value_col) / 2).alias("median")
    )


def collect_in_rank_order(column: str) -> Column:
    """Collect ``column`` from a ``top_n_per_group`` group into a list ordered by ``place``."""
    return F.sort_array(F.collect_list(F.struct("place", column)))[column]
