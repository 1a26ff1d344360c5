"""Uniform random shuffle into exactly sized shards, using only DataFrame operations.

In a uniformly random permutation, the row counts sent from each input partition to each output partition follow a
multivariate hypergeometric distribution. This communication matrix is sampled first. Each input partition then
permutes its rows and distributes them according to the matrix, and each output partition permutes the rows it
receives (Gustedt, "Randomized permutations in a coarse grained parallel environment", 2003). No global sort is
needed, and shard sizes are deterministic.

The output partitions are called *lanes*: contiguous ranges of a shard that each fit in one task, even when there
are few shards.
"""

import math
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.vectors import literal
from affinity.llm.frames import unwrap_rows, wrap_rows
from affinity.llm.urns import hypergeometric
from affinity.operators.joins import broadcast_if_small
from affinity.runtime import MAX_TASKS, materialize, repartition_for_explode

# ``monotonically_increasing_id`` stores the row number within a partition in its lowest 33 bits.
_RANK_MASK = (1 << 33) - 1


def shuffle_into_shards(df: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add contiguous, zero-based ``shard`` and ``slot`` (position in shard) columns, uniformly at random.

    Shard sizes differ by at most one row, and the output partitions are ordered by shard and slot. The result is
    deterministic for a given seed and the same input partitions.

    Column values are never inspected, so there is no key skew, and nulls, empty or long texts, ties and duplicates
    are shuffled like any other row. Some shards are empty if there are fewer rows than shards, and empty input
    gives empty output. Other columns pass through; existing ``shard`` and ``slot`` columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError(f"there must be at least one shard, not {n_shards}")
    row_id = F.monotonically_increasing_id()
    permuted = wrap_rows(df, draw=F.xxhash64(F.lit(seed), row_id)).sortWithinPartitions(
        "draw"
    )
    # Materialize so that the rows being distributed match the counts, even if an executor is lost.
    ranked = materialize(
        permuted.select(
            "row",
            F.spark_partition_id().alias("origin"),
            row_id.bitwiseAND(_RANK_MASK).alias("rank"),
        )
    )
    row_counts = dict(ranked.groupBy("origin").count().collect())
    sizes = [
        row_counts.get(partition_id, 0)
        for partition_id in range(max(row_counts, default=0) + 1)
    ]
    lanes_per_shard = math.ceil(min(len(sizes), MAX_TASKS) / n_shards)
    n_lanes = n_shards * lanes_per_shard
    total_rows = sum(sizes)

    assigned = _assign_lanes(
        ranked,
        build_communication_matrix(df.sparkSession, sizes, n_lanes, seed),
        sizes,
        n_lanes,
    )
    lane = F.col("lane")
    shard = _int_divide(lane, lanes_per_shard)
    first_slot = _split_offset(total_rows, lane, n_lanes) - _split_offset(
        total_rows, shard, n_shards
    )
    lane_window = Window.partitionBy(lane).orderBy(
        F.xxhash64(F.lit(seed), "origin", "rank"), "origin", "rank"
    )
    shard_columns = {
        "shard": shard.cast("int"),
        "slot": first_slot + F.row_number().over(lane_window) - 1,
    }
    return unwrap_rows(
        assigned.repartitionById(n_lanes, lane).withColumns(shard_columns),
        "shard",
        "slot",
    )


def build_communication_matrix(
    spark: SparkSession, sizes: list[int], n_lanes: int, seed: int
) -> DataFrame:
    """Sample the rank range ``[start, stop)`` that each input partition (``origin``) sends to each ``lane``.

    ``sizes`` holds the row count of each input partition. A tree node covers the partitions ``[low, high)``, and
    ``sent`` holds the exclusive prefix sums of the rows they send to each lane. Nodes are bisected in parallel
    until each covers a single partition.
    """
    offsets = literal([0, *accumulate(sizes)], "array<long>")
    width = 1 << (n_lanes - 1).bit_length()
    sent = F.transform(
        F.sequence(F.lit(0), F.lit(width)),
        lambda lane: _split_offset(sum(sizes), lane, n_lanes),
    )
    nodes = (
        spark.range(1, numPartitions=1)
        .select(F.lit(0), F.lit(len(sizes)), sent)
        .toDF("low", "high", "sent")
    )

    low, high = F.col("low"), F.col("high")
    mid = F.shiftright(low + high, 1)
    rng_key = F.xxhash64(F.lit(seed), low, high)
    first_half = _draw_from_lanes(
        F.col("sent"), width, offsets[mid] - offsets[low], rng_key
    )
    second_half = F.zip_with("sent", "first_half", lambda total, first: total - first)

    def make_node(*fields: Column) -> Column:
        return F.struct(
            *(field.alias(name) for field, name in zip(fields, ("low", "high", "sent")))
        )

    children = F.array(
        make_node(low, mid, F.col("first_half")), make_node(mid, high, second_half)
    )
    for depth in range((len(sizes) - 1).bit_length()):
        nodes = repartition_for_explode(nodes, width << depth).withColumn(
            "first_half", first_half
        )
        nodes = nodes.select(F.inline(children)).filter(low < high)

    spans = F.arrays_zip(
        F.slice("sent", 1, n_lanes).alias("start"),
        F.slice("sent", 2, n_lanes).alias("stop"),
    )
    entries = nodes.select(
        low.alias("origin"), F.posexplode(spans).alias("lane", "span")
    )
    return entries.select("origin", "lane", "span.*").filter(
        F.col("start") < F.col("stop")
    )


def _draw_from_lanes(
    offsets: Column, width: int, n_draws: Column, rng_key: Column
) -> Column:
    """Sample rows without replacement from ``width`` lanes by repeatedly bisecting the lane range.

    Both ``offsets`` and the result are exclusive prefix sums of per-lane row counts, ending with the total.
    """

    def refine(acc: Column, step: Column) -> Column:
        def sample_prefix_sum(lane: Column, index: Column) -> Column:
            parent = F.shiftright(index, 1)
            population = offsets[lane + step] - offsets[lane - step]
            successes = offsets[lane] - offsets[lane - step]
            parent_draws = F.when(index % 2 == 1, acc[parent + 1] - acc[parent])
            left_draws = hypergeometric(
                population, successes, parent_draws, F.xxhash64(rng_key, lane)
            )
            return acc[parent] + F.when(parent_draws > 0, left_draws).otherwise(0)

        return F.transform(F.sequence(F.lit(0), F.lit(width), step), sample_prefix_sum)

    steps = literal(
        [width >> level for level in range(1, width.bit_length())], "array<int>"
    )
    return F.aggregate(steps, F.array(F.lit(0).cast("long"), n_draws), refine)


def _assign_lanes(
    ranked: DataFrame, matrix: DataFrame, sizes: list[int], n_lanes: int
) -> DataFrame:
    """Assign each row the ``lane`` of the matrix entry whose range contains its rank.

    Ranks are binned, with bins about as wide as an entry's range, to turn the range join into an equi-join.
    """
    bin_size = literal([size // n_lanes + 1 for size in sizes], "array<long>")[
        F.col("origin")
    ]
    rank, start, stop = map(F.col, ("rank", "start", "stop"))
    overlapping_bins = F.sequence(
        _int_divide(start, bin_size), _int_divide(stop - 1, bin_size)
    )
    entries = materialize(matrix.withColumn("stretch", F.explode(overlapping_bins)))
    max_entries = 2 * sum(min(size, n_lanes) for size in sizes)
    return (
        ranked.withColumn("stretch", _int_divide(rank, bin_size))
        .join(
            broadcast_if_small(entries, max_entries * limits.ROW_OVERHEAD_BYTES),
            ["origin", "stretch"],
        )
        .filter((start <= rank) & (rank < stop))
        .select("row", "origin", "rank", "lane")
    )


def _split_offset(total_rows: int, index: Column, n_splits: int) -> Column:
    """Return the start offset of split ``index`` when the rows are divided as evenly as possible into ``n_splits``."""
    return _int_divide(
        F.least(index, F.lit(n_splits)).cast("long") * total_rows, n_splits
    )


def _int_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
