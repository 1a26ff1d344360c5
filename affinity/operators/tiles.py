"""Blocked cross join of two vector DataFrames, using tiles of bounded size.

An exact search must score every candidate for every query, but it does not need to materialize a row
per pair. Queries are hash-partitioned into the rows of a grid and candidates into its columns. A task
multiplies the two matrices of a tile and emits only the pairs that can still be in the result. Neither
input is broadcast or collected, so both can be arbitrarily large.

Inputs have ``id`` and ``features`` columns. If they also have a ``group`` column, vectors are compared
only within their group. Each group's grid is sized separately, so a skewed group spans many tiles.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.hashing import hash_bucket, count_chunks
from affinity.operators.joins import broadcast_if_small, lookup_join, union_by_name
from affinity.runtime import MAX_TASKS, core_count, repartition_for_explode

_QUERY, _CANDIDATE, _EXCLUDED = range(3)
# Below this many queries, the cost of shuffling the candidates outweighs the extra parallelism.
_MIN_QUERIES_PER_TILE = 1000
# An input with a higher replication factor than this is repartitioned before it is exploded.
_MAX_IN_PLACE_COPIES = 3


class Tile(NamedTuple):
    """Kernel input, with ``candidates`` sorted by id. On a triangular grid's diagonal they are also the queries."""

    queries: pa.Table
    candidates: pa.Table
    excluded: pa.Table
    diagonal: bool


Kernel = Callable[[Tile], Iterator[pa.RecordBatch]]


@dataclass(frozen=True)
class Grid:
    """Vectors assigned to tiles. In a single-column grid, all candidates for a query are in one tile."""

    addressed: DataFrame
    shape: "_Shape"
    triangular: bool

    @property
    def has_one_column(self) -> bool:
        return self.shape.most_cols == 1

    @property
    def band_count(self) -> int:
        """Number of query batches needed to keep the rows shuffled per batch within the limit.

        Grouped searches use a single batch, because each batch would reshuffle the candidates.
        """
        bands = math.ceil(
            self.shape.shipped
            / limits.SEARCH_SHIPPED_ROWS.of(self.addressed.sparkSession)
        )
        return 1 if self.shape.keys else min(bands, self.shape.most_rows)

    def apply(self, kernel: Kernel, schema: str) -> DataFrame:
        """Run ``kernel`` on every tile that has both queries and candidates."""
        triangular = self.triangular

        def process_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            table = pa.Table.from_batches(batches)
            queries, candidates, excluded = (
                table.filter(pc.equal(table["role"], role))
                for role in (_QUERY, _CANDIDATE, _EXCLUDED)
            )
            candidates = candidates.sort_by("id")
            is_diagonal = triangular and table["row"][0] == table["col"][0]
            tile = Tile(
                candidates if is_diagonal else queries,
                candidates,
                excluded,
                is_diagonal,
            )
            if tile.queries.num_rows and tile.candidates.num_rows:
                yield from kernel(tile)

        keys = self.shape.keys
        task_count = self.shape.task_count
        row = F.col("row").cast("long")
        col = F.col("col").cast("long")
        tile_offset = (
            F.shiftright(col * (col + 1), 1) if triangular else col * F.col("rows")
        )
        task_offset = hash_bucket(task_count, *keys) if keys else F.lit(0)
        return (
            self.addressed.withColumn(
                "task", ((task_offset + tile_offset + row) % task_count).cast("int")
            )
            .drop("rows", "cols")
            .repartitionById(task_count, "task")
            .groupBy("task", *keys, "row", "col")
            .applyInArrow(process_tile, schema)
        )


def build_rectangular_grid(
    queries: DataFrame, candidates: DataFrame, excluded: DataFrame | None = None
) -> Grid:
    """Build a grid that pairs each query with each candidate in its group exactly once.

    ``excluded`` pairs (``id``, ``match_id``) are routed to the tile that contains both vectors, as a list
    of ``match_ids`` per query whose length is bounded by the tile width. The inputs are counted first,
    so they should be materialized or cheap to recompute.
    """
    keys = _group_keys(queries)
    queries = queries.withColumn("role", F.lit(_QUERY))
    candidates = candidates.withColumn("role", F.lit(_CANDIDATE))
    shape = _Shape.of(
        _rectangular_grid_sizes(union_by_name(queries, candidates), keys), keys
    )
    row_bucket = _hash_bucket("rows", "id")
    col_bucket = _hash_bucket("cols", "id")
    tiled = union_by_name(
        shape.copied_to_each("col", queries).withColumn("row", row_bucket),
        shape.copied_to_each("row", candidates).withColumn("col", col_bucket),
    )
    if excluded is not None:
        candidate_ids = candidates.select(F.col("id").alias("match_id"), *keys)
        query_exclusions = lookup_join(
            excluded,
            queries.select("id", *keys),
            "id",
            "inner" if keys else "left_semi",
        )
        matched_exclusions = lookup_join(
            query_exclusions, candidate_ids, ["match_id", *keys], "left_semi"
        )
        match_col_bucket = _hash_bucket("cols", "match_id")
        tile_exprs = {
            "role": F.lit(_EXCLUDED),
            "row": row_bucket,
            "col": match_col_bucket,
        }
        tiled_exclusions = shape.attach(matched_exclusions).withColumns(tile_exprs)
        by_query = tiled_exclusions.groupBy(
            *(name for name in tiled_exclusions.columns if name != "match_id")
        )
        # Spark serializes empty arrays to Python several times faster than null arrays.
        exclusion_lists = by_query.agg(
            F.collect_set("match_id").alias("match_ids")
        ).withColumn("features", F.array())
        tiled = union_by_name(tiled.withColumn("match_ids", F.array()), exclusion_lists)
    return Grid(tiled, shape, triangular=False)


def build_triangular_grid(vectors: DataFrame) -> Grid:
    """Build an upper-triangular grid that compares each pair of vectors in a group in exactly one tile."""
    keys = _group_keys(vectors)
    shape = _Shape.of(_triangular_grid_sizes(vectors, keys), keys)
    block = _hash_bucket("rows", "id")
    other_block = F.col("col")
    tile_exprs = {
        "role": F.when(block < other_block, _QUERY).otherwise(_CANDIDATE),
        "row": F.least(block, other_block),
        "col": F.greatest(block, other_block),
    }
    return Grid(
        shape.copied_to_each("col", vectors).withColumns(tile_exprs),
        shape,
        triangular=True,
    )


@dataclass(frozen=True)
class _Shape:
    """Grid dimensions (``rows`` and ``cols``) for each group, and the total task count.

    ``large_groups`` lists the groups that span multiple tiles; it is None if all have the same dimensions.
    """

    large_groups: DataFrame | None
    keys: list[str]
    most_rows: int
    most_cols: int
    task_count: int
    shipped: int

    @classmethod
    def of(cls, grid_sizes: DataFrame, keys: list[str]) -> "_Shape":
        """Build a shape from each group's ``rows``, ``cols``, ``tiles`` and shuffled row count (``shipped``)."""
        spark = grid_sizes.sparkSession
        is_large = F.col("tiles") > 1
        row_bytes = F.when(
            is_large, F.octet_length(F.concat_ws("", *keys)) + limits.ROW_OVERHEAD_BYTES
        )
        agg_exprs = (
            F.sum(row_bytes),
            F.max("rows"),
            F.max("cols"),
            F.sum("tiles"),
            F.sum("shipped"),
        )
        lookup_bytes, *sizes = grid_sizes.agg(*agg_exprs).first()
        max_rows, max_cols, task_count, shuffled_rows = (size or 1 for size in sizes)
        large_groups = None
        if keys:
            # Small groups produce small tiles, so each task processes several of them sequentially.
            tile_capacity = limits.TILE_QUERIES.of(spark) + limits.TILE_CANDIDATES.of(
                spark
            )
            cores = core_count(spark)
            task_count = min(
                task_count, cores * max(2, round(shuffled_rows / tile_capacity / cores))
            )
        if keys and lookup_bytes:
            large_grid_sizes = grid_sizes.filter(is_large).select(*keys, "rows", "cols")
            large_groups = broadcast_if_small(large_grid_sizes, lookup_bytes)
        return cls(
            large_groups,
            keys,
            max_rows,
            max_cols,
            min(task_count, MAX_TASKS),
            shuffled_rows,
        )

    def attach(self, df: DataFrame) -> DataFrame:
        if self.large_groups is None:
            return df.withColumns(
                {"rows": F.lit(self.most_rows), "cols": F.lit(self.most_cols)}
            )
        return lookup_join(df, self.large_groups, self.keys, "left").fillna(
            1, ["rows", "cols"]
        )

    def copied_to_each(self, axis: str, vectors: DataFrame) -> DataFrame:
        """Replicate each vector once per 'row' or 'col' of its group's grid."""
        vectors = self.attach(vectors)
        if {"row": self.most_rows, "col": self.most_cols}[axis] > _MAX_IN_PLACE_COPIES:
            vectors = repartition_for_explode(vectors, self.shipped)
        return vectors.withColumn(
            axis, F.explode(F.sequence(F.lit(0), F.col(f"{axis}s") - 1))
        )


def _rectangular_grid_sizes(vectors: DataFrame, keys: list[str]) -> DataFrame:
    """Size each grid with the fewest tiles the limits allow, adding rows only to use idle cores.

    Cores are allocated to groups in proportion to their number of query-candidate pairs.
    """
    spark, role = vectors.sparkSession, F.col("role")
    counts = vectors.groupBy(*keys).agg(
        F.count_if(role == _QUERY).alias("queries"),
        F.count_if(role == _CANDIDATE).alias("candidates"),
    )
    query_count, candidate_count, rows, cols = map(
        F.col, ("queries", "candidates", "rows", "cols")
    )
    cores = F.lit(core_count(spark))
    if keys:
        pair_count = query_count.cast("double") * candidate_count
        cores = count_chunks(
            cores * pair_count, counts.agg(F.sum(pair_count) + 1).scalar()
        )
    min_rows = count_chunks(query_count, limits.TILE_QUERIES.of(spark)).cast("long")
    rows_for_cores = F.floor(
        count_chunks(min_rows * cols, cores).cast("long") * cores / cols
    )
    target_rows = F.least(
        rows_for_cores, count_chunks(query_count, _MIN_QUERIES_PER_TILE)
    )
    return (
        counts.withColumn(
            "cols", count_chunks(candidate_count, limits.TILE_CANDIDATES.of(spark))
        )
        .withColumn("rows", F.greatest(min_rows, target_rows).cast("int"))
        .withColumns(
            {
                "tiles": rows.cast("long") * cols,
                "shipped": query_count * cols + candidate_count * rows,
            }
        )
    )


def _triangular_grid_sizes(vectors: DataFrame, keys: list[str]) -> DataFrame:
    spark = vectors.sparkSession
    count = F.col("count")
    blocks_for_cores = F.lit(math.ceil(math.sqrt(2 * core_count(spark))))
    blocks = F.greatest(
        count_chunks(count, limits.TILE_QUERIES.of(spark)),
        F.least(blocks_for_cores, count_chunks(count, 2 * _MIN_QUERIES_PER_TILE)),
    )
    tiles = F.shiftright(blocks.cast("long") * (blocks + 1), 1)
    sizes = {"rows": blocks, "cols": blocks, "tiles": tiles, "shipped": count * blocks}
    return vectors.groupBy(*keys).count().withColumns(sizes)


def _hash_bucket(bucket_count_col: str, id_col: str) -> Column:
    """Hash an id to a grid row or column, giving the same result for any integer type."""
    return hash_bucket(F.col(bucket_count_col), F.col(id_col).cast("long"))


def _group_keys(vectors: DataFrame) -> list[str]:
    return ["group"] if "group" in vectors.columns else []
