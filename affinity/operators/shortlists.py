"""Approximate top-k search, at a fraction of the cost of an exact search.

Queries are clustered into cells, each cell gets a shortlist of the candidates that score unusually well
against its centroid, and each query is searched exactly within its cell's shortlist. Cells form two levels, so
no vector is compared with all of them, and centroids stay in a DataFrame, so their number is not limited.

Shortlist cutoffs are calibrated on the data: a sample of queries is first searched exactly, and the cutoffs are
set so that the shortlists reach the target recall on that sample.

Large searches never expand shortlists into rows, which would shuffle a candidate once for each cell that lists it. They
run as a sweep instead (see ``sweeps``): each task computes its own cells' shortlists as it streams the candidates.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import arrays
from affinity.functions.hashing import hash_bucket, count_chunks, uniform
from affinity.functions.leaders import TopKMatches
from affinity.functions.measures import (
    DOT,
    SQUARED_DISTANCE,
    Measure,
    find_nearest_centres,
)
from affinity.functions.vectors import squared_norm
from affinity.operators import sweeps
from affinity.operators.joins import broadcast_if_small, lookup_join, union_by_name
from affinity.operators.moments import Moments
from affinity.operators.ranking import top_n_per_group
from affinity.operators.search import limit_duplicate_vectors, top_matches
from affinity.operators.tiles import Tile, build_rectangular_grid
from affinity.runtime import run_concurrently, materialize

# Smaller cells have shorter shortlists. At this size, shuffling a shortlist costs about as much as searching it.
_QUERIES_PER_CELL = 2000
_CELL_ITERATIONS = 5
# Cumulative fraction of the miss budget (1 - recall) allowed after the first and second levels.
_MISS_FRACTIONS = (0.1, 1.0)
# A cell with more than 1 / _SLICES_PER_BLOCK of a block's queries is split across several blocks.
_SLICES_PER_BLOCK = 8
_SCORES_PER_BATCH = 1 << 22
_GROUPED_VECTORS_SCHEMA = "id long, features array<double>, group long"


def approximate_matches(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    measure: Measure,
    recall: float,
    *,
    skip_self: bool = False,
    miss_tolerance: float = 0.15,
    sampled_per_cell: int = 64,
) -> DataFrame:
    """Approximate ``top_matches`` for ``DOT`` or ``SQUARED_DISTANCE``. The fraction of rows that are true
    top matches is about ``recall``. Scores are exact, and each query gets as many matches as in an exact search.

    Enough queries are searched exactly to keep the relative standard error of the miss rate within ``miss_tolerance``.
    Each centroid is fitted to ``sampled_per_cell`` queries, which affects speed but not recall.
    """
    if not 0 < recall < 1:
        raise ValueError(f"recall must lie between 0 and 1, not {recall}")
    if measure not in (DOT, SQUARED_DISTANCE):
        raise ValueError("shortlists are made for dot products and distances")
    spark = queries.sparkSession
    min_shortlist_size = count + skip_self
    exact_search = partial(
        top_matches, count=count, measure=measure, skip_self=skip_self
    )
    candidates, query_count = run_concurrently(
        spark,
        lambda: materialize(limit_duplicate_vectors(candidates, min_shortlist_size)),
        queries.count,
    )
    candidate_count = candidates.count()
    # Every shortlist includes these ids to guarantee its minimum size. A zero-vector query needs no others.
    padding_ids = [
        row.id for row in candidates.select("id").orderBy("id").take(min_shortlist_size)
    ]
    if not query_count or not padding_ids:
        return exact_search(queries, candidates)

    probe_count = math.ceil(max(recall / (1 - recall), 1) / miss_tolerance**2)
    probes = queries.filter(uniform(0, "id") * query_count < probe_count)
    augmented = candidates.select(
        F.array_append("features", squared_norm("features")).alias("features")
    )
    moments, ground_truth = run_concurrently(
        spark,
        partial(Moments.of, augmented),
        lambda: materialize(
            exact_search(probes, candidates).join(
                candidates.toDF("match_id", "match"), "match_id"
            )
        ),
    )
    cell_count = max(math.sqrt(query_count) / 4, query_count / _QUERIES_PER_CELL)
    cells = _Cells(
        math.ceil(math.sqrt(cell_count)),
        sampled_per_cell,
        measure is DOT,
        moments,
        padding_ids,
    )

    assigned_queries, shortlisted = (
        side.withColumn("group", F.lit(0).cast("long"))
        for side in (queries, candidates)
    )
    is_recalled, levels = True, []
    for miss_fraction in _MISS_FRACTIONS:
        centroids = cells.fit(assigned_queries)
        assigned_queries = cells.house(assigned_queries, centroids)
        z_scores = np.where(
            is_recalled,
            cells.appeal_of_true_matches(ground_truth, assigned_queries, centroids),
            -math.inf,
        )
        cutoff = (
            np.quantile(z_scores, miss_fraction * (1 - recall), method="lower") - 1e-9
            if len(z_scores)
            else -math.inf
        )
        is_recalled = z_scores >= cutoff
        levels.append((centroids, cutoff))
    if query_count * candidate_count > limits.SEARCH_TILED_PAIRS.of(spark):
        blocks = cells.query_blocks(
            assigned_queries, query_count, levels
        ), sweeps.build_candidate_blocks(candidates, candidate_count)
        return sweeps.sweep(
            *blocks, cells.matchmaker, sweeps.SearchSpec(count, measure, skip_self)
        ).drop("label")
    for centroids, cutoff in levels:
        shortlisted = cells.shortlist(shortlisted, centroids, cutoff)
    return exact_search(assigned_queries, shortlisted)


@dataclass(frozen=True)
class _Cells:
    """Clusters each ``group`` of vectors into ``branches`` cells, whose ids become the next level's groups.

    A query's norm does not affect its dot product ranking, so in that case queries are clustered ``by_direction``.
    ``moments`` are computed over all candidate vectors, each augmented with its squared norm.
    """

    branches: int
    sampled_per_cell: int
    by_direction: bool
    moments: Moments
    fillers: list[int]

    def fit(self, queries: DataFrame) -> DataFrame:
        """Fit k-means centroids for each group, in a single task on a sample of the group's queries."""

        def fit_kmeans(sample: pa.Table) -> pa.Table:
            points = self._points(sample.sort_by("draw"))
            group = sample["group"][0].as_py()
            centroids = points[
                np.sort(np.unique(points, axis=0, return_index=True)[1])[
                    : self.branches
                ]
            ]
            for _ in range(_CELL_ITERATIONS):
                assignments = find_nearest_centres(points, centroids).candidate
                centroids = np.array(
                    [
                        points[assignments == cell].mean(axis=0)
                        for cell in np.unique(assignments)
                    ]
                )
            ids = group * self.branches + np.arange(len(centroids))
            return pa.table(
                {
                    "id": ids,
                    "features": arrays.to_vectors(centroids),
                    "group": np.full(len(ids), group),
                }
            )

        with_counts = lookup_join(
            queries, queries.groupBy("group").count(), "group"
        ).withColumn("draw", uniform(1, "id"))
        sample = with_counts.filter(
            F.col("draw") * F.col("count") < self.sampled_per_cell * self.branches
        )
        return materialize(
            sample.groupBy("group").applyInArrow(fit_kmeans, _GROUPED_VECTORS_SCHEMA)
        )

    def house(self, queries: DataFrame, centroids: DataFrame) -> DataFrame:
        """Assign each query to the cell of the nearest centroid in its group."""

        def assign_nearest(tile: Tile) -> Iterator[pa.RecordBatch]:
            nearest = find_nearest_centres(
                self._points(tile.queries),
                arrays.to_matrix(tile.candidates["features"]),
            )
            assignments = {
                "group": tile.candidates["id"].take(nearest.candidate),
                "distance": nearest.score,
            }
            yield from pa.table(
                {
                    "id": tile.queries["id"],
                    "features": tile.queries["features"],
                    **assignments,
                }
            ).to_batches()

        grid = build_rectangular_grid(queries, centroids)
        assignments = grid.apply(
            assign_nearest, f"{_GROUPED_VECTORS_SCHEMA}, distance double"
        )
        if not grid.has_one_column:
            assignments = top_n_per_group(assignments, ["id"], ["distance", "group"], 1)
        return materialize(assignments.select("id", "features", "group"))

    def shortlist(
        self, candidates: DataFrame, centroids: DataFrame, cutoff: float
    ) -> DataFrame:
        """Assign each candidate to every cell of its group where its z-score is at least ``cutoff``."""

        def shortlist_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
            weights = self._weights(arrays.to_matrix(tile.candidates["features"]))
            for batch in tile.queries.select(["id", "features"]).to_batches(
                math.ceil(_SCORES_PER_BATCH / len(weights))
            ):
                is_shortlisted = (
                    self._deviations(arrays.to_matrix(batch["features"])) @ weights.T
                    >= cutoff
                )
                is_shortlisted[np.isin(batch["id"].to_numpy(), self.fillers)] = True
                cells = tile.candidates["id"].to_numpy()[np.nonzero(is_shortlisted)[1]]
                yield batch.append_column(
                    "cells", arrays.to_lists(cells, is_shortlisted.sum(axis=1))
                )

        with_cells = build_rectangular_grid(candidates, centroids).apply(
            shortlist_tile, "id long, features array<double>, cells array<long>"
        )
        return materialize(with_cells).select(
            "id", "features", F.explode("cells").alias("group")
        )

    def query_blocks(
        self,
        assigned_queries: DataFrame,
        count: int,
        levels: Sequence[tuple[DataFrame, float]],
    ) -> DataFrame:
        """Pack ``count`` queries into blocks of a few cells each, with their centroids and cutoffs for all ``levels``."""
        num_blocks = sweeps.block_count(assigned_queries.sparkSession, count)
        # No block gets two slices of one cell, so each has exactly one centroid per level for each of its cells.
        num_slices = F.least(
            count_chunks(
                F.col("count"), math.ceil(count / num_blocks / _SLICES_PER_BLOCK)
            ),
            F.lit(num_blocks),
        )
        slice_counts = materialize(
            assigned_queries.groupBy("group")
            .count()
            .select("group", num_slices.alias("slices"))
        )
        level_metadata = []
        for height, (centroids, cutoff) in enumerate(reversed(levels)):
            ancestors = slice_counts.withColumn(
                "id", F.expr(f"`group` div {self.branches**height}")
            )
            level_metadata.append(
                ancestors.join(centroids.drop("group"), "id").withColumn(
                    "cutoff", F.lit(float(cutoff))
                )
            )
        metadata = union_by_name(*level_metadata).withColumn(
            "slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))
        )
        slice_counts = broadcast_if_small(
            slice_counts, self.branches ** len(levels) * limits.ROW_OVERHEAD_BYTES
        )
        sliced = lookup_join(assigned_queries, slice_counts, "group").withColumn(
            "slice", hash_bucket(F.col("slices"), "id")
        )

        def build_metadata(_: sweeps.Block, rows: pa.Table) -> sweeps.Block:
            rows = rows.sort_by("cell")
            weights = self._weights(arrays.to_matrix(rows["features"]))
            return {
                "cells": np.unique(rows["cell"]),
                "weights": weights,
                "cutoffs": rows["cutoff"].to_numpy(),
            }

        block = ((F.col("group") + F.col("slice")) % num_blocks).cast("int")
        metadata = materialize(
            metadata.select(
                block.alias("block"), F.col("group").alias("cell"), "features", "cutoff"
            )
        )
        queries = sliced.select(block.alias("block"), "id", "features", "group")
        return sweeps.query_blocks(queries, metadata, num_blocks, build_metadata)

    def matchmaker(
        self, query_block: sweeps.Block, _: TopKMatches
    ) -> sweeps.SweepPruner:
        """Build a pruner that pairs each cell's queries with the candidates whose z-score passes every level's cutoff."""
        rows_by_cell = [
            np.flatnonzero(query_block["group"] == cell)
            for cell in query_block["cells"]
        ]

        def select_comparisons(block: sweeps.Block) -> sweeps.ComparisonBatches:
            passes_cutoff = (
                query_block["weights"] @ self._deviations(block["features"]).T
                >= query_block["cutoffs"][:, None]
            )
            is_shortlisted = passes_cutoff.reshape(
                len(rows_by_cell), -1, len(block["id"])
            ).all(axis=1) | np.isin(block["id"], self.fillers)
            return zip(rows_by_cell, map(np.flatnonzero, is_shortlisted))

        return sweeps.SweepPruner(select_comparisons)

    def appeal_of_true_matches(
        self, ground_truth: DataFrame, assigned_queries: DataFrame, centroids: DataFrame
    ) -> np.ndarray:
        """Return each true match's z-score: standard deviations above the mean candidate score for its query's cell."""
        cell_centroids = centroids.select("id", "features").toDF("group", "centre")
        rows = (
            ground_truth.join(assigned_queries.select("id", "group"), "id")
            .join(cell_centroids, "group")
            .toArrow()
        )
        if not rows.num_rows:
            return np.empty(0)
        rows = rows.sort_by([("id", "ascending"), ("match_id", "ascending")])
        matches, centroids = (
            arrays.to_matrix(rows[name]) for name in ("match", "centre")
        )
        z_scores = arrays.row_dots(self._deviations(matches), self._weights(centroids))
        return np.where(
            np.isin(rows["match_id"].to_numpy(), self.fillers), math.inf, z_scores
        )

    def _points(self, queries: pa.Table) -> np.ndarray:
        points = arrays.to_matrix(queries["features"])
        return arrays.unit_rows(points) if self.by_direction else points

    def _deviations(self, candidates: np.ndarray) -> np.ndarray:
        return (
            np.column_stack([candidates, arrays.row_dots(candidates, candidates)])
            - self.moments.mean
        )

    def _weights(self, centroids: np.ndarray) -> np.ndarray:
        """Return weights mapping ``_deviations`` to z-scores. The candidate c nearest to q maximizes q . c - |c|^2 / 2."""
        weights = np.column_stack(
            [centroids, np.full(len(centroids), 0.0 if self.by_direction else -0.5)]
        )
        variances = arrays.row_dots(weights @ self.moments.covariance, weights)
        return weights / np.sqrt(np.where(variances > 0, variances, 1.0))[:, None]
