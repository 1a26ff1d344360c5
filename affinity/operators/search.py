"""Exact top-k search between two tables of vectors."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import arrays
from affinity.functions.hashing import hash_bucket
from affinity.functions.measures import (
    COSINE,
    DOT,
    ROUNDED_DOT,
    Measure,
    find_top_matches,
)
from affinity.functions.vectors import is_nonzero
from affinity.operators import sweeps
from affinity.operators.joins import union_by_name
from affinity.operators.ranking import top_n_per_group
from affinity.operators.sweeps import Exclusions, SearchSpec
from affinity.operators.tiles import Grid, Tile, build_rectangular_grid
from affinity.runtime import run_concurrently, materialize, materialize_and_release

_EXCLUSIONS_PER_BATCH = 1 << 22


def as_vectors(df: DataFrame, id_col: str, group: str | None = None) -> DataFrame:
    """Select the search input columns: ``id``, ``features`` and optionally ``group``."""
    group_cols = [F.col(group).alias("group")] if group else []
    return df.select(F.col(id_col).alias("id"), "features", *group_cols)


def top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    count: int,
    measure: Measure,
    *,
    excluded: DataFrame | None = None,
    skip_self: bool = False,
    min_cosine: float | None = None,
) -> DataFrame:
    """Return ``id``, ``place``, ``match_id`` and ``score`` for each query's top ``count`` candidates.

    Ties go to the smaller id, and under ``COSINE`` zero vectors match nothing. ``excluded`` holds
    (query id, candidate id) pairs, in that column order. They are filtered out before ranking, so a
    query gets fewer than ``count`` matches only if it runs out of eligible candidates. A query belongs
    to at most one group, while a candidate may appear in several.

    Ungrouped queries may share an id, and therefore its exclusions, if a ``label`` column distinguishes
    them. ``label`` is then the last column of the result.

    Large dot product or cosine searches run as a sweep (see ``sweeps``). Other very large ungrouped searches process
    their queries in sequential hash buckets (bands) and keep only each band's results on disk.
    """
    if count < 1:
        raise ValueError(f"count must be at least 1, not {count}")
    if measure is COSINE:
        queries, candidates = (
            side.filter(is_nonzero("features")) for side in (queries, candidates)
        )
    elif min_cosine is not None:
        raise ValueError("min_cosine applies only to the cosine measure")

    def cast_keys(df: DataFrame) -> DataFrame:
        keys = {"id", "match_id", "label"}.intersection(df.columns)
        return df.withColumns({name: F.col(name).cast("long") for name in keys})

    excluded_pairs = (
        None if excluded is None else cast_keys(excluded.toDF("id", "match_id"))
    )
    queries, candidates, spec = (
        cast_keys(queries),
        cast_keys(candidates),
        SearchSpec(count, measure, skip_self, min_cosine),
    )
    full_grid = build_rectangular_grid(queries, candidates, excluded_pairs)
    if (
        not full_grid.has_one_column
        and not full_grid.shape.keys
        and measure in (DOT, ROUNDED_DOT, COSINE)
    ):
        row_counts = run_concurrently(
            queries.sparkSession, queries.count, candidates.count
        )
        if row_counts[0] * row_counts[1] > limits.SEARCH_TILED_PAIRS.of(
            queries.sparkSession
        ):
            return _sweep_search(queries, candidates, excluded_pairs, spec, *row_counts)
    return _tiled_search(queries, candidates, excluded_pairs, spec, full_grid)


def limit_duplicate_vectors(vectors: DataFrame, count: int) -> DataFrame:
    """Keep at most ``count`` copies of each vector per group, choosing the smallest ids.

    Since ties go to the smaller id, later duplicates cannot be in any query's top ``count`` matches. Dropping
    them keeps the search cost linear in the number of duplicates.
    """
    dedup_cols = [name for name in ("group", "features") if name in vectors.columns]
    hashed = vectors.withColumn("_hash", F.xxhash64(*dedup_cols))
    return top_n_per_group(hashed, ["_hash", *dedup_cols], ["id"], count).drop(
        "_hash", "place"
    )


def _sweep_search(
    queries: DataFrame,
    candidates: DataFrame,
    excluded_pairs: DataFrame | None,
    spec: SearchSpec,
    query_count: int,
    candidate_count: int,
) -> DataFrame:
    """Run a sweep. Queries with too many exclusions for one block use a tiled search, which spreads them over tiles."""
    spark = queries.sparkSession
    results = []
    excluded = None
    if excluded_pairs is not None:
        is_skewed = F.col("count") > limits.SWEEP_EXCLUSIONS.of(spark) / 2
        aggregates = F.coalesce(
            F.sum(F.when(~is_skewed, F.col("count"))), F.lit(0)
        ), F.count_if(is_skewed)
        exclusion_counts = materialize(excluded_pairs.dropna().groupBy("id").count())
        total_exclusions, skewed_count = exclusion_counts.agg(*aggregates).first()
        if skewed_count:
            skewed_ids = F.broadcast(exclusion_counts.filter(is_skewed).select("id"))
            skewed_queries, skewed_exclusions = (
                side.join(skewed_ids, "id", "left_semi")
                for side in (queries, excluded_pairs)
            )
            skewed_queries = materialize(skewed_queries)
            results.append(
                _tiled_search(skewed_queries, candidates, skewed_exclusions, spec)
            )
            queries, excluded_pairs = (
                side.join(skewed_ids, "id", "left_anti")
                for side in (queries, excluded_pairs)
            )
            query_count -= skewed_queries.count()
        excluded = Exclusions(
            excluded_pairs.dropna(), exclusion_counts, total_exclusions
        )
    if not query_count:
        return union_by_name(*results)
    matches = sweeps.exact_sweep(
        queries, candidates, excluded, spec, query_count, candidate_count
    )
    return union_by_name(
        matches if "label" in queries.columns else matches.drop("label"), *results
    )


def _tiled_search(
    queries: DataFrame,
    candidates: DataFrame,
    excluded_pairs: DataFrame | None,
    spec: SearchSpec,
    full_grid: Grid | None = None,
) -> DataFrame:
    count, measure, skip_self, min_cosine = spec
    label_cols = ["label"] if "label" in queries.columns else []

    def search_tile(tile: Tile) -> Iterator[pa.RecordBatch]:
        excluded_ids, starts, lengths = _barred(tile)
        candidate_matrix = arrays.to_matrix(tile.candidates["features"])
        match_ids = tile.candidates["id"].to_numpy()
        keep_mask = (
            arrays.count_prior_duplicates(candidate_matrix)
            < count + lengths.max() + skip_self
        )
        candidate_matrix = candidate_matrix[keep_mask]
        match_ids = match_ids[keep_mask]
        excluded_rows = arrays.find_indices(excluded_ids, match_ids)
        for chunk in arrays.iter_group_slices(
            np.cumsum(lengths) // _EXCLUSIONS_PER_BATCH
        ):
            query_batch, rows = tile.queries[chunk], np.arange(len(lengths[chunk]))
            keys = {name: query_batch[name].to_numpy() for name in ("id", *label_cols)}
            excluded = np.stack(
                [
                    np.repeat(rows, lengths[chunk]),
                    excluded_rows[arrays.concat_ranges(starts[chunk], lengths[chunk])],
                ]
            )
            if skip_self:
                excluded = np.hstack(
                    [excluded, [rows, arrays.find_indices(keys["id"], match_ids)]]
                )
            query_matrix = arrays.to_matrix(query_batch["features"])
            for matches in find_top_matches(
                query_matrix,
                candidate_matrix,
                count,
                measure,
                excluded[:, excluded[1] >= 0],
                min_cosine,
            ):
                yield pa.record_batch(
                    {
                        "id": keys["id"][matches.query],
                        "place": (arrays.rank_within_groups(matches.query) + 1).astype(
                            np.int32
                        ),
                        "match_id": match_ids[matches.candidate],
                        "score": matches.score,
                        **{name: keys[name][matches.query] for name in label_cols},
                    }
                )

    def search_grid(grid: Grid) -> DataFrame:
        matches = grid.apply(
            search_tile,
            "id long, place int, match_id long, score double"
            + ", label long" * len(label_cols),
        )
        if grid.has_one_column:
            return matches
        by_score = F.desc("score") if measure.higher_is_better else F.asc("score")
        return top_n_per_group(
            matches, ["id", *label_cols], [by_score, "match_id"], count
        )

    full_grid = full_grid or build_rectangular_grid(queries, candidates, excluded_pairs)
    if (num_bands := full_grid.band_count) == 1:
        return search_grid(full_grid)

    def build_band_grid(band: int) -> Grid:
        # Salt the hash so that the ids in one band still spread over all rows of its grid.
        in_band = hash_bucket(num_bands, F.lit("band"), "id") == band
        return build_rectangular_grid(
            queries.filter(in_band),
            candidates,
            None if excluded_pairs is None else excluded_pairs.filter(in_band),
        )

    return union_by_name(
        *(
            materialize_and_release(search_grid(build_band_grid(band)))
            for band in range(num_bands)
        )
    )


def _barred(tile: Tile) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a flat array of excluded candidate ids, plus the start offset and length of each query's slice."""
    ids, lengths = np.empty((2, 0), np.int64)
    if tile.excluded.num_rows:
        ids = arrays.flatten(tile.excluded["match_ids"])
        lengths = arrays.list_lengths(tile.excluded["match_ids"])
    # Queries without exclusions get index -1, so append an empty slice for them.
    list_indices = arrays.find_indices(
        tile.queries["id"].to_numpy(), tile.excluded["id"].to_numpy()
    )
    lengths = np.append(lengths, 0)
    return ids, (np.cumsum(lengths) - lengths)[list_indices], lengths[list_indices]
