"""Large top-k searches that avoid replicating vectors in a shuffle.

A tiled search shuffles each vector once per block of the other side. A sweep instead serializes both sides into blocks,
one per row, and materializes them once. Each task of their cross join holds one query block and streams one *lane*
(partition) of candidate blocks. It keeps a running top-k, so progressively fewer candidates need exact scoring.

An exact sweep puts similar queries in the same block, where they prune candidates as a group (see ``parties``), and
reads the most promising candidates first. In a long lane, quantized sketches of the rest come next (see ``sketches``).
These identify the last block that could still change the results, and the task stops reading there.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import arrays, envelopes, sketches
from affinity.functions.hashing import hash_bucket
from affinity.functions.leaders import TopKMatches
from affinity.functions.measures import COSINE, Measure
from affinity.functions.parties import QueryGroups
from affinity.functions.vectors import literal
from affinity.operators.ranking import top_n_per_group
from affinity.runtime import run_concurrently, core_count, materialize, task_count

# Vectors sampled from each side to plan its blocks. Sampling affects speed, never results.
_VECTOR_SAMPLE_SIZE = 16_384
# A candidate's potential gain is estimated on this many sampled queries, against their top-k sampled candidates.
_PROBE_QUERY_COUNT = 1024
_PROBE_TOP_K = 10
_IDS_PER_PARTITION = 1 << 33
_BLOCKS_PER_TILE = 4
# The first candidate block is compared with every query, so it is small. As fractions of the maximum block size:
_WARMUP_FRACTIONS = (1 / 24, 1 / 3)
# Sizes are estimated from a sample, so blocks are planned with headroom.
_TARGET_FILL_RATIO = 0.85
# Stopping early prevents Python worker reuse, so only lanes with at least this many cells get sketches. For each multiple
# of this count, one more cell is read before the sketches to establish the top-k score thresholds.
_CELLS_PER_UNSKETCHED = 24

Block = dict[str, np.ndarray]
ComparisonBatches = Iterator[tuple[np.ndarray, np.ndarray]]
# Projects a matrix of vectors to low-dimensional points.
CellAssigner = Callable[[np.ndarray], np.ndarray]


class SweepPruner(NamedTuple):
    """Callbacks that prune comparisons while a task scans a lane.

    ``meetings`` pairs batches of queries with rows of a candidate block, omitting pairs that need no scoring.
    ``may_gain`` uses a block's sketch to decide whether the block has to be read.
    """

    meetings: Callable[[Block], ComparisonBatches]
    may_gain: Callable[[Block], bool] = lambda sketch: True


PrunerFactory = Callable[[Block, TopKMatches], SweepPruner]


class SearchSpec(NamedTuple):
    """Search parameters; see ``search.top_matches``."""

    count: int
    measure: Measure
    skip_self: bool = False
    min_cosine: float | None = None


class Exclusions(NamedTuple):
    """Excluded ``pairs`` of ``id`` and ``match_id``, their ``count`` per ``id`` in ``sizes``, and their ``total``."""

    pairs: DataFrame
    sizes: DataFrame
    total: int


def exact_sweep(
    queries: DataFrame,
    candidates: DataFrame,
    excluded: Exclusions | None,
    wanted: SearchSpec,
    query_count: int,
    candidate_count: int,
) -> DataFrame:
    """Run ``sweep`` over all queries and candidates, pruning only pairs that cannot reach the top-k threshold."""
    preprocess = arrays.unit_rows if wanted.measure is COSINE else np.asarray
    samplers = partial(_sample_vectors, queries, query_count), partial(
        _sample_vectors, candidates, candidate_count
    )
    query_sample, candidate_sample = run_concurrently(queries.sparkSession, *samplers)
    frame = envelopes.Frame.of(query_sample, candidate_sample)

    def project_queries(vectors: np.ndarray) -> np.ndarray:
        return envelopes.project_onto_axes(arrays.unit_rows(vectors), frame.chief_axes)

    def project_candidates(vectors: np.ndarray) -> np.ndarray:
        return envelopes.project_onto_axes(preprocess(vectors), frame.chief_axes)

    def compute_scale(vectors: np.ndarray) -> Block:
        return {
            "scale": np.array(np.linalg.norm(preprocess(vectors), axis=1).max() or 1.0)
        }

    def rescale(block: Block) -> np.ndarray:
        return np.divide(
            preprocess(block["features"]),
            block["scale"],
            out=np.empty(block["features"].shape, np.float32),
        )

    def build_sketch(block: Block) -> Block:
        return {"scale": block["scale"], "sketch": sketches.quantize(rescale(block))}

    def build_pruner(asking: Block, top_k: TopKMatches) -> SweepPruner:
        query_groups = QueryGroups(
            envelopes.project_onto_axes(
                arrays.unit_rows(asking["features"]), frame.axes
            ),
            top_k,
        )
        axes = frame.axes.astype(np.float32)
        error_bound = sketches.quantization_error_bound(top_k.rough)
        return SweepPruner(
            lambda block: query_groups.meetings(
                envelopes.project_onto_axes(rescale(block), axes),
                block["scale"].item(),
                error_bound,
            ),
            lambda block: query_groups.may_gain(
                block["sketch"], block["scale"].item(), axes
            ),
        )

    def materialize_queries() -> DataFrame:
        axis_std = project_candidates(candidate_sample).std(axis=0)
        return _clustered_query_blocks(
            queries,
            query_count,
            excluded,
            query_sample,
            lambda vectors: project_queries(vectors) * axis_std,
        )

    def materialize_candidates() -> DataFrame:
        bucketed, num_cells = _bucket_by_potential_gain(
            candidates,
            candidate_count,
            candidate_sample,
            project_candidates,
            project_queries(query_sample),
        )
        num_unsketched = (
            num_cells
            if num_cells < _CELLS_PER_UNSKETCHED
            else 1 + num_cells // _CELLS_PER_UNSKETCHED
        )
        return build_candidate_blocks(
            bucketed, candidate_count, compute_scale, build_sketch, num_unsketched
        )

    return sweep(
        *run_concurrently(
            queries.sparkSession, materialize_queries, materialize_candidates
        ),
        build_pruner,
        wanted,
    )


def block_count(spark: SparkSession, queries: int, exclusions: int = 0) -> int:
    """Return the number of query blocks needed for each to fit in a task, rounded up to a multiple of the core count."""
    return math.ceil(
        _min_block_count(spark, queries, exclusions) / core_count(spark)
    ) * core_count(spark)


def query_blocks(
    queries: DataFrame,
    notes: DataFrame,
    blocks: int,
    build_metadata: Callable[[Block, pa.Table], Block],
) -> DataFrame:
    """Serialize and materialize queries, one partition per ``block``, with metadata built from that block's ``notes``."""

    def serialize_block(asking: pa.Table, metadata_rows: pa.Table) -> pa.Table:
        block = _to_finite_block(asking)
        serialized = (
            [arrays.serialize_arrays(block | build_metadata(block, metadata_rows))]
            if len(block["id"])
            else []
        )
        return pa.table({"queries": pa.array(serialized, pa.binary())})

    grouped_queries, grouped_metadata = (
        side.repartitionById(blocks, "block").groupBy("block")
        for side in (queries, notes)
    )
    return materialize(
        grouped_queries.cogroup(grouped_metadata).applyInArrow(
            serialize_block, "queries binary"
        )
    )


def exclusions(asking: Block, excluded: pa.Table) -> Block:
    """Return a query block's excluded ``id`` and ``match_id`` pairs as parallel arrays, sorted by ``match_id``."""
    query_ids, match_ids = (excluded[name].to_numpy() for name in ("id", "match_id"))
    pair_indices = np.flatnonzero(arrays.find_indices(query_ids, asking["id"]) >= 0)
    pair_indices = pair_indices[np.argsort(match_ids[pair_indices])]
    return {"barred_for": query_ids[pair_indices], "barred": match_ids[pair_indices]}


def build_candidate_blocks(
    candidates: DataFrame,
    count: int,
    build_metadata: Callable[[np.ndarray], Block] = lambda vectors: {},
    build_sketch: Callable[[Block], Block] | None = None,
    num_unsketched: int = 0,
) -> DataFrame:
    """Materialize ``count`` candidates as blocks, one partition per lane, ordered by ``cell`` if that column exists.

    With ``build_sketch``, the first ``num_unsketched`` cells are followed by sketches of the rest, in reverse order.
    """
    num_lanes = _lane_count(candidates, count)
    max_block_size = limits.TILE_CANDIDATES.of(candidates.sparkSession)
    if "cell" not in candidates.columns:
        candidates = candidates.withColumn(
            "cell",
            hash_bucket(_blocks_per_lane(candidates, count), F.lit("cell"), "id"),
        )

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in arrays.rebatch(batches, max_block_size):
            if len((block := _to_finite_block(rows))["id"]):
                block |= {
                    "copy": arrays.count_prior_duplicates(block["features"]),
                    **build_metadata(block["features"]),
                }
                lane, cell = (rows[name][0].as_py() for name in ("lane", "cell"))
                yield _serialize_lane_block(lane, cell, (cell, 1), block)
                if build_sketch and cell >= num_unsketched:
                    yield _serialize_lane_block(
                        lane, cell, (num_unsketched, -cell), build_sketch(block)
                    )

    num_tasks = max(
        num_lanes * _blocks_per_lane(candidates, count),
        core_count(candidates.sparkSession),
    )
    with_tasks = candidates.withColumn("lane", hash_bucket(num_lanes, "id")).withColumn(
        "task", F.col("cell") * num_lanes + F.col("lane")
    )
    by_task = with_tasks.repartitionById(num_tasks, "task").groupBy("task")
    blocks = by_task.applyInArrow(
        serialize_blocks, "lane int, turn array<int>, candidates binary"
    )
    sorted_blocks = blocks.repartitionById(num_lanes, "lane").sortWithinPartitions(
        "turn"
    )
    is_first = F.monotonically_increasing_id() % _IDS_PER_PARTITION == 0
    return materialize(sorted_blocks.select("candidates", is_first.alias("opens")))


def sweep(
    queries: DataFrame,
    candidates: DataFrame,
    matchmaker: PrunerFactory,
    wanted: SearchSpec,
) -> DataFrame:
    """Return ``id``, ``place``, ``match_id``, ``score`` and ``label`` (0 if absent) for the top unpruned matches."""

    def scan_lane(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_k = None
        last_cell = math.inf
        found_last_cell = False
        for query_payload, candidate_payload in (
            row for batch in batches for row in zip(*batch.columns)
        ):
            if top_k is None:
                query_block = arrays.unbundle(query_payload)
                top_k = TopKMatches(
                    query_block["features"],
                    wanted.count,
                    wanted.measure,
                    wanted.min_cosine,
                )
                pruner = matchmaker(query_block, top_k)
            block = arrays.unbundle(candidate_payload)
            if "sketch" in block:
                if not found_last_cell:
                    found_last_cell = pruner.may_gain(block)
                    last_cell = block["cell"] if found_last_cell else block["cell"] - 1
                continue
            if block["cell"] > last_cell:
                break
            excluded = _barred(query_block, block["id"], wanted.skip_self)
            keep_mask = (
                block["copy"]
                < wanted.count + np.bincount(excluded[0], minlength=1).max()
            )
            comparisons = (
                (query_rows, candidate_rows[keep_mask[candidate_rows]])
                for query_rows, candidate_rows in pruner.meetings(block)
            )
            top_k.meet(block["id"], block["features"], excluded, comparisons)
        if top_k is not None:
            query_indices, *match_columns = top_k.lists()
            labels = query_block.get("label", np.zeros_like(query_block["id"]))
            names = ["id", "place", "match_id", "score", "label"]
            yield pa.record_batch(
                [
                    query_block["id"][query_indices],
                    *match_columns,
                    labels[query_indices],
                ],
                names,
            )

    tiles = candidates.hint("shuffle_replicate_nl").crossJoin(queries)
    schema = "id long, place int, match_id long, score double, label long"
    # Each task pairs one lane with one query block, so pass the query block on the first row only.
    matches = tiles.select(
        F.when(F.col("opens"), F.col("queries")).alias("own"), "candidates"
    ).mapInArrow(scan_lane, schema)
    if candidates.rdd.getNumPartitions() == 1:
        return matches
    by_score = F.desc("score") if wanted.measure.higher_is_better else F.asc("score")
    return top_n_per_group(
        matches, ["id", "label"], [by_score, "match_id"], wanted.count
    )


def _serialize_lane_block(
    lane: int, cell: int, turn: tuple[int, int], block: Block
) -> pa.RecordBatch:
    serialized = arrays.serialize_arrays(block | {"cell": np.array(cell)})
    schema = pa.schema(
        {"lane": pa.int32(), "turn": pa.list_(pa.int32()), "candidates": pa.binary()}
    )
    return pa.record_batch([[lane], [turn], [serialized]], schema=schema)


def _sample_vectors(vectors: DataFrame, count: int) -> np.ndarray:
    sample = vectors.select("features").sample(
        min(_VECTOR_SAMPLE_SIZE / count, 1.0), seed=1
    )
    return np.nan_to_num(
        arrays.to_matrix(sample.toArrow()["features"]), posinf=0, neginf=0
    )


def _assign_cells(
    vectors: DataFrame, compute_cells: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Return, for each ``id``, its number of ``vectors`` and the lowest ``cell`` that ``compute_cells`` assigns to them.

    The vectors are not returned from Python, since a worker's socket can stall when it is full in both directions.
    """

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = compute_cells(arrays.to_matrix(batch["features"]))
            yield pa.record_batch({"id": batch["id"], "cell": cells.astype(np.int32)})

    assignments = vectors.select("id", "features").mapInArrow(
        assign_batches, "id long, cell int"
    )
    return assignments.groupBy("id").agg(
        F.count("*").alias("vectors"), F.min("cell").alias("cell")
    )


def _bucket_by_potential_gain(
    candidates: DataFrame,
    count: int,
    sample: np.ndarray,
    project: CellAssigner,
    query_directions: np.ndarray,
) -> tuple[DataFrame, int]:
    """Return the candidates with a ``cell`` column, and the number of cells.

    The further a candidate may exceed some query's top-k threshold in ``sample``, the lower its cell number.
    """
    probes = query_directions[
        :: math.ceil(len(query_directions) / _PROBE_QUERY_COUNT)
    ].astype(np.float32)
    probes = probes[probes.any(axis=1)] if probes.any() else probes
    projected_sample = project(sample).astype(np.float32)
    kth = -min(_PROBE_TOP_K, len(sample))
    augmented_probes = np.column_stack(
        [
            probes,
            [-np.partition(projected_sample @ probe, kth)[kth] for probe in probes],
        ]
    )

    def compute_negative_gains(vectors: np.ndarray) -> np.ndarray:
        augmented_candidates = np.column_stack(
            [project(vectors), np.ones(len(vectors))]
        ).astype(np.float32)
        return -arrays.max_dot_products(
            augmented_candidates, np.arange(len(augmented_candidates)), augmented_probes
        )

    full_blocks = (
        count
        / _lane_count(candidates, count)
        / limits.TILE_CANDIDATES.of(candidates.sparkSession)
    )
    block_ends = np.cumsum(
        [
            *_WARMUP_FRACTIONS,
            *[_TARGET_FILL_RATIO] * math.ceil(full_blocks / _TARGET_FILL_RATIO),
        ]
    )
    bin_edges = np.quantile(
        compute_negative_gains(sample),
        block_ends[block_ends < full_blocks] / full_blocks,
    )
    assignments = _assign_cells(
        candidates,
        lambda vectors: bin_edges.searchsorted(compute_negative_gains(vectors)),
    )
    return (
        candidates.join(assignments, "id").select("id", "features", "cell"),
        len(bin_edges) + 1,
    )


def _clustered_query_blocks(
    queries: DataFrame,
    count: int,
    excluded: Exclusions | None,
    sample: np.ndarray,
    project: CellAssigner,
) -> DataFrame:
    """Build ``query_blocks`` by clustering the projected queries into cells. Oversized cells are split across blocks."""
    spark = queries.sparkSession
    loads = count, excluded.total if excluded else 0
    num_cells = min(
        block_count(spark, *(math.ceil(load / _TARGET_FILL_RATIO) for load in loads)),
        len(sample),
    )
    projected_sample = project(sample)
    centroids = np.array(
        [
            projected_sample[rows].mean(axis=0)
            for rows in envelopes.partition_points(projected_sample, num_cells)
        ]
    )
    half_squared_norms = arrays.row_dots(centroids, centroids) / 2
    assignments = _assign_cells(
        queries,
        lambda vectors: (project(vectors) @ centroids.T - half_squared_norms).argmax(
            axis=1
        ),
    )
    assignments = (
        assignments.join(excluded.sizes, "id", "left")
        if excluded
        else assignments.withColumn("count", F.lit(0))
    )
    # Materialize so that a query and its exclusions get the same cell even if two centroids are equidistant.
    assignments = materialize(assignments.fillna(0, ["count"]))

    blocks_per_cell = [0] * num_cells
    for cell, *loads in assignments.groupBy("cell").sum("vectors", "count").collect():
        blocks_per_cell[cell] = _min_block_count(spark, *loads)
    offsets = [0, *accumulate(blocks_per_cell)]
    offset, num_cell_blocks = (
        literal(values, "array<int>")[F.col("cell")]
        for values in (offsets, blocks_per_cell)
    )
    block = (offset + hash_bucket(num_cell_blocks, "id")).alias("block")
    num_blocks = offsets[-1]

    def assign_blocks(df: DataFrame) -> DataFrame:
        df, block_lookup = (
            side.repartition(num_blocks, "id")
            for side in (df, assignments.select("id", block))
        )
        return df.join(block_lookup.hint("shuffle_hash"), "id")

    empty_pairs = spark.range(0).selectExpr("id", "id AS match_id", "int(id) AS block")
    return query_blocks(
        assign_blocks(queries),
        assign_blocks(excluded.pairs) if excluded else empty_pairs,
        num_blocks,
        exclusions,
    )


def _min_block_count(spark: SparkSession, queries: int, exclusions: int) -> int:
    loads = (queries, limits.SWEEP_QUERIES), (exclusions, limits.SWEEP_EXCLUSIONS)
    return max(task_count(load, limit.of(spark)) for load, limit in loads)


def _barred(asking: Block, ids: np.ndarray, skip_self: bool) -> np.ndarray:
    """Return the excluded pairs for the candidate ``ids`` as a 2 x N array of query indices and candidate indices."""
    candidate_indices, pair_indices = _equi_join_indices(
        ids, asking.get("barred", ids[:0])
    )
    query_ids = asking.get("barred_for", ids[:0])[pair_indices]
    if skip_self:
        candidate_indices = np.append(candidate_indices, np.arange(len(ids)))
        query_ids = np.append(query_ids, ids)
    pair_indices, query_indices = _equi_join_indices(query_ids, asking["id"])
    return np.stack([query_indices, candidate_indices[pair_indices]])


def _equi_join_indices(
    keys: np.ndarray, sorted_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    starts, stops = (sorted_keys.searchsorted(keys, side) for side in ("left", "right"))
    return np.repeat(np.arange(len(keys)), stops - starts), arrays.concat_ranges(
        starts, stops - starts
    )


def _to_finite_block(vectors: pa.Table) -> Block:
    """Convert a table to a block sorted by id, dropping vectors with NaN or infinite values, which have no finite score."""
    vectors = vectors.sort_by("id")
    block = {
        name: vectors[name].to_numpy()
        for name in ("id", "label", "group")
        if name in vectors.column_names
    }
    block["features"] = arrays.to_matrix(vectors["features"])
    is_finite = np.isfinite(block["features"]).all(axis=1)
    return {name: values[is_finite] for name, values in block.items()}


def _lane_count(candidates: DataFrame, count: int) -> int:
    return task_count(count, limits.SWEEP_CANDIDATES.of(candidates.sparkSession))


def _blocks_per_lane(candidates: DataFrame, count: int) -> int:
    candidates_per_lane = count // _lane_count(candidates, count)
    return task_count(
        candidates_per_lane * _BLOCKS_PER_TILE,
        limits.TILE_CANDIDATES.of(candidates.sparkSession),
    )
