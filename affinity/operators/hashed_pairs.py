"""Approximate cosine similarity self-join using locality-sensitive hashing (LSH).

Cross-polytope hashing (Andoni et al., "Practical and optimal LSH for angular distance", 2015) maps
a vector to the index of its nearest random direction. Only vectors in the same bucket are compared.
The number of independent hash tables is chosen so that a pair exactly at the threshold collides
with the target probability. More similar pairs are more likely to collide, regardless of the data.

Vectors are stored once in blocks along with their hashes, and one task per pair of blocks compares the colliding
vectors. If there would be more blocks than hash tables, each vector is instead shuffled once per table in half
precision, and only the resulting candidate pairs are rescored at full precision.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import arrays
from affinity.functions.hashing import hash_bucket
from affinity.functions.measures import COSINE, rescore, float32_tolerance
from affinity.functions.vectors import is_nonzero
from affinity.operators.joins import broadcast_if_small, lookup_join
from affinity.operators.tiles import Tile, build_triangular_grid
from affinity.runtime import (
    core_count,
    materialize,
    task_count,
    repartition_for_explode,
)

# At this bucket size, shuffling a vector costs about as much as comparing it.
BUCKET_SIZE = 1600

_MIN_BUCKETS = 16
_MAX_DIRECTIONS = 256
_TRIALS = 20_000
_SCREENED_ROWS = 128
_SCREENED_CELLS = 1 << 18
_PAIRS_PER_BATCH = 10_000
# Near-duplicates collide in every table. Each vector carries its first few hashes to deduplicate such pairs.
_MAX_TRACKED_HASHES = 8
# Upper bound on the dot product error from rounding two unit vectors to half precision.
_FLOAT16_TOLERANCE = 2e-3
_PAIRS_SCHEMA = "id long, other_id long, similarity double"
_HASHED_SCHEMA = (
    "id long, exact binary, sketch binary, firsts binary, hashes array<long>"
)


class HashingScheme(NamedTuple):
    """LSH parameters: ``tables`` hash tables, each concatenating ``depth`` hashes over ``directions`` signed axes."""

    tables: int
    depth: int
    directions: int

    @property
    def buckets(self) -> int:
        return (2 * self.directions) ** self.depth


def find_approximate_pairs(
    vectors: DataFrame,
    threshold: float,
    recall: float,
    bucket_size: int = BUCKET_SIZE,
    seed: int = 1,
) -> DataFrame:
    """Approximate ``similar_pairs`` with LSH, finding each pair with probability at least ``recall``."""
    vectors = vectors.filter(is_nonzero("features"))
    count, rank = vectors.agg(
        F.count("*"), F.coalesce(F.max(F.size("features")), F.lit(1))
    ).first()
    hashing = choose_hashing(count / bucket_size, rank, threshold, recall)
    spark = vectors.sparkSession
    min_blocks = min(
        math.ceil(math.sqrt(2 * core_count(spark))), task_count(count, BUCKET_SIZE)
    )
    num_blocks = max(
        task_count(count, limits.HASHED_BLOCK_VECTORS.of(spark)), min_blocks
    )
    if num_blocks <= hashing.tables:
        partitioned = vectors.select("id", "features").repartitionById(
            num_blocks, hash_bucket(num_blocks, "id")
        )
        packed = partitioned.mapInArrow(
            partial(_pack_partition, hashing, seed), "vectors binary"
        )
        blocks = materialize(packed.withColumn("block", F.spark_partition_id()))
        tiles = blocks.hint("shuffle_replicate_nl").crossJoin(
            blocks.toDF("other_vectors", "other_block")
        )
        return tiles.filter("block <= other_block").mapInArrow(
            partial(_find_block_pairs, threshold), _PAIRS_SCHEMA
        )

    repartitioned = repartition_for_explode(vectors, count * hashing.tables)
    hashed = materialize(
        repartitioned.mapInArrow(partial(_add_hashes, hashing, seed), _HASHED_SCHEMA)
    )

    members = hashed.select(
        "id", "sketch", "firsts", F.posexplode("hashes").alias("table", "group")
    )
    candidates = (
        build_triangular_grid(members)
        .apply(partial(_find_candidate_pairs, threshold), "id long, other_id long")
        .distinct()
    )
    exact = broadcast_if_small(
        hashed.select("id", "exact"), count * (8 * rank + limits.ROW_OVERHEAD_BYTES)
    )
    vector_pairs = lookup_join(
        lookup_join(candidates, exact, "id"),
        exact.toDF("other_id", "other_exact"),
        "other_id",
    )
    return vector_pairs.mapInArrow(partial(_score_pairs, threshold), _PAIRS_SCHEMA)


def choose_hashing(
    num_buckets: float, rank: int, threshold: float, recall: float
) -> HashingScheme:
    """Choose a scheme with about ``num_buckets`` buckets per table and enough tables to reach ``recall``."""
    if not (0 < recall < 1 and 0 < threshold <= 1):
        raise ValueError(
            f"recall and threshold must lie between 0 and 1, unlike {recall} and {threshold}"
        )
    num_buckets = max(num_buckets, _MIN_BUCKETS)
    # In low dimensions, too many directions would be closer together than a similar pair, so it would never collide.
    depth = math.ceil(
        math.log2(num_buckets) / math.log2(2 * min(_MAX_DIRECTIONS, 2 ** (rank // 4)))
    )
    directions = math.ceil(num_buckets ** (1 / depth) / 2)
    collision_prob = (
        _estimate_collision_probability(directions, rank, threshold) ** depth
    )
    return HashingScheme(
        (
            1
            if collision_prob == 1
            else math.ceil(math.log1p(-recall) / math.log1p(-collision_prob))
        ),
        depth,
        directions,
    )


def _add_hashes(
    hashing: HashingScheme, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = arrays.to_matrix(batch["features"])
        rng = np.random.default_rng(seed)
        points = arrays.unit_rows(matrix).astype(np.float32)
        buckets = np.tile(np.arange(hashing.tables), (len(points), 1))
        for table, _ in np.ndindex(hashing.tables, hashing.depth):
            hash_codes = _cross_polytope_hash(points, hashing.directions, rng)
            buckets[:, table] = buckets[:, table] * 2 * hashing.directions + hash_codes
        yield pa.record_batch(
            {
                "id": batch["id"].cast(pa.int64()),
                "exact": arrays.pack_rows(matrix, np.float64),
                "sketch": arrays.pack_rows(points, np.float16),
                "firsts": arrays.pack_rows(buckets[:, :_MAX_TRACKED_HASHES], np.uint32),
                "hashes": arrays.to_vectors(buckets),
            }
        )


def _pack_partition(
    hashing: HashingScheme, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Serialize a partition's ids, vectors and hashes into a single row."""
    hash_type = np.min_scalar_type(hashing.buckets)
    chunks = [
        (
            batch["id"].to_numpy(),
            arrays.unpack_rows(pa.chunked_array([batch["exact"]]), np.float64),
            (arrays.to_matrix(batch["hashes"]) % hashing.buckets).astype(hash_type),
        )
        for batch in _add_hashes(hashing, seed, batches)
    ]
    if chunks:
        block = dict(
            zip(("id", "features", "hashes"), map(np.concatenate, zip(*chunks)))
        )
        yield pa.record_batch(
            {"vectors": pa.array([arrays.serialize_arrays(block)], pa.binary())}
        )


def _find_block_pairs(
    threshold: float, tiles: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the similar pairs between two blocks, each only for the first hash table in which it collides."""
    for left_blob, left_block_id, right_blob, right_block_id in (
        row for batch in tiles for row in zip(*batch.columns)
    ):
        sides = left, right = arrays.unbundle(left_blob), arrays.unbundle(right_blob)
        points = [
            arrays.unit_rows(side["features"]).astype(np.float32) for side in sides
        ]
        for table in range(left["hashes"].shape[1]):
            hashes = [side["hashes"][:, table].copy() for side in sides]
            for pairs in _find_bucket_pairs(
                points, hashes, threshold - float32_tolerance(points[0])
            ):
                if left_block_id == right_block_id:
                    pairs = pairs[:, pairs[0] < pairs[1]]
                is_new = (
                    left["hashes"][pairs[0], :table]
                    != right["hashes"][pairs[1], :table]
                ).all(axis=1)
                scored = rescore(
                    left["features"], right["features"], *pairs[:, is_new], COSINE
                )
                pair_ids = left["id"][scored.query], right["id"][scored.candidate]
                columns = {
                    "id": np.minimum(*pair_ids),
                    "other_id": np.maximum(*pair_ids),
                    "similarity": scored.score,
                }
                yield pa.record_batch(columns).filter(scored.score >= threshold)


def _find_bucket_pairs(
    points: list[np.ndarray], hashes: list[np.ndarray], min_score: float
) -> Iterator[np.ndarray]:
    """Yield 2 x N arrays of (left, right) indices with equal hashes and a dot product of at least ``min_score``."""
    orders = [np.argsort(side, kind="stable") for side in hashes]
    left, right = (side.take(order, axis=0) for side, order in zip(points, orders))
    left_hashes, right_hashes = (side[order] for side, order in zip(hashes, orders))
    bucket_starts, bucket_stops = (
        right_hashes.searchsorted(left_hashes, side) for side in ("left", "right")
    )
    # Write each left row's dot products with its right-side bucket to a flat buffer, in chunks to bound memory.
    for chunk in arrays.iter_group_slices(
        np.cumsum(bucket_stops - bucket_starts) // _SCREENED_CELLS
    ):
        rows = left[chunk]
        starts = bucket_starts[chunk]
        stops = bucket_stops[chunk]
        offsets = np.append(0, np.cumsum(stops - starts))
        products = np.empty(offsets[-1], np.float32)
        for bucket in arrays.iter_group_slices(left_hashes[chunk]):
            out = products[offsets[bucket.start] : offsets[bucket.stop]].reshape(
                bucket.stop - bucket.start, -1
            )
            np.matmul(
                rows[bucket],
                right[starts[bucket.start] : stops[bucket.start]].T,
                out=out,
            )
        if len(matches := np.flatnonzero(products >= min_score)):
            row = offsets.searchsorted(matches, "right") - 1
            yield np.stack(
                [orders[0][chunk][row], orders[1][starts[row] + matches - offsets[row]]]
            )


def _find_candidate_pairs(threshold: float, tile: Tile) -> Iterator[pa.RecordBatch]:
    """Yield a tile's candidate pairs, skipping those known to have collided in an earlier hash table."""
    sides = tile.queries, tile.candidates
    queries, candidates = (
        arrays.unpack_rows(side["sketch"], np.float16).astype(np.float32)
        for side in sides
    )
    prior_hashes = [
        arrays.unpack_rows(side["firsts"], np.uint32)[:, : side["table"][0].as_py()]
        for side in sides
    ]
    query_ids, candidate_ids = (side["id"].to_numpy() for side in sides)

    def iter_pair_batches() -> Iterator[pa.RecordBatch]:
        for start in range(0, len(queries), _SCREENED_ROWS):
            candidate_start = start if tile.diagonal else 0
            cosines = (
                queries[start : start + _SCREENED_ROWS] @ candidates[candidate_start:].T
            )
            matches = np.flatnonzero(cosines >= threshold - _FLOAT16_TOLERANCE)
            query = start + matches // cosines.shape[1]
            candidate = candidate_start + matches % cosines.shape[1]
            is_new = (prior_hashes[0][query] != prior_hashes[1][candidate]).all(axis=1)
            if tile.diagonal:
                is_new &= query < candidate
            pair_ids = query_ids[query[is_new]], candidate_ids[candidate[is_new]]
            yield pa.record_batch(
                {"id": np.minimum(*pair_ids), "other_id": np.maximum(*pair_ids)}
            )

    for pairs in arrays.rebatch(iter_pair_batches(), _PAIRS_PER_BATCH):
        yield from pairs.combine_chunks().to_batches()


def _score_pairs(
    threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for pairs in arrays.rebatch(batches, _PAIRS_PER_BATCH):
        scores = COSINE.score(
            *(
                arrays.unpack_rows(pairs[name], np.float64)
                for name in ("exact", "other_exact")
            )
        )
        scored = pairs.select(["id", "other_id"]).append_column("similarity", [scores])
        yield from scored.filter(scores >= threshold).to_batches()


def _estimate_collision_probability(directions: int, rank: int, cosine: float) -> float:
    """Estimate the collision probability from random pairs at exactly ``cosine``, since there is no closed form."""
    rng = np.random.default_rng(0)
    first, orthogonal = (
        arrays.unit_rows(rng.normal(size=(_TRIALS, rank))) for _ in range(2)
    )
    orthogonal = arrays.unit_rows(
        orthogonal - arrays.row_dots(first, orthogonal)[:, None] * first
    )
    second = cosine * first + math.sqrt(max(1 - cosine**2, 0)) * orthogonal
    hash_codes = _cross_polytope_hash(np.vstack([first, second]), directions, rng)
    return float(np.mean(hash_codes[:_TRIALS] == hash_codes[_TRIALS:]))


def _cross_polytope_hash(
    points: np.ndarray, count: int, rng: np.random.Generator
) -> np.ndarray:
    """Hash each point to the nearest of ``count`` signed random axes, orthogonal as far as the dimension allows."""
    rank = points.shape[1]
    bases = np.linalg.qr(rng.normal(size=(math.ceil(count / rank), rank, rank))).Q
    projections = points @ np.hstack(bases)[:, :count].astype(points.dtype)
    closest = np.abs(projections).argmax(axis=1)
    return 2 * closest + (projections[np.arange(len(points)), closest] < 0)
