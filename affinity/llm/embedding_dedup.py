"""Near-duplicate embedding detection: collision counting finds candidates, and exact cosine similarity links them.

Three optimizations avoid a quadratic number of pairs in large duplicate clusters. Identical vectors are deduplicated
before the search. Vectors within half the threshold angle of a common centre form a *clique*, whose internal links
are guaranteed and can be counted without searching. Cells that are still large are split into bounded tiles, each of
which emits only link counts and a spanning forest.

Each vector is shuffled once per trial, so it is quantized to 16-bit integers (the ``sketch`` column). The
quantization error is bounded, and only the few pairs within that bound of the threshold are verified in double
precision. Large cells could have many such pairs, so they also receive the full-precision vectors.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import arrays
from affinity.functions.hashing import hash_bucket, count_chunks
from affinity.llm.frames import bounded_sample
from affinity.llm.projections import CollisionSearch
from affinity.operators.components import union_roots, min_per_component
from affinity.operators.joins import broadcast_if_small, lookup_join, union_by_name
from affinity.runtime import materialize

# Sample size for clique detection, and the minimum number of sampled members per clique. Vectors in an undetected
# clique fall back to the regular search.
_CLIQUE_SAMPLE, _CLIQUE_MEMBERS = 2048, 32
_NO_CLIQUE = -1
_VERIFY_BATCH_VALUES = 1 << 21


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.995,
    projections: int = 32,
    cell_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Group near-duplicate embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each row.

    A candidate pair is linked if the double-precision cosine similarity of its ``embedding`` values is at least
    ``threshold``. There are no false positives, and a pair exactly at the threshold is found with probability
    ``recall``. ``component_id`` is the minimum id in the connected component, and the row with that id is marked as
    kept. ``cell_size`` is the mean number of vectors per cell, within which collisions are counted.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked. Dimensions may vary,
    but only vectors of the same dimension are compared. Duplicate rows link to each other, and each appears in the
    output. A null id is the minimum only if its component has no other id. Empty input produces empty output. Other
    columns are ignored, regardless of their names.
    """
    vector = F.col("embedding").cast("array<double>")
    vectors_df = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(_is_valid_vector(vector), vector).alias("vector"),
    )
    by_vector = vectors_df.dropna(subset="vector").groupBy("vector")
    nodes = by_vector.agg(F.count("*").alias("copies"), F.min("vec_id").alias("first"))
    nodes = materialize(nodes.withColumn("id", F.monotonically_increasing_id()))

    search = CollisionSearch.calibrated(
        threshold, recall, projections, nodes.count() / cell_size, seed
    )
    assignments = _assign_cells(nodes, search)
    tile_results = materialize(
        _assign_tiles(assignments, 2 * cell_size)
        .groupBy("trial", "length", "cell", "low", "high")
        .applyInArrow(
            lambda tile: _search_tile(search, tile),
            "id long, other_id long, links long",
        )
    )
    verified_pairs = _verify_pairs(
        tile_results.filter(F.isnull("links")).drop("links"), nodes, threshold
    )
    edges = union_by_name(
        tile_results.dropna(subset="links"),
        materialize(union_by_name(verified_pairs, _clique_links(assignments))),
    )

    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    components = min_per_component(nodes, edges, "first")
    # Use a 128-bit hash as the join key to avoid shuffling the full vectors.
    digest = F.array(*(F.xxhash64(F.lit(salt), "vector") for salt in range(2))).alias(
        "digest"
    )
    results = (
        nodes.select(digest, "id", "copies", "first")
        .join(link_counts, "id", "left")
        .join(components, "id", "left")
        .selectExpr(
            "digest",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(least, first) AS least",
        )
    )
    component_id = F.coalesce("least", "vec_id")
    return lookup_join(
        vectors_df.select("vec_id", digest), results, "digest", "left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _is_valid_vector(vector: Column) -> Column:
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    return (
        (max_abs > 0)
        & (max_abs < math.inf)
        & (F.size(F.array_compact(vector)) == F.size(vector))
    )


def _normalize(vectors: arrays.ArrowColumn) -> np.ndarray:
    """L2-normalize vectors of equal dimension, rescaling first so that squaring cannot overflow or underflow."""
    matrix = arrays.to_matrix(vectors)
    return arrays.unit_rows(matrix / np.abs(matrix).max(axis=1, keepdims=True))


def _quantize(unit_vectors: np.ndarray) -> np.ndarray:
    return np.rint(
        unit_vectors
        / np.abs(unit_vectors).max(axis=1, keepdims=True)
        * np.iinfo(np.int16).max
    )


def _cosine_tolerance(quantized: np.ndarray, threshold: float) -> float:
    """Return the margin around ``threshold`` within which quantization error could flip a cosine comparison."""
    relative_error = (
        0.5 * math.sqrt(quantized.shape[1]) / np.linalg.norm(quantized, axis=1).min()
    )
    angle_error = 2 * math.asin(min(relative_error, 1))
    return angle_error * (math.sqrt(1 - threshold**2) + angle_error) + 1e-12


def _group_by_dimension(
    vectors: arrays.ArrowColumn,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension to its row indices and unit vectors."""
    dims = arrays.list_lengths(vectors)
    indices_by_dim = {int(dim): np.flatnonzero(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (indices, _normalize(vectors.take(indices)))
        for dim, indices in indices_by_dim.items()
    }


def _find_clique_centres(nodes: DataFrame, threshold: float) -> list[np.ndarray]:
    sample = bounded_sample(nodes.select("vector"), _CLIQUE_SAMPLE).toArrow()["vector"]
    centres = []
    for _, unit_vectors in _group_by_dimension(sample).values():
        adjacency = unit_vectors @ unit_vectors.T >= threshold
        while (
            members := adjacency[adjacency.sum(axis=1).argmax()].copy()
        ).sum() >= _CLIQUE_MEMBERS:
            centres.append(
                arrays.unit_rows(unit_vectors[members].mean(axis=0, keepdims=True))[0]
            )
            adjacency[members] = adjacency[:, members] = False
    return centres


def _assign_cells(nodes: DataFrame, search: CollisionSearch) -> DataFrame:
    """Add each node's quantized vector (``sketch``), its ``cells`` (one per trial) and its ``clique``."""
    centres = _find_clique_centres(nodes, search.threshold)
    # Cosine of half the threshold angle, plus an epsilon so that rounding cannot admit a pair below the threshold.
    min_cosine = math.cos(math.acos(search.threshold) / 2) + 1e-12

    @F.arrow_udf("struct<sketch binary, cells array<long>, clique long>")
    def assign_batch(vectors: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), search.trials), np.int64)
        cliques = np.full(len(vectors), _NO_CLIQUE)
        packed = np.empty(len(vectors), object)
        for dim, (indices, unit_vectors) in _group_by_dimension(vectors).items():
            quantized = _quantize(unit_vectors)
            cells[indices] = search.cells(quantized)
            packed[indices] = arrays.pack_rows(quantized, np.int16).to_numpy(
                zero_copy_only=False
            )
            for clique_id, centre in enumerate(centres):
                if len(centre) == dim:
                    cliques[indices[unit_vectors @ centre >= min_cosine]] = clique_id
        fields = (
            pa.array(packed, pa.binary()),
            arrays.to_vectors(cells),
            pa.array(cliques),
        )
        return pa.StructArray.from_arrays(fields, ["sketch", "cells", "clique"])

    return nodes.withColumn("place", assign_batch("vector")).select(
        "id", "vector", "copies", "place.*"
    )


def _clique_links(assignments: DataFrame) -> DataFrame:
    """Connect each clique member to a synthetic negative id for its clique, and count its intra-clique ``links``."""
    members = materialize(assignments.select("id", "copies", "clique")).filter(
        F.col("clique") != _NO_CLIQUE
    )
    clique_sizes = members.groupBy("clique").agg(F.sum("copies").alias("size"))
    # Safe to broadcast: the number of cliques is bounded by the sample size.
    members_with_size = members.join(F.broadcast(clique_sizes), "clique")
    return members_with_size.selectExpr(
        "id", "-1 - clique AS other_id", "size - copies AS links"
    )


def _assign_tiles(assignments: DataFrame, block_size: int) -> DataFrame:
    """Replicate each vector to every tile (a ``low``, ``high`` block pair within a cell) that includes its ``block``.

    Most cells fit in one block. In larger cells the largest clique gets dedicated blocks, which need not be compared
    with each other. Only these larger cells carry the full-precision ``vector`` alongside the quantized one.
    """
    cell_keys = ["trial", "length", "cell"]
    exploded = assignments.select(
        "*",
        F.size("vector").alias("length"),
        F.posexplode("cells").alias("trial", "cell"),
    )
    clique_size = F.when(F.col("clique") != _NO_CLIQUE, F.struct("count", "clique"))
    cell_sizes = exploded.groupBy(*cell_keys, "clique").count().groupBy(cell_keys)
    cell_sizes = cell_sizes.agg(
        F.sum("count").alias("size"), F.max(clique_size).alias("core")
    )
    large_cells = materialize(cell_sizes.filter(F.col("size") > block_size))
    exploded = lookup_join(
        exploded,
        broadcast_if_small(
            large_cells, 2 * large_cells.count() * limits.ROW_OVERHEAD_BYTES
        ),
        cell_keys,
        "left",
    )

    core_size = F.coalesce("core.count", F.lit(0))
    num_mixed_blocks = count_chunks(F.col("size") - core_size, block_size)
    num_core_blocks = F.ceil(core_size / block_size).cast("int")
    in_core = F.col("clique") == F.col("core.clique")
    block = F.when(
        in_core, num_mixed_blocks + hash_bucket(num_core_blocks, "id")
    ).otherwise(hash_bucket(num_mixed_blocks, "id"))
    num_tiles = F.when(in_core, num_mixed_blocks).otherwise(
        num_mixed_blocks + num_core_blocks
    )
    replicated = exploded.select(
        "*",
        block.alias("block"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("partner"),
    )
    low = F.least("block", "partner").alias("low")
    high = F.greatest("block", "partner").alias("high")
    vector = F.when(F.isnotnull("size"), F.col("vector")).alias("vector")
    return replicated.select(
        *cell_keys, low, high, "block", "id", "copies", "clique", "sketch", vector
    )


def _search_tile(search: CollisionSearch, tile: pa.Table) -> pa.Table:
    """Return each linked ``id`` in a tile with its component root and ``links`` count.

    Borderline pairs that need exact verification are appended with null ``links``.
    """
    trial, low, high = (tile[name][0].as_py() for name in ("trial", "low", "high"))
    ids, copies, cliques, blocks = (
        tile[name].to_numpy() for name in ("id", "copies", "clique", "block")
    )
    quantized = arrays.unpack_rows(tile["sketch"], np.int16).astype(np.float64)
    if tile["vector"].null_count:
        unit_vectors, tolerance = arrays.unit_rows(quantized), _cosine_tolerance(
            quantized, search.threshold
        )
    else:
        unit_vectors, tolerance = _normalize(tile["vector"]), 0.0
    queries = np.flatnonzero(blocks == low)
    candidates = np.flatnonzero(blocks == high)
    collision_mask = (
        search.collisions(unit_vectors[queries], unit_vectors[candidates])
        >= search.min_collisions
    )
    left, right = np.nonzero(
        np.triu(collision_mask, 1) if low == high else collision_mask
    )
    pairs = np.stack([queries[left], candidates[right]])

    # Count each link once: in its clique, or otherwise in the first trial where both vectors share a cell.
    pairs = pairs[:, np.not_equal(*cliques[pairs]) | (cliques[pairs[0]] == _NO_CLIQUE)]
    for earlier_cells in search.cells(quantized).T[:trial]:
        pairs = pairs[:, np.not_equal(*earlier_cells[pairs])]

    batches = np.array_split(
        pairs, pairs.size * unit_vectors.shape[1] // _VERIFY_BATCH_VALUES + 1, axis=1
    )
    margins = (
        np.concatenate([arrays.row_dots(*unit_vectors[batch]) for batch in batches])
        - search.threshold
    )
    left, right = pairs[:, margins >= tolerance]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, np.append(left, right), copies[np.append(right, left)])
    roots = union_roots(np.arange(len(ids)), left, right)
    forest = pa.table({"id": ids, "other_id": ids[roots], "links": link_counts}).filter(
        link_counts > 0
    )
    left_ids, right_ids = ids[pairs[:, np.abs(margins) < tolerance]]
    return pa.concat_tables(
        [
            forest,
            pa.table(
                [left_ids, right_ids, pa.nulls(len(left_ids), pa.int64())],
                forest.column_names,
            ),
        ]
    )


def _verify_pairs(pairs: DataFrame, nodes: DataFrame, threshold: float) -> DataFrame:
    """Return the ``pairs`` whose exact cosine meets the threshold, in both directions, with their ``links`` counts."""
    endpoint_ids = pairs.select(F.explode(F.array("id", "other_id")).alias("id"))
    endpoint_ids = broadcast_if_small(
        endpoint_ids, endpoint_ids.count() * limits.ROW_OVERHEAD_BYTES
    )
    exact_vectors = materialize(
        nodes.select("id", "vector", "copies").join(endpoint_ids, "id", "left_semi")
    )

    @F.arrow_udf("double")
    def cosine_similarity(vectors: pa.Array, other_vectors: pa.Array) -> pa.Array:
        cosines = np.empty(len(vectors))
        for indices, unit_vectors in _group_by_dimension(vectors).values():
            cosines[indices] = arrays.row_dots(
                unit_vectors, _normalize(other_vectors.take(indices))
            )
        return pa.array(cosines)

    vector_pairs = lookup_join(
        lookup_join(pairs, exact_vectors, "id"),
        exact_vectors.toDF("other_id", "other_vector", "other_copies"),
        "other_id",
    )
    return vector_pairs.filter(
        cosine_similarity("vector", "other_vector") >= threshold
    ).selectExpr(
        "stack(2, id, other_id, other_copies, other_id, id, copies) AS (id, other_id, links)"
    )
