"""Test that collision counting matches brute force at the target recall and never links pairs below the threshold."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from affinity.functions.arrays import unit_rows
from affinity.llm.embedding_dedup import find_near_duplicate_vectors
from affinity.llm.jobs import group_similar_embeddings
from affinity.llm.projections import CollisionSearch
from tests.llm.brute_force import min_per_component
from tests.llm.samples import with_conflicting_columns

NEAR_PERFECT_RECALL = 1 - 1e-7


def table(ids, vectors, value_type=pa.float64()):
    embeddings = pa.array(
        [None if vector is None else list(vector) for vector in vectors],
        pa.list_(value_type),
    )
    return pa.table({"vec_id": pa.array(ids, pa.int64()), "embedding": embeddings})


def random_vectors_at_cosine(unit_vectors, cosine, rng):
    """Return a random vector with exactly the given cosine similarity to each unit vector."""
    noise = rng.normal(size=unit_vectors.shape)
    orthogonal = unit_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def reference_dedup(ids, vectors):
    unit_vectors = unit_rows(np.array(vectors, np.float64))
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = min_per_component(adjacency, ids)
    return sorted(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            component_ids,
            [a == b for a, b in zip(ids, component_ids)],
        )
    )


def test_collision_counts_match_query_centred_windows():
    search = CollisionSearch.calibrated(0.95, 0.99, 32, cells=1, seed=0)
    unit_vectors = unit_rows(np.random.default_rng(0).normal(size=(256, 48)))
    projections = search._project(unit_vectors, 32, stream=1)
    counts = search.collisions(unit_vectors[:90], unit_vectors)
    assert (
        counts
        == (abs(projections[:90, None] - projections) <= search.half_window).sum(axis=2)
    ).all()
    assert (counts >= search.min_collisions).sum() <= 90 + 5


def test_meets_target_recall_at_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    originals = unit_rows(rng.normal(size=(1500, 64)))
    cosines = np.repeat([[0.9501], [0.9499]], [1000, 500], axis=0)
    vectors = np.vstack([originals, random_vectors_at_cosine(originals, cosines, rng)])
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(table(range(3000), vectors)), recall=0.98, cell_size=100
    )
    link_counts = np.array([row.n_links for row in sorted(result_df.collect())])
    assert 0.97 <= link_counts[:1000].mean() <= 1 and not link_counts[1000:1500].any()
    assert (link_counts[:1500] == link_counts[1500:]).all()


def test_pairs_within_sketch_error_of_threshold_are_verified_exactly(
    spark, either_route
):
    rng = np.random.default_rng(4)
    originals = unit_rows(rng.normal(size=(100, 64)))
    neighbours = random_vectors_at_cosine(
        originals, 0.95 + np.repeat([[1e-10], [-1e-10]], 50, axis=0), rng
    )
    vectors = np.vstack([originals, neighbours, originals[::3]])
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(table(range(len(vectors)), vectors)),
        recall=NEAR_PERFECT_RECALL,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_dedup(
        range(len(vectors)), vectors
    )


def test_dense_clusters_duplicates_and_chains_match_brute_force(spark, either_route):
    rng = np.random.default_rng(2)
    base_vectors = unit_rows(rng.normal(size=(300, 32)))
    cluster = random_vectors_at_cosine(
        np.tile(base_vectors[0], (260, 1)), 1 - 0.06 * rng.random((260, 1)) ** 3, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(30):
        chain.append(random_vectors_at_cosine(chain[-1], 0.96, rng))
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:20],
            3 * cluster[:5],
            *chain,
            np.tile(base_vectors[2], (100, 1)),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    result_df = find_near_duplicate_vectors(
        spark.createDataFrame(table(ids, vectors)),
        recall=NEAR_PERFECT_RECALL,
        cell_size=50,
    )
    assert sorted(map(tuple, result_df.collect())) == reference_dedup(ids, vectors)


def test_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ]
    rows = [
        *(
            (vec_id, vector, 0, vec_id, True)
            for vec_id, vector in enumerate(invalid_vectors)
        ),
        (10, [1e300, 1e300], 4, 10, True),
        (11, [1e-300, 1e-300], 4, 10, False),
        (12, [1.0, 1.1], 4, 10, False),
        (12, [1.0, 1.1], 4, 10, False),
        (None, [1.0, 1.0], 4, 10, False),
        (13, [-1.0, -1.0], 0, 13, True),
        (14, [1.0, 1.0, 0.0], 1, 14, True),
        (15, [1.0, 1.0, -0.0], 1, 14, False),
        (16, [1.0], 0, 16, True),
        (None, [1.0] * 5000, 0, None, True),
    ]
    ids, vectors, *_ = zip(*rows)
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(spark.createDataFrame(table(ids, vectors)))
    )
    assert Counter(map(tuple, result_df.collect())) == Counter(
        (row[0], *row[2:]) for row in rows
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(spark.createDataFrame(table([], []))).collect()
        == []
    )


def test_job_reads_single_precision_vectors(spark, tmp_path):
    rng = np.random.default_rng(3)
    originals = unit_rows(rng.normal(size=(100, 64)))
    vectors = np.vstack(
        [originals, random_vectors_at_cosine(originals[:30], 0.995, rng)]
    ).astype(np.float32)
    pq.write_table(
        table(range(130), vectors, pa.float32()), tmp_path / "embeddings.parquet"
    )
    assert sorted(
        map(tuple, group_similar_embeddings(spark, tmp_path).collect())
    ) == reference_dedup(range(130), vectors)
