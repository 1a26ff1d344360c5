"""Tests that sweep search returns the same results as tiled search with less shuffling and computation."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from affinity import limits
from affinity.functions import arrays, envelopes, measures, sketches
from affinity.functions.leaders import TopKMatches
from affinity.functions.parties import QueryGroups
from affinity.operators import sweeps
from affinity.operators.hashed_pairs import find_approximate_pairs
from affinity.operators.search import top_matches
from affinity.operators.shortlists import approximate_matches
from affinity.runtime import materialize
from tests.support import spark_settings
from tests.test_footprint import ShuffleFileTracker

FORCE_SWEEP_SETTINGS = {limits.SEARCH_TILED_PAIRS.setting: 1}
SMALL_TILES = {limits.TILE_QUERIES.setting: 100, limits.TILE_CANDIDATES.setting: 200}


def vectors(spark, matrix, **columns):
    table = pa.table(
        {"id": np.arange(len(matrix)), "features": arrays.to_vectors(matrix), **columns}
    )
    return materialize(spark.createDataFrame(table).coalesce(2))


def make_edge_case_vectors(rng, count):
    """Generate coarsely rounded vectors with frequent ties, including duplicate, zero and near-zero vectors."""
    matrix = rng.normal(size=(count, 12)).round(0) * np.linspace(2, 0.25, 12)
    matrix[-40:], matrix[3:6], matrix[6:9] = 3 * matrix[0], 0, matrix[6:9] / 2**20
    return matrix


def rows(df):
    return sorted(map(tuple, df.collect()))


def test_sweep_applies_any_number_of_exclusions_per_query(spark):
    rng = np.random.default_rng(1)
    queries = make_edge_case_vectors(rng, 150)
    candidates = make_edge_case_vectors(rng, 500)
    is_excluded = rng.random((150, 500)) < 0.05
    is_excluded[1], is_excluded[2, 3:], is_excluded[0, -40:-20], is_excluded[4, :30] = (
        True,
        True,
        True,
        True,
    )
    excluded_pairs = [
        *map(tuple, np.argwhere(is_excluded).tolist()),
        (0, 470),
        (None, 1),
        (7, None),
        (999, 1),
    ]
    sweep_limits = {
        limits.SWEEP_CANDIDATES.setting: 300,
        limits.SWEEP_EXCLUSIONS.setting: 800,
    }
    with spark_settings(spark, FORCE_SWEEP_SETTINGS | SMALL_TILES | sweep_limits):
        excluded_df = spark.createDataFrame(excluded_pairs, "movie_id int, user_id int")
        actual = rows(
            top_matches(
                vectors(spark, queries),
                vectors(spark, candidates),
                10,
                measures.DOT,
                excluded=excluded_df,
            )
        )
    expected = []
    for query_id, vector in enumerate(queries):
        scores = measures.DOT.score(np.tile(vector, (len(candidates), 1)), candidates)
        top_ids = [
            match_id
            for match_id in np.argsort(-scores, kind="stable")
            if not is_excluded[query_id, match_id]
        ][:10]
        expected += [
            (query_id, rank, match_id, scores[match_id])
            for rank, match_id in enumerate(top_ids, 1)
        ]
    assert actual == expected


@pytest.mark.parametrize("rank", [1, 3, 50])
def test_ellipsoid_gives_upper_bound_on_member_scores(rank):
    rng = np.random.default_rng(rank)
    queries, candidates = (
        arrays.unit_rows(rng.normal(size=(300, rank))) for _ in range(2)
    )
    axes = envelopes.Frame.of(queries, candidates).axes
    projections = envelopes.project_onto_axes(queries, axes)
    for members in (
        candidates,
        candidates[:1],
        candidates[:2],
        candidates[[0, 0, 0]],
        candidates / 1e6,
        0 * candidates,
    ):
        ellipsoid = envelopes.fit_bounding_ellipsoid(
            envelopes.project_onto_axes(members, axes)
        ).astype(np.float32)
        [upper_bounds] = envelopes.reach(
            ellipsoid[None],
            envelopes.to_quadratic_features(projections),
            projections.shape[1],
        )
        assert (
            upper_bounds
            >= (queries @ members.T).max(axis=1)
            - measures.float32_tolerance(queries) / 2
        ).all()


def test_sweep_avoids_shuffling_vectors_per_tile(spark):
    rng = np.random.default_rng(2)
    results = []
    shuffle_sizes = []
    queries_df, candidates_df = (
        vectors(spark, rng.normal(size=(count, 50))) for count in (1500, 1200)
    )
    for strategy_settings in ({}, FORCE_SWEEP_SETTINGS):
        with spark_settings(spark, SMALL_TILES | strategy_settings):
            tracker, matches_df = ShuffleFileTracker(spark), top_matches(
                queries_df, candidates_df, 5, measures.DOT
            )
            results.append(rows(matches_df))
            shuffle_sizes.append(tracker.size())
    assert (
        results[1] == results[0]
        and shuffle_sizes[1] < 3 * (1500 + 1200) * 400 < shuffle_sizes[0] / 2
    )


def test_hashed_blocks_return_same_pairs_without_per_hash_replication(spark):
    matrix = np.random.default_rng(7).normal(size=(2000, 30))
    results = []
    shuffle_sizes = []
    matrix[-30:], matrix[:3] = matrix[5], 0
    vectors_df = vectors(spark, matrix)
    for block_size in (1, 700):
        with spark_settings(spark, {limits.HASHED_BLOCK_VECTORS.setting: block_size}):
            tracker, pairs_df = ShuffleFileTracker(spark), find_approximate_pairs(
                vectors_df, 0.6, 0.98
            )
            results.append(rows(pairs_df))
            shuffle_sizes.append(tracker.size())
    assert (
        results[1] == results[0] != []
        and shuffle_sizes[1] < 1.2 * matrix.nbytes < shuffle_sizes[0]
    )


@pytest.mark.parametrize("measure", [measures.SQUARED_DISTANCE, measures.DOT])
def test_approximate_sweep_returns_same_matches_without_per_cell_replication(
    spark, monkeypatch, measure
):
    vectors_df = vectors(spark, make_edge_case_vectors(np.random.default_rng(8), 600))
    expected = rows(
        approximate_matches(vectors_df, vectors_df, 5, measure, 0.8, skip_self=True)
    )
    monkeypatch.delattr("affinity.operators.shortlists._Cells.shortlist")
    with spark_settings(
        spark, FORCE_SWEEP_SETTINGS | {limits.SWEEP_CANDIDATES.setting: 400}
    ):
        assert (
            rows(
                approximate_matches(
                    vectors_df, vectors_df, 5, measure, 0.8, skip_self=True
                )
            )
            == expected
        )


def test_sweep_skips_self_matches_but_keeps_duplicate_vectors(spark):
    vectors_df = vectors(spark, make_edge_case_vectors(np.random.default_rng(3), 300))
    tiled_rows = rows(
        top_matches(vectors_df, vectors_df, 10, measures.COSINE, skip_self=True)
    )
    with spark_settings(spark, FORCE_SWEEP_SETTINGS | SMALL_TILES):
        assert (
            rows(
                top_matches(vectors_df, vectors_df, 10, measures.COSINE, skip_self=True)
            )
            == tiled_rows
        )


def test_sweep_applies_exclusions_and_threshold_to_duplicate_query_ids(spark):
    matrix = make_edge_case_vectors(np.random.default_rng(4), 300)
    indices = np.arange(300)
    queries_df = vectors(spark, matrix, id=indices // 3, label=indices)
    candidates_df = vectors(spark, matrix)
    options = {
        "excluded": spark.range(5000).selectExpr("id % 100", "pmod(hash(id), 300)"),
        "min_cosine": 0.6,
    }
    tiled_rows = rows(
        top_matches(queries_df, candidates_df, 5, measures.COSINE, **options)
    )
    with spark_settings(spark, FORCE_SWEEP_SETTINGS | SMALL_TILES):
        assert (
            rows(top_matches(queries_df, candidates_df, 5, measures.COSINE, **options))
            == tiled_rows
        )


def test_sweep_avoids_full_score_matrix_when_all_vectors_are_similar():
    matrix = 5 + np.random.default_rng(5).normal(size=(4000, 8))
    indices = np.arange(4000)
    tracemalloc.start()
    top_k = TopKMatches(matrix, 20, measures.COSINE, 0.6)
    top_k.meet(indices, matrix, np.empty((2, 0), np.int64), [(indices, indices)])
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(top_k.lists()[0]) == 4000 * 20 and peak_bytes < 20 << 20


def test_sweep_treats_equal_rounded_scores_as_ties(spark):
    rng = np.random.default_rng(6)
    candidates = (
        np.tile(rng.integers(-9, 9, (100, 4)), (3, 1))
        + rng.normal(size=(300, 4)) / 1e13
    )
    input_dfs = vectors(spark, rng.integers(-9, 9, (60, 4)) / 2), vectors(
        spark, candidates
    )
    tiled_rows = rows(top_matches(*input_dfs, 5, measures.ROUNDED_DOT))
    with spark_settings(spark, FORCE_SWEEP_SETTINGS | SMALL_TILES):
        assert rows(top_matches(*input_dfs, 5, measures.ROUNDED_DOT)) == tiled_rows


def run_grouped_sweep(queries, blocks, measure):
    """Scan the candidate blocks and return each query's top five match IDs and the total number of pairs compared."""
    axes = envelopes.Frame.of(queries, np.vstack(blocks)).axes
    top_k = TopKMatches(queries, 5, measure)
    query_groups = QueryGroups(
        envelopes.project_onto_axes(arrays.unit_rows(queries), axes), top_k
    )
    offset = 0
    num_compared = 0
    for block in blocks:
        projections = envelopes.project_onto_axes(top_k.embedded(block), axes)
        scale = np.linalg.norm(projections, axis=1).max()
        batches = list(
            query_groups.meetings((projections / scale).astype(np.float32), scale)
        )
        top_k.meet(
            offset + np.arange(len(block)), block, np.empty((2, 0), np.int64), batches
        )
        offset = offset + len(block)
        num_compared = num_compared + sum(
            len(query_idx) * len(candidate_idx) for query_idx, candidate_idx in batches
        )
    return top_k.lists()[2].reshape(-1, 5).tolist(), num_compared


def reference_top_five(queries, candidates, measure):
    scores = (
        measure.score(np.tile(vector, (len(candidates), 1)), candidates)
        for vector in queries
    )
    return [
        np.argsort(-query_scores, kind="stable")[:5].tolist() for query_scores in scores
    ]


@pytest.fixture
def stored_blocks(monkeypatch):
    """Capture the query and candidate blocks passed to the most recent sweep."""
    blocks, original_sweep = {}, sweeps.sweep

    def sweep_spy(queries_df, candidates_df, *args):
        for name, df in (("queries", queries_df), ("candidates", candidates_df)):
            blocks[name] = list(map(arrays.unbundle, df.toArrow()[name]))
        return original_sweep(queries_df, candidates_df, *args)

    monkeypatch.setattr(sweeps, "sweep", sweep_spy)
    return blocks


def test_query_groups_prune_most_candidates_without_losing_matches():
    rng = np.random.default_rng(9)
    stddevs = np.append(np.ones(4), np.full(12, 0.05))
    queries = rng.normal(size=(4000, 16)) * stddevs + 5 * np.eye(16)[0]
    candidates = rng.normal(size=(12_000, 16))
    actual, num_compared = run_grouped_sweep(
        queries, np.split(candidates, [300, 3000, 7000]), measures.DOT
    )
    assert actual[::20] == reference_top_five(queries[::20], candidates, measures.DOT)
    assert num_compared < len(queries) * len(candidates) / 10


@pytest.mark.parametrize("measure", [measures.DOT, measures.ROUNDED_DOT])
@pytest.mark.parametrize(
    "lengths", [(1, 1, 1, 1, 1), (1, 1, 64, 1, 4096), (4096, 1, 1, 64, 1)]
)
def test_query_groups_preserve_matches_when_candidate_norms_vary_widely(
    measure, lengths
):
    rng = np.random.default_rng(10)
    queries = make_edge_case_vectors(rng, 500)
    unscaled_blocks = np.split(make_edge_case_vectors(rng, 900), [3, 4, 300, 600])
    blocks = [scale * block for scale, block in zip(lengths, unscaled_blocks)]
    blocks[1] += 1
    assert run_grouped_sweep(queries, blocks, measure)[0] == reference_top_five(
        queries, np.vstack(blocks), measure
    )


def test_sweep_colocates_similar_queries_and_scans_best_candidates_first(
    spark, stored_blocks
):
    rng = np.random.default_rng(11)
    queries = rng.normal(size=(1600, 4))
    candidates = rng.normal(size=(2000, 4))
    queries[:, 0], candidates[-5:] = (
        np.tile([20, -20], 800),
        50 * np.eye(4)[0] + candidates[-5:],
    )
    with spark_settings(
        spark, FORCE_SWEEP_SETTINGS | SMALL_TILES | {limits.SWEEP_QUERIES.setting: 250}
    ):
        top_matches(
            vectors(spark, queries), vectors(spark, candidates), 5, measures.DOT
        )
    single_cluster_blocks = [
        block for block in stored_blocks["queries"] if len(set(block["id"] % 2)) == 1
    ]
    assert sum(len(block["id"]) for block in single_cluster_blocks) > 0.8 * len(queries)
    assert set(range(1995, 2000)) <= set(stored_blocks["candidates"][0]["id"])


def test_identical_queries_and_their_exclusions_are_partitioned_into_bounded_blocks(
    spark, stored_blocks
):
    queries = np.ones((600, 4))
    candidates = np.random.default_rng(12).normal(size=(400, 4))
    ranked_ids = np.argsort(-candidates.sum(axis=1)).tolist()
    excluded_pairs = [
        (query_id, match_id)
        for query_id in range(600)
        for match_id in ranked_ids[: query_id % 20]
    ]
    with spark_settings(
        spark,
        FORCE_SWEEP_SETTINGS | SMALL_TILES | {limits.SWEEP_EXCLUSIONS.setting: 1000},
    ):
        excluded_df = spark.createDataFrame(excluded_pairs, "id long, match_id long")
        actual = rows(
            top_matches(
                vectors(spark, queries),
                vectors(spark, candidates),
                1,
                measures.DOT,
                excluded=excluded_df,
            )
        )
    assert [row[2] for row in actual] == [
        ranked_ids[query_id % 20] for query_id in range(600)
    ]
    assert max(len(block["barred"]) for block in stored_blocks["queries"]) < 1.5 * 1000


def test_sweep_handles_all_queries_exceeding_exclusion_limit(spark):
    vectors_df = vectors(spark, np.arange(1.0, 301)[:, None])
    excluded_df = spark.range(40).selectExpr("id % 2", "299 - id div 2")
    with spark_settings(
        spark,
        FORCE_SWEEP_SETTINGS | SMALL_TILES | {limits.SWEEP_EXCLUSIONS.setting: 10},
    ):
        actual = rows(
            top_matches(
                vectors_df.filter("id < 2"),
                vectors_df,
                1,
                measures.DOT,
                excluded=excluded_df,
            )
        )
    assert actual == [(0, 1, 279, 280.0), (1, 1, 279, 560.0)]


def test_top_k_update_has_low_memory_overhead_on_large_inputs():
    rng = np.random.default_rng(13)
    queries, candidates = (
        5 + rng.normal(size=(count, 50)) for count in (60_000, 50_000)
    )
    top_k = TopKMatches(queries, 20, measures.COSINE, 0.6)
    tracemalloc.start()
    top_k.meet(
        np.arange(len(candidates)),
        candidates,
        np.empty((2, 0), np.int64),
        [(np.arange(len(queries)), np.arange(1))],
    )
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(top_k.lists()[0]) == len(queries) and peak_bytes < 40 << 20


def test_query_groups_also_prune_candidates_on_minor_axes():
    rng = np.random.default_rng(14)
    stddevs = np.repeat([1, 0.5, 0.01], [4, 16, 10])
    queries = rng.normal(size=(4000, 30)) * stddevs + 9 * np.eye(30)[0]
    candidates = rng.normal(size=(12_000, 30))
    actual, num_compared = run_grouped_sweep(
        queries, np.split(candidates, [300, 3000, 7000]), measures.DOT
    )
    assert actual[::20] == reference_top_five(queries[::20], candidates, measures.DOT)
    assert num_compared < len(queries) * len(candidates) / 20


@pytest.fixture
def blocks_read(spark, monkeypatch):
    """Return accumulators for the number of fully scanned candidate blocks and the number of sweep tasks."""
    block_count = spark.sparkContext.accumulator(0)
    task_count = spark.sparkContext.accumulator(0)
    original_sweep = sweeps.sweep

    def sweep_spy(queries_df, candidates_df, matcher_factory, search_spec):
        def counting_matcher_factory(query_block, top_k):
            original_meet = top_k.meet
            top_k.meet = lambda *args: (block_count.add(1), original_meet(*args))
            task_count.add(1)
            return matcher_factory(query_block, top_k)

        return original_sweep(
            queries_df, candidates_df, counting_matcher_factory, search_spec
        )

    monkeypatch.setattr(sweeps, "sweep", sweep_spy)
    return block_count, task_count


def test_sweep_stops_early_once_top_k_cannot_change(spark, blocks_read):
    rng, (block_count, task_count) = np.random.default_rng(15), blocks_read
    queries = rng.normal(size=(300, 12)) + 9 * np.eye(12)[0]
    candidates = rng.normal(size=(6000, 12))
    with spark_settings(spark, FORCE_SWEEP_SETTINGS | SMALL_TILES):
        actual = rows(
            top_matches(
                vectors(spark, queries), vectors(spark, candidates), 5, measures.DOT
            )
        )
    assert [row[2] for row in actual] == np.ravel(
        reference_top_five(queries, candidates, measures.DOT)
    ).tolist()
    assert 0 < block_count.value < 10 * task_count.value


@pytest.mark.parametrize("measure", [measures.DOT, measures.COSINE])
def test_sweep_keeps_scanning_while_any_top_k_can_change(spark, measure):
    rng = np.random.default_rng(16)
    queries = rng.normal(size=(200, 12)).round(0) + 9 * np.eye(12)[0]
    candidates = make_edge_case_vectors(rng, 5000)
    queries[0] = 0
    ranked_ids = {
        query_id: np.argsort(-candidates @ queries[query_id]).tolist()
        for query_id in (1, 2, 3)
    }
    excluded_pairs = [
        (query_id, match_id)
        for query_id, depth in ((1, 1500), (2, 4000), (3, 4997))
        for match_id in ranked_ids[query_id][:depth]
    ]
    input_dfs = (vectors(spark, queries), vectors(spark, candidates))
    excluded_df = spark.createDataFrame(excluded_pairs, "a long, b long")
    tiled_rows = rows(top_matches(*input_dfs, 5, measure, excluded=excluded_df))
    with spark_settings(spark, FORCE_SWEEP_SETTINGS | SMALL_TILES):
        assert (
            rows(top_matches(*input_dfs, 5, measure, excluded=excluded_df))
            == tiled_rows
        )


@pytest.mark.parametrize("rank", [1, 3, 50])
def test_sketch_does_not_prune_candidates_tied_with_threshold(rank):
    rng = np.random.default_rng(rank)
    indices = np.arange(1)
    for queries, candidates in rng.normal(size=(100, 2, 1, rank)):
        axes, top_k = envelopes.Frame.of(queries, candidates).axes, TopKMatches(
            queries, 1, measures.DOT
        )
        query_groups, scale = (
            QueryGroups(
                envelopes.project_onto_axes(arrays.unit_rows(queries), axes), top_k
            ),
            20.0,
        )
        top_k.meet(
            indices, candidates, np.empty((2, 0), np.int64), [(indices, indices)]
        )
        tied_sketch, worse_sketch = (
            sketches.quantize((candidates - delta * arrays.unit_rows(queries)) / scale)
            for delta in (0, 0.02)
        )
        may_improve = [
            query_groups.may_gain(sketch, scale, axes.astype(np.float32))
            for sketch in (tied_sketch, tied_sketch, worse_sketch)
        ]
        assert may_improve == [True, True, False]
