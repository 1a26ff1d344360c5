"""Tests for top-k, similarity, overlap and connected component searches against brute-force results."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from affinity.functions.measures import COSINE, DOT, SQUARED_DISTANCE, find_top_matches
from affinity.operators import overlap
from affinity.operators.components import connected_components
from affinity.operators.overlap import top_overlaps
from affinity.operators.ranking import number_rows
from affinity.operators.search import top_matches
from tests import brute_force
from tests.support import assert_same_rows

REFERENCE_SCORERS = {
    DOT: brute_force.dot,
    COSINE: brute_force.cosine,
    SQUARED_DISTANCE: brute_force.squared_distance,
}
GROUPED_VECTORS_SCHEMA = "id long, features array<double>, group string"

# Small integers produce many exact ties, duplicates and zero vectors.
matrices = arrays(
    float, st.tuples(st.integers(1, 12), st.just(3)), elements=st.integers(-2, 2)
)


@settings(deadline=None, database=None)
@given(
    matrices,
    matrices,
    st.integers(1, 5),
    st.sampled_from([DOT, SQUARED_DISTANCE]),
    st.randoms(),
)
def test_float32_prefilter_preserves_all_matches(
    queries, candidates, count, measure, rng
):
    pairs = list(np.ndindex(len(queries), len(candidates)))
    excluded_pairs = rng.sample(pairs, len(pairs) // 3)
    expected = [
        (query_id, candidate_id, score)
        for query_id, query_vector in enumerate(queries)
        for _, candidate_id, score in brute_force.top_k(
            {
                candidate_id: REFERENCE_SCORERS[measure](query_vector, candidate_vector)
                for candidate_id, candidate_vector in enumerate(candidates)
                if (query_id, candidate_id) not in excluded_pairs
            },
            count,
            lowest=not measure.higher_is_better,
        )
    ]
    chunks = find_top_matches(
        queries,
        candidates,
        count,
        measure,
        np.array(excluded_pairs, int).reshape(-1, 2).T,
    )
    assert [match for chunk in chunks for match in zip(*chunk)] == expected


def test_ranking_resolves_differences_below_float32_precision():
    candidates = (
        np.ones((600, 4)) + np.random.default_rng(1).permutation(600)[:, None] * 1e-12
    )
    [matches] = find_top_matches(np.ones((1, 4)), candidates, 3, DOT)
    assert matches.candidate.tolist() == np.argsort(-candidates[:, 0])[:3].tolist()


@pytest.mark.parametrize(
    "measure", REFERENCE_SCORERS, ids=["dot", "cosine", "distance"]
)
def test_skewed_group_search_matches_brute_force(spark, cluster_like, measure):
    rng = random.Random(5)
    rows = [
        (key, [float(rng.randint(-1, 2)) for _ in range(3)], rng.choice("aaaabc"))
        for key in range(90)
    ]
    excluded_pairs = [(3, other_key) for other_key in range(88)] * 2 + [
        (key, 5) for key in range(0, 99, 2)
    ]
    valid_rows = [
        (key, np.array(vector), group)
        for key, vector, group in rows
        if any(vector) or measure != COSINE
    ]
    expected = [
        (key, *match)
        for key, vector, group in valid_rows
        for match in brute_force.top_k(
            {
                other_key: REFERENCE_SCORERS[measure](vector, other_vector)
                for other_key, other_vector, other_group in valid_rows
                if other_group == group
                and other_key != key
                and (key, other_key) not in excluded_pairs
            },
            4,
            lowest=not measure.higher_is_better,
        )
    ]
    vectors_df = spark.createDataFrame(rows, GROUPED_VECTORS_SCHEMA)
    excluded_df = spark.createDataFrame(excluded_pairs, "id long, match_id long")
    assert_same_rows(
        top_matches(
            vectors_df, vectors_df, 4, measure, excluded=excluded_df, skip_self=True
        ).collect(),
        expected,
    )


def reference_overlaps(memberships, count):
    owners, items = map(np.array, zip(*memberships))
    incidence_matrix = np.zeros((owners.max() + 1, items.max() + 1), int)
    incidence_matrix[owners, items] = 1
    return [
        (owner, *match)
        for owner, counts in enumerate((incidence_matrix @ incidence_matrix.T).tolist())
        for match in brute_force.top_k(
            {other: n for other, n in enumerate(counts) if n and other != owner}, count
        )
    ]


def make_skewed_memberships(num_owners, num_hot_items):
    """Generate (owner, item) pairs where each owner has all but at most two hot items, plus two long-tail items."""
    rng = random.Random(num_hot_items)
    memberships = set()
    for owner in range(num_owners):
        items = [
            *rng.sample(range(num_hot_items), num_hot_items - rng.randint(0, 2)),
            *rng.sample(range(num_hot_items, num_hot_items + num_owners), 2),
        ]
        memberships |= {(owner, item) for item in items}
    return sorted(memberships)


def test_overlaps_with_hot_item_and_hot_owner(spark, either_route):
    rng = random.Random(2)
    memberships = {(owner, 0) for owner in range(70)} | {
        (33, item) for item in range(60)
    }
    memberships |= {
        (rng.randrange(90), min(rng.randrange(60), rng.randrange(60)))
        for _ in range(200)
    }
    memberships_df = spark.createDataFrame(
        sorted(memberships), "owner long, thing long"
    )
    assert_same_rows(
        top_overlaps(memberships_df, 3).collect(), reference_overlaps(memberships, 3)
    )


@pytest.mark.parametrize("hits", [2, 5, 20, 70])
def test_overlaps_with_many_hot_items(spark, hits):
    memberships = make_skewed_memberships(300, hits)
    memberships_df = spark.createDataFrame(memberships, "owner long, thing long")
    assert_same_rows(
        top_overlaps(memberships_df, 3).collect(), reference_overlaps(memberships, 3)
    )


@pytest.mark.parametrize("hits", [2, 5, 20])
def test_compared_pairs_scale_linearly_with_hot_item_owners(monkeypatch, hits):
    def count_compared_pairs(num_owners, original_paired=overlap._paired):
        pair_counts = []
        monkeypatch.setattr(
            overlap,
            "_paired",
            lambda *args: pair_counts.append(np.broadcast(*args).size)
            or original_paired(*args),
        )
        tile = pa.Table.from_pylist(
            [
                {"owner": owner, "item": item, "is_cut": False}
                for owner, item in make_skewed_memberships(num_owners, hits)
            ]
        )
        overlap._count_shared_items(tile, tile, 11)
        return sum(pair_counts)

    assert count_compared_pairs(16_000) < 2.2 * count_compared_pairs(8000)


def test_long_chains_and_star_graphs_each_form_one_component(spark, either_route):
    chain = random.Random(4).sample(range(10**6), 60)
    components = [set(chain), set(range(-40, 0)), {2**62, 2**63 - 1}]
    edges = [
        *zip(chain, chain[1:]),
        *((-1, leaf) for leaf in range(-40, -1)),
        tuple(components[2]),
    ]
    labels = dict(
        connected_components(
            spark.createDataFrame(edges, "id long, other_id long")
        ).collect()
    )
    assert labels.keys() == set().union(*components)
    assert [len({labels[node] for node in component}) for component in components] == [
        1,
        1,
        1,
    ]
    assert len(set(labels.values())) == 3


def test_number_rows_ranks_groups_across_partitions(spark):
    scores_df = spark.range(3000, numPartitions=5).selectExpr(
        "least(id % 7, 2) AS team", "hash(id) AS score"
    )
    numbered_pdf = number_rows(scores_df, ["team"], ["score"]).toPandas()
    assert (numbered_pdf.position == numbered_pdf.groupby("team").score.rank()).all()
