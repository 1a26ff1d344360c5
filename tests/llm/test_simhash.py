"""Test that SimHash fingerprints and near-duplicate groups match a brute-force reference."""

import string
from collections import Counter

import numpy as np
import pytest
import xxhash

from affinity.llm import vantage_trees
from affinity.llm.jobs import group_similar_texts
from affinity.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from affinity.llm.vantage_trees import (
    Region,
    find_close_pairs,
    distances,
    build_shard_tree,
    build_pair_partitions,
    route,
)
from tests.llm.brute_force import min_per_component
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)


def reference_simhash(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_groups(rows):
    fingerprints = np.array([reference_simhash(row[1]) for row in rows], np.uint64)
    ids = [row[0] for row in rows]
    return list(
        zip(
            ids,
            fingerprints.tolist(),
            min_per_component(distances(fingerprints[:, None], fingerprints) <= 3, ids),
        )
    )


def make_fingerprints(size):
    """Generate `size` random fingerprints plus `size` clustered within a few bits of five of them, then deduplicate."""
    rng = np.random.default_rng(size)
    uniform = rng.integers(2**64, size=size, dtype=np.uint64)
    bit_flips = np.uint64(1) << rng.integers(64, size=(3, size), dtype=np.uint64)
    return np.unique(
        np.append(
            uniform, rng.choice(uniform[:5], size) ^ np.bitwise_xor.reduce(bit_flips)
        )
    )


def make_near_duplicates():
    words = generate_text(400, 7).split(" ")
    return [
        (1000 + n, " ".join([*words[:n], "edited", *words[n + 1 :]]), "copies")
        for n in range(0, 360, 3)
    ]


def shard_fingerprints(fingerprints, num_shards, partition):
    regions = [
        region
        for _, region in route(
            build_shard_tree(fingerprints[::9], range(num_shards), partition),
            fingerprints,
        )
    ]
    assert (
        sorted(np.concatenate([region.residents for region in regions]))
        == fingerprints.tolist()
    )
    return regions


def assert_all_pairs_once(fingerprints, max_distance, num_shards):
    searches = [
        find_close_pairs(region, partition)
        for partition in build_pair_partitions(max_distance)
        for region in shard_fingerprints(fingerprints, num_shards, partition)
    ]
    actual = [
        sorted(pair) for search in searches for batch in search for pair in zip(*batch)
    ]
    assert (
        sorted(actual)
        == fingerprints[
            np.argwhere(
                np.triu(
                    distances(fingerprints[:, None], fingerprints) <= max_distance, 1
                )
            )
        ].tolist()
    )


@pytest.fixture
def comparisons(monkeypatch):
    """Return a function that counts the distance computations needed to search `size` random fingerprints."""

    def count_comparisons(size):
        batch_sizes = []

        def distances_spy(left, right):
            batch_sizes.append(np.broadcast(left, right).size)
            return distances(left, right)

        monkeypatch.setattr(vantage_trees, "distances", distances_spy)
        fingerprints = np.random.default_rng(0).integers(
            2**64, size=size, dtype=np.uint64
        )
        assert not [
            batch
            for partition in build_pair_partitions(3)
            for batch in find_close_pairs(
                Region(fingerprints, fingerprints[:0]), partition
            )
        ]
        return sum(batch_sizes)

    return count_comparisons


@pytest.mark.parametrize("reach", [0, 1, 2, 3, 6])
@pytest.mark.parametrize("shards", [1, 7, 64])
def test_shards_find_every_close_pair_exactly_once(reach, shards):
    assert_all_pairs_once(make_fingerprints(1200), reach, shards)


@pytest.mark.parametrize("reach", [31, 63, 64])
def test_large_hamming_distance_thresholds(reach):
    assert_all_pairs_once(make_fingerprints(150), reach, 2)


@pytest.mark.parametrize("shift", [0, 32])
def test_fingerprints_sharing_one_half_do_not_skew_shards(shift):
    fingerprints = np.unique(
        np.random.default_rng(0).integers(2**20, size=3000, dtype=np.uint64)
    ) << np.uint64(shift)
    assert_all_pairs_once(fingerprints, 3, 10)
    assert (
        max(
            len(region.residents)
            for partition in build_pair_partitions(3)
            for region in shard_fingerprints(fingerprints, 10, partition)
        )
        < 600
    )


def test_triangle_inequality_prunes_most_comparisons(comparisons):
    assert comparisons(40_000) < 0.07 * 40_000**2 / 2


def test_comparisons_scale_subquadratically(comparisons):
    assert comparisons(320_000) < 16**1.4 * comparisons(20_000)


def test_groups_edge_case_rows_and_large_cluster(spark, either_route):
    rows = make_edge_case_rows() + make_near_duplicates()
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), shard_size=4
    ).collect()
    assert Counter(
        (doc_id, fingerprint % 2**64, group) for doc_id, fingerprint, group in actual
    ) == Counter(reference_groups(rows))
    assert len({row.fingerprint for row in actual if row.component_id == 1000}) > 10


@pytest.mark.parametrize("repeats", [1, 3])
def test_deduplication_keeps_one_row_per_group(spark, repeats, either_route):
    first, second, third, fourth = (generate_text(50, seed) for seed in range(4))
    expected = [
        (1, first, "a"),
        (1, second, "a"),
        (4, None, "a"),
        (None, third, "a"),
        (9, fourth, None),
    ]
    duplicates = [
        (2, first.upper().replace("É", "é").replace("Ä", "ä"), "b"),
        (5, "", "b"),
        (None, fourth, "b"),
    ]
    df = with_conflicting_columns(documents(spark, (expected + duplicates) * repeats))
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert Counter(row[:3] for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_table(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_job_groups_all_documents(spark, small_dir):
    expected = reference_groups(
        [(row["doc_id"], row["text"]) for row in stored(small_dir, "documents")]
    )
    actual = sorted(map(tuple, group_similar_texts(spark, small_dir).collect()))
    assert actual == [
        (doc_id, f"{fingerprint:016x}", group)
        for doc_id, fingerprint, group in sorted(expected)
    ]
