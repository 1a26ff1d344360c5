"""Test that the shuffle is uniform, produces exactly balanced shards and runs entirely in the JVM."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity.llm.jobs import shard_documents
from affinity.llm.sharding import build_communication_matrix, shuffle_into_shards
from affinity.llm.urns import hypergeometric
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    stored,
    with_conflicting_columns,
)


def assert_balanced_and_contiguous(rows, num_shards):
    sizes = [sum(row.shard == shard for row in rows) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1
    expected_positions = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert [(row.shard, row.slot) for row in rows] == expected_positions


def assert_chi_square_in_range(observed, expected, dof):
    """Assert that Pearson's chi-square is within four standard deviations of its mean (no over- or underdispersion)."""
    assert abs(((observed - expected) ** 2 / expected).sum() - dof) < 4 * math.sqrt(
        2 * dof
    )


@pytest.mark.parametrize(
    "balls, good, draws",
    [(20, 7, 12), (10, 8, 7), (1000, 400, 100), (10**12, 3 * 10**11, 9)],
)
def test_samples_follow_hypergeometric_distribution(spark, balls, good, draws):
    grouped_samples = spark.range(20_000).groupBy(
        hypergeometric(*map(F.lit, (balls, good, draws)), F.col("id")).alias("good")
    )
    counts = dict(grouped_samples.count().collect())
    pmf = [
        math.comb(good, n)
        * math.comb(balls - good, draws - n)
        / math.comb(balls, draws)
        for n in range(draws + 1)
    ]
    assert all(pmf[n] > 0 for n in counts)
    likely_values = [n for n, probability in enumerate(pmf) if probability > 3e-4]
    assert_chi_square_in_range(
        np.array([counts.get(n, 0) for n in likely_values]),
        20_000 * np.array(pmf)[likely_values],
        len(likely_values) - 1,
    )


@pytest.mark.parametrize("scale", [1, 10**6])
def test_communication_matrix_has_exact_marginals_and_random_cells(spark, scale):
    sizes = [scale * size for size in (9000, 0, 300, 700, 1500, 400, 4000)]
    num_lanes = 13
    matrix = np.zeros((len(sizes), num_lanes))
    for cell in build_communication_matrix(spark, sizes, num_lanes, seed=3).collect():
        matrix[cell.origin, cell.lane] = cell.stop - cell.start
    assert matrix.sum(axis=1).tolist() == sizes and np.ptp(matrix.sum(axis=0)) <= 1
    non_empty = np.flatnonzero(sizes)
    assert_chi_square_in_range(
        matrix[non_empty],
        np.array(sizes)[non_empty, None] / num_lanes,
        (len(non_empty) - 1) * (num_lanes - 1),
    )


def test_output_order_is_independent_of_input_order(spark, either_route):
    rows = shuffle_into_shards(spark.range(10_000, numPartitions=11), 3).collect()
    assert_balanced_and_contiguous(rows, 3)
    shuffled_ids = np.array([row.id for row in rows])
    assert sorted(shuffled_ids) == list(range(10_000))
    assert_chi_square_in_range(
        np.histogram2d(np.arange(10_000), shuffled_ids, bins=20)[0], 25, 19 * 19
    )
    assert_chi_square_in_range(
        np.histogram2d(np.roll(shuffled_ids, 1), shuffled_ids, bins=20)[0], 25, 19 * 19
    )


def test_shuffle_is_deterministic_per_seed(spark):
    first, same_seed, different_seed = (
        shuffle_into_shards(spark.range(50), 4, seed).collect() for seed in (1, 1, 2)
    )
    assert first == same_seed != different_seed


@pytest.mark.parametrize("shards", [1, 5, 60])
def test_edge_case_rows(spark, shards):
    sharded_df = shuffle_into_shards(
        with_conflicting_columns(documents(spark, make_edge_case_rows())), shards
    )
    rows = sharded_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    assert_balanced_and_contiguous(rows, shards)
    assert_columns_preserved(sharded_df, ["shard", "slot"])


def test_empty_table(spark):
    assert shuffle_into_shards(documents(spark, []), 4).collect() == []


def test_job_shuffles_once_without_python_udfs(spark, small_dir):
    sharded_df = shard_documents(spark, small_dir)
    plan = sharded_df._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bExchange", plan)) == 1 and not re.search(
        "Python|Pandas|Arrow", plan
    )
    rows = sharded_df.collect()
    assert_balanced_and_contiguous(rows, 16)
    texts = {
        row["doc_id"]: row["text"].encode() for row in stored(small_dir, "documents")
    }
    assert {row.doc_id: row[1:4] for row in rows} == {
        k: (len(t) + 1, zlib.crc32(t), "rows") for k, t in texts.items()
    }
