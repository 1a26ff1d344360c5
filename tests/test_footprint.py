"""Tests for the disk, shuffle and memory usage that limits each job's input size."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import measures
from affinity.model import Model
from affinity.operators import search
from affinity.operators.scoring import predict
from affinity.plans import evaluation
from affinity.runtime import materialize
from tests import datasets
from tests.support import spark_settings

NO_BROADCASTS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    limits.BROADCAST_BYTES.setting: 1,
}


class ShuffleFileTracker:
    """Track shuffle files that were written after this tracker was created and are still on disk."""

    def __init__(self, spark):
        local_dirs = (
            spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
        )
        self._folders = list(map(Path, local_dirs))
        self._earlier = self._files()

    def size(self):
        return sum(file.stat().st_size for file in self._files() - self._earlier)

    def _files(self):
        return {
            file for folder in self._folders for file in folder.glob("*/shuffle_*.data")
        }


def all_pairs(spark, num_users, num_movies):
    columns = (
        f"id div {num_movies} AS user_id",
        f"id % {num_movies} AS movie_id",
        "5 * rand(1) AS rating",
    )
    return materialize(
        spark.range(num_users * num_movies, numPartitions=2).selectExpr(*columns)
    )


def random_vectors(spark, id_col, count, rank=50):
    features = F.array(*map(F.rand, range(rank))).alias("features")
    return materialize(
        spark.range(count, numPartitions=1).select(F.col("id").alias(id_col), features)
    )


def test_predict_does_not_shuffle_a_vector_per_rating(spark):
    model = Model(
        random_vectors(spark, "user_id", 2000), random_vectors(spark, "movie_id", 20)
    )
    with spark_settings(spark, NO_BROADCASTS):
        count_df = predict(all_pairs(spark, 2000, 20), model).agg(F.count("prediction"))
        tracker = ShuffleFileTracker(spark)
        assert count_df.collect() == [(40_000,)]
    assert tracker.size() < 40_000 * 60


@pytest.mark.parametrize(
    "measure", [measures.DOT, measures.COSINE, measures.SQUARED_DISTANCE]
)
def test_similar_query_directions_prune_most_candidates_without_losing_matches(
    monkeypatch, measure
):
    rng = np.random.default_rng(6)
    comparison_counts = []
    original_matmul = np.matmul
    queries = 1 + rng.normal(size=(2048, 6)) / 10
    candidates = rng.normal(size=(20_000, 6)).round(1)
    queries[:20] = rng.normal(size=(20, 6))
    queries[20:23] *= measure is measures.COSINE
    candidates[-5000:] = candidates[:5000]
    excluded_pairs = np.stack([np.full(19_998, 30), np.arange(2, 20_000)])
    monkeypatch.setattr(
        np,
        "matmul",
        lambda *args, out: comparison_counts.append(out.size)
        or original_matmul(*args, out=out),
    )
    query_idx, candidate_idx, _ = map(
        np.concatenate,
        zip(
            *measures.find_top_matches(queries, candidates, 5, measure, excluded_pairs)
        ),
    )
    assert sum(comparison_counts) < len(queries) * len(candidates) / 2
    for row in [*range(40), *range(40, len(queries), 16)]:
        scores = measure.score(np.tile(queries[row], (len(candidates), 1)), candidates)[
            : 2 if row == 30 else None
        ]
        expected = np.argsort(
            -scores if measure.higher_is_better else scores, kind="stable"
        )[:5]
        assert candidate_idx[query_idx == row].tolist() == expected.tolist()


def test_error_by_segment_adds_little_shuffle_over_overall_rmse(spark, tmp_path):
    rng = np.random.default_rng(2)
    vectors = list(enumerate(rng.random((200, 2)).tolist()))
    ratings = [
        (*pair, rating, 0) for pair, rating in np.ndenumerate(rng.random((200, 200)))
    ]
    tables = datasets.make_edge_case_tables() | {
        "ratings": ratings,
        "user_factors": vectors,
        "movie_factors": vectors,
    }
    data_dir = datasets.write_tables(tmp_path, **tables)
    shuffle_sizes = []
    with spark_settings(spark, NO_BROADCASTS):
        for job in (evaluation.stored_model_rmse, evaluation.model_error_by_segment):
            errors_df, tracker = job(spark, data_dir), ShuffleFileTracker(spark)
            errors_df.collect()
            shuffle_sizes.append(tracker.size())
    assert shuffle_sizes[1] < 1.3 * shuffle_sizes[0]
