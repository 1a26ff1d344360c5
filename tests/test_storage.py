"""Tests for atomic, idempotent writes and output conflict detection."""

import pytest
from pyspark.ml.recommendation import ALS
from pyspark.mllib import recommendation as rdd_recommendation
from affinity.plans.evaluation import stored_model_rmse
from affinity.plans.similar_movies import similar_movies_export
from affinity.sources.models import load_model
from affinity.sources.storage import (
    ConflictingOutput,
    DatedOutputs,
    Folder,
    IncompleteOutput,
    publish_table,
)
from tests.brute_force import split_vectors_by_side
from tests.support import file_mtimes

ROW_SCHEMA = "key long, value long"


def stop():
    raise InterruptedError


def test_interrupted_write_publishes_no_partial_output(spark, tmp_path):
    folder = Folder(spark, tmp_path / "numbers")

    def write_then_interrupt(staging_folder):
        spark.range(2).write.parquet(staging_folder.path)
        stop()

    with pytest.raises(InterruptedError):
        folder.publish(write_then_interrupt)
    assert not folder.exists()
    assert publish_table(folder, lambda: spark.range(5)).count() == 5
    assert publish_table(folder, stop).count() == 5


def test_publish_does_not_overwrite_unrelated_folder(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    original_mtimes = file_mtimes(tmp_path)
    with pytest.raises(IncompleteOutput, match="in the way"):
        publish_table(Folder(spark, tmp_path), lambda: spark.range(1))
    assert file_mtimes(tmp_path) == original_mtimes


@pytest.mark.parametrize("run_date", ["", "../up", "2017/04", "*"])
def test_rejects_path_unsafe_run_date(spark, tmp_path, run_date):
    with pytest.raises(ValueError, match="run date"):
        DatedOutputs(spark, str(tmp_path), run_date)


def test_loads_spark_ml_and_mllib_models(spark, tmp_path):
    ratings_df = spark.createDataFrame(
        [(1, 7, 4.0), (2, 7, 2.0), (2, 8, 5.0)], "user int, item int, rating double"
    )
    ml_model = ALS(rank=3, maxIter=1, numUserBlocks=1, numItemBlocks=1).fit(ratings_df)
    ml_model.save(f"{tmp_path}/new")
    mllib_model = rdd_recommendation.ALS.train(
        ratings_df, rank=3, iterations=1, blocks=1
    )
    mllib_model.save(spark.sparkContext, f"{tmp_path}/old")
    predictions = {
        "new": ml_model.transform(ratings_df.filter("item = 8")).first().prediction,
        "old": mllib_model.predict(2, 8),
    }
    for name, prediction in predictions.items():
        model = load_model(spark, f"{tmp_path}/{name}")
        user_factors, movie_factors = split_vectors_by_side(model.vectors().collect())
        assert (model.rank, set(user_factors), set(movie_factors)) == (
            3,
            {1, 2},
            {7, 8},
        )
        assert user_factors[2] @ movie_factors[8] == pytest.approx(prediction, rel=1e-5)


def test_similar_movies_are_exported_once_per_date(spark, odd_dir, tmp_path):
    for _ in range(2):
        exported_rows = similar_movies_export(
            spark, odd_dir, "20170401", out_dir=str(tmp_path)
        ).collect()
    part_files = (tmp_path / "allSimilarity_20170401").glob("part-*")
    records = [
        line.split(",")
        for part_file in part_files
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(
        (int(movie_id), int(match_id), float(score))
        for movie_id, match_id, score in records
    ) == sorted(set(exported_rows))
    with pytest.raises(ConflictingOutput, match="0.6.*0.9"):
        similar_movies_export(
            spark, odd_dir, "20170401", out_dir=str(tmp_path), min_similarity=0.9
        )


@pytest.fixture
def rows(spark):
    """Return a factory that turns (key, value) pairs into a callback that builds a table version."""
    return lambda *pairs: lambda: spark.createDataFrame(pairs, ROW_SCHEMA).coalesce(1)
