"""Tests for physical plan properties that matter on a large cluster."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from affinity import limits
from affinity.operators.joins import lookup_join
from affinity.operators.ranking import top_n_per_group
from affinity.operators.ratings import mean_per_pair, with_train_test_split
from affinity.operators.scoring import compute_model_error, predict
from affinity.operators.tiles import build_rectangular_grid
from affinity.plans import friends, rating_stats
from affinity.runtime import CHECKPOINT_SETTING, materialize, get_shared_folder
from affinity.sources.storage import Folder, publish_table
from affinity.sources.tables import Tables
from tests.support import assert_same_rows, file_mtimes, spark_settings

JIT_METHOD_SIZE_LIMIT = 8000
SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.shuffle.partitions": 40,
}


def get_physical_plan(df):
    with spark_settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": 1000}):
        return df._jdf.queryExecution().executedPlan().toString()


def get_final_adaptive_plan(df):
    """Execute the query and return its final AQE plan. Assumes the query has no subqueries."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def hot_pairs(spark):
    """Return skewed ratings in which one movie accounts for a third of the rows."""
    movie_id_expr = "if(id % 3 = 0, 1, id % 5000) AS movie_id"
    return spark.range(60_000, numPartitions=8).selectExpr(
        "id AS user_id", movie_id_expr, "rand(1) AS rating"
    )


def test_friend_filters_are_pushed_down(spark, medium_dir):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: \[(.*?)\]",
            get_physical_plan(friends.friend_suggestions(spark, medium_dir)),
        )
    )
    for predicate in (
        "EqualTo(movie_id,1)",
        "GreaterThanOrEqual(rating,5.0)",
        "EqualTo(occupation,programmer)",
    ):
        assert predicate in pushed_filters


def test_rating_totals_prune_unused_columns(spark, small_dir):
    read_schemas = re.findall(
        r"ReadSchema: (\S+)",
        get_final_adaptive_plan(rating_stats.movie_rating_totals(spark, small_dir)),
    )
    assert set(read_schemas) == {
        "struct<user_id:bigint,movie_id:bigint,rating:double>",
        "struct<movie_id:bigint,title:string>",
    }


@pytest.mark.parametrize(
    "job",
    [
        rating_stats.rating_counts,
        rating_stats.rating_integrity_audit,
        rating_stats.approx_distinct_counts,
    ],
)
def test_ratings_are_scanned_once(spark, small_dir, job):
    assert get_final_adaptive_plan(job(spark, small_dir)).count("ratings.parquet") == 1


def test_prediction_codegen_stays_below_jit_method_size_limit(
    spark, small_dir, either_route
):
    tables = Tables(spark, small_dir)
    pairs_df = mean_per_pair(tables.ratings)
    model = tables.model
    for scored_df in (predict(pairs_df, model), compute_model_error(pairs_df, model)):
        with spark_settings(spark, {"spark.sql.adaptive.enabled": False}):
            codegen_output = spark._jvm.PythonSQLUtils.explainString(
                scored_df._jdf.queryExecution(), "codegen"
            )
        assert re.search(
            r"\*\([0-9]+\) Project .*user_features#[0-9]+\[49\]", codegen_output
        )
        method_sizes = map(
            int, re.findall(r"maxMethodCodeSize:(-?[0-9]+)", codegen_output)
        )
        assert all(0 < size < JIT_METHOD_SIZE_LIMIT for size in method_sizes)


def test_skew_join_is_optimized_between_aggregations_on_join_key(spark, hot_pairs):
    means_df = hot_pairs.groupBy("movie_id").agg(F.avg("rating").alias("mean"))
    deviations_df = (
        lookup_join(hot_pairs, means_df, "movie_id")
        .groupBy("movie_id")
        .agg(F.max(F.col("rating") - F.col("mean")))
    )
    with spark_settings(spark, SMALL_PARTITIONS):
        assert "skew=true" in get_final_adaptive_plan(deviations_df)


def test_top_n_limits_skewed_group_before_shuffle(hot_pairs):
    post_shuffle, pre_shuffle = get_final_adaptive_plan(
        top_n_per_group(hot_pairs, ["movie_id"], ["rating"], 3)
    ).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle and "WindowGroupLimit" in post_shuffle


def test_skewed_group_is_split_into_bounded_tiles(spark):
    vectors_df = spark.range(6000).selectExpr(
        "id", "array(1.0D) AS features", "if(id % 3 = 0, 1, id % 50) AS group"
    )
    with spark_settings(
        spark, {limits.TILE_QUERIES.setting: 300, limits.TILE_CANDIDATES.setting: 300}
    ):
        tile_sizes_df = (
            build_rectangular_grid(vectors_df, vectors_df)
            .addressed.groupBy("group", "row", "col")
            .count()
        )
    assert tile_sizes_df.agg(F.max("count")).first()[0] < 1.2 * (300 + 300)


def test_task_retries_do_not_change_output(spark, odd_dir, tmp_path):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    split_df = with_train_test_split(mean_per_pair(Tables(spark, odd_dir).ratings))
    flaky_df = split_df.repartition(3).mapInArrow(
        fail_on_first_attempt, split_df.schema
    )
    assert_same_rows(materialize(flaky_df).collect(), split_df.collect())
    assert_same_rows(
        publish_table(Folder(spark, tmp_path / "split"), lambda: flaky_df).collect(),
        split_df.collect(),
    )


def test_materialize_checkpoints_to_shared_folder(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    [new_checkpoint] = set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert file_mtimes(new_checkpoint) and materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
