"""Predict ratings for given user-movie pairs and compute the prediction error."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.hashing import hash_bucket
from affinity.functions.ratings import error, root_mean_square
from affinity.functions.vectors import dot
from affinity.model import Model
from affinity.runtime import core_count, task_count


def join_model_factors(df: DataFrame, model: Model, how: str = "inner") -> DataFrame:
    """Add ``user_features`` and ``movie_features``, without shuffling any row after a vector is joined to it.

    Users and their rows are hash-partitioned into blocks that fit in a task. Each movie vector is sent once to
    each block that needs it, so the rows of a hot movie are spread over all blocks. ``df`` is read twice, so it must
    be deterministic, and should be materialized or cheap to compute.
    """
    spark = df.sparkSession
    cores = core_count(df.sparkSession)
    num_blocks = (
        math.ceil(
            task_count(model.user_bytes, limits.SCORING_BLOCK_BYTES.of(spark)) / cores
        )
        * cores
    )
    block = hash_bucket(num_blocks, F.col("user_id").cast("long")).alias("_block")
    users = model.users.select(
        block, "user_id", F.col("features").alias("user_features")
    )
    movies = model.movies.select("movie_id", F.col("features").alias("movie_features"))
    block_movies = df.select(block, "movie_id").distinct().join(movies, "movie_id")
    df, users, block_movies = (
        side.repartitionById(num_blocks, "_block")
        for side in (df.select("*", block), users, block_movies)
    )
    # Join users last and with a hash join, since sorting by user would spill a movie vector with every row.
    with_movies = df.join(block_movies.hint("merge"), ["_block", "movie_id"], how)
    return with_movies.join(
        users.hint("shuffle_hash"), ["_block", "user_id"], how
    ).drop("_block")


def predict(df: DataFrame, model: Model, how: str = "inner") -> DataFrame:
    """Add the unclipped ``prediction``. Rows whose user or movie is missing from the model are dropped, or
    kept with a null prediction if ``how`` is 'left'."""
    joined = join_model_factors(df, model, how)
    prediction = dot("user_features", "movie_features", range(model.rank))
    return joined.select(*df.columns, prediction.alias("prediction"))


def compute_model_error(pairs: DataFrame, model: Model) -> DataFrame:
    """Return one row with the ``rated_pairs`` and ``scored_pairs`` counts and the ``rmse`` of the scored pairs."""
    return predict(pairs, model, "left").agg(
        F.count("*").alias("rated_pairs"),
        F.count("prediction").alias("scored_pairs"),
        root_mean_square(error()).alias("rmse"),
    )


def holdout_error_aggregates() -> list[Column]:
    """Return train/test count and RMSE aggregates over ``subset``, ``rating`` and ``prediction`` (null if unscored)."""
    in_train = F.col("subset") == "train"
    train_error = F.when(in_train, error())
    test_error = F.when(~in_train, error())
    return [
        F.count(train_error).alias("train_pairs"),
        F.count(test_error).alias("test_pairs"),
        root_mean_square(train_error).alias("rmse_train"),
        root_mean_square(test_error).alias("rmse_test"),
        root_mean_square(error()).alias("rmse_all"),
    ]
