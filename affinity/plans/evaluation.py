"""Prediction and recommendation quality metrics for the stored model."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity.functions.ratings import MAX_RATING, error, root_mean_square
from affinity.model import Model
from affinity.operators.catalog import GenreDictionary
from affinity.operators.joins import lookup_join
from affinity.operators.ratings import PAIR_KEYS, mean_per_pair, filter_valid_ratings
from affinity.operators.recommend import LIST_LENGTH, best_movies
from affinity.operators.scoring import compute_model_error, predict
from affinity.reporting import show_report
from affinity.runtime import materialize
from affinity.sources.tables import Tables

# When the stored model was trained: 2016-10-01, in Unix seconds.
MODEL_TIME = 1_475_280_000
QUANTILES = {"error_p50": 0.5, "error_p90": 0.9, "error_p99": 0.99}
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def stored_model_rmse(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return one row with the model's RMSE over rated pairs that have both user and movie factors."""
    tables = Tables(spark, data_dir, model_dir)
    return compute_model_error(mean_per_pair(tables.ratings), tables.model)


def pair_predictions(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Return the prediction and mean rating for each rated pair that has both user and movie factors."""
    tables = Tables(spark, data_dir, model_dir)
    return predict(mean_per_pair(tables.ratings), tables.model)


def baseline_rmse_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_time: int = MODEL_TIME,
) -> DataFrame:
    """Compare the model with historical mean baselines on ratings given since it was trained.

    Missing predictions fall back to the global mean of the historical ratings.
    """
    tables = Tables(spark, data_dir, model_dir)
    ratings = filter_valid_ratings(tables.ratings)
    history = ratings.filter(F.col("rated_at") < model_time)
    grouped_history = history.groupingSets([[key] for key in PAIR_KEYS], *PAIR_KEYS)
    totals = materialize(
        grouped_history.agg(F.sum("rating").alias("stars"), F.count("*").alias("votes"))
    )
    test_set = ratings.filter(F.col("rated_at") >= model_time)
    for key, name in (("user_id", "user_mean"), ("movie_id", "movie_mean")):
        test_set = lookup_join(
            test_set,
            totals.select(key, (F.col("stars") / F.col("votes")).alias(name)),
            key,
            "left",
        )
    # Each rating is counted twice (once per grouping set), which does not affect the mean.
    global_mean = totals.agg(
        F.coalesce(F.sum("stars") / F.sum("votes"), F.lit(0.0))
    ).scalar()
    test_set = predict(test_set, tables.model, "left").withColumnRenamed(
        "prediction", "stored_model"
    )

    def build_metrics(predictor: str) -> Column:
        residual = F.col("rating") - F.coalesce(predictor, "global_mean")
        return F.struct(
            F.lit(predictor).alias("predictor"),
            F.count("*").alias("test_rows"),
            F.count_if(F.col(predictor).isNull()).alias("fallback_rows"),
            root_mean_square(residual).alias("rmse"),
            F.avg(F.abs(residual)).alias("mae"),
        )

    predictors = ("global_mean", "movie_mean", "user_mean", "stored_model")
    results = F.array(*map(build_metrics, predictors)).alias("results")
    return (
        test_set.withColumn("global_mean", global_mean)
        .agg(results)
        .select(F.inline("results"))
    )


def model_error_by_segment(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute model coverage and error over the rated pairs, per occupation and per genre."""
    tables = Tables(spark, data_dir, model_dir)
    genre_names = F.array_distinct(GenreDictionary.of(tables.genres).names_set()).alias(
        "genres"
    )
    agg_exprs = {
        "rated_pairs": F.count("*"),
        "scored_pairs": F.count("prediction"),
        "ratings": F.sum(F.when(F.col("prediction").isNotNull(), F.col("rating"))),
        "predictions": F.sum("prediction"),
        "squared_errors": F.sum(F.pow(error(), 2)),
    }
    # Pre-aggregate by user and by movie so that only the totals are joined to their segments.
    pairs = predict(mean_per_pair(tables.ratings), tables.model, "left")
    totals = pairs.groupingSets([[key] for key in PAIR_KEYS], *PAIR_KEYS).agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    totals = lookup_join(
        totals, tables.movies.select("movie_id", genre_names), "movie_id", "left"
    )
    totals = lookup_join(
        totals, tables.user_profiles.select("user_id", "occupation"), "user_id", "left"
    )
    is_user = F.col("user_id").isNotNull()
    segment = F.explode(
        F.when(is_user, F.array("occupation")).otherwise(F.col("genres"))
    ).alias("segment")
    dimension = F.when(is_user, "occupation").otherwise("genre").alias("dimension")

    def average_over_scored_pairs(sum_col: str) -> Column:
        return F.try_divide(F.sum(sum_col), F.sum("scored_pairs"))

    return (
        totals.select(dimension, segment, *agg_exprs)
        .groupBy("dimension", "segment")
        .agg(
            F.sum("rated_pairs").alias("rated_pairs"),
            F.sum("scored_pairs").alias("scored_pairs"),
            average_over_scored_pairs("ratings").alias("rating_mean"),
            average_over_scored_pairs("predictions").alias("prediction_mean"),
            F.sqrt(average_over_scored_pairs("squared_errors")).alias("rmse"),
        )
    )


def approx_error_quantiles(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Estimate absolute error quantiles per rating value, using mergeable quantile sketches."""
    tables = Tables(spark, data_dir, model_dir)
    estimates = F.percentile_approx(
        F.abs(error()), list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    quantile_cols = (
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUANTILES)
    )
    return (
        predict(filter_valid_ratings(tables.ratings), tables.model)
        .groupBy("rating")
        .agg(F.count("*").alias("scored_count"), estimates.alias("estimates"))
        .select("rating", "scored_count", *quantile_cols)
    )


def ranking_quality(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    model_time: int = MODEL_TIME,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Compute precision, recall and NDCG for each user's top ``count`` recommendations.

    Recommendations exclude movies the user rated before the model was trained or at an unknown time.
    Any other movie is relevant if it has a factor vector and the user gave it the maximum rating.
    """
    tables = Tables(spark, data_dir, model_dir)
    is_before_training = F.coalesce(F.col("rated_at") < model_time, F.lit(True))
    pairs = materialize(
        filter_valid_ratings(tables.ratings)
        .filter(is_before_training | (F.col("rating") >= MAX_RATING))
        .groupBy(*PAIR_KEYS)
        .agg(F.bool_or(is_before_training).alias("seen"))
    )
    relevant = lookup_join(
        pairs.filter(~F.col("seen")), tables.movie_factors, "movie_id", "left_semi"
    )
    relevant_counts = relevant.groupBy("user_id").agg(
        F.count("*").alias("relevant_count")
    )
    test_users = materialize(tables.user_factors.join(relevant_counts, "user_id"))
    recommendations = best_movies(
        Model(test_users, tables.movie_factors), count, seen=pairs.filter("seen")
    )

    def discounted_gain(rank: Column) -> Column:
        return 1 / F.log2(rank + 1)

    hit_stats = (
        recommendations.join(relevant, PAIR_KEYS, "left_semi")
        .groupBy("user_id")
        .agg(
            F.count("*").cast("int").alias("hits"),
            F.sum(discounted_gain(F.col("place"))).alias("gain"),
        )
    )
    ideal_ranks = F.sequence(F.lit(1), F.least("relevant_count", F.lit(count)))
    ideal_dcg = F.aggregate(
        ideal_ranks, F.lit(0.0), lambda acc, rank: acc + discounted_gain(rank)
    )
    metrics = {
        f"precision_at{count}": F.col("hits") / count,
        f"recall_at{count}": F.col("hits") / F.col("relevant_count"),
        f"ndcg_at{count}": F.col("gain") / ideal_dcg,
    }
    scored = (
        test_users.join(hit_stats, "user_id", "left")
        .fillna(0, ["hits", "gain"])
        .withColumns(metrics)
    )
    user_metrics = materialize(
        scored.select("user_id", "relevant_count", "hits", *metrics)
    )
    show_report(
        "Means over the users",
        user_metrics.agg(*(F.avg(name).alias(name) for name in metrics)),
    )
    return user_metrics


def recommendation_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    count: int = LIST_LENGTH,
) -> DataFrame:
    """Count how often each movie in the model is recommended and how many users have rated it."""
    tables = Tables(spark, data_dir, model_dir)
    exposure = (
        best_movies(tables.model, count)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("times_recommended"),
            F.count_if(F.col("place") == 1).alias("times_first"),
        )
    )
    rater_counts = (
        filter_valid_ratings(tables.ratings)
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("rater_count"))
    )
    user_count = tables.user_factors.agg(F.count("*")).scalar()
    return (
        tables.movie_factors.join(exposure, "movie_id", "left")
        .join(rater_counts, "movie_id", "left")
        .fillna(0, ["times_recommended", "times_first", "rater_count"])
        .withColumn("user_share", F.try_divide("times_recommended", user_count))
        .select(
            "movie_id", "times_recommended", "times_first", "user_share", "rater_count"
        )
    )
