"""Rating log transformations shared across jobs. Each aggregates before it shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.hashing import uniform
from affinity.functions.ratings import MAX_RATING, is_valid_rating, total
from affinity.operators.ranking import max_row_per_group

PAIR_KEYS = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR_KEYS, "rating", "rated_at"]
# A pair's latest rating takes precedence; timestamp ties go to the higher rating.
RECENCY_ORDER = ["rated_at", "rating"]

# Default seed and training fraction for the train/test split.
SPLIT_SEED = 7856
TRAIN_FRACTION = 0.7


def filter_valid_ratings(ratings: DataFrame) -> DataFrame:
    """Keep rows with both ids and a finite rating, including out-of-range ratings and duplicates."""
    return ratings.filter(is_valid_rating())


def mean_per_pair(ratings: DataFrame) -> DataFrame:
    """Average ``rating`` per user-movie pair, so that repeated ratings count once."""
    return (
        filter_valid_ratings(ratings)
        .groupBy(*PAIR_KEYS)
        .agg(F.avg("rating").alias("rating"))
    )


def latest_per_pair(ratings: DataFrame) -> DataFrame:
    """Return the latest rating for each user-movie pair in the input."""
    return max_row_per_group(ratings.select(*RATING_COLUMNS), PAIR_KEYS, RECENCY_ORDER)


def get_rated_pairs(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with a valid rating."""
    return filter_valid_ratings(ratings).select(*PAIR_KEYS).distinct()


def get_fan_pairs(ratings: DataFrame, min_rating: float = MAX_RATING) -> DataFrame:
    """Return the distinct user-movie pairs with any rating of at least ``min_rating``."""
    return get_rated_pairs(ratings.filter(F.col("rating") >= min_rating))


def votes_per_pair(ratings: DataFrame) -> DataFrame:
    """Compute the rating count (``votes``) and sum (``stars``) per pair, a basis for exact distinct counts."""
    by_pair = filter_valid_ratings(ratings).groupBy(*PAIR_KEYS)
    return by_pair.agg(F.count("*").alias("votes"), F.sum("rating").alias("stars"))


def mean_of_votes(votes: DataFrame) -> DataFrame:
    """Derive the ``mean_per_pair`` result from the output of ``votes_per_pair``."""
    return votes.select(*PAIR_KEYS, (F.col("stars") / F.col("votes")).alias("rating"))


def summarize_rating_matrix(votes: DataFrame) -> DataFrame:
    """Return one row with the counts, mean rating and density of the rating matrix."""
    counts = votes.agg(
        total("votes").alias("rating_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("movie_id").alias("movie_count"),
        F.count("*").alias("pair_count"),
        (F.sum("stars") / F.sum("votes")).alias("rating_mean"),
    )
    possible_pairs = F.col("user_count").cast("double") * F.col("movie_count")
    return counts.withColumn("density", F.try_divide("pair_count", possible_pairs))


def totals_per_movie(votes: DataFrame) -> DataFrame:
    """Compute each movie's rating count, sum and mean, and its number of distinct raters."""
    return votes.groupBy("movie_id").agg(
        F.sum("votes").alias("rating_count"),
        F.sum("stars").alias("rating_sum"),
        (F.sum("stars") / F.sum("votes")).alias("rating_mean"),
        F.count("*").alias("rater_count"),
    )


def with_train_test_split(
    pairs: DataFrame, train_fraction: float = TRAIN_FRACTION, seed: int = SPLIT_SEED
) -> DataFrame:
    """Add a ``subset`` column assigning each pair to 'train' or 'test'.

    The split is based on a hash of the pair. Unlike ``randomSplit`` it needs no sort, does not depend on
    partitioning, and never reassigns existing pairs when new ones arrive.
    """
    in_train = uniform(seed, *PAIR_KEYS) < train_fraction
    return pairs.withColumn("subset", F.when(in_train, "train").otherwise("test"))


def with_fold(pairs: DataFrame, num_folds: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Add a zero-based ``fold``, assigned uniformly and deterministically as in ``with_train_test_split``."""
    return pairs.withColumn(
        "fold", F.floor(uniform(seed, *PAIR_KEYS) * num_folds).cast("int")
    )
