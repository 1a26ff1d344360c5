"""K-means clustering and PCA projections of movies and users. All distances are squared Euclidean."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from affinity.functions.arrays import to_matrix
from affinity.operators import kmeans
from affinity.operators.catalog import GenreDictionary, with_titles
from affinity.operators.cluster_reports import TYPICAL_COUNT, typical_movies
from affinity.operators.joins import lookup_join, union_by_name
from affinity.operators.kmeans import CLUSTER_COUNT, ITERATIONS, Clustering
from affinity.operators.moments import add_pca_projection
from affinity.operators.ranking import top_n_per_group
from affinity.operators.ratings import get_fan_pairs, get_rated_pairs
from affinity.operators.tastes import genre_counts
from affinity.reporting import show_report
from affinity.runtime import run_concurrently, create_local_dataframe, materialize
from affinity.sources.tables import Tables

PLAUSIBLE_AGES = (1, 120)


def movie_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
    tell_movie: int = 1,
) -> DataFrame:
    """Return each movie's cluster and distance to the centroid, and print the assignment of ``tell_movie``."""
    movies = Tables(spark, data_dir, model_dir).movie_factors
    clustering = Clustering.fit(movies, k)
    movie_assignment = clustering.assign(movies.filter(F.col("movie_id") == tell_movie))
    show_report(f"Cluster of movie {tell_movie}", movie_assignment)
    return clustering.with_centre(clustering.assign(movies))


def user_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
) -> DataFrame:
    """Cluster all user vectors and join the assignments to each profile's age and occupation."""
    tables = Tables(spark, data_dir, model_dir)
    clustering = Clustering.fit(tables.user_factors, k)
    profiles = tables.user_profiles.select("user_id", "age", "occupation")
    return clustering.with_centre(
        profiles.join(clustering.assign(tables.user_factors), "user_id")
    )


def user_cluster_demographics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
) -> DataFrame:
    """Summarize each user cluster by occupation and age.

    Shows whether preferences correlate with the profile attributes used for friend matching. ``lift`` is an
    occupation's share of a cluster divided by its overall share. ``age_mean`` includes only ages 1 to 120.
    """
    valid_age = F.when(F.col("age").between(*PLAUSIBLE_AGES), F.col("age"))
    occupation_stats = materialize(
        user_clusters(spark, data_dir, model_dir=model_dir, k=k)
        .groupBy("cluster_id", "occupation")
        .agg(F.count("*").alias("user_count"), F.avg(valid_age).alias("age_mean"))
    )
    cluster_sizes = occupation_stats.groupBy("cluster_id").agg(
        F.sum("user_count").alias("member_count")
    )
    total_users = occupation_stats.agg(F.sum("user_count")).scalar()
    # Each occupation's window partition has only one row per cluster.
    overall_share = (
        F.sum("user_count").over(Window.partitionBy("occupation")) / total_users
    )
    lift = (F.col("user_count") / F.col("member_count") / overall_share).alias("lift")
    return lookup_join(occupation_stats, cluster_sizes, "cluster_id").select(
        "cluster_id", "occupation", "user_count", "member_count", "age_mean", lift
    )


def movie_cluster_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
    count: int = TYPICAL_COUNT,
) -> DataFrame:
    """Return the most representative movies of each cluster, with titles and genres.

    Also clusters the users and prints the within-cluster sum of squares (WCSS) of both clusterings.
    """
    tables = Tables(spark, data_dir, model_dir)
    movie_clustering, user_clustering, genres = run_concurrently(
        spark,
        partial(Clustering.fit, tables.model.movies, k),
        partial(Clustering.fit, tables.model.users, k),
        partial(GenreDictionary.of, tables.genres),
    )
    costs = {"movie_wcss": movie_clustering.cost, "user_wcss": user_clustering.cost}
    show_report(
        "Within-cluster sums of squares",
        create_local_dataframe(spark, [costs], "movie_wcss double, user_wcss double"),
    )
    representative_movies = typical_movies(
        movie_clustering.assign(tables.model.movies), tables.movies, genres, count
    )
    return movie_clustering.with_centre(representative_movies).withColumn(
        "movie_wcss", F.lit(movie_clustering.cost)
    )


def cluster_costs(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
) -> DataFrame:
    """Return the size and within-cluster sum of squares of each movie cluster and user cluster."""
    model = Tables(spark, data_dir, model_dir).model

    def compute_costs(side: str) -> DataFrame:
        clustering = Clustering.fit(model.table(f"{side}_id"), k)
        return clustering.table(spark).select(
            F.lit(side).alias("side"), "*", F.lit(clustering.cost).alias("side_wcss")
        )

    return union_by_name(
        *run_concurrently(
            spark, partial(compute_costs, "movie"), partial(compute_costs, "user")
        )
    )


def cluster_count_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    min_k: int = 2,
    max_k: int = 10,
) -> DataFrame:
    """Compute the movie clustering cost for each k in a range, to help choose k.

    Each k is initialized from the k largest clusters of one short fit. All values of k share each pass
    over the vectors, so the sweep needs no more scans than a single fit.
    """
    movies = Tables(spark, data_dir, model_dir).movie_factors
    initial_centroids = Clustering.fit(movies, max_k, iterations=1).centres
    initial_clusterings = [
        Clustering(initial_centroids[:k]) for k in range(min_k, max_k + 1)
    ]
    clusters = kmeans.summarize_clusters(
        movies, kmeans.refine_centres(movies, initial_clusterings, ITERATIONS)
    )
    k = (F.col("clustering") + min_k).alias("k")
    total_wcss = (
        F.sum("wcss").over(Window.partitionBy("clustering")).alias("total_wcss")
    )
    return clusters.select(k, "cluster_id", "centre", "member_count", total_wcss)


def kmeans_repeatable(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
    iterations: int = ITERATIONS,
) -> DataFrame:
    """Cluster users, initializing from the vectors of the k lowest ids so cluster ids are deterministic."""
    users = Tables(spark, data_dir, model_dir).user_factors
    initial_clustering = Clustering(
        to_matrix(users.orderBy("user_id").limit(k).toArrow()["features"])
    )
    (clustering,) = kmeans.refine_centres(users, [initial_clustering], iterations)
    return clustering.assign(users)


def movie_cluster_genre_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
) -> DataFrame:
    """Compute genre frequencies among each cluster's catalogued movies; a ``lift`` of 1 is average."""
    tables = Tables(spark, data_dir, model_dir)
    clustering = Clustering.fit(tables.movie_factors, k)
    genres = GenreDictionary.of(tables.genres)
    counts = (
        clustering.assign(tables.movie_factors)
        .join(genres.by_movie(tables.movies), "movie_id", "left")
        .withColumn("genre_idx", F.explode(genres.all_offsets()))
        .groupBy("cluster_id", "genre_idx")
        .agg(
            F.count("genre_idxs").alias("member_count"),
            F.count_if(F.array_contains("genre_idxs", F.col("genre_idx"))).alias(
                "genre_count"
            ),
        )
    )
    genre_window = Window.partitionBy("genre_idx")
    overall_share = F.try_divide(
        F.sum("genre_count").over(genre_window),
        F.sum("member_count").over(genre_window),
    )
    lift = F.try_divide(
        F.try_divide("genre_count", "member_count"), overall_share
    ).alias("lift")
    genre_distribution = genres.with_name(counts).select(
        "cluster_id", "genre_idx", "genre", "member_count", "genre_count", lift
    )
    return clustering.with_centre(genre_distribution)


def user_cluster_favourites(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = CLUSTER_COUNT,
    count: int = 10,
) -> DataFrame:
    """Return each user cluster's top catalogued movies, ranked by how many members gave the maximum rating."""
    tables = Tables(spark, data_dir, model_dir)
    clustering = Clustering.fit(tables.user_factors, k)
    assignments = materialize(clustering.assign(tables.user_factors))
    cluster_sizes = assignments.groupBy("cluster_id").agg(
        F.count("*").alias("member_count")
    )
    fan_counts = (
        lookup_join(get_fan_pairs(tables.ratings), assignments, "user_id")
        .groupBy("cluster_id", "movie_id")
        .agg(F.count("*").alias("fan_count"))
    )
    catalogued = with_titles(fan_counts, tables.movies, "inner")
    top_movies = top_n_per_group(
        catalogued, ["cluster_id"], [F.desc("fan_count"), "movie_id"], count
    )
    return clustering.with_centre(
        top_movies.select("cluster_id", "place", "movie_id", "title", "fan_count").join(
            cluster_sizes, "cluster_id"
        )
    )


def genre_taste_clusters(
    spark: SparkSession, data_dir: str, *, k: int = CLUSTER_COUNT
) -> DataFrame:
    """Cluster users by the share of each genre among the movies they rated. No trained model is required."""
    tables = Tables(spark, data_dir)
    counts = genre_counts(
        get_rated_pairs(tables.ratings),
        tables.movies,
        GenreDictionary.of(tables.genres),
    )
    shares = F.transform(
        "features", lambda genre_count: genre_count / F.col("movie_count")
    )
    genre_vectors = materialize(counts.select("user_id", shares.alias("features")))
    clustering = Clustering.fit(genre_vectors, k)
    assignments = clustering.assign(
        genre_vectors, keep_features=True
    ).withColumnRenamed("features", "taste")
    return clustering.with_centre(assignments)


def taste_map(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Project movies and users separately onto their first two principal components, for plotting.

    ``label`` is the title for movies and the occupation for users.
    """
    tables = Tables(spark, data_dir, model_dir)

    def project_with_labels(
        side: str, metadata: DataFrame, label_col: str
    ) -> DataFrame:
        labels = metadata.select(f"{side}_id", label_col).toDF("id", "label")
        points = add_pca_projection(tables.model.by_id(f"{side}_id")).join(
            labels, "id", "left"
        )
        return points.select(
            F.lit(side).alias("side"), "id", "label", "x", "y", "explained_share"
        )

    sides = ("movie", tables.movies, "title"), (
        "user",
        tables.user_profiles,
        "occupation",
    )
    return union_by_name(
        *run_concurrently(
            spark, *(partial(project_with_labels, *side) for side in sides)
        )
    )
