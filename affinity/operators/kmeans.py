"""K-means clustering on a ``features`` column. Only the centres are collected to the driver."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from affinity import limits
from affinity.functions import arrays
from affinity.functions.measures import find_nearest_centres
from affinity.functions.vectors import literal
from affinity.runtime import core_count, create_local_dataframe, materialize

# Default number of clusters and training iterations.
CLUSTER_COUNT = 5
ITERATIONS = 10
SEED = 1


@dataclass(frozen=True)
class Clustering:
    """Cluster centres, one per row; a centre's row index is its ``cluster_id``.

    ``fit`` also populates each cluster's size and within-cluster sum of squares.
    """

    centres: np.ndarray
    sizes: Sequence[int] = ()
    costs: Sequence[float] = ()

    @classmethod
    def fit(
        cls,
        vectors: DataFrame,
        k: int = CLUSTER_COUNT,
        iterations: int = ITERATIONS,
        seed: int = SEED,
    ) -> "Clustering":
        """Fit ``k`` clusters with Spark ML, or one per distinct vector if fewer, ordered largest first."""
        if vectors.isEmpty():
            return cls(np.empty((0, 0)))
        points = vectors.select(array_to_vector("features").alias("features"))
        # The block solver, which Spark may select automatically, fails on fewer than k distinct vectors.
        model = KMeans(k=k, maxIter=iterations, seed=seed, tol=0.0, solver="row").fit(
            points
        )
        fitted = cls(np.array(model.clusterCenters()))._measured(vectors)
        # Spark ML's random initialization can miss distinct vectors when the data has many duplicates.
        for _ in range(k - len(fitted.centres)):
            farthest = (
                fitted.assign(vectors, keep_features=True)
                .orderBy(F.desc("sq_dist"))
                .first()
            )
            if (
                np.isclose(fitted.centres, farthest.features, rtol=1e-9, atol=0)
                .all(axis=1)
                .any()
            ):
                break
            extended = cls(np.vstack([fitted.centres, farthest.features]))
            fitted = refine_centres(vectors, [extended], iterations)[0]._measured(
                vectors
            )
        return fitted

    @property
    def cost(self) -> float:
        return math.fsum(self.costs)

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the ``centre``, ``member_count`` and ``wcss`` of each fitted ``cluster_id``."""
        rows = [
            {
                "cluster_id": cluster_id,
                "centre": centre,
                "member_count": size,
                "wcss": cost,
            }
            for cluster_id, (centre, size, cost) in enumerate(
                zip(self.centres.tolist(), self.sizes, self.costs)
            )
        ]
        return create_local_dataframe(
            spark,
            rows,
            "cluster_id int, centre array<double>, member_count long, wcss double",
        )

    def assign(self, vectors: DataFrame, keep_features: bool = False) -> DataFrame:
        """Add the nearest centre's ``cluster_id`` and ``sq_dist``, dropping ``features`` by default."""
        output_fields = [
            field
            for field in vectors.schema
            if keep_features or field.name != "features"
        ]
        names = [field.name for field in output_fields]
        centres = self.centres

        def assign_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                nearest = find_nearest_centres(
                    arrays.to_matrix(batch["features"]), centres
                )
                columns = [
                    *batch.select(names).columns,
                    nearest.candidate.astype(np.int32),
                    nearest.score,
                ]
                yield pa.record_batch(columns, names=[*names, "cluster_id", "sq_dist"])

        schema = (
            StructType(output_fields)
            .add("cluster_id", "integer")
            .add("sq_dist", "double")
        )
        return vectors.mapInArrow(assign_batches, schema)

    def with_centre(self, df: DataFrame) -> DataFrame:
        """Add the ``centre`` of each row's ``cluster_id``."""
        centres = literal(self.centres.tolist(), "array<array<double>>")
        return df.withColumn("centre", F.get(centres, F.col("cluster_id")))

    def _measured(self, vectors: DataFrame) -> "Clustering":
        """Return the non-empty clusters, largest first, with their sizes and costs."""
        clusters = sorted(
            summarize_clusters(vectors, [self]).collect(),
            key=lambda row: (-row.member_count, row.cluster_id),
        )
        centres, sizes, costs = zip(
            *((row.centre, row.member_count, row.wcss) for row in clusters)
        )
        return Clustering(np.array(centres), sizes, costs)


def refine_centres(
    vectors: DataFrame, clusterings: Sequence[Clustering], iterations: int
) -> list[Clustering]:
    """Run Lloyd's algorithm from given initial centres, which Spark ML does not support.

    The clusterings are updated independently but share each pass over the vectors. The centre of
    an empty cluster is left unchanged.
    """
    centre_sets = [clustering.centres for clustering in clusterings]
    cluster_counts = [len(centres) for centres in centre_sets]
    if not any(cluster_counts):
        return list(clusterings)
    points = vectors.select("features")
    num_cores = core_count(vectors.sparkSession)
    num_partitions = points.rdd.getNumPartitions()
    if num_partitions < num_cores:
        points = materialize(points.repartition(num_cores))
        num_partitions = num_cores
    for _ in range(iterations):
        old_centres = np.vstack(centre_sets)
        counts, sums = np.hsplit(
            _sum_vectors_by_cluster(points, centre_sets, num_partitions), [1]
        )
        new_centres = np.where(counts > 0, sums / np.maximum(counts, 1), old_centres)
        if np.array_equal(old_centres, new_centres):
            break
        centre_sets = np.split(new_centres, np.cumsum(cluster_counts)[:-1])
    return [Clustering(centres) for centres in centre_sets]


def summarize_clusters(
    vectors: DataFrame, clusterings: Sequence[Clustering]
) -> DataFrame:
    """Return the ``centre``, ``member_count`` and ``wcss`` (within-cluster sum of squares) for each
    zero-based ``clustering`` and non-empty ``cluster_id``, in a single pass over the vectors.
    """
    centre_sets = [clustering.centres for clustering in clusterings]

    def compute_partial_costs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = arrays.to_matrix(batch["features"])
            for clustering_idx, centres in enumerate(centre_sets):
                nearest = find_nearest_centres(points, centres)
                member_counts = np.bincount(nearest.candidate)
                columns = {
                    "clustering": np.full(len(member_counts), clustering_idx, np.int32),
                    "cluster_id": np.arange(len(member_counts), dtype=np.int32),
                    "members": member_counts,
                    "cost": np.bincount(nearest.candidate, nearest.score),
                }
                yield pa.record_batch(columns).filter(member_counts > 0)

    centres = literal(
        [centres.tolist() for centres in centre_sets], "array<array<array<double>>>"
    )
    return (
        vectors.select("features")
        .mapInArrow(
            compute_partial_costs,
            "clustering int, cluster_id int, members long, cost double",
        )
        .groupBy("clustering", "cluster_id")
        .agg(F.sum("members").alias("member_count"), F.sum("cost").alias("wcss"))
        .withColumn("centre", centres[F.col("clustering")][F.col("cluster_id")])
    )


def _sum_vectors_by_cluster(
    points: DataFrame, centre_sets: list[np.ndarray], num_partitions: int
) -> np.ndarray:
    """Return one row per centre across all clusterings: the count of its assigned vectors, then their sum."""
    cluster_counts = [len(centres) for centres in centre_sets]
    width = centre_sets[0].shape[1] + 1
    slot_count = sum(cluster_counts) * width

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = [np.zeros(k * width) for k in cluster_counts]
        for batch in batches:
            matrix = arrays.to_matrix(batch["features"])
            values = np.column_stack([np.ones(len(matrix)), matrix]).ravel()
            for centres, total in zip(centre_sets, totals):
                cluster_ids = find_nearest_centres(matrix, centres).candidate
                slots = cluster_ids[:, None] * width + np.arange(width)
                total += np.bincount(slots.ravel(), values, len(total))
        flat_totals = np.concatenate(totals)
        yield pa.record_batch(
            {"slot": np.arange(slot_count), "total": flat_totals}
        ).filter(flat_totals != 0)

    partial_sums = points.mapInArrow(compute_partial_sums, "slot long, total double")
    if num_partitions * sum(cluster_counts) > limits.KMEANS_FETCHED_SUMS.of(
        points.sparkSession
    ):
        partial_sums = partial_sums.groupBy("slot").agg(F.sum("total").alias("total"))
    slots, totals = (column.to_numpy() for column in partial_sums.toArrow().columns)
    return np.bincount(slots, totals, slot_count).reshape(-1, width)
