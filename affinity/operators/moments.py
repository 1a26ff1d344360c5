"""Mean, covariance and principal component analysis (PCA) of feature vectors."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions import arrays
from affinity.functions.vectors import dot, literal


class Moments(NamedTuple):
    count: int
    mean: np.ndarray
    covariance: np.ndarray

    @classmethod
    def of(cls, vectors: DataFrame) -> "Moments":
        """Compute the moments of ``features`` in one pass, accumulating a small Gram matrix per task.

        The first vector is subtracted from all vectors. This keeps the sums numerically stable for data far from
        zero, and makes the covariance of identical vectors exactly 0.
        """
        if not (first_row := vectors.select("features").first()):
            return cls(0, np.empty(0), np.empty((0, 0)))
        origin = np.array(first_row.features)
        width = len(origin) + 1

        def compute_partial_gram(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            gram = np.zeros((width, width))
            for batch in batches:
                rows = np.column_stack(
                    [np.ones(len(batch)), arrays.to_matrix(batch["features"]) - origin]
                )
                gram += rows.T @ rows
            yield pa.record_batch(
                {"entry": np.arange(gram.size), "total": gram.ravel()}
            )

        partial_sums = vectors.select("features").mapInArrow(
            compute_partial_gram, "entry long, total double"
        )
        sums = (
            partial_sums.groupBy("entry")
            .sum("total")
            .toArrow()
            .sort_by("entry")[1]
            .to_numpy()
            .reshape(width, -1)
        )
        means = sums / sums[0, 0]
        offset = means[0, 1:]
        return cls(
            int(sums[0, 0]), origin + offset, means[1:, 1:] - np.outer(offset, offset)
        )


def add_pca_projection(vectors: DataFrame) -> DataFrame:
    """Add projections ``x`` and ``y`` onto the top two principal components, and their ``explained_share`` of variance.

    Vectors are mean-centred. Each component's sign is chosen so that its largest-magnitude entry is positive.
    ``explained_share`` is null if all vectors are identical.
    """
    moments = Moments.of(vectors)
    variances, components = np.linalg.eigh(moments.covariance)
    axes = np.zeros((2, len(variances)))
    for axis, component in zip(axes, components.T[::-1]):
        # Round so that entries differing only by floating-point error tie, and the first determines the sign.
        axis[:] = component * np.sign(component[np.abs(component).round(12).argmax()])
    total_variance = np.trace(moments.covariance)
    explained_share = (
        min(float(variances[-2:].sum() / total_variance), 1.0)
        if total_variance > 0
        else None
    )

    mean, x_axis, y_axis = (
        literal(values.tolist(), "array<double>") for values in (moments.mean, *axes)
    )
    centred = F.zip_with(
        "features", mean, lambda value, feature_mean: value - feature_mean
    )
    return vectors.withColumns(
        {"_centred": centred, "_x": x_axis, "_y": y_axis}
    ).select(
        *vectors.columns,
        *(
            dot("_centred", f"_{name}", range(len(variances))).alias(name)
            for name in "xy"
        ),
        F.lit(explained_share).cast("double").alias("explained_share"),
    )
