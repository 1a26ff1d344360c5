"""Tests for column expressions and the array operations that run inside Spark tasks."""

import numpy as np
import pyarrow as pa
import pytest

from affinity.functions import arrays
from affinity.functions.vectors import dot, is_nonzero


@pytest.mark.parametrize(
    "offsets", [range(1), range(10), range(7, 30), range(200)], ids=str
)
def test_dot_product_over_index_range(spark, offsets):
    left, right = np.random.default_rng(0).normal(size=(2, 200))
    rows = [(left.tolist(), right.tolist()), (None, right.tolist())]
    vectors_df = spark.createDataFrame(
        rows, "a array<double>, `b c` array<double>"
    ).coalesce(1)
    [(product,), (null_product,)] = vectors_df.select(
        dot("a", "b c", offsets)
    ).collect()
    assert (product, null_product) == (
        pytest.approx(left[offsets] @ right[offsets]),
        None,
    )


def test_is_nonzero_is_false_only_for_zero_vector(spark):
    vectors_df = spark.createDataFrame(
        [([0.0, -0.0],), ([0.0, -1e-300],), ([2.0, 0.0],)], "v array<double>"
    )
    assert [row[0] for row in vectors_df.select(is_nonzero("v")).collect()] == [
        False,
        True,
        True,
    ]


@pytest.mark.parametrize("dtype", [np.float32, np.float64])
@pytest.mark.parametrize(
    "stretches", [[(0, 6)], [(2, 5)], [(4, 6), (0, 0), (1, 2)]], ids=str
)
def test_packed_vectors_round_trip_with_any_chunking(dtype, stretches):
    matrix = np.random.default_rng(0).normal(size=(3, 6)).T
    packed = pa.chunked_array(
        [arrays.pack_rows(matrix, dtype)[start:stop] for start, stop in stretches]
    )
    expected = np.vstack([matrix[start:stop] for start, stop in stretches]).astype(
        dtype
    )
    assert np.array_equal(arrays.unpack_rows(packed, dtype), expected)
