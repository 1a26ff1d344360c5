"""Test that ordering is preserved across partitions, including with skewed keys."""

from collections import Counter

from pyspark.sql import functions as F

from affinity.llm.ordering import range_partition_by_id, with_running_total
from tests.llm.samples import NO_COALESCE_SETTINGS
from tests.support import spark_settings


def test_running_totals_for_skewed_group_across_ranges(spark):
    df = spark.range(3000).selectExpr(
        "id", "nullif(least(id % 5, 2), 1) AS kind", "id % 7 AS value"
    )
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        actual = with_running_total(df, F.col("value"), ["id"], by=["kind"]).collect()
    running_totals = Counter()
    for row in sorted(actual):
        assert row.before == running_totals[row.kind]
        running_totals[row.kind] += row.value
    assert len(actual) == 3000


def test_range_partitions_balance_bytes_with_skewed_ids_and_text_lengths(spark):
    doc_id_expr = "CASE id % 3 WHEN 0 THEN NULL WHEN 1 THEN 500 ELSE id END AS doc_id"
    df = spark.range(9000).selectExpr(
        doc_id_expr, "repeat(id, if(id > 8500, 200, 10)) AS text"
    )
    ordered_rows = range_partition_by_id(df, range_bytes=40_000).collect()
    assert [row.doc_id for row in ordered_rows] == [
        row.doc_id for row in df.orderBy("doc_id").collect()
    ]
    range_sizes = Counter()
    for row in ordered_rows:
        range_sizes[row.range] += len(row.text)
    assert len(range_sizes) > 15 and max(range_sizes.values()) < 2 * 40_000
