"""Global ordering without a single-task bottleneck: running totals and range partitioning of documents."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.functions.arrays import rebatch
from affinity.functions.hashing import hash_bucket, uniform
from affinity.functions.vectors import literal
from affinity.llm.frames import unwrap_rows, wrap_rows
from affinity.llm.texts import ROW_BYTES, sanitize_text, estimate_row_bytes
from affinity.operators.ranking import add_exclusive_prefix_sum
from affinity.runtime import materialize, task_count

RANGE_BYTES = 16 << 20
_SAMPLES_PER_RANGE = 32


def with_running_total(
    df: DataFrame,
    value: Column,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "before",
) -> DataFrame:
    """Add the running total of ``value``, excluding the current row, within each ``by`` group sorted by ``order_by``.

    Large groups are split across as many tasks as needed. Nulls sort first and form their own group. Input
    columns can have any names without colliding with internal ones.
    """
    rows = wrap_rows(
        df,
        group=F.struct(F.lit(0), *by),
        place=F.struct(*order_by),
        value=value.cast("long"),
    )
    return unwrap_rows(
        add_exclusive_prefix_sum(rows, ["group"], "place", "value", name), name
    )


def range_partition_by_id(
    documents: DataFrame, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``range`` sorted by ascending id, nulls first, with one range per partition.

    Each range holds about ``range_bytes`` of text. Unlike Spark's range partitioning, ranges are balanced by bytes
    rather than row count and depend only on the data, so reruns and task retries get the same boundaries. An id
    with more text than that is split across several ranges by text hash. Within a range, ties are broken by text.
    """
    rows = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("text").alias("text")
    )
    key = F.struct(
        F.isnotnull("doc_id").alias("named"), F.coalesce("doc_id", F.lit(0)).alias("id")
    )
    sizes = rows.groupBy(key.alias("key")).agg(
        F.sum(F.octet_length("text") + ROW_BYTES).alias("size")
    )
    bounds = _sample_range_bounds(materialize(sizes), range_bytes)
    left_index = _bisect_bounds(bounds, lambda bound: bound < key)
    right_index = _bisect_bounds(bounds, lambda bound: bound <= key)
    return (
        rows.withColumn(
            "range",
            right_index
            - hash_bucket(F.greatest(right_index - left_index, F.lit(1)), "text"),
        )
        .repartitionById(len(bounds) + 1, "range")
        .sortWithinPartitions("doc_id", "text")
    )


def stretches(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Rebatch rows into Arrow tables with about ``target_bytes`` of ``text`` each."""
    return rebatch(
        batches, target_bytes, lambda batch: estimate_row_bytes(batch["text"])
    )


def _sample_range_bounds(sizes: DataFrame, range_bytes: int) -> list[dict]:
    """Estimate the starting ``key`` of each range after the first, from a sample weighted by ``size``."""
    total_bytes = sizes.agg(F.sum("size")).first()[0] or 0
    n_ranges = task_count(total_bytes, range_bytes)
    bytes_per_sample = total_bytes / n_ranges / _SAMPLES_PER_RANGE
    sample = (
        sizes.filter(uniform(0, "key") * bytes_per_sample < F.col("size"))
        .select("key.*", "size")
        .toArrow()
    )
    sample = sample.sort_by([("named", "ascending"), ("id", "ascending")])
    cum_bytes = np.cumsum(np.maximum(sample["size"].to_numpy(), bytes_per_sample))
    bound_indices = np.searchsorted(
        cum_bytes, cum_bytes.max(initial=0) * np.arange(1, n_ranges) / n_ranges
    )
    return sample.select(["named", "id"]).take(bound_indices).to_pylist()


def _bisect_bounds(bounds: list[dict], predicate: Callable[[Column], Column]) -> Column:
    """Count the leading ``bounds`` that satisfy ``predicate``, using binary search."""
    steps = literal(
        [1 << bit for bit in reversed(range(len(bounds).bit_length()))], "array<int>"
    )
    keys = literal(bounds, "array<struct<named boolean, id long>>")
    return F.aggregate(
        steps,
        F.lit(0),
        lambda low, step: F.when(
            predicate(F.get(keys, low + step - 1)), low + step
        ).otherwise(low),
    )
