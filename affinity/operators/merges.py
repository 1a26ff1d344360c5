"""Change detection for upserting a delivery into a table.

Each ``*_changes`` function takes the current rows and a materialized delivery with one row per key. It
returns the rows to upsert, with the change type in ``outcome``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.operators.ranking import max_row_per_group
from affinity.operators.ratings import PAIR_KEYS, RECENCY_ORDER

LINE_ORDER = ["file_name", "line_no"]


def get_last_line_per_key(parsed: DataFrame, key: str) -> DataFrame:
    """Deduplicate by key, keeping the last record by file name and then line number."""
    order_by = [name for name in LINE_ORDER if name in parsed.columns]
    return max_row_per_group(parsed, [key], order_by).drop(*order_by)


def profile_changes(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Mark new profiles as 'inserted' and existing ones, which are overwritten in full, as 'replaced'."""
    outcome = F.when(_is_new(), "inserted").otherwise("replaced")
    joined = _join_current_rows(delivered, current, ["user_id"])
    return joined.select(*current.columns, outcome.alias("outcome"))


def catalog_changes(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return new movies as 'inserted' and those whose title or genre flags changed as 'updated'.

    An update overwrites those two columns and preserves the rest.
    """
    update_columns = ["title", "genre_flags"]
    has_changed = F.struct(*update_columns) != _stored_struct(update_columns)
    outcome = F.when(_is_new(), "inserted").when(has_changed, "updated")
    preserved_columns = {
        name: F.when(_is_new(), F.col(name)).otherwise(F.col(f"stored.{name}"))
        for name in current.columns
        if name not in ("movie_id", *update_columns)
    }
    joined = _join_current_rows(delivered, current, ["movie_id"])
    changes = joined.withColumns(preserved_columns).select(
        *current.columns, outcome.alias("outcome")
    )
    return changes.filter(F.col("outcome").isNotNull())


def rating_changes(current: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return new ratings as 'inserted' and those more recent than the stored rating as 'updated'.

    Stale and redelivered records are therefore ignored.
    """
    is_newer = F.struct(*RECENCY_ORDER) > _stored_struct(RECENCY_ORDER)
    outcome = F.when(_is_new(), "inserted").when(is_newer, "updated")
    joined = _join_current_rows(delivered, current, PAIR_KEYS)
    changes = joined.select(*current.columns, outcome.alias("outcome"))
    return changes.filter(F.col("outcome").isNotNull())


def _join_current_rows(
    delivered: DataFrame, current: DataFrame, keys: list[str]
) -> DataFrame:
    """Left-join each delivered row to the current row for its key, nested in the struct ``stored``."""
    # A small delivery is broadcast in the semi-join, which avoids shuffling the large table.
    matched = current.join(delivered, keys, "left_semi")
    return delivered.join(
        matched.select(*keys, F.struct("*").alias("stored")), keys, "left"
    )


def _is_new() -> Column:
    return F.col("stored").isNull()


def _stored_struct(names: Sequence[str]) -> Column:
    return F.struct(*(f"stored.{name}" for name in names))
