"""Test helpers for comparing results and reading a data directory without Spark."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np

from affinity import limits
from affinity.sources.tables import SCHEMAS
from tests.datasets import RANK

# Disable broadcasts, split scans into several partitions, and limit each task to a few rows.
CLUSTER_LIKE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.files.maxPartitionBytes": 8192,
    limits.BROADCAST_BYTES.setting: 1,
    limits.COPIED_ROWS.setting: 200,
    limits.TILE_QUERIES.setting: 25,
    limits.TILE_CANDIDATES.setting: 18,
    limits.SOLVER_BLOCK_VALUES.setting: 200 * RANK,
    limits.SOLVER_SLICE_RATINGS.setting: 20,
    limits.OVERLAP_TILE_ROWS.setting: 64,
    limits.KMEANS_FETCHED_SUMS.setting: 1,
    limits.COMPONENT_LINKS.setting: 4,
    limits.TABLE_CHANGE_SETS.setting: 2,
}


class CapturedReports:
    """Accumulated stdout from jobs, for tests that do not configure logging."""

    def __init__(self, capsys):
        self._capsys, self._text = capsys, ""

    @property
    def text(self):
        self._text += self._capsys.readouterr().out
        return self._text

    def rows(self, title):
        """Return the data rows of the latest report with the given title, each split on whitespace."""
        [*_, report] = [
            report
            for report in self.text.split("\n\n")
            if report.startswith(f"{title}\n")
        ]
        return [line.split() for line in report.splitlines()[2:]]

    def figures(self, title):
        [row] = self.rows(title)
        return list(map(float, row))


def cached_rdds(spark):
    return set(spark.sparkContext._jsc.getPersistentRDDs())


@contextmanager
def spark_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    return table_to_rows(run_sql(data_dir, query))


def table_to_rows(table):
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that the rows are equal as multisets, comparing floats to within ``tolerance``."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual, data_dir, query):
    """Assert that an Arrow table has the same columns, types and rows as the query result."""
    expected = run_sql(data_dir, query)
    assert actual.column_names == expected.column_names
    assert _normalized_types(actual) == _normalized_types(expected)
    assert_same_rows(table_to_rows(actual), table_to_rows(expected))


def read_vectors(data_dir, side):
    """Return the 'user' or 'movie' factor vectors in ``data_dir``, keyed and ordered by ID."""
    rows = sql_rows(
        data_dir, f"SELECT {side}_id, features FROM {side}_factors ORDER BY 1"
    )
    return {key: np.array(features) for key, features in rows}


def mean_ratings(data_dir):
    """Return the mean of the valid ratings for each (user, movie) pair."""
    query = """
        SELECT user_id, movie_id, avg(rating) FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) GROUP BY ALL
    """
    return {(user, movie): rating for user, movie, rating in sql_rows(data_dir, query)}


def fan_pairs(data_dir):
    """Return the distinct (user, movie) pairs with a rating of at least 5."""
    query = """
        SELECT user_id, movie_id FROM ratings
        WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND isfinite(rating) AND rating >= 5
    """
    return set(sql_rows(data_dir, query))


def read_titles(data_dir):
    return dict(sql_rows(data_dir, "SELECT movie_id, title FROM movies"))


def file_mtimes(directory):
    """Map each file under ``directory`` to its modification time, for checking that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def _normalized_types(table):
    return [getattr(field.type, "value_type", field.type) for field in table.schema]


def _sort_key(row):
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [value for value in row if isinstance(value, float)]


def _is_close(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right
