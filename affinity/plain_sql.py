"""Reference SQL implementations of the jobs, in the DuckDB dialect.

Each query is named after its job and stored in the ``sql`` directory next to it. The queries favour
clarity over performance, and the tests validate job output against them.
"""

from collections.abc import Callable
from importlib.resources import files


def get_job_sql(job: Callable) -> str | None:
    """Return the reference query for a job with default options, or None if it has no SQL equivalent.

    The query reads the tables of a data directory as views.
    """
    package, _, _ = job.__module__.rpartition(".")
    sql_file = files(package) / "sql" / f"{job.__name__}.sql"
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
