"""Job reporting: reports go to standard output and progress goes to the ``affinity`` logger."""

import logging

from pyspark.sql import DataFrame

log = logging.getLogger("affinity")


def show_report(title: str, report: DataFrame, max_rows: int = 20) -> None:
    """Print a report's first rows in a single write, so output from other threads does not interleave."""
    print(f"{title}\n{format_table(report, max_rows)}\n\n", end="", flush=True)


def format_table(df: DataFrame, max_rows: int) -> str:
    """Format the first ``max_rows`` rows of ``df`` as an aligned text table with a header."""
    table = [df.columns, *([str(value) for value in row] for row in df.take(max_rows))]
    widths = [max(map(len, column)) for column in zip(*table)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in table)
