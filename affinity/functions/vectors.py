"""Arithmetic on ``array<double>`` columns, evaluated in the JVM."""

import json
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS_PER_METHOD = 10


def literal(value: Any, data_type: str) -> Column:
    """Build a literal column from nested lists, avoiding the per-element JVM calls that ``lit`` makes."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def dot(left: str, right: str, offsets: range) -> Column:
    """Return the dot product of two columns over the given offsets, or null if either vector is null.

    The sum is unrolled, which is several times faster than the interpreted ``zip_with``. A single
    expression would generate a method too large for the JVM to compile, so the sum is split into partial
    sums that each appear twice: Spark's subexpression elimination evaluates each once, in its own method.
    """
    terms = [f"`{left}`[{offset}] * `{right}`[{offset}]" for offset in offsets]
    starts = range(0, len(terms), _TERMS_PER_METHOD)
    partial_sums = [
        " + ".join(terms[start : start + _TERMS_PER_METHOD]) for start in starts
    ]
    return F.expr(
        " + ".join(
            f"greatest({partial_sum}, {partial_sum})" for partial_sum in partial_sums
        )
        or "double(null)"
    )


def squared_norm(vector: Column | str) -> Column:
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x * x)


def is_nonzero(vector: Column | str) -> Column:
    return (F.array_max(vector) > 0) | (F.array_min(vector) < 0)
