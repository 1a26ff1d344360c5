"""Exact hypergeometric sampling as column expressions, in constant time for any population size."""

import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.hashing import uniform
from affinity.functions.vectors import literal

# The acceptance rate exceeds 23%, so the chance that all attempts fail is below the resolution of a random double.
_MAX_ATTEMPTS = 150
# Error of Stirling's approximation to the log-gamma function at 1, 2, 3 and so on.
_STIRLING_ERRORS = [
    math.lgamma(x) - (x - 0.5) * math.log(x) + x - math.log(2 * math.pi) / 2
    for x in range(1, 100)
]


def hypergeometric(total: Column, good: Column, draws: Column, key: Column) -> Column:
    """Sample how many of the ``good`` items are among ``draws`` taken from ``total``; deterministic given ``key``.

    Uses rejection sampling: counts are proposed by a ratio of uniforms and accepted by their probability relative
    to the mode's (Stadlober, "The ratio of uniforms approach for generating discrete random variates", 1990).
    """

    def sample_urn(urn: Column) -> Column:
        p = urn.good / F.greatest(urn.balls, F.lit(1))
        denominator = F.greatest(urn.balls - 1, F.lit(1))
        variance = urn.draws * p * (1 - p) * (urn.balls - urn.draws) / denominator
        width = 2 * F.sqrt((2 * variance + 1) / math.e) + (
            3 - 2 * math.sqrt(3 / math.e)
        )
        mode = F.least(
            F.floor((urn.draws + 1) * (urn.good + 1) / (urn.balls + 2)),
            urn.draws,
            urn.good,
        )

        def contingency_table(count: Column) -> Column:
            """Return the good/other by drawn/remaining counts, whose factorials form the PMF's denominator."""
            return F.array(
                count,
                urn.good - count,
                urn.draws - count,
                urn.balls - urn.good - urn.draws + count,
            )

        def accept_or_null(trial: Column) -> Column:
            log_ratios = F.zip_with(
                contingency_table(mode),
                contingency_table(trial.proposed),
                _log_factorial_ratio,
            )
            accepted = 2 * F.log(trial.height) <= F.aggregate(
                log_ratios, F.lit(0.0), lambda acc, x: acc + x
            )
            return F.when(
                (F.array_min(contingency_table(trial.proposed)) >= 0) & accepted,
                trial.proposed.cast("long"),
            )

        def try_sample(result: Column, attempt: Column) -> Column:
            u = 1 - uniform(0, urn.key, attempt)
            v = uniform(1, urn.key, attempt) - 0.5
            proposed = F.rint(urn.draws * p + width * v / u)
            return F.coalesce(result, _let(accept_or_null, proposed=proposed, height=u))

        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_MAX_ATTEMPTS)),
            F.lit(None).cast("long"),
            try_sample,
        )

    return _let(
        sample_urn,
        balls=total.cast("double"),
        good=good.cast("double"),
        draws=draws.cast("double"),
        key=key,
    )


def _log_factorial_ratio(above: Column, below: Column) -> Column:
    """Compute ``log(above! / below!)`` in a form that is numerically stable for large, nearly equal inputs."""

    def stirling_error(x: Column) -> Column:
        tabulated = F.get(
            literal(_STIRLING_ERRORS, "array<double>"), (x - 1).try_cast("int")
        )
        return F.coalesce(tabulated, (1 - 1 / (30 * x * x)) / (12 * x))

    x, y = above + 1, below + 1
    return (
        (x - y) * (F.log(x) - 1)
        + (y - 0.5) * F.log1p((x - y) / y)
        + stirling_error(x)
        - stirling_error(y)
    )


def _let(body: Callable[[Column], Column], **values: Column) -> Column:
    """Apply ``body`` to a struct of ``values``, evaluating each value once however often it is referenced."""
    return F.transform(
        F.array(F.struct(*(value.alias(name) for name, value in values.items()))), body
    )[0]
