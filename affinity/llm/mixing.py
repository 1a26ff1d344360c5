"""Mix data sources according to target weights, with exact token budgets.

Each document gets a pseudorandom sort key by hashing its id. A source is read in key order, for multiple epochs
if its budget exceeds its size, until the running total of sizes reaches the budget. One cutoff per source
determines the allocation of all its documents, so only keys and sizes are shuffled.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.vectors import literal
from affinity.llm.frames import unwrap_rows, wrap_rows
from affinity.llm.ordering import with_running_total
from affinity.llm.texts import first_words, word_count
from affinity.operators.joins import broadcast_if_small, lookup_join
from affinity.runtime import materialize

# Adds a ``weight`` column to a DataFrame with one row per ``source``.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str, float], default_weight: float = 0.0
) -> Weighting:
    """Weight sources by name. Unlisted and null sources get ``default_weight``."""
    _validate_weights([*weights.values(), default_weight])

    def add_weights(sources: DataFrame) -> DataFrame:
        weight = F.try_element_at(
            literal(dict(weights), "map<string, double>"), F.col("source")
        )
        return sources.withColumn(
            "weight", F.coalesce(weight, F.lit(float(default_weight)))
        )

    return add_weights


def repeating_weights(weights: Sequence[float]) -> Weighting:
    """Assign weights round-robin to the sources, sorted by code point with nulls last."""
    _validate_weights(weights)

    def add_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_total(
            sources, F.lit(1), [F.isnull("source"), "source"], name="rank"
        )
        weight = F.get(
            literal(list(weights), "array<double>"),
            (F.col("rank") % len(weights)).cast("int"),
        )
        return ranked.withColumn("weight", weight).drop("rank")

    return add_weights


def with_allocations(
    documents: DataFrame,
    size: Column,
    weighting: Weighting,
    share: float,
    max_epochs: float,
    seed: int = 0,
) -> DataFrame:
    """Add each document's allocation in the mix, given its ``doc_id``, ``source`` and ``size`` in tokens.

    The total budget, ``share`` times the total token count, is split across sources by weight. Each source is
    capped at ``max_epochs`` times its size, and any excess is redistributed to the others by weight. The added
    columns are ``source_size``, ``target`` (the source's budget), ``copies`` (full copies of the document) and
    ``extra`` (additional tokens from its start). Only the document at a source's cutoff has extra tokens, which
    bring the source's total to its target rounded to a whole token.

    Null is treated as a separate source. A null or negative size counts as 0, and a source with no tokens or zero
    weight contributes nothing. Rows with the same source and id, including null ids, are sampled together; at the
    cutoff each contributes the same fraction, rounded down. No rows are dropped, and empty input gives empty output.
    Other columns pass through unless an output column replaces them. Results are deterministic under any partitioning.
    """
    rows = _allocate_tokens(documents, size, weighting, share, max_epochs, seed)
    return unwrap_rows(rows, "source_size", "target", "copies", "extra")


def mix_by_words(
    documents: DataFrame,
    weighting: Weighting,
    share: float,
    max_epochs: float,
    seed: int = 0,
    length_column: str | None = None,
) -> DataFrame:
    """Build the mixed dataset using word counts as sizes, with one row per sampled copy of a document.

    The ``text`` at a source's cutoff is truncated after the last word that fits the budget, and its
    ``length_column``, if given, is updated. All other rows are unchanged, regardless of text length. Null
    texts count as zero words. See ``with_allocations`` for the allocation rules.
    """
    rows = _allocate_tokens(
        documents, word_count("text"), weighting, share, max_epochs, seed
    )
    epochs = F.col("copies") + (F.col("extra") > 0).cast("long")
    repeated = rows.withColumn(
        "epoch", F.explode(F.when(epochs > 0, F.sequence(F.lit(0), epochs - 1)))
    )
    truncated_text = F.when(
        F.col("epoch") == F.col("copies"), first_words("row.text", F.col("extra"))
    )
    row = F.col("row").withField("text", F.coalesce(truncated_text, "row.text"))
    if length_column:
        length = F.length(truncated_text).cast(documents.schema[length_column].dataType)
        row = row.withField(
            length_column, F.coalesce(length, F.col("row")[length_column])
        )
    return unwrap_rows(repeated.withColumn("row", row))


def _allocate_tokens(
    documents: DataFrame,
    size: Column,
    weighting: Weighting,
    share: float,
    max_epochs: float,
    seed: int,
) -> DataFrame:
    if share < 0 or max_epochs <= 0:
        raise ValueError("share must not be negative, and max_epochs must be positive")
    source = F.col("source").cast("string")
    key = F.xxhash64(F.lit(seed), F.col("doc_id").cast("long"))
    rows = wrap_rows(
        documents, source=source, key=key, size=F.greatest(size.cast("long"), F.lit(0))
    )
    key_sizes = materialize(
        rows.groupBy("source", "key").agg(F.sum("size").alias("size"))
    )
    sources = materialize(
        weighting(key_sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    )
    row_bytes = (
        F.coalesce(F.octet_length("source"), F.lit(0)) + 2 * limits.ROW_OVERHEAD_BYTES
    )
    table_bytes = sources.agg(F.sum(row_bytes)).first()[0] or 0

    def join_on_source(
        df: DataFrame, lookup_df: DataFrame, how: str = "inner"
    ) -> DataFrame:
        # Wrap the join key in a struct to make the join null-safe.
        left, right = (
            side.withColumn("named", F.struct("source")) for side in (df, lookup_df)
        )
        return lookup_join(
            left, broadcast_if_small(right.drop("source"), table_bytes), "named", how
        ).drop("named")

    budgets = _compute_budgets(sources, share, max_epochs)
    running_totals = join_on_source(
        with_running_total(key_sizes, F.col("size"), ["key"], by=["source"]), budgets
    )
    remaining = F.col("last_epoch") - F.col("before")
    cutoff = F.struct("key", "size", remaining.alias("room")).alias("cut")
    cutoffs = running_totals.filter(
        (remaining >= 0) & (remaining < F.col("size"))
    ).select("source", cutoff)
    prorated_tokens = F.expr("cast(size AS decimal(19)) * cut.room DIV cut.size")
    return join_on_source(
        rows, materialize(join_on_source(budgets, cutoffs, "left"))
    ).withColumns(
        {
            "copies": F.col("epochs")
            + F.when(F.col("key") < F.col("cut.key"), 1).otherwise(0),
            "extra": F.when(
                F.col("key") == F.col("cut.key"), prorated_tokens
            ).otherwise(0),
        }
    )


def _compute_budgets(sources: DataFrame, share: float, max_epochs: float) -> DataFrame:
    """Compute each source's ``target`` and split it into full ``epochs`` plus the tokens in the ``last_epoch``.

    Uses water-filling: every source gets the same number of tokens per unit of weight, up to its cap.
    That rate is raised as sources hit their caps, until no more do.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * float(max_epochs)
    rate = 0.0
    while True:
        is_capped = cap <= weight * rate
        remaining_tokens = F.sum("source_size") * float(share) - F.sum(
            F.when(is_capped, cap).otherwise(0.0)
        )
        next_rate = sources.agg(
            F.try_divide(remaining_tokens, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_rate is None or next_rate <= rate:
            break
        rate = next_rate
    targets = sources.select(
        "source", "source_size", F.least(cap, weight * rate).alias("target")
    )
    return targets.withColumn(
        "budget", F.least(F.round("target").cast("long"), F.floor(cap))
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS last_epoch",
    )


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            f"weights must be given, finite and not negative, unlike {list(weights)}"
        )
