"""Quality filtering with two fixed rules and a learned decision list, recording the reason for each rejection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from affinity.llm.decision_lists import Rule, first_matching_rule, learn_rules
from affinity.llm.frames import labelled_sample, unwrap_rows, wrap_rows
from affinity.llm.text_statistics import COUNTS, text_statistics

SAMPLE_SIZE = 20_000
_MIN_WORDS = 10
_MAX_REPEAT_PERCENT = 20

# Ratio features available to the rules, as (numerator, denominator) counts.
_RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "echoed_word_share": ("n_echoed_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}


def learn_quality_rules(
    documents: DataFrame, labels: DataFrame, sample_size: int = SAMPLE_SIZE
) -> list[Rule]:
    """Learn rules that predict a ``quality`` label of 0 from the statistics of up to ``sample_size`` labelled texts.

    Training uses only texts that pass the base rules, since learned rules are never applied to the others. Returns
    no rules unless both classes are present.
    """
    sample_df = _apply_quality_rules(
        labelled_sample(documents, labels, "quality", sample_size), ()
    )
    features = _features(F.struct(*COUNTS))
    features_df = sample_df.withColumns(features).select(
        "row.doc_id", "row.label", "kept", *features
    )
    # Filtering in Spark would compute the text statistics twice, once for the filter and once for the features.
    examples = features_df.toArrow().sort_by("doc_id").to_pandas().query("kept")
    return learn_rules(examples[list(features)], ~examples["label"])


def with_quality(documents: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Add the ``text_statistics`` counts, ``base_failed``, ``kept`` and the rejection ``reason`` in a single scan.

    A ``text`` fails the base rules if it has fewer than 10 words, or if more than 20% of its words are in repeated
    n-grams. Any other text is kept unless one of the ``rules`` matches; the first match gives the reason.

    Null and empty texts have no words and therefore fail. Long texts are not truncated, and a value exactly at a
    threshold passes. No rows are dropped or deduplicated, and empty input gives empty output. Other columns pass
    through unless an output column overwrites them.
    """
    return unwrap_rows(
        _apply_quality_rules(documents, rules), *COUNTS, "base_failed", "kept", "reason"
    )


def drop_low_quality(documents: DataFrame, rules: Sequence[Rule] = ()) -> DataFrame:
    """Return the unmodified rows that ``with_quality`` would mark as ``kept``."""
    return unwrap_rows(_apply_quality_rules(documents, rules).where("kept"))


def _apply_quality_rules(documents: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    counts = F.col("counts")
    too_short = counts.n_words < _MIN_WORDS
    too_repetitive = 100 * counts.n_repeat_words > _MAX_REPEAT_PERCENT * counts.n_words
    reason = (
        F.when(too_short, "too few words")
        .when(too_repetitive, "too many repeated words")
        .otherwise(first_matching_rule(rules, _features(counts)))
    )
    return (
        wrap_rows(documents, counts=text_statistics("text"))
        .select(
            "row",
            "counts.*",
            (too_short | too_repetitive).alias("base_failed"),
            reason.alias("reason"),
        )
        .withColumn("kept", F.isnull("reason"))
    )


def _features(counts: Column) -> dict[str, Column]:
    ratios = {
        name: counts[numer] / F.greatest(counts[denom], F.lit(1))
        for name, (numer, denom) in _RATIOS.items()
    }
    return {"n_words": counts.n_words.cast("double"), **ratios}
