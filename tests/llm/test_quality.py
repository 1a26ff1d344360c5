"""Test that text statistics match a reference implementation and learned rules generalize to held-out documents."""

import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from affinity.llm import text_statistics
from affinity.llm.corpus import is_held_out
from affinity.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from affinity.llm.jobs import judge_quality
from affinity.llm.quality import drop_low_quality, learn_quality_rules, with_quality
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    stored,
    with_conflicting_columns,
    split_words,
)


def reference_counts(text):
    text, words = text or "", split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    char_classes = {
        "n_symbols": "[#*$%&|<>]",
        "n_capitals": "[A-Z]",
        "n_digits": "[0-9]",
        "n_exclamations": "[!?]",
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_distinct_words": len(set(words)),
        "n_echoed_words": sum(first == second for first, second in pairwise(words)),
        "n_repeat_words": len(repeated_positions),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        **{
            name: len(re.findall(pattern, text))
            for name, pattern in char_classes.items()
        },
    }


FRAGMENTS = ["a ", "a ", "a b c ", "a\n", "a a a a ", *"Bé😀#|7!\n\t\r\x0b\x1c\xa0 "]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_counts_match_reference(texts):
    assert text_statistics._count(pa.array(texts * 2)).to_pylist() == [
        reference_counts(text) for text in texts * 2
    ]


def test_sequential_covering_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = ((features.a > 0.6) & (features.b <= 0.4)) | (features.c > 0.9)
    rules = learn_rules(
        features[:4000],
        (true_labels ^ (rng.random(6000) < 0.03))[:4000],
        min_support=20,
    )
    reason_col = first_matching_rule(rules, {name: F.col(name) for name in features})
    predicted = (
        spark.createDataFrame(pa.table(features[4000:]))
        .select(reason_col.isNotNull())
        .toArrow()[0]
        .to_numpy()
    )
    assert (predicted == true_labels[4000:]).mean() > 0.98
    assert len(rules) <= 3 and sum(len(rule.conditions) for rule in rules) <= 7


def test_learns_no_rules_from_uninformative_features():
    features = pd.DataFrame({"a": [1.0] * 12, "b": [0.0, 0.0, 1.0, 1.0] * 3})
    for labels in ([True] * 12, [False] * 12, [True, False] * 6):
        assert learn_rules(features, pd.Series(labels)) == []


def test_thresholds_and_rule_precedence(spark):
    def make_distinct_words(count):
        return " ".join(f"w{n}" for n in range(count))

    texts = [
        make_distinct_words(9),
        make_distinct_words(10),
        "a b c d e " * 2 + make_distinct_words(40),
        "a b c d e " * 2 + make_distinct_words(39),
        make_distinct_words(60),
    ]
    rules = [
        Rule((Condition("n_words", True, 50),)),
        Rule((Condition("n_words", True, 55),)),
    ]
    quality_df = with_quality(
        documents(spark, [(n, text, "a") for n, text in enumerate(texts)]), rules
    )
    assert [
        (row.base_failed, row.kept, row.reason) for row in sorted(quality_df.collect())
    ] == [
        (True, False, "too few words"),
        (False, True, None),
        (False, True, None),
        (True, False, "too many repeated words"),
        (False, False, "n_words > 50"),
    ]


def test_edge_case_rows(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    quality_df = with_quality(df)
    rows = quality_df.collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    for row in rows:
        assert {name: row[name] for name in text_statistics.COUNTS} == reference_counts(
            row.text
        )
    assert_columns_preserved(quality_df, ["n_words", "kept", "reason"])
    filtered_df = drop_low_quality(df)
    assert filtered_df.columns == df.columns
    assert (
        filtered_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert Counter(row[:3] for row in filtered_df.collect()) == Counter(
        row[:3] for row in rows if row.kept
    )


def test_empty_tables(spark):
    empty_df = documents(spark, [])
    assert (
        learn_quality_rules(
            empty_df, spark.createDataFrame([(1, 0)], "doc_id long, quality int")
        )
        == []
    )
    assert with_quality(empty_df).collect() == []


def test_job_classifies_held_out_documents_accurately(spark, large_dir):
    labels = {row["doc_id"]: row["quality"] for row in stored(large_dir, "labels")}
    rows = judge_quality(spark, large_dir).where(is_held_out()).collect()
    confusion = Counter(
        (labels[row.doc_id], row.kept)
        for row in rows
        if row.doc_id in labels and not row.base_failed
    )
    assert (
        confusion[0, False] > 20 * confusion[0, True]
        and confusion[1, True] > 200 * confusion[1, False]
    )
