"""Test that source mixing meets each source's target word count."""

import math
from collections import Counter

import pytest

from affinity.llm.jobs import mix_sources
from affinity.llm.mixing import (
    mix_by_words,
    named_weights,
    repeating_weights,
    with_allocations,
)
from affinity.llm.texts import word_count
from tests.llm.samples import (
    NO_COALESCE_SETTINGS,
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
    split_words,
)
from tests.support import spark_settings


def sum_by_key(pairs):
    sums = Counter()
    for key, value in pairs:
        sums[key] += value
    return sums


def targets_by_redistribution(sizes, share, max_epochs):
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[rank % 3] for rank, source in enumerate(sources)}
    targets = {}
    while weights:
        words_per_weight = (share * sum(sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if weights[source] * words_per_weight > max_epochs * sizes[source]
        ]
        for source in capped_sources or list(weights):
            targets[source] = min(
                weights.pop(source) * words_per_weight, max_epochs * sizes[source]
            )
    return targets


def test_job_meets_target_word_counts(spark, medium_dir, either_route):
    with spark_settings(spark, NO_COALESCE_SETTINGS):
        rows = mix_sources(spark, medium_dir).collect()
    input_rows = stored(medium_dir, "documents")
    assert {row.doc_id: row.size for row in rows} == {
        row["doc_id"]: len(split_words(row["text"])) for row in input_rows
    }
    sizes = sum_by_key((row.source, row.size) for row in rows)
    sampled_words = sum_by_key((row.source, row.taken) for row in rows)
    targets = targets_by_redistribution(sizes, 1.5, 2)
    for row in rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            targets[row.source]
        )
        epochs = row.target / row.source_size
        assert (
            math.floor(epochs) * row.size
            <= row.taken
            <= min(math.ceil(epochs), 2) * row.size
        )
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )
    assert sum(row.taken % row.size > 0 for row in rows) <= len(sizes)


def test_allocations_handle_edge_case_rows_regardless_of_partitioning(spark):
    def allocate(df):
        return with_allocations(
            df, word_count("text"), repeating_weights([5, 2, 1]), 0.1, 2
        )

    columns = ["doc_id", "text", "source", "target", "copies", "extra"]
    allocated_df = allocate(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    rows = allocated_df.select(columns).collect()
    assert Counter(row[:3] for row in rows) == Counter(make_edge_case_rows())
    targets = targets_by_redistribution(
        sum_by_key(
            (source, len(split_words(text)))
            for _, text, source in make_edge_case_rows()
        ),
        0.1,
        2,
    )
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    sampled_words = sum_by_key(
        (row.source, row.copies * len(split_words(row.text)) + row.extra)
        for row in rows
    )
    assert sampled_words == pytest.approx(targets, abs=3)
    assert_columns_preserved(allocated_df, ["copies", "target"])
    assert Counter(
        allocate(documents(spark, make_edge_case_rows()[::-1], 7))
        .select(columns)
        .collect()
    ) == Counter(rows)


def test_mix_repeats_drops_and_truncates_documents(spark):
    rows = [(n, generate_text(100, n), "abc"[n % 3]) for n in range(30)]
    df = with_conflicting_columns(documents(spark, [*rows, (30, None, "a")]))
    mixed_df = mix_by_words(
        df, named_weights({"a": 9, "b": 1}), share=0.99, max_epochs=2.5
    )
    assert mixed_df.columns == df.columns
    actual = mixed_df.collect()
    assert sum_by_key((row.source, len(split_words(row.text))) for row in actual) == {
        "a": 2500,
        "b": 470,
    }
    [truncated] = [
        row for row in actual if row.text and row.text != rows[row.doc_id][1]
    ]
    assert rows[truncated.doc_id][1].startswith(truncated.text)
    assert set(Counter(row.doc_id for row in actual if row.source == "a").values()) == {
        2,
        3,
    }


def test_oversized_share_is_capped_at_max_epochs(spark):
    df = documents(spark, [(1, "a b c", "x"), (2, "d", None)])
    assert Counter(
        row.doc_id for row in mix_by_words(df, repeating_weights([1]), 10, 2).collect()
    ) == {1: 2, 2: 2}


def test_empty_table_and_invalid_weights(spark):
    assert (
        mix_by_words(documents(spark, []), repeating_weights([1]), 1.5, 2).collect()
        == []
    )
    for weights in ([], [-1], [math.nan]):
        with pytest.raises(ValueError):
            repeating_weights(weights)
