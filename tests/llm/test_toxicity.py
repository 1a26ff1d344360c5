"""Tests for clause-level toxicity scoring. All insults and threats here are synthetic test data."""

import math
import random
import zlib
from collections import Counter
from functools import reduce
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from affinity.llm.abuse_grammar import SEED_INSULTS, SYMBOLS, Scorer, build_cascade
from affinity.llm.jobs import score_toxicity
from affinity.llm.toxicity import THRESHOLD, drop_toxic, learn_lexicon, with_toxicity
from affinity.llm.transducers import Transducer
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)
from tests.support import CLUSTER_LIKE_SETTINGS, spark_settings

PARTS = build_cascade()
COMPOSED = reduce(Transducer.then, PARTS)
SCORER = Scorer()
CONSONANTS = "bcdfghjklmnpqrstvwxz"


def score(text):
    return SCORER.judge(text)["score"]


def learn_sample_lexicon(spark, toxic_texts, clean_texts, **options):
    docs_df = documents(
        spark, [(n, text, "a") for n, text in enumerate([*toxic_texts, *clean_texts])]
    )
    return learn_lexicon(
        docs_df,
        docs_df.selectExpr("doc_id", f"int(doc_id < {len(toxic_texts)}) AS toxic"),
        **options,
    )


@given(st.lists(st.sampled_from(SYMBOLS), min_size=1, max_size=30))
def test_composed_transducer_matches_sequential_application(symbols):
    outputs, weights = symbols, []
    for stage in PARTS:
        outputs, stage_weights = zip(*stage.run(outputs))
        weights.append(stage_weights)
    assert list(COMPOSED.run(symbols)) == list(
        zip(outputs, map(math.prod, zip(*weights)))
    )


def test_sentence_boundary_resets_state():
    assert {arcs["stop"][0] for arcs in COMPOSED.arcs} == {0}


@pytest.mark.parametrize(
    "abusive, kind, harmless",
    [
        ("You are an idiot.", "insult", "You are not an idiot."),
        ("You’re a clown", "insult", "The clown made the children laugh"),
        ("you are trash", "insult", "you forgot to take out the trash"),
        ("I said you are a moron", "insult", "The witness said, you are a moron"),
        ("She said hello. You moron!", "insult", "He called her a moron"),
        ("Not now, idiot", "insult", "Nobody is an idiot"),
        ("I will kill you", "threat", "I will never hurt you"),
        ("We're going to hurt you", "threat", "This will kill the process"),
        ("Kill yourself", "threat", "Tight shoes hurt you"),
    ],
)
def test_score_depends_on_clause_context(abusive, kind, harmless):
    assert score(harmless) < THRESHOLD <= score(abusive) <= 1
    assert SCORER.judge(abusive)["kind"] == kind


def test_score_increases_with_targeting_and_emphasis_but_not_length():
    assert (
        0
        < score("a loser")
        < score("you loser")
        < score("you utter loser")
        < score("you stupid ugly loser")
    )
    assert score("Take out the trash. " * 500) < THRESHOLD


def test_scoring_and_filtering_handle_edge_case_rows(spark):
    toxic_rows = [
        (300, generate_text(30_000) + ". Go away, you idiot", "a"),
        (None, "IDIOT " * 50_000, None),
    ]
    df = with_conflicting_columns(
        documents(spark, make_edge_case_rows() + toxic_rows * 2)
    )
    scored_df = with_toxicity(df)
    assert Counter(
        (row.doc_id, row.score > 0, row.predicted) for row in scored_df.collect()
    ) == Counter(
        [(doc_id, False, 0) for doc_id, _, _ in make_edge_case_rows()]
        + [(300, True, 1), (None, True, 1)] * 2
    )
    assert scored_df.filter("doc_id = 300").first().clause == "you idiot"
    assert_columns_preserved(scored_df, ["score"])
    clean_df = drop_toxic(df)
    assert clean_df.columns == df.columns and Counter(
        row[:3] for row in clean_df.collect()
    ) == Counter(make_edge_case_rows())
    assert with_toxicity(documents(spark, [])).collect() == []


def test_lexicon_learns_stems_and_ignores_other_words_in_duplicated_text(spark):
    clean_texts = [generate_text(60, n) + " the trash" for n in range(200)]
    varied_texts = [
        f"{generate_text(60, 200 + n)} zorbl{'aeiou'[n % 5]}x" for n in range(20)
    ]
    repeated_texts = [
        f"{generate_text(5, 300 + n)} quiet weather zorblax {n}" for n in range(40)
    ]
    docs_df = documents(
        spark,
        [
            (n, text, "a")
            for n, text in enumerate(
                [*clean_texts, *varied_texts, *repeated_texts, None]
            )
        ],
    )
    labels = [(n, int(200 <= n < 260)) for n in range(270)] + [
        (None, 1),
        (0, None),
        (1, 7),
        (2, 0),
    ]
    lexicon = learn_lexicon(
        docs_df, spark.createDataFrame(labels, "doc_id long, toxic int")
    )
    assert lexicon.keys() - SEED_INSULTS.keys() == {"zorbl*"}
    assert (
        lexicon["trash"] < 0.01 and Scorer(lexicon).judge("Zorblings!")["score"] > 0.8
    )
    assert (
        learn_lexicon(docs_df, spark.createDataFrame([], "doc_id long, toxic int"))
        == SEED_INSULTS
    )


def test_lexicon_learns_rare_insult_among_thousands_of_more_predictive_words(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(CONSONANTS, k=8)) for _ in range(3000)] + ["idiot"]
    # Give each copy a different word order so that none are deduplicated.
    permuted_texts = [" ".join(rng.sample(words, len(words))) for _ in range(30)]
    rare_insult_texts = [
        f"{generate_text(20, 2000 + n)} zorbl{'aeiou'[n % 5]}x" for n in range(20)
    ]
    lexicon = learn_sample_lexicon(
        spark,
        permuted_texts + rare_insult_texts,
        [generate_text(100, n) for n in range(2000)],
    )
    assert lexicon.keys() - SEED_INSULTS.keys() == {"zorbl*"}


def make_toxic_texts(count, seed):
    return [
        f"{generate_text(40, seed + n)} {('zorbl', 'quarg')[n % 2]}{'aeiou'[n % 5]}x"
        for n in range(count)
    ]


@pytest.mark.parametrize("sample_size", [1000, 200])
def test_lexicon_is_unchanged_when_a_third_of_rows_are_duplicates(spark, sample_size):
    toxic_texts = [generate_text(3000, 500) + " idiot", *make_toxic_texts(40, 300)]
    clean_texts = [
        generate_text(3000, 501) + " zorblax",
        *(generate_text(60, n) for n in range(200)),
    ]
    lexicon = learn_sample_lexicon(
        spark, toxic_texts, clean_texts, sample_size=sample_size
    )
    assert (
        learn_sample_lexicon(
            spark,
            toxic_texts[:1] * 121 + toxic_texts,
            clean_texts,
            sample_size=sample_size,
        )
        == lexicon
    )
    with spark_settings(spark, CLUSTER_LIKE_SETTINGS):
        assert (
            learn_sample_lexicon(
                spark,
                toxic_texts,
                clean_texts[:1] * 121 + clean_texts,
                sample_size=sample_size,
            )
            == lexicon
        )
    scorer = Scorer(lexicon)
    assert all(
        scorer.judge(unseen_text)["score"] >= THRESHOLD
        for unseen_text in make_toxic_texts(20, 600)
    )


def test_near_duplicates_are_counted_once(spark):
    base_text = generate_text(3000, 500) + " idiot"
    toxic_texts = make_toxic_texts(40, 300)
    clean_texts = [generate_text(60, n) for n in range(200)]
    lexicon = learn_sample_lexicon(
        spark, [f"{base_text} {n}" for n in range(120)] + toxic_texts, clean_texts
    )
    assert lexicon.keys() - SEED_INSULTS.keys() == {"zorbl*", "quarg*"}
    assert lexicon == learn_sample_lexicon(
        spark, [base_text, *toxic_texts], clean_texts
    )


def test_distinct_texts_in_large_sample_are_counted_separately(spark):
    insults = ["".join(letters) for letters in product(CONSONANTS, repeat=3)][:5200]
    toxic_texts = [f"{insult} {n}" for insult in insults for n in range(8)]
    lexicon = learn_sample_lexicon(
        spark,
        toxic_texts,
        [generate_text(100, n) for n in range(3000)],
        sample_size=50_000,
    )
    assert lexicon.keys() - SEED_INSULTS.keys() == set(insults)
    # Each insult gets 1/4 of the attribution in 8 texts, smoothed by a prior of 0.2 with a pseudocount of 2.
    assert {lexicon[insult] for insult in insults} == {(8 / 4 + 2 * 0.2) / (8 / 4 + 2)}


def test_precision_and_recall_on_held_out_documents(spark, large_dir):
    labels = {row["doc_id"]: row["toxic"] for row in stored(large_dir, "labels")}
    rows = [
        row
        for row in score_toxicity(spark, large_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    confusion_matrix = Counter((labels[row.doc_id], row.predicted) for row in rows)
    # Label noise limits recall: about 5% of the texts labelled toxic contain no abuse.
    assert confusion_matrix[1, 1] > 12 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    flipped_labels = [
        row | {"toxic": row["toxic"] ^ is_held_out(row["doc_id"])}
        for row in stored(small_dir, "labels")
    ]
    schema = pq.read_schema(f"{small_dir}/labels.parquet")
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{small_dir}/documents.parquet")
    rows = sorted(score_toxicity(spark, small_dir).collect())
    assert rows == sorted(score_toxicity(spark, tmp_path).collect())
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
