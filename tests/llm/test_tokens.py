"""Test that batched, cached encoding exactly matches the tokenizer libraries' output for full texts."""

from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from affinity.llm import tokens
from affinity.llm.jobs import count_tokens
from affinity.llm.tokens import Encoder, resolve_tokenizer_path, with_token_counts
from tests.llm.samples import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    stored,
    with_conflicting_columns,
)

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES = "piece_bpe_32k.model"
CHARACTERS = " \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,!'<|7sAéßž×ж#&Σ東😀\u0301"
FRAGMENTS = [*CHARACTERS, "  ", "\n\n", "'ll", "word", "<|endoftext|>"]


@cache
def whole(name):
    if name == PIECES:
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def encoder(name, batch_bytes):
    return Encoder(
        Path(resolve_tokenizer_path(name)).read_bytes(), Path(name).suffix, batch_bytes
    )


@pytest.mark.parametrize("name", [BYTES, WORDS, PIECES])
@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=4
    )
)
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    expected = [whole(name)(text) for text in texts]
    text_array = pa.array(texts, pa.string())
    assert encoder(name, 16).count(text_array).tolist() == [
        len(ids) for ids in expected
    ]
    assert encoder(name, 16).encode(text_array, 9).ids.tolist() == [
        token for ids in expected for token in [*ids, 9]
    ]


def test_chunking_is_enabled_only_for_supported_tokenizers():
    assert [encoder(name, 16).cuts_texts for name in (BYTES, WORDS, PIECES)] == [
        True,
        True,
        False,
    ]


def test_cache_eviction_does_not_change_tokens(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_TOKENS", 500)
    text = generate_text(3000)
    assert encoder(BYTES, 700).encode(pa.array([text]), 0).ids[:-1].tolist() == whole(
        BYTES
    )(text)


def test_sentences_end_at_full_stops_and_line_breaks():
    batch = encoder(BYTES, 16).encode(
        pa.array(["", "It costs 3.50 now. Really?\nYes", " no. end."]), 0
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTES))
    sentences = np.split(
        batch.ids, np.union1d(batch.text_ends, batch.sentence_ends)[:-1]
    )
    expected = ["!", "It costs 3.50 now.", " Really?", "\nYes!", " no.", " end.!"]
    assert [tokenizer.decode(sentence.tolist()) for sentence in sentences] == expected


@pytest.mark.parametrize("name", [WORDS, PIECES])
def test_token_counts_for_edge_case_rows(spark, name):
    counts_df = with_token_counts(
        with_conflicting_columns(documents(spark, make_edge_case_rows())),
        resolve_tokenizer_path(name),
        batch_bytes=5000,
    )
    expected = [
        (doc_id, len((text or "").encode()), len(whole(name)(text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert Counter(
        map(tuple, counts_df.select("doc_id", "n_bytes", "n_tokens").collect())
    ) == Counter(expected)
    assert_columns_preserved(counts_df, ["n_tokens"])


def test_invalid_utf8_and_empty_tables(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert with_token_counts(
        invalid_df, resolve_tokenizer_path(WORDS)
    ).first().n_tokens == len(whole(WORDS)("a�b"))
    assert (
        with_token_counts(documents(spark, []), resolve_tokenizer_path(WORDS)).collect()
        == []
    )


def test_job_counts_tokens_for_all_documents(spark, small_dir):
    actual = {
        row.doc_id: (row.n_tokens, row.over_limit)
        for row in count_tokens(spark, small_dir).collect()
    }
    expected_counts = {
        row["doc_id"]: len(whole(WORDS)(row["text"]))
        for row in stored(small_dir, "documents")
    }
    assert actual == {
        doc_id: (count, count > 2048) for doc_id, count in expected_counts.items()
    }
