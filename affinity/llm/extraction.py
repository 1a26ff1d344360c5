"""Main-text extraction from web pages by sequence labelling of their leaf blocks.

Each block is encoded as a feature vector of its tag path and hashed words. A bidirectional LSTM runs over a page's
blocks, so each block is classified with the whole page as context (Leonhardt, Anand and Khosla, "Boilerplate
removal using a neural sequence labeling model", 2020).
"""

import zlib
from collections.abc import Sequence
from itertools import compress, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.llm import lstm
from affinity.llm.frames import bounded_sample
from affinity.llm.html_blocks import MARKS, Block, parse_blocks
from affinity.llm.lstm import BiLstm
from affinity.llm.page_layouts import (
    Example,
    generate_synthetic_page,
    labelled_by_landmarks,
)
from affinity.llm.texts import make_text_udf, sanitize_text

SAMPLE_PAGES = 200
_WORD_BUCKETS = 32
_MARK_BYTES = -(-len(MARKS) // 8)


def with_main_text(pages: DataFrame, labeller: BiLstm) -> DataFrame:
    """Add the article ``text`` extracted from ``html`` and its length ``n_chars`` in code points, without a shuffle.

    Blocks classified as content are joined with a blank line, in page order. Within each block, character references
    are decoded and whitespace is collapsed to single spaces.

    A null or empty page, or one without an article, yields an empty string. Malformed markup is tolerated, and pages
    of any length or nesting depth are parsed in full. All rows are preserved, including duplicates, and empty input
    produces empty output. Existing ``text`` and ``n_chars`` columns are overwritten; other columns pass through.
    """

    def extract_batch(batch: pa.Array) -> pa.Array:
        return pa.array(extract_main_texts(batch.to_pylist(), labeller), pa.string())

    return pages.withColumn(
        "text", make_text_udf(extract_batch, "string")("html")
    ).withColumn("n_chars", F.length("text").cast("long"))


def fit_labeller(
    pages: DataFrame,
    sample_pages: int = SAMPLE_PAGES,
    max_page_bytes: int = 200_000,
    composed_pages: int = 1500,
    seed: int = 0,
) -> BiLstm:
    """Train a labeller on up to ``sample_pages`` pages of at most ``max_page_bytes`` each (see ``page_layouts``).

    Training also uses ``composed_pages`` synthetic pages generated from the sample's words. If the sample is empty,
    only synthetic pages are used.
    """
    eligible_pages = pages.select(sanitize_text("html").alias("html")).filter(
        F.octet_length("html") <= max_page_bytes
    )
    sample = [
        parse_blocks(page)
        for page, in bounded_sample(eligible_pages, sample_pages, seed).collect()
    ]
    words = [
        word for blocks in sample for block in blocks for word in block.text.split()
    ]
    rng = Random(seed)
    synthetic_pages = [
        generate_synthetic_page(words, rng) for _ in range(composed_pages)
    ]
    return train_labeller(
        [*filter(None, map(labelled_by_landmarks, sample)), *synthetic_pages], seed
    )


def train_labeller(examples: Sequence[Example], seed: int = 0) -> BiLstm:
    """Train a labeller on one ``(blocks, labels)`` pair per page, labelled manually or by ``page_layouts``."""
    sequences = [block_features(blocks) for blocks, _ in examples]
    return lstm.train(
        sequences, [np.array(labels, bool) for _, labels in examples], seed=seed
    )


def extract_main_texts(pages: Sequence[str], labeller: BiLstm) -> list[str]:
    parsed = [parse_blocks(page) for page in pages]
    features = block_features([block for blocks in parsed for block in blocks])
    is_content = iter(
        (
            labeller.logits(features, np.array([len(blocks) for blocks in parsed])) > 0
        ).tolist()
    )
    return [
        "\n\n".join(
            block.text for block in compress(blocks, islice(is_content, len(blocks)))
        )
        for blocks in parsed
    ]


def block_features(blocks: Sequence[Block]) -> np.ndarray:
    """Build per-block features: path and nearest-element flags, hashed words, word count, depth and link density."""
    bitmasks = b"".join(
        mask.to_bytes(_MARK_BYTES)
        for block in blocks
        for mask in (block.path, block.nearest)
    )
    path_features = np.unpackbits(np.frombuffer(bitmasks, np.uint8)).reshape(
        len(blocks), 16 * _MARK_BYTES
    )

    word_counts = np.array([block.text.count(" ") + 1 for block in blocks], np.int64)
    words = (
        word for block in blocks for word in block.text.encode().lower().split(b" ")
    )
    buckets = np.fromiter(map(zlib.crc32, words), np.int64) % _WORD_BUCKETS
    flat_indices = (
        np.repeat(np.arange(len(blocks)) * _WORD_BUCKETS, word_counts) + buckets
    )
    bucket_counts = np.bincount(
        flat_indices, minlength=len(blocks) * _WORD_BUCKETS
    ).reshape(len(blocks), _WORD_BUCKETS)

    depths = [block.depth for block in blocks]
    link_densities = [block.link_share for block in blocks]
    layout_features = np.stack(
        [
            np.tanh(np.log(word_counts) / 2 - 1),
            np.tanh(np.array(depths) / 8),
            link_densities,
        ],
        axis=1,
    )
    # Smooth the term frequencies, since blocks of one or two words carry little signal.
    return np.hstack(
        [path_features, bucket_counts / (word_counts[:, None] + 4), layout_features],
        dtype=np.float32,
    )
