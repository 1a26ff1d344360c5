"""Batched token counting and encoding, with results identical to the underlying tokenizer library.

Byte-level and word-level BPE tokenizers never merge across word boundaries, so texts can be split into pieces
at those boundaries. This has two benefits. Batches have a uniform size in bytes, with long texts spanning
several batches. And since most words repeat, each worker caches pieces and only tokenizes cache misses.
"""

import os
import re
import string
from codecs import charmap_decode
from collections.abc import Callable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from affinity.functions.arrays import list_lengths, iter_group_slices
from affinity.llm.texts import (
    is_one_of,
    release_memory,
    sanitize_text,
    utf8_bytes,
    estimate_row_bytes,
)

BATCH_BYTES = 2 << 20
_LIBRARY_CALL_BYTES = 64 << 10
# Piece cache capacity in tokens, and the number of hash table slots: about 40 MB in total.
_REMEMBERED_TOKENS, _SLOTS = 3_000_000, 1 << 22

_SPACE = string.whitespace.encode()
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
_CLOSING_MARKS = b'.,;:!?")#$%&*'
# UTF-8 lead bytes of accented Latin and Cyrillic letters, and continuation bytes of the two math signs among them.
_LETTER_START = b"\xc3\xc4\xc5\xd0\xd1"
_SIGN_END = "×÷".encode()[1::2]
# Lead bytes of characters that can be neither whitespace nor the start of a special token.
_WORD_START = _ALPHANUMERIC + bytes(
    byte for byte in range(0xC3, 0x100) if byte not in b"\xe1\xe2\xe3"
)

_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſА-я]+")
# Byte-level vocabularies map unprintable bytes to characters starting at U+0100.
_UNPRINTABLE = [*range(33), *range(127, 161), 173]
_GLYPHS = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Edge cases for every type of split point. Splitting is disabled if it changes a tokenizer's output on any of them.
_PROBE_TEXT = "It's 3.14, isn't it?!  Two\tspaces.\n\nNew: line;\r\n  été \u00a0 e.g., ΟΔΟΣ x \u0301 東京 1,000...\n"


class EncodedBatch(NamedTuple):
    """Concatenated token ids of consecutive texts, with the exclusive end offset of each text and sentence."""

    ids: np.ndarray
    text_ends: np.ndarray
    sentence_ends: np.ndarray


def with_token_counts(
    documents: DataFrame, tokenizer_path: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text``, without adding special tokens. Does not shuffle.

    Null text is treated as empty, so both counts are 0. Texts are never truncated; only the tokens of a
    span with no word boundary must fit in memory. All rows are kept, including duplicates, and empty input
    gives empty output. Existing columns pass through unless an output column has the same name.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path, batch_bytes)

    @F.arrow_udf("long")
    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(get_encoder().count(texts))

    text = sanitize_text("text")
    return documents.withColumns(
        {"n_bytes": F.octet_length(text).cast("long"), "n_tokens": count_tokens(text)}
    )


def resolve_tokenizer_path(name: str) -> str:
    """Return ``name`` if it includes a directory; otherwise resolve it against ``$TOKENIZER_DIR``."""
    if os.path.dirname(name):
        return name
    if "TOKENIZER_DIR" not in os.environ:
        raise FileNotFoundError(
            f"give the path of {name}, or set TOKENIZER_DIR to its folder"
        )
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def broadcast_encoder(
    spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES
) -> Callable[[], "Encoder"]:
    """Broadcast a tokenizer file and return a function that tasks call to get their encoder.

    The encoder is cached in the broadcast value, so each worker builds it once and later tasks reuse the
    piece cache populated by earlier ones.
    """
    suffix = Path(path).suffix
    if suffix not in _TOKENIZER_LOADERS:
        raise ValueError(
            f"a tokenizer file ends in {' or '.join(_TOKENIZER_LOADERS)}, unlike {path}"
        )
    tokenizer_broadcast = spark.sparkContext.broadcast(
        {"file": Path(path).read_bytes()}
    )

    def get_encoder() -> Encoder:
        cache = tokenizer_broadcast.value
        if "encoder" not in cache:
            cache["encoder"] = Encoder(cache["file"], suffix, batch_bytes)
        return cache["encoder"]

    return get_encoder


def pack_token_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the ids between each pair of adjacent ``offsets`` into one binary value of little-endian uint32s."""
    buffers = [
        None,
        pa.py_buffer((4 * offsets).astype(np.int64)),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


class Encoder:
    """Encodes Arrow string arrays with a ``tokenizers`` (.json) or ``sentencepiece`` (.model) vocabulary."""

    def __init__(self, file: bytes, suffix: str, batch_bytes: int = BATCH_BYTES):
        self._library, special_tokens = _TOKENIZER_LOADERS[suffix](file)
        self._batch_bytes = batch_bytes
        self._pieces = pa.array([""])
        self._piece_ids = pa.array([[]], pa.list_(pa.uint32()))
        self._slots = np.zeros(_SLOTS, np.int32)
        edge_cases = [*special_tokens, *_CLOSING_MARKS.decode()]
        probes = [
            _PROBE_TEXT,
            *(
                f"a{part}b {part} é{part}{part} c.\n\n{part}\n\nd"
                for part in edge_cases
            ),
        ]
        self.cuts_texts = True
        self.cuts_texts = all(
            self.encode(pa.array([probe]), end_id=0).ids[:-1].tolist() == expected_ids
            for probe, expected_ids in zip(probes, self._library(probes))
        )

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        data, offsets = utf8_bytes(texts)
        counts = np.zeros(len(texts), np.int64)
        for splits, cache_indices in self._batches(data, offsets):
            token_offsets = np.append(
                0, np.cumsum(list_lengths(self._piece_ids)[cache_indices])
            )
            counts += np.diff(
                token_offsets[
                    np.searchsorted(splits, offsets.clip(splits[0], splits[-1]))
                ]
            )
        return counts

    def encode(self, texts: pa.Array, end_id: int) -> EncodedBatch:
        """Encode each text as token ids followed by ``end_id``.

        A sentence ends at ``.``, ``!`` or ``?`` followed by whitespace, or before a line break. Sentence
        boundaries are only available for tokenizers that support splitting.
        """
        data, offsets = utf8_bytes(texts)
        ids = [np.empty(0, np.uint32)]
        sentence_ends = [np.empty(0, np.int64)]
        total_tokens = 0
        text_ends = np.zeros(len(texts), np.int64)
        for splits, cache_indices in self._batches(data, offsets):
            piece_ids = self._piece_ids.take(cache_indices)
            token_offsets = piece_ids.offsets.to_numpy().astype(np.int64)
            starts = splits[:-1]
            text_ends += token_offsets[
                np.searchsorted(splits, offsets[1:].clip(splits[0], splits[-1]))
            ]
            first, previous = data[starts], data[starts - 1]
            is_sentence_end = (first == ord("\n")) | (
                is_one_of(previous, b".!?") & is_one_of(first, _SPACE)
            )
            sentence_ends.append(total_tokens + token_offsets[:-1][is_sentence_end])
            ids.append(piece_ids.values.to_numpy())
            total_tokens += token_offsets[-1]
        breaks = np.concatenate(sentence_ends)
        breaks = breaks[
            (np.diff(breaks, prepend=0) > 0)
            & (breaks != text_ends[np.searchsorted(text_ends, breaks)])
        ]
        return EncodedBatch(
            ids=np.insert(np.concatenate(ids), text_ends, end_id),
            text_ends=text_ends + np.arange(1, len(texts) + 1),
            sentence_ends=breaks + np.searchsorted(text_ends, breaks),
        )

    def _batches(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each batch's split points as byte offsets, along with the cache indices of its pieces."""
        start, window_size = 0, self._batch_bytes
        while start < len(data):
            window = data[start : start + window_size]
            can_split = (
                _find_word_boundaries(window)
                if self.cuts_texts
                else np.zeros(len(window) + 1, bool)
            )
            text_ends = (
                offsets[(offsets > start) & (offsets <= start + len(window))] - start
            )
            # A split before a text's last byte must not depend on the first byte of the next text.
            can_split[text_ends - 1] = False
            can_split[text_ends] = can_split[0] = True
            splits = start + np.flatnonzero(can_split)
            if len(splits) == 1:
                window_size *= 2
                continue
            buffers = [None, pa.py_buffer(splits), pa.py_buffer(data)]
            yield splits, self._remember(
                pa.Array.from_buffers(pa.large_string(), len(splits) - 1, buffers)
            )
            start, window_size = splits[-1], self._batch_bytes
            release_memory()

    def _remember(self, pieces: pa.Array) -> np.ndarray:
        """Encode and cache any uncached pieces, and return the cache index of every piece.

        Each piece hashes to a slot that holds a cache index. A hash collision is treated as a cache miss.
        """
        # Frequent pieces tend to appear first, so evict the newest entries.
        n_cached = (
            int(
                np.searchsorted(
                    self._piece_ids.offsets.to_numpy(),
                    np.int32(_REMEMBERED_TOKENS),
                    "right",
                )
            )
            - 1
        )
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.cast(pa.string())
        texts = distinct.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, texts), np.int64, len(texts)) % _SLOTS
        cache_indices = self._slots[slots].clip(max=n_cached - 1)
        misses = np.flatnonzero(
            pc.not_equal(self._pieces.take(cache_indices), distinct)
        )
        self._slots[slots[misses]] = cache_indices[misses] = n_cached + np.arange(
            len(misses)
        )
        chunks = iter_group_slices(
            np.cumsum(estimate_row_bytes(distinct)[misses]) // _LIBRARY_CALL_BYTES
        )
        new_ids = [
            pa.array(self._library(texts[misses[chunk]].tolist()), self._piece_ids.type)
            for chunk in chunks
        ]
        self._piece_ids = pa.concat_arrays([self._piece_ids[:n_cached], *new_ids])
        self._pieces = pa.concat_arrays(
            [self._pieces[:n_cached], distinct.take(misses)]
        )
        return cache_indices[dict_encoded.indices.to_numpy()]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)`` marking where a split does not change the tokenization.

    It is safe to split where whitespace follows a word or closing punctuation, where closing punctuation follows
    a word, and before the last whitespace character preceding a word.
    """
    is_space, is_alnum, is_punct = (
        is_one_of(data, charset) for charset in (_SPACE, _ALPHANUMERIC, _CLOSING_MARKS)
    )
    is_alnum = is_alnum | np.append(
        False, is_one_of(data[:-1], _LETTER_START) & ~is_one_of(data[1:], _SIGN_END)
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((is_alnum[:-1] | is_punct[:-1]) & is_space[1:]) | (
        is_alnum[:-1] & is_punct[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_one_of(data[1:], _WORD_START)
    return is_boundary


_BatchEncodeFn = Callable[[list[str]], list[list[int]]]


def _load_tokenizers(file: bytes) -> tuple[_BatchEncodeFn, list[str]]:
    # Spark allocates one core per task, but the library uses multiple threads by default.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    def encode_byte_level(texts: list[str]) -> list[list[int]]:
        """Pass plain words directly to the model, skipping the pre-tokenization that dominates encoding time."""
        tokenize = tokenizer.model.tokenize
        matches = list(map(_PLAIN_WORD.fullmatch, texts))
        rest = iter(encode([text for text, match in zip(texts, matches) if not match]))
        return [
            (
                [
                    token.id
                    for token in tokenize(
                        charmap_decode(text.encode(), None, _GLYPHS)[0]
                    )
                ]
                if match
                else next(rest)
            )
            for text, match in zip(texts, matches)
        ]

    special_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    splitter = tokenizer.pre_tokenizer
    use_fast_path = (
        isinstance(splitter, ByteLevel)
        and not splitter.add_prefix_space
        and tokenizer.normalizer is None
    )
    use_fast_path = use_fast_path and not any(
        map(_PLAIN_WORD.fullmatch, special_tokens)
    )
    return encode_byte_level if use_fast_path else encode, special_tokens


def _load_sentencepiece(file: bytes) -> tuple[_BatchEncodeFn, list[str]]:
    return SentencePieceProcessor(model_proto=file, num_threads=1).encode, []


_TOKENIZER_LOADERS = {".json": _load_tokenizers, ".model": _load_sentencepiece}
