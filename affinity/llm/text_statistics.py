"""Exact full-text statistics used for quality filtering."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from affinity.llm.texts import is_one_of, make_text_udf, utf8_bytes

_WINDOW_WORDS = 5
_COUNTED_CHARACTERS = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_exclamations": "!?",
}
COUNTS = (
    *(
        "n_words",
        "word_chars",
        "n_distinct_words",
        "n_echoed_words",
        "n_repeat_words",
        "n_lines",
        "n_dup_lines",
    ),
    *_COUNTED_CHARACTERS,
)

# Whitespace and UTF-8 continuation bytes.
_NON_WORD_BYTES = string.whitespace.encode() + bytes(range(0x80, 0xC0))


def text_statistics(text: Column | str) -> Column:
    """Return a struct with the ``COUNTS`` fields, all 0 for a null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_echoed_words`` counts
    words equal to the previous word, and ``n_repeat_words`` counts words in a 5-gram that occurs more than once in
    the text. Blank lines are ignored, and ``n_dup_lines`` counts lines equal to an earlier line. Only ASCII capitals
    and digits are counted.
    """
    return make_text_udf(
        _count, f"struct<{', '.join(f'{name} long' for name in COUNTS)}>"
    )(text)


def _count(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)

    def count_bytes(byte_values: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(is_one_of(data, byte_values)), offsets)
        )

    def count_per_text(row_indices: np.ndarray) -> np.ndarray:
        return np.bincount(row_indices, minlength=len(texts))

    word_row_indices, word_codes = _factorize_parts(pc.ascii_split_whitespace(texts))
    line_row_indices, line_codes = _factorize_parts(pc.split_pattern(texts, "\n"))
    counts = {
        "n_words": count_per_text(word_row_indices),
        "word_chars": np.diff(offsets) - count_bytes(_NON_WORD_BYTES),
        "n_distinct_words": count_per_text(
            word_row_indices[_is_first_occurrence(word_codes)]
        ),
        "n_echoed_words": count_per_text(
            word_row_indices[1:][word_codes[1:] == word_codes[:-1]]
        ),
        "n_repeat_words": count_per_text(
            word_row_indices[_in_repeated_window(word_codes)]
        ),
        "n_lines": count_per_text(line_row_indices),
        "n_dup_lines": count_per_text(
            line_row_indices[~_is_first_occurrence(line_codes)]
        ),
        **{
            name: count_bytes(characters.encode())
            for name, characters in _COUNTED_CHARACTERS.items()
        },
    }
    return pa.StructArray.from_arrays([counts[name] for name in COUNTS], COUNTS)


def _factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _factorize_parts(parts: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and code of each non-blank part. Only equal parts of the same text share a code."""
    values = parts.flatten()
    is_non_blank = pc.and_not(pc.not_equal(values, ""), pc.ascii_is_space(values))
    row_indices = pc.list_parent_indices(parts).filter(is_non_blank).to_numpy()
    return row_indices, _factorize(
        row_indices << 32 | _factorize(values.filter(is_non_blank))
    )


def _is_first_occurrence(codes: np.ndarray) -> np.ndarray:
    return np.diff(np.maximum.accumulate(codes), prepend=-1) > 0


def _in_repeated_window(word_codes: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated n-gram of ``_WINDOW_WORDS`` words.

    N-grams are extended one word at a time. Unique prefixes are pruned, since their extensions are also unique.
    """
    starts = np.arange(max(len(word_codes) - _WINDOW_WORDS + 1, 0))
    ngram_codes = word_codes[starts]
    for length in range(1, _WINDOW_WORDS + 1):
        is_repeated = np.bincount(ngram_codes)[ngram_codes] > 1
        starts = starts[is_repeated]
        ngram_codes = ngram_codes[is_repeated]
        if length < _WINDOW_WORDS:
            ngram_codes = _factorize(ngram_codes << 32 | word_codes[starts + length])
    is_covered = np.zeros(len(word_codes), bool)
    for offset in range(_WINDOW_WORDS):
        is_covered[starts + offset] = True
    return is_covered
