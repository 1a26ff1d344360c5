"""Text utilities for Spark columns and the Arrow arrays passed to Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from affinity.functions.arrays import ArrowColumn, iter_group_slices

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"

# Per-row overhead added to the text size, so that batches of empty texts are also bounded.
ROW_BYTES = 16
_BATCH_BYTES = 2 << 20


def sanitize_text(column: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so the text is safe for any library."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def word_count(column: Column | str) -> Column:
    return F.regexp_count(F.coalesce(column, F.lit("")), F.lit(WORD)).cast("long")


def first_words(column: Column | str, count: Column) -> Column:
    """Truncate the text after its first ``count`` words, preserving the original whitespace."""
    words = F.regexp_extract_all(column, F.lit(rf"\G[\x20\x09-\x0D]*{WORD}"), 0)
    return F.array_join(F.slice(words, 1, count.cast("int")), "")


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``batch_fn`` to complete, non-null texts in batches of a few megabytes."""

    @F.arrow_udf(return_type)
    def process_texts(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [batch_fn(batch) for batch in _byte_batches(texts, _BATCH_BYTES)]
        )
        release_memory()
        return results

    return lambda column: process_texts(sanitize_text(column))


def release_memory() -> None:
    """Release unused Arrow memory to the OS, so a long-lived worker does not tie up executor memory."""
    pa.default_memory_pool().release_unused()


def estimate_row_bytes(texts: ArrowColumn) -> np.ndarray:
    return pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES


def _byte_batches(texts: pa.Array, target_bytes: int) -> Iterator[pa.Array]:
    """Split texts into consecutive batches that exceed ``target_bytes`` by at most the size of their last text."""
    row_bytes = estimate_row_bytes(texts)
    return (
        texts[row_slice]
        for row_slice in iter_group_slices(
            (np.cumsum(row_bytes) - row_bytes) // target_bytes
        )
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes and the ``len(texts) + 1`` boundary offsets."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_one_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes in ``data`` that appear in ``byte_values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in byte_values for byte in range(256))),
        bool,
    )
