"""Store a corpus as compressed binary files of token ids, with random access to individual tokens.

The output directory has one file per ``volume=<number>/n_tokens=<count>`` partition, with volumes ordered by
``doc_id``. A file consists of ``MAGIC``, a sequence of sections and a trailing line feed. Each section is a 64-bit
length prefix followed by that many bytes, padded to a multiple of 8. All numbers are little-endian. The sections are:

1. the document ids (int64);
2. the validity mask for those ids (one byte each);
3. the start offset of each document, followed by the end offset of the last (int64);
4. the file's token ids by descending frequency (uint32); tokens are stored as indices into this list;
5. the chunk width and size of each ``addressable_codes`` level (int64);
6. onwards, each level's chunks, continuation bitmap (uint64) and rank directory (uint32).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.arrays import ArrowColumn, iter_group_slices
from affinity.llm import addressable_codes
from affinity.llm.addressable_codes import Level
from affinity.llm.ordering import (
    RANGE_BYTES,
    range_partition_by_id,
    stretches,
    with_running_total,
)
from affinity.llm.tokens import (
    BATCH_BYTES,
    EncodedBatch,
    pack_token_ids,
    broadcast_encoder,
)
from affinity.operators.joins import broadcast_if_small

MAGIC = b"TOKDAC01"
_VOLUMES_PER_RANGE = 1_000_000
_TOKENS_PER_BATCH = 500_000


@dataclass(frozen=True)
class TokenFile:
    doc_ids: ArrowColumn
    bounds: np.ndarray
    vocabulary: np.ndarray
    levels: list[Level]

    @classmethod
    def of(cls, doc_ids: ArrowColumn, batches: Sequence[EncodedBatch]) -> "TokenFile":
        """Build a token file from consecutive encoded batches, without copying them at full integer width."""
        vocab_size = max(int(batch.ids.max()) for batch in batches) + 1
        counts = sum(np.bincount(batch.ids, minlength=vocab_size) for batch in batches)
        ids_by_frequency = np.argsort(-counts, kind="stable").astype(np.uint32)
        frequency_ranks = np.argsort(ids_by_frequency).astype(
            np.min_scalar_type(vocab_size)
        )
        levels = addressable_codes.encode(
            np.concatenate([frequency_ranks[batch.ids] for batch in batches])
        )
        bounds = np.concatenate(
            [[0], *(np.diff(batch.text_ends, prepend=0) for batch in batches)]
        ).cumsum()
        return cls(
            doc_ids, bounds, ids_by_frequency[: np.count_nonzero(counts)], levels
        )

    @classmethod
    def open(cls, path: str) -> "TokenFile":
        """Memory-map a local file, e.g. for a training loop. Only the pages that are accessed are read."""
        return cls.parse(np.memmap(path, np.uint8, "r"))

    @classmethod
    def parse(cls, content: bytes | pa.Buffer | np.ndarray) -> "TokenFile":
        """Parse a file as a view over its bytes. Raises ``ValueError`` if it is truncated or not a token file."""
        sections = _iter_sections(np.frombuffer(content, np.uint8))

        def read(*dtypes: str) -> list[np.ndarray]:
            return [next(sections).view(dtype) for dtype in dtypes]

        ids, has_id, bounds, vocabulary, shapes = read("<i8", "?", "<i8", "<u4", "<i8")
        levels = [
            Level(width, size, *read("u1", "<u8", "<u4"))
            for width, size in shapes.reshape(-1, 2).tolist()
        ]
        return cls(pa.array(ids, mask=~has_id), bounds, vocabulary, levels)

    def to_bytes(self) -> bytes:
        sections = [
            self.doc_ids.fill_null(0).to_numpy().astype("<i8"),
            self.doc_ids.is_valid().to_numpy(zero_copy_only=False),
            self.bounds.astype("<i8"),
            self.vocabulary.astype("<u4"),
            np.array([(level.width, level.size) for level in self.levels], "<i8"),
            *(
                section
                for level in self.levels
                for section in (level.chunks, level.goes_on, level.ranks)
            ),
        ]
        framed = (
            data.nbytes.to_bytes(8, "little") + data.tobytes() + bytes(-data.nbytes % 8)
            for data in sections
        )
        return b"".join([MAGIC, *framed])

    def tokens_at(self, positions: ArrayLike) -> np.ndarray:
        """Return the token ids at the given positions, in constant time per lookup."""
        positions = np.asarray(positions, np.int64)
        if ((positions < 0) | (positions >= self.bounds[-1])).any():
            raise IndexError(f"the file holds positions 0 to {self.bounds[-1] - 1}")
        return self.vocabulary[addressable_codes.values_at(self.levels, positions)]

    def tokens(self) -> np.ndarray:
        return self.vocabulary[addressable_codes.decode(self.levels)]


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> None:
    """Tokenize each full ``text``, append ``eos_id``, and write the ids to a new directory in ``doc_id`` order.

    The texts are shuffled once, and each file covers about ``range_bytes`` of text. Spark writes and commits the
    files, so any Spark-supported file system works and task retries do not produce duplicates.

    A null or empty text is encoded as just ``eos_id``, and a long text is never split across files. Null ids sort
    first and are read back as null. Rows with the same id are all written, in ``range_partition_by_id`` order. Empty
    input gives an empty directory. Columns other than ``doc_id`` and ``text`` are ignored, regardless of name.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def encode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_index, table in enumerate(stretches(batches, 2 * range_bytes)):
            text_batches = (
                batch["text"].combine_chunks()
                for batch in stretches(table.to_batches(), 2 * BATCH_BYTES)
            )
            file = TokenFile.of(
                table["doc_id"],
                [get_encoder().encode(texts, eos_id) for texts in text_batches],
            )
            volume = table["range"][0].as_py() * _VOLUMES_PER_RANGE + file_index
            yield pa.record_batch(
                {
                    "volume": [volume],
                    "n_tokens": file.bounds[-1:],
                    "content": [file.to_bytes()],
                }
            )

    files = range_partition_by_id(documents, range_bytes).mapInArrow(
        encode_range, "volume long, n_tokens long, content binary"
    )
    # Spark has no binary sink, but its text sink writes a value's bytes unchanged and only appends a line feed.
    output_df = files.withColumn("content", F.col("content").cast("string"))
    output_df.write.partitionBy("volume", "n_tokens").text(
        output_dir, compression="none"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start`` (its global token offset), ``n_tokens`` and ``ids``.

    Token ids are little-endian unsigned 32-bit integers. Each file's start offset is derived from the paths alone.
    """
    volume, n_tokens = (
        F.regexp_extract("path", r"/volume=(\d+)/n_tokens=(\d+)/[^/]+$", group)
        for group in (1, 2)
    )
    files = spark.read.load(input_dir, "binaryFile", recursiveFileLookup=True)
    files = files.withColumns(
        {"volume": volume.cast("long"), "n_tokens": n_tokens.cast("long")}
    )
    volumes = files.select("volume", "n_tokens")
    offsets = with_running_total(
        volumes, F.col("n_tokens"), ["volume"], name="start"
    ).select("volume", "start")
    offsets = broadcast_if_small(offsets, volumes.count() * limits.ROW_OVERHEAD_BYTES)
    files_with_offsets = files.join(offsets, "volume").select("start", "content")
    return files_with_offsets.mapInArrow(
        _parse_documents, "doc_id long, start long, n_tokens long, ids binary"
    )


def _parse_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, content in zip(batch["start"].to_pylist(), batch["content"]):
            file = TokenFile.parse(content.as_buffer())
            metadata = {
                "doc_id": file.doc_ids,
                "start": start + file.bounds[:-1],
                "n_tokens": np.diff(file.bounds),
            }
            rows = pa.record_batch(
                {**metadata, "ids": pack_token_ids(file.tokens(), file.bounds)}
            )
            yield from (
                rows[row_slice]
                for row_slice in iter_group_slices(
                    file.bounds[:-1] // _TOKENS_PER_BATCH
                )
            )


def _iter_sections(content: np.ndarray) -> Iterator[np.ndarray]:
    if content[: len(MAGIC)].tobytes() != MAGIC:
        raise ValueError("not a token file")
    start = len(MAGIC) + 8
    while True:
        size = int.from_bytes(content[start - 8 : start].tobytes(), "little")
        if start + size > len(content):
            raise ValueError("the token file is cut short")
        yield content[start : start + size]
        start += size + -size % 8 + 8
