"""Pack documents into training sequences while preserving their order.

The token stream is split into sequences by dynamic programming. The cost of a sequence is its padding plus a
penalty for where it ends: zero at a document boundary, small at a sentence boundary, and large mid-sentence.
Mid-sentence cuts are allowed only when the sentence exceeds the sequence length.
"""

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity.functions.arrays import concat_ranges
from affinity.llm.ordering import RANGE_BYTES, range_partition_by_id, stretches
from affinity.llm.tokens import EncodedBatch, pack_token_ids, broadcast_encoder

_PIECES_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_SEQUENCE_BITS = 32
_CHUNK_BYTES = 4 << 20
# Number of candidate cuts per sequence length within a sentence that is too long for one sequence.
_FORCED_STEPS = 64


@dataclass(frozen=True)
class PackingConfig:
    """Sequence length and the penalty for each type of cut, expressed in padding tokens."""

    length: int = 1024
    sentence_penalty: int = 16
    forced_penalty: int = 128

    def __post_init__(self):
        if self.length < 1 or min(self.sentence_penalty, self.forced_penalty) < 0:
            raise ValueError(
                f"the length must be positive and no penalty negative: {self}"
            )

    def places(self, encoded: EncodedBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions in ascending order, and their penalties."""
        boundaries = np.sort(np.append(encoded.text_ends, encoded.sentence_ends))
        gaps = np.diff(boundaries, prepend=0)
        step = max(self.length // _FORCED_STEPS, 1)
        n_forced = np.where(gaps > self.length, (gaps - 1) // step, 0)
        forced_cuts = np.repeat(boundaries - gaps, n_forced) + step * concat_ranges(
            np.ones_like(n_forced), n_forced
        )
        cuts_by_type = encoded.text_ends, encoded.sentence_ends, forced_cuts
        penalties = np.repeat(
            [0, self.sentence_penalty, self.forced_penalty],
            [len(cuts) for cuts in cuts_by_type],
        )
        positions = np.concatenate(cuts_by_type)
        order = np.argsort(positions, kind="stable")
        return positions[order], penalties[order]


def pack_in_order(
    documents: DataFrame,
    tokenizer_path: str,
    config: PackingConfig = PackingConfig(),
    eos_id: int = 0,
    range_bytes: int = RANGE_BYTES,
) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk. Each token is in exactly one chunk.

    A chunk holds ``length`` token ``ids`` (little-endian uint32), beginning at ``start`` in a document of
    ``doc_tokens`` tokens that ends with ``eos_id``. It is placed at ``offset`` in sequence ``sequence_id``.
    Sequence ids increase with ``doc_id`` but are not consecutive.

    Texts are shuffled once, into ranges of about ``range_bytes``. Each task packs its range in batches of a few
    megabytes. Every batch is packed optimally and starts a new sequence, which adds less than one sequence of
    padding per million tokens.

    A null or empty text encodes to just ``eos_id``, and a long text spans as many sequences as needed. Null ids
    sort first. Rows with duplicate ids are all packed, ordered by text. Empty input gives empty output.
    Columns other than ``doc_id`` and ``text`` are ignored, regardless of their names.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def pack_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_sequences = 0
        for table in stretches(batches, _CHUNK_BYTES):
            encoded = get_encoder().encode(table["text"].combine_chunks(), eos_id)
            cuts = find_optimal_cuts(*config.places(encoded), config.length)
            first_sequence_id = (
                table["range"][0].as_py() << _SEQUENCE_BITS
            ) + n_sequences
            yield _pieces(
                table["doc_id"].combine_chunks(), encoded, cuts, first_sequence_id
            )
            n_sequences += len(cuts) - 1

    return range_partition_by_id(documents, range_bytes).mapInArrow(
        pack_range, _PIECES_SCHEMA
    )


def with_checksums(chunks: DataFrame) -> DataFrame:
    """Add a CRC-32 checksum of each chunk's token ids so consumers can verify the data they load."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def find_optimal_cuts(
    positions: np.ndarray, penalties: np.ndarray, max_length: int
) -> np.ndarray:
    """Find the cuts from 0 to the last position, at most ``max_length`` apart, that minimize padding plus penalties.

    Total padding is the combined sequence length minus a constant, so the cost of a position is ``max_length`` plus
    its penalty plus the lowest cost within the preceding ``max_length`` tokens. That sliding-window minimum is the
    front of a monotonic queue ordered by both position and cost. Each position is pushed and popped at most once.
    """
    queue, prev_cut = deque([(0, 0)]), {}
    for position, penalty in zip(positions.tolist(), penalties.tolist()):
        while queue[0][0] < position - max_length:
            queue.popleft()
        prev_cut[position], cost = queue[0]
        cost += max_length + penalty
        while queue[-1][1] >= cost:
            queue.pop()
        queue.append((position, cost))
    cuts = [queue[-1][0]]
    while cuts[-1]:
        cuts.append(prev_cut[cuts[-1]])
    return np.array(cuts[::-1])


def _pieces(
    doc_ids: pa.Array, encoded: EncodedBatch, cuts: np.ndarray, first_sequence_id: int
) -> pa.RecordBatch:
    text_bounds = np.append(0, encoded.text_ends)
    bounds = np.union1d(text_bounds, cuts)
    starts = bounds[:-1]
    doc_idx, seq_idx = (
        np.searchsorted(edges, starts, side="right") - 1
        for edges in (text_bounds, cuts)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts - text_bounds[doc_idx],
            "length": np.diff(bounds),
            "doc_tokens": np.diff(text_bounds)[doc_idx],
            "sequence_id": first_sequence_id + seq_idx,
            "offset": starts - cuts[seq_idx],
            "ids": pack_token_ids(encoded.ids, bounds),
        }
    )
