"""Near-duplicate text detection using SimHash and exact search with vantage-point trees.

Only distinct fingerprints are searched, so exact duplicates add no search cost. Tasks emit a spanning forest of
their matches instead of every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from affinity import limits
from affinity.functions.arrays import rebatch
from affinity.llm.frames import bounded_sample, unwrap_rows, wrap_rows
from affinity.llm.texts import make_text_udf
from affinity.llm.vantage_trees import (
    Fork,
    PairPartition,
    Region,
    find_close_pairs,
    build_shard_tree,
    build_pair_partitions,
    route,
)
from affinity.operators.components import min_per_component, spanning_links
from affinity.operators.joins import broadcast_if_small, lookup_join
from affinity.runtime import core_count, materialize, task_count

SHARD_FINGERPRINTS = 500_000
_HASH_SEED = 42
_SAMPLES_PER_SHARD = 32
_SHINGLE_BATCH_SIZE = 65_535


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of the full text, as a long.

    The text is lower-cased (ASCII only) and split on ASCII whitespace. Each shingle of ``shingle_words`` consecutive
    words (or all the words of a shorter text) is joined with spaces and hashed with XXH64. A bit is set if it is
    set in more than half of the hashes, so a text that is null or has no words gets fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"a shingle has at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digests = b"".join(
            _simhash(text, shingle_words)
            for text in texts.cast(pa.large_binary()).to_pylist()
        )
        return pa.array(np.frombuffer(digests, np.int64))

    return make_text_udf(compute_fingerprints, "long")(text)


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Return each row's ``doc_id``, text ``fingerprint`` and ``component_id`` (the minimum id in its group).

    Fingerprints within Hamming distance ``max_distance`` are linked, and each connected component is a group. The
    search is exact. ``shard_size`` limits the resident fingerprints per task and does not affect the result.

    Null and empty texts share fingerprint 0 and are linked like any other; long texts are hashed in full. Duplicate
    rows each produce an output row. A null id is the component id only if the group has no other id. Empty input
    gives empty output. Columns other than ``doc_id`` and ``text`` are ignored, regardless of name.
    """
    grouped = _with_representatives(documents, shingle_words, max_distance, shard_size)
    return grouped.selectExpr(
        "member.doc_id", "id AS fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_size: int = SHARD_FINGERPRINTS,
) -> DataFrame:
    """Keep only the minimum-id row, with all its columns, of each group from ``find_near_duplicate_groups``.

    Ties on id are broken by the text hash. If both are equal, one row is kept arbitrarily.
    """
    grouped = _with_representatives(documents, shingle_words, max_distance, shard_size)
    is_canonical = F.col("leads")
    members = materialize(
        grouped.groupBy(
            "member", (F.col("member") == F.col("leader")).alias("leads")
        ).count()
    )
    n_drop, n_ties = members.agg(
        F.count_if(~is_canonical), F.count_if(is_canonical & (F.col("count") > 1))
    ).first()
    to_drop = broadcast_if_small(
        members.filter(~is_canonical).select("member"),
        3 * n_drop * limits.ROW_OVERHEAD_BYTES,
    )
    canonical_df = lookup_join(
        wrap_rows(documents, member=_document_key()), to_drop, "member", "left_anti"
    )
    # dropDuplicates shuffles the texts, so skip it when the remaining keys are already unique.
    return unwrap_rows(
        canonical_df.dropDuplicates(["member"]) if n_ties else canonical_df
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, shard_size: int = SHARD_FINGERPRINTS
) -> DataFrame:
    """Return edges (``id``, ``other_id``) between the distinct fingerprints in ``id``.

    The edges form the same connected components as the full set of pairs within ``max_distance``.
    """
    if not 0 <= max_distance <= 64:
        raise ValueError(f"fingerprints differ in 0 to 64 bits, not {max_distance}")
    parts = build_pair_partitions(max_distance)
    n_shards = max(
        task_count(fingerprints.count(), shard_size),
        core_count(fingerprints.sparkSession) // len(parts),
    )
    sample = np.sort(
        _unsigned_fingerprints(
            bounded_sample(fingerprints, _SAMPLES_PER_SHARD * n_shards).toArrow()
        )
    )
    # Assign shard ids to the trees round-robin.
    shard_ids = range(len(parts) * n_shards)
    trees = [
        build_shard_tree(sample, shard_ids[i :: len(parts)], partition)
        for i, partition in enumerate(parts)
    ]
    # Materialize, since another Python step in the same stage would double the Python workers on every executor.
    return materialize(
        fingerprints.mapInArrow(
            partial(_route_to_shards, trees, shard_size),
            "shard int, visits boolean, id long",
        )
        .repartitionById(len(shard_ids), "shard")
        .sortWithinPartitions("visits")
        .mapInArrow(partial(_search_shard, parts, shard_size), "id long, other_id long")
    )


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _document_key() -> Column:
    """Build a composite key that identifies a document and sorts null ids last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("digest"),
    )


def _with_representatives(
    documents: DataFrame, shingle_words: int, max_distance: int, shard_size: int
) -> DataFrame:
    """Return each row's fingerprint (``id``), document key (``member``) and group representative's key (``leader``)."""
    members = materialize(
        documents.select(
            fingerprint("text", shingle_words).alias("id"),
            _document_key().alias("member"),
        )
    )
    distinct = materialize(members.groupBy("id").agg(F.min("member").alias("first")))
    min_keys = min_per_component(
        distinct,
        link_similar_fingerprints(distinct.select("id"), max_distance, shard_size),
        "first",
    )
    representatives = distinct.join(min_keys, "id", "left").select(
        "id", F.coalesce("least", "first").alias("leader")
    )
    return lookup_join(members, representatives, "id")


def _unsigned_fingerprints(table: pa.Table) -> np.ndarray:
    return table["id"].to_numpy().view(np.uint64)


def _route_to_shards(
    trees: list[Fork | int], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch(batches, size):
        for shard, region in chain.from_iterable(
            route(tree, _unsigned_fingerprints(batch)) for tree in trees
        ):
            ids = np.concatenate(region).view(np.int64)
            is_probe = np.arange(len(ids)) >= len(region.residents)
            yield pa.record_batch(
                {
                    "shard": np.full(len(ids), shard, np.int32),
                    "visits": is_probe,
                    "id": ids,
                }
            )


def _search_shard(
    parts: list[PairPartition], size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Find the matching pairs in one shard and yield their spanning edges.

    The shard's resident fingerprints arrive first and are held in memory. Probe rows (flagged by ``visits``) may be
    far more numerous, so they are streamed in batches.
    """

    def iter_matches() -> Iterator[pa.RecordBatch]:
        residents = np.empty(0, np.uint64)
        for batch in rebatch(batches, 4 * size):
            ids = _unsigned_fingerprints(batch)
            is_probe = batch["visits"].to_numpy()
            residents = np.append(residents, ids[~is_probe])
            partition = parts[batch["shard"][0].as_py() % len(parts)]
            for pairs in find_close_pairs(Region(residents, ids[is_probe]), partition):
                yield pa.record_batch(
                    [col.view(np.int64) for col in pairs], ["id", "other_id"]
                )

    for pairs in rebatch(iter_matches(), 4 * size):
        yield pa.record_batch(
            list(spanning_links(*(col.to_numpy() for col in pairs.columns))),
            pairs.column_names,
        )
