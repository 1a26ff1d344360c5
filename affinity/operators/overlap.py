"""Exact top-N set overlap: for each owner of an item set, find the other owners sharing the most items.

A self-join on memberships produces a row for every pair of owners of an item, which is infeasible when
a third of all owners hold the same item. This module avoids materializing those pairs:

* Owners with identical item sets are interchangeable, so one representative is used as the query,
  and only the N smallest ids are kept as candidates.
* The search runs in tiles of bounded size, which emit only each query's top matches.
* Queries skip the posting lists of the most popular items, the *hot items*. Each owner's hot items are
  encoded as a bitmask. Candidates with equal masks tie on hot items, so only the N smallest ids per mask
  can be top matches without sharing another item.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions import arrays
from affinity.functions.hashing import hash_bucket, count_chunks
from affinity.operators.joins import lookup_join, union_by_name
from affinity.operators.ranking import top_n_per_group
from affinity.runtime import MAX_TASKS, core_count, materialize, repartition_for_explode

_COOCCURRENCES_PER_BATCH = 1 << 20
_MIN_TILE_SIZE = 2000
_OWNERS_PER_TILE = 16
_PAIR_BASE = 1 << 32
_HOT_ITEM_COUNTS = (1, 2, 4, 8, 16, 32, 64)
# Counting one co-occurrence costs about as much as this many mask comparisons.
_MASKS_PER_COOCCURRENCE = 16
_SHARED_SCHEMA = pa.schema(
    {"owner": pa.int64(), "other": pa.int64(), "shared": pa.int64()}
)


def top_overlaps(memberships: DataFrame, count: int) -> DataFrame:
    """Return ``owner``, ``place``, ``other`` and ``shared`` for each owner's top ``count`` matches.

    ``memberships`` must be materialized, with distinct rows and no nulls. ``owner`` is numeric and the
    other columns identify the item. Matches share at least one item; ties go to the smaller id.
    """
    # Fetch one extra match, since each owner also matches itself.
    matches = _leaders(_shared_memberships(memberships), count + 1)
    non_self_matches = matches.filter(F.col("owner") != F.col("other"))
    top_matches = top_n_per_group(
        non_self_matches, ["owner"], [F.desc("shared"), "other"], count
    )
    return top_matches.select("owner", "place", "other", "shared")


def _shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return memberships of items with multiple owners: ``owner``, a surrogate ``item`` id and ``width``,
    the owner's count of such items."""
    item_keys = [name for name in memberships.columns if name != "owner"]
    shared_items = memberships.groupBy(*item_keys).count().filter(F.col("count") > 1)
    item_ids = materialize(
        shared_items.withColumn("_number", F.monotonically_increasing_id())
    )
    rows = lookup_join(memberships, item_ids, item_keys).select(
        "owner", F.col("_number").alias("item")
    )
    return materialize(
        lookup_join(
            rows, rows.groupBy("owner").agg(F.count("*").alias("width")), "owner"
        )
    )


def _leaders(rows: DataFrame, count: int) -> DataFrame:
    """Return each owner's top ``count`` matches by shared item count, allowing self-matches."""
    max_items = math.ceil(
        limits.OVERLAP_TILE_ROWS.of(rows.sparkSession) / _OWNERS_PER_TILE
    )
    item_sets = materialize(
        rows.filter(F.col("width") <= max_items)
        .groupBy("owner", "width")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    ranked_owners = materialize(top_n_per_group(item_sets, ["items"], ["owner"], count))
    # An owner with too many items to collect into one row is its own representative.
    oversized = rows.filter(F.col("width") > max_items).withColumn("place", F.lit(1))
    candidates = union_by_name(
        ranked_owners.withColumn("item", F.explode("items")).drop("items"), oversized
    )
    matches = _search_overlaps(
        candidates.filter(F.col("place") == 1), candidates, count, max_items
    )

    representatives = ranked_owners.filter(F.col("place") == 1).select(
        "items", F.col("owner").alias("searcher")
    )
    owner_to_query = union_by_name(
        lookup_join(item_sets, representatives, "items").select("owner", "searcher"),
        oversized.select("owner", F.col("owner").alias("searcher")).distinct(),
    )
    return lookup_join(
        owner_to_query, matches.toDF("searcher", "other", "shared"), "searcher"
    ).drop("searcher")


def _search_overlaps(
    queries: DataFrame, candidates: DataFrame, count: int, max_items: int
) -> DataFrame:
    """Find top matches on a tile grid, hashing queries into rows and candidates into columns. A membership
    is sent only to tiles where its item occurs on the other side. A candidate with more than ``max_items``
    items is split across columns, and its partial counts are summed afterwards."""
    spark = candidates.sparkSession
    num_memberships = candidates.count()
    num_cols = max(math.ceil(num_memberships / limits.OVERLAP_TILE_ROWS.of(spark)), 1)
    num_rows = max(
        num_cols,
        min(
            math.ceil(core_count(spark) / num_cols),
            math.ceil(num_memberships / _MIN_TILE_SIZE),
        ),
    )
    salt = hash_bucket(count_chunks(F.col("width"), max_items), "item")
    left = queries.select("owner", "item", hash_bucket(num_rows, "owner").alias("row"))
    right = candidates.select(
        "owner",
        "item",
        (F.col("width") > max_items).alias("is_cut"),
        hash_bucket(num_cols, "owner", salt).alias("col"),
    )
    num_tasks = min(num_rows * num_cols, MAX_TASKS)

    def group_by_tile(
        side: DataFrame, other_side: DataFrame, axis: str, axis_size: int
    ) -> GroupedData:
        matched = lookup_join(
            side,
            other_side.groupBy("item").agg(F.collect_set(axis).alias(axis)),
            "item",
        )
        replicated = repartition_for_explode(
            matched, num_memberships * axis_size
        ).withColumn(axis, F.explode(axis))
        task_id = (F.col("row").cast("long") * num_cols + F.col("col")) % num_tasks
        partitioned = replicated.withColumn(
            "task", task_id.cast("int")
        ).repartitionById(num_tasks, "task")
        # Both sides share lineage, so re-alias the columns to avoid ambiguous references in the cogroup.
        return partitioned.toDF(*partitioned.columns).groupBy("task", "row", "col")

    tiles = group_by_tile(left, right, "col", num_cols).cogroup(
        group_by_tile(right, left, "row", num_rows)
    )
    partial_counts = tiles.applyInArrow(
        lambda tile_queries, tile_candidates: _count_shared_items(
            tile_queries, tile_candidates, count
        ),
        "owner long, other long, shared long",
    )
    if num_cols == 1:
        return partial_counts
    totals = partial_counts.groupBy("owner", "other").agg(
        F.sum("shared").alias("shared")
    )
    return top_n_per_group(totals, ["owner"], [F.desc("shared"), "other"], count).drop(
        "place"
    )


class _InvertedIndex:
    """Item-to-candidate index for one tile. Candidates are numbered in id order.

    Each item's posting list is a slice of ``listed``: split candidates (``is_cut``) first, then unsplit
    ones in order. An item is identified by the start offset of its posting list.
    """

    def __init__(self, candidates: pa.Table):
        candidates = candidates.sort_by(
            [("item", "ascending"), ("is_cut", "descending"), ("owner", "ascending")]
        )
        self.ids, self.listed = np.unique(
            candidates["owner"].to_numpy(), return_inverse=True
        )
        self.is_cut = np.bincount(self.listed, candidates["is_cut"].to_numpy()) > 0
        self._items = candidates["item"].to_numpy()
        self._cut_before = np.append(0, np.cumsum(self.is_cut[self.listed]))

    def stretches(self, items: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        starts = np.searchsorted(self._items, items)
        return starts, np.searchsorted(self._items, items, side="right") - starts

    def cut_in(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._cut_before[starts + lengths] - self._cut_before[starts]


class _Hits(NamedTuple):
    """A tile's hot ``items``, each assigned one bit in the masks of queries and unsplit candidates."""

    items: np.ndarray
    searcher_masks: np.ndarray
    holder_masks: np.ndarray
    cost: float

    @classmethod
    def of(
        cls,
        owners: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        index: _InvertedIndex,
        count: int,
    ) -> "_Hits":
        """Select hot items to minimize search cost: each saves posting list scans but adds distinct masks."""
        items, first, query_counts = np.unique(
            starts, return_index=True, return_counts=True
        )
        scan_costs = query_counts * lengths[first]
        cost_order = np.argsort(-scan_costs)
        query_bits = np.zeros(owners[-1] + 1, np.uint64)
        candidate_bits = np.zeros(len(index.ids), np.uint64)
        for bit, item in enumerate(cost_order[: max(_HOT_ITEM_COUNTS)]):
            query_bits[owners[starts == items[item]]] |= np.uint64(1 << bit)
            candidate_bits[
                index.listed[items[item] :][: lengths[first[item]]]
            ] |= np.uint64(1 << bit)
        candidate_bits[index.is_cut] = 0

        def select_hot_items(num_hot: int) -> _Hits:
            query_masks, candidate_masks = (
                masks & np.uint64((1 << num_hot) - 1)
                for masks in (query_bits, candidate_bits)
            )
            num_comparisons = len(np.unique(query_masks)) * len(
                _first_n_per_mask(candidate_masks, count)
            )
            cost = (
                scan_costs[cost_order[num_hot:]].sum()
                + num_comparisons / _MASKS_PER_COOCCURRENCE
            )
            return cls(items[cost_order[:num_hot]], query_masks, candidate_masks, cost)

        return min(
            map(select_hot_items, _HOT_ITEM_COUNTS),
            key=lambda hot_items: hot_items.cost,
        )

    def leaders(self, count: int) -> np.ndarray:
        """Return each query's top ``count`` candidates by shared hot items; ties go to the lowest index."""
        masks, mask_indices = np.unique(self.searcher_masks, return_inverse=True)
        candidates = _first_n_per_mask(self.holder_masks, count)
        count = min(count, len(candidates))
        top_matches = []
        for mask_batch in np.array_split(
            masks, len(masks) * len(candidates) // _COOCCURRENCES_PER_BATCH + 1
        ):
            shared = np.bitwise_count(
                mask_batch[:, None] & self.holder_masks[candidates]
            ).astype(np.int64)
            top_matches.append(
                np.partition(_paired(-shared, candidates), count - 1)[:, :count]
                % _PAIR_BASE
            )
        return np.vstack(top_matches)[mask_indices]


def _first_n_per_mask(masks: np.ndarray, count: int) -> np.ndarray:
    order = np.argsort(masks, kind="stable")
    return order[arrays.rank_within_groups(masks[order]) < count]


def _count_shared_items(
    queries: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    """Count shared items in one tile, keeping each query's top ``count`` unsplit matches and all split matches."""
    queries = queries.sort_by("owner")
    index = _InvertedIndex(candidates)
    owner_ids, owners = np.unique(queries["owner"].to_numpy(), return_inverse=True)
    starts, lengths = index.stretches(queries["item"].to_numpy())
    hot_items = _Hits.of(owners, starts, lengths, index, count)
    hot_matches = hot_items.leaders(count)
    lengths = np.where(
        np.isin(starts, hot_items.items), index.cut_in(starts, lengths), lengths
    )

    # Batch the queries so that each batch's co-occurrences fit in memory.
    batch_ids = (
        np.cumsum(np.bincount(owners, lengths) + count) // _COOCCURRENCES_PER_BATCH
    )[owners]
    batches = []
    for chunk in arrays.iter_group_slices(batch_ids):
        postings = index.listed[arrays.concat_ranges(starts[chunk], lengths[chunk])]
        batch_owners = np.unique(owners[chunk])
        hot_pairs = _paired(batch_owners[:, None], hot_matches[batch_owners]).ravel()
        cooccurrences = _paired(np.repeat(owners[chunk], lengths[chunk]), postings)
        pairs, shared = np.unique(
            np.append(cooccurrences, hot_pairs), return_counts=True
        )
        owner, other = np.divmod(pairs, _PAIR_BASE)
        shared[np.searchsorted(pairs, hot_pairs)] -= 1
        shared += np.bitwise_count(
            hot_items.searcher_masks[owner] & hot_items.holder_masks[other]
        )

        split, unsplit = (
            np.flatnonzero((shared > 0) & (index.is_cut[other] == is_split))
            for is_split in (True, False)
        )
        ranked = unsplit[
            np.argsort(_paired(owner[unsplit], -shared[unsplit]), kind="stable")
        ]
        selected = np.append(
            ranked[arrays.rank_within_groups(owner[ranked]) < count], split
        )
        columns = [
            owner_ids[owner[selected]],
            index.ids[other[selected]],
            shared[selected],
        ]
        batches.append(pa.record_batch(columns, schema=_SHARED_SCHEMA))
    return pa.Table.from_batches(batches, _SHARED_SCHEMA)


def _paired(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two small integers into a composite key that sorts by ``first``, then ``second``."""
    return first * _PAIR_BASE + second
