"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from affinity import limits
from affinity.functions.arrays import rebatch
from affinity.operators.joins import lookup_join
from affinity.runtime import materialize, task_count


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each node ``id`` in ``edges`` with a ``component`` label shared by connected nodes.

    ``edges`` has the columns ``id`` and ``other_id``. Each task contracts a bounded number of edges into
    local components, each labelled by its node with the lowest random priority. A node in several local
    components links them, and those links are the next iteration's edges. Random priorities keep the iteration
    count logarithmic even on a long chain, and a high-degree node costs one row per task that sees it.
    """
    limit = limits.COMPONENT_LINKS.of(edges.sparkSession)
    levels = [_find_local_components(edges, limit)]
    while n_edges := (cross_edges := _cross_partition_links(levels[-1])).count():
        levels.append(
            _find_local_components(
                cross_edges.distinct().repartition(task_count(n_edges, limit)), limit
            )
        )
    labels = levels.pop().select("id", F.col("leader").alias("component"))
    for level in reversed(levels):
        labelled = lookup_join(
            level, labels.withColumnRenamed("id", "leader"), "leader", "left"
        )
        labels = labelled.select(
            "id", F.coalesce("component", "leader").alias("component")
        )
    return labels


def min_per_component(nodes: DataFrame, edges: DataFrame, value_col: str) -> DataFrame:
    """Return each ``id`` in ``nodes`` that has an edge, with its component's minimum ``value_col`` as ``least``."""
    members = materialize(
        connected_components(edges).join(nodes.select("id", value_col), "id")
    )
    min_values = members.groupBy("component").agg(F.min(value_col).alias("least"))
    return lookup_join(members, min_values, "component").select("id", "least")


def union_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which ``roots[node]`` is the smallest node in its component."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def spanning_links(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce the edges to a forest with the same components, linking each non-root node to its root."""
    ids, nodes = np.unique(np.append(left, right), return_inverse=True)
    roots = ids[union_roots(np.arange(len(ids)), *nodes.reshape(2, -1))]
    return ids[ids != roots], roots[ids != roots]


def _find_local_components(edges: DataFrame, limit: int) -> DataFrame:
    """Return each ``id`` with the ``roots`` of its local components and the lowest-priority root as ``leader``."""
    id_cols = [F.col(name).cast("long") for name in ("id", "other_id")]
    # xxhash64 is a bijection on 64-bit values, so no two ids share a priority.
    local_roots = edges.select(*id_cols, *map(F.xxhash64, id_cols)).mapInArrow(
        partial(_label_batch_components, limit), "id long, root long"
    )
    leader = F.min_by("root", F.xxhash64("root")).alias("leader")
    return materialize(
        local_roots.groupBy("id").agg(leader, F.collect_set("root").alias("roots"))
    )


def _cross_partition_links(components: DataFrame) -> DataFrame:
    return components.select(
        F.explode(F.array_remove("roots", F.col("leader"))), "leader"
    ).toDF("id", "other_id")


def _label_batch_components(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for edges in rebatch(batches, limit):
        endpoints, priorities = np.stack(
            [column.to_numpy() for column in edges.columns]
        ).reshape(2, -1)
        _, first_indices, nodes = np.unique(
            priorities, return_index=True, return_inverse=True
        )
        roots = union_roots(np.arange(len(first_indices)), *nodes.reshape(2, -1))
        yield pa.record_batch(
            {"id": endpoints[first_indices], "root": endpoints[first_indices[roots]]}
        )
