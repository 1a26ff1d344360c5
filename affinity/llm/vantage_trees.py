"""Vantage-point trees over 64-bit fingerprints, for finding all pairs within a Hamming distance.

Each node splits its points (``residents``) by whether they lie within a radius of its vantage point. By the triangle
inequality, two fingerprints are at least as far apart as their distances to that point differ. Query points
(``visitors``) therefore only search branches within the distance threshold (``reach``), and the rest are pruned
(Yianilos, "Data structures and algorithms for nearest neighbor search in general metric spaces", 1993).

Pruning depends on the threshold relative to the spread of distances. Half of the bits retain 71% of that spread,
and a matching pair is within half the threshold on at least one half, so each half gets its own tree. At a
threshold of 3, a quarter of the query points then search both branches at each level, rather than over half.

The top levels, built from a sample, partition fingerprints into shards. Each task builds its own shard's subtree.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_VANTAGE_TRIALS = 8
_LEAF_RESIDENTS = 128
_COMPARISON_BATCH_SIZE = 1024
# If more than this fraction of a node's points are at the same distance, no radius gives a balanced split.
_MAX_TIED_FRACTION = 0.75
_LOWER_BITS = np.uint64(2**32 - 1)
_ALL_BITS = np.uint64(2**64 - 1)


class Region(NamedTuple):
    """A node's own distinct fingerprints (``residents``) and the query points that may match them (``visitors``)."""

    residents: np.ndarray
    visitors: np.ndarray


class HammingMetric(NamedTuple):
    """Hamming distance over the bitmask ``bits``, where ``reach`` is the maximum distance of a matching pair."""

    bits: np.uint64
    reach: int

    def measure(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return distances(left & self.bits, right & self.bits)


class PairPartition(NamedTuple):
    """One tree's subset of the pairs within ``reach``: either those close on the lower bits, or all the others."""

    upper: bool
    reach: int

    @property
    def gauge(self) -> HammingMetric:
        return (
            HammingMetric(~_LOWER_BITS, (self.reach - 1) // 2)
            if self.upper
            else HammingMetric(_LOWER_BITS, self.reach // 2)
        )

    def claims(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        lower_metric = PairPartition(False, self.reach).gauge
        return (lower_metric.measure(left, right) > lower_metric.reach) == self.upper


class Boundary(NamedTuple):
    gauge: HammingMetric
    vantage: np.uint64
    radius: int

    @classmethod
    def around(
        cls, fingerprints: np.ndarray, share: float, partition: PairPartition
    ) -> "Boundary":
        """Choose a boundary enclosing about ``share`` of two or more distinct fingerprints, with neither side empty.

        Picks the candidate vantage point with the highest distance variance, leaving fewest points near the boundary.
        Near duplicates may be identical on this tree's half of the bits, in which case the split uses all 64 bits.
        """
        candidates = fingerprints[:: -(-len(fingerprints) // _VANTAGE_TRIALS)]
        for metric in partition.gauge, HammingMetric(_ALL_BITS, partition.reach):
            distance_matrix = metric.measure(candidates[:, None], fingerprints)
            best = distance_matrix.var(axis=1).argmax()
            counts = np.bincount(distance_matrix[best])
            if counts.max() <= _MAX_TIED_FRACTION * len(fingerprints):
                break
        cumulative_counts = np.cumsum(counts)[:-1]
        return cls(
            metric,
            candidates[best],
            int(np.abs(cumulative_counts - share * len(fingerprints)).argmin()),
        )

    def beyond(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return each fingerprint's distance to the vantage point minus the radius; 0 or less is inside."""
        return (
            self.gauge.measure(self.vantage, fingerprints).astype(np.int8) - self.radius
        )

    def divide(self, region: Region) -> tuple[Region, Region]:
        """Split into inner and outer regions. Inner points never query the outer one, so each pair is compared once."""
        (points, queries), threshold = region, self.gauge.reach
        margins, query_margins = map(self.beyond, region)
        inner_queries = np.append(
            queries[query_margins <= threshold],
            points[(margins > 0) & (margins <= threshold)],
        )
        return Region(points[margins <= 0], inner_queries), Region(
            points[margins > 0], queries[query_margins > -threshold]
        )


class Fork(NamedTuple):
    boundary: Boundary
    inner: "Fork | int"
    outer: "Fork | int"


def distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.bitwise_count(left ^ right)


def build_pair_partitions(threshold: int) -> list[PairPartition]:
    """Return one partition per tree, together covering every pair within distance ``threshold`` exactly once."""
    return (
        [PairPartition(False, threshold), PairPartition(True, threshold)]
        if threshold
        else [PairPartition(False, threshold)]
    )


def build_shard_tree(
    sample: np.ndarray, shards: range, partition: PairPartition
) -> Fork | int:
    """Build a tree whose leaves are shard ids, roughly balanced over the distinct fingerprints in ``sample``."""
    if len(shards) == 1 or len(sample) < 2:
        return shards[0]
    boundary = Boundary.around(sample, len(shards) // 2 / len(shards), partition)
    is_inside = boundary.beyond(sample) <= 0
    n_inner_shards = min(max(round(is_inside.mean() * len(shards)), 1), len(shards) - 1)
    branches = (sample[is_inside], shards[:n_inner_shards]), (
        sample[~is_inside],
        shards[n_inner_shards:],
    )
    return Fork(
        boundary, *(build_shard_tree(*branch, partition) for branch in branches)
    )


def route(tree: Fork | int, fingerprints: np.ndarray) -> Iterator[tuple[int, Region]]:
    """Yield each shard id with the fingerprints assigned to it and those that must query it."""
    stack = [(tree, Region(fingerprints, fingerprints[:0]))]
    while stack:
        node, region = stack.pop()
        if isinstance(node, int):
            yield node, region
        else:
            branches = zip((node.inner, node.outer), node.boundary.divide(region))
            stack += [
                (child, side)
                for child, side in branches
                if len(side.residents) + len(side.visitors)
            ]


def find_close_pairs(
    region: Region, partition: PairPartition
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Match the region's points against each other and its query points, yielding each pair in ``partition`` once."""
    stack = [region]
    while stack:
        points, queries = region = stack.pop()
        if len(points) > _LEAF_RESIDENTS:
            stack += Boundary.around(points, 0.5, partition).divide(region)
            continue
        candidates = np.append(points, queries)
        for start in range(0, len(candidates), _COMPARISON_BATCH_SIZE):
            batch = candidates[start : start + _COMPARISON_BATCH_SIZE]
            rows, cols = np.divmod(
                np.flatnonzero(distances(points[:, None], batch) <= partition.reach),
                len(batch),
            )
            if (mask := rows < start + cols).any():
                mask &= partition.claims(points[rows], batch[cols])
                yield points[rows[mask]], batch[cols[mask]]
