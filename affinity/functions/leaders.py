"""Running top-k matches for one task's queries over a stream of candidate blocks.

A query's k-th best score is the threshold that later candidates must reach. As in ``measures``, pairs are filtered in
float32, and only those that reach the threshold within rounding error are scored exactly.
"""

from collections.abc import Iterable

import numpy as np

from affinity.functions.arrays import (
    rank_within_groups,
    concat_ranges,
    row_dots,
    unit_rows,
)
from affinity.functions.measures import (
    COSINE,
    DOT,
    SCORE_DECIMALS,
    SQUARED_DISTANCE,
    Measure,
    rescore,
    float32_tolerance,
)

_SCREEN_CELLS = 1 << 17
_MIN_SCREEN_ROWS = 256
# Merging a pair re-sorts its query's whole top-k list, so merge batches shrink as k grows.
_MERGE_BATCH_SLOTS = 1 << 17
# Above this many hits per top-k slot, tightening the thresholds first is cheaper than scoring every hit exactly.
_HITS_PER_SLOT = 2


class TopKMatches:
    """Track the top ``count`` matches per query, best first, breaking ties by lowest id. Queries must be finite.

    ``rough`` holds the queries as unit or zero vectors. A higher dot product with an ``embedded`` candidate means a
    better match.
    """

    def __init__(
        self,
        queries: np.ndarray,
        count: int,
        measure: Measure,
        min_cosine: float | None = None,
    ):
        self._queries = queries
        self._count = count
        self._measure = measure
        self._sign = 1 if measure.higher_is_better else -1
        self._lowest = -np.inf if min_cosine is None else min_cosine
        self._merits = np.full((len(queries), count), -np.inf)
        self._ids = np.zeros((len(queries), count), np.int64)
        self._offsets = np.full(
            len(queries), 0.0 if measure is DOT else -(10.0**-SCORE_DECIMALS)
        )
        if measure is SQUARED_DISTANCE:
            # For any choice of origin, |q|^2 - |q - c|^2 = (2 q, spread) . (c, -|c|^2 / spread).
            self._middle = queries.mean(axis=0)
            self._offsets = row_dots(queries - self._middle, queries - self._middle)
            self._spread = np.sqrt(self._offsets.mean()) or 1.0
            queries = np.column_stack(
                [2 * (queries - self._middle), np.full(len(queries), self._spread)]
            )
        norms = (
            np.ones(len(queries))
            if measure is COSINE
            else np.linalg.norm(queries, axis=1)
        )
        self._is_zero = norms == 0
        self._lengths = np.where(norms > 0, norms, 1.0)
        self.rough = unit_rows(queries).astype(np.float32)

    def embedded(self, candidates: np.ndarray) -> np.ndarray:
        if self._measure is SQUARED_DISTANCE:
            candidates = candidates - self._middle
            return np.column_stack(
                [candidates, -row_dots(candidates, candidates) / self._spread]
            )
        return unit_rows(candidates) if self._measure is COSINE else candidates

    def bars(
        self, scale: float, query_rows: np.ndarray | slice = slice(None)
    ) -> np.ndarray:
        """Return each query's approximate top-k score threshold for embedded candidates divided by ``scale``."""
        thresholds = (
            np.maximum(self._merits[query_rows, -1], self._lowest)
            + self._offsets[query_rows]
        )
        return np.clip(
            thresholds / self._lengths[query_rows] / scale
            - float32_tolerance(self.rough),
            -2,
            2,
        ).astype(np.float32)

    def meet(
        self,
        ids: np.ndarray,
        candidates: np.ndarray,
        excluded_pairs: np.ndarray,
        batches: Iterable[tuple[np.ndarray, np.ndarray]],
    ) -> None:
        """Update the top-k lists by scoring ``batches`` of sorted query and candidate row indices.

        ``ids`` must be ascending. ``excluded_pairs`` holds a row of query indices and a row of candidate indices.
        """
        (approx_candidates, scale), excluded_keys = self._rough(candidates), np.sort(
            excluded_pairs[0] * len(ids) + excluded_pairs[1]
        )
        pending = []
        pending_count = 0
        max_exclusions = np.bincount(excluded_pairs[0], minlength=1).max()
        for query_rows, candidate_rows in batches:
            if self._is_zero[query_rows].all():
                candidate_rows = candidate_rows[: self._count + max_exclusions]
            step = max(
                _SCREEN_CELLS // max(len(candidate_rows), self._count), _MIN_SCREEN_ROWS
            )
            for start in range(0, len(query_rows) if len(candidate_rows) else 0, step):
                for pairs in self._contenders(
                    query_rows[start : start + step],
                    candidate_rows,
                    approx_candidates,
                    scale,
                    excluded_keys,
                ):
                    pending.append(pairs)
                    pending_count += pairs.shape[1]
                    if pending_count * self._count >= _MERGE_BATCH_SLOTS:
                        self._enter(ids, candidates, excluded_keys, *np.hstack(pending))
                        pending, pending_count = [], 0
        if pending:
            self._enter(ids, candidates, excluded_keys, *np.hstack(pending))

    def lists(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query row index, one-based rank, candidate id and score of each match."""
        query_idx, rank = np.nonzero(self._merits > -np.inf)
        return (
            query_idx,
            (rank + 1).astype(np.int32),
            self._ids[query_idx, rank],
            self._sign * self._merits[query_idx, rank],
        )

    def _rough(self, candidates: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the embedded candidates in float32, divided by their maximum norm, along with that norm."""
        embedded = self.embedded(candidates)
        scale = np.sqrt(row_dots(embedded, embedded).max()) or 1.0
        return (
            np.divide(embedded, scale, out=np.empty(embedded.shape, np.float32)),
            scale,
        )

    def _contenders(
        self,
        query_rows: np.ndarray,
        candidate_rows: np.ndarray,
        approx_candidates: np.ndarray,
        scale: float,
        excluded_keys: np.ndarray,
    ) -> Iterable[np.ndarray]:
        """Yield pairs that may rank in the top k. ``excluded_keys`` are sorted flat (query, candidate) indices."""
        query_vectors = self.rough[query_rows]
        thresholds = self.bars(scale, query_rows)
        zero_queries = np.flatnonzero(self._is_zero[query_rows])
        step = _SCREEN_CELLS // len(query_rows)
        for start in range(0, len(candidate_rows), step):
            batch_rows = candidate_rows[start : start + step]
            scores = query_vectors @ approx_candidates.take(batch_rows, axis=0).T
            if len(zero_queries):
                # All candidates tie for a zero query, so rank them by row order.
                scores[zero_queries] = len(approx_candidates) - batch_rows
            if not len(active := np.flatnonzero(scores.max(axis=1) >= thresholds)):
                continue
            scores = scores.take(active, axis=0)
            hits = scores >= thresholds[active, None]
            if np.count_nonzero(hits) > _HITS_PER_SLOT * self._count * len(active):
                starts, stops = excluded_keys.searchsorted(
                    (query_rows[active] + [[0], [1]]) * len(approx_candidates)
                )
                excluded_rows = excluded_keys[
                    concat_ranges(starts, stops - starts)
                ] % len(approx_candidates)
                lo, hi = (
                    batch_rows.searchsorted(excluded_rows, side)
                    for side in ("left", "right")
                )
                scores[
                    np.repeat(np.arange(len(active)), stops - starts)[lo < hi],
                    lo[lo < hi],
                ] = -np.inf
                thresholds[active] = np.maximum(
                    thresholds[active],
                    np.partition(scores, -self._count)[:, -self._count]
                    - float32_tolerance(approx_candidates),
                )
                hits = scores >= thresholds[active, None]
            query_idx, candidate_idx = np.divmod(np.flatnonzero(hits), len(batch_rows))
            yield np.array([query_rows[active[query_idx]], batch_rows[candidate_idx]])

    def _enter(
        self,
        ids: np.ndarray,
        candidates: np.ndarray,
        excluded_keys: np.ndarray,
        query_idx: np.ndarray,
        candidate_idx: np.ndarray,
    ) -> None:
        lo, hi = (
            excluded_keys.searchsorted(query_idx * len(ids) + candidate_idx, side)
            for side in ("left", "right")
        )
        query_idx, candidate_idx = query_idx[lo == hi], candidate_idx[lo == hi]
        signed_scores = (
            self._sign
            * rescore(
                self._queries, candidates, query_idx, candidate_idx, self._measure
            ).score
        )
        qualifies = signed_scores >= np.maximum(
            self._merits[query_idx, -1], self._lowest
        )
        updated_queries = np.unique(query_idx[qualifies])
        query_idx = np.append(
            np.repeat(updated_queries, self._count), query_idx[qualifies]
        )
        signed_scores = np.append(
            self._merits[updated_queries], signed_scores[qualifies]
        )
        ids = np.append(self._ids[updated_queries], ids[candidate_idx[qualifies]])
        order = np.lexsort((ids, -signed_scores, query_idx))
        order = order[rank_within_groups(query_idx[order]) < self._count].reshape(
            len(updated_queries), self._count
        )
        self._merits[updated_queries], self._ids[updated_queries] = (
            signed_scores[order],
            ids[order],
        )
