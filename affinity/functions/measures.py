"""Vector similarity measures and top-k search within one task's matrices.

The search has two stages. A float32 matrix product approximately scores all pairs that survive pruning, and those
that qualify within its rounding error are rescored individually in float64. The result is exact, and identical
vectors tie exactly, regardless of their position in the matrices.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from affinity.functions import cones
from affinity.functions.arrays import (
    rank_within_groups,
    concat_ranges,
    row_dots,
    unit_rows,
)

# Round so that mathematically equal scores compare equal and ties are broken by id.
SCORE_DECIMALS = 9

_SCREEN_CELLS = 1 << 21
_MIN_SCREEN_ROWS = 128
_RESCORE_BATCH_SIZE = 1 << 13
_NUM_STRIPS = 256
# Candidates per matrix product, sized so the result is still in the CPU cache when it is scanned.
_CANDIDATE_BATCH_SIZE = 1024
_NO_PAIRS = np.empty((2, 0), np.int64)


class Measure(NamedTuple):
    """A similarity or distance measure. ``score`` compares two matrices row by row. ``embed`` maps queries and
    candidates to vectors of norm at most 1 whose dot products preserve each query's candidate ranking.
    """

    score: Callable[[np.ndarray, np.ndarray], np.ndarray]
    embed: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]
    higher_is_better: bool


def _embed_dot(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return unit_rows(queries), candidates / (
        np.linalg.norm(candidates, axis=1).max() or 1.0
    )


def _embed_distance(
    queries: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce distance search to dot product search: the nearest candidate c maximizes q . c - |c|^2 / 2."""
    centroid = candidates.mean(axis=0)
    scale = np.linalg.norm(candidates - centroid, axis=1).max() or 1.0
    queries = (queries - centroid) / scale
    candidates = (candidates - centroid) / scale
    return _embed_dot(
        np.column_stack([queries, np.ones(len(queries))]),
        np.column_stack([candidates, -row_dots(candidates, candidates) / 2]),
    )


def _cosine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.sqrt(row_dots(left, left)) * np.sqrt(row_dots(right, right))
    return np.round(row_dots(left, right) / norm_products, SCORE_DECIMALS)


DOT = Measure(row_dots, _embed_dot, higher_is_better=True)
ROUNDED_DOT = DOT._replace(score=lambda q, c: np.round(row_dots(q, c), SCORE_DECIMALS))
COSINE = Measure(
    _cosine, lambda q, c: (unit_rows(q), unit_rows(c)), higher_is_better=True
)
SQUARED_DISTANCE = Measure(
    lambda q, c: row_dots(q - c, q - c), _embed_distance, higher_is_better=False
)


class Matches(NamedTuple):
    """Query and candidate row indices of matched pairs, with their exact scores."""

    query: np.ndarray
    candidate: np.ndarray
    score: np.ndarray

    def take(self, selection: np.ndarray) -> "Matches":
        return Matches(*(column[selection] for column in self))


def find_top_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    count: int,
    measure: Measure,
    barred: np.ndarray = _NO_PAIRS,
    min_cosine: float | None = None,
) -> Iterator[Matches]:
    """Yield each query's top ``count`` candidates, best first, breaking ties by lowest row index.

    Each chunk is sorted by query. ``barred`` holds excluded pairs as a row of query and a row of candidate indices.
    """
    count = min(count, len(candidates))
    candidate_filter = _CandidateFilter(
        *measure.embed(queries, candidates), count, barred, min_cosine
    )
    for query_rows, candidate_rows in candidate_filter.batches():
        matches = rescore(
            queries,
            candidates,
            *candidate_filter.contenders(query_rows, candidate_rows),
            measure
        )
        if min_cosine is not None:
            matches = matches.take(matches.score >= min_cosine)
        sort_key = -matches.score if measure.higher_is_better else matches.score
        matches = matches.take(np.lexsort((matches.candidate, sort_key, matches.query)))
        yield matches.take(rank_within_groups(matches.query) < count)


def find_nearest_centres(points: np.ndarray, centres: np.ndarray) -> Matches:
    """Return each point's nearest centre and the squared distance to it, breaking ties by lowest index."""
    chunks = find_top_matches(points, centres, 1, SQUARED_DISTANCE)
    matches = Matches(*map(np.concatenate, zip(*chunks)))
    return matches.take(np.argsort(matches.query, kind="stable"))


def find_candidate_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    min_cosine: float,
    upper_triangle_only: bool,
) -> Iterator[Matches]:
    """Yield all pairs that may reach ``min_cosine``, with approximate scores to pass to ``refine_scores``.

    With ``upper_triangle_only``, yield only pairs strictly above the diagonal.
    """
    for start, query_vectors, scores in _iter_approx_cosines(queries, candidates):
        may_qualify = scores >= min_cosine - float32_tolerance(query_vectors)
        if upper_triangle_only:
            may_qualify &= ~np.tri(*scores.shape, start, bool)
        hits = np.flatnonzero(may_qualify)
        query_idx, candidate_idx = np.divmod(hits, len(candidates))
        yield Matches(
            query_idx + start, candidate_idx, scores.take(hits).astype(np.float64)
        )


def refine_scores(
    matches: Matches,
    queries: np.ndarray,
    candidates: np.ndarray,
    thresholds: Sequence[float] = (),
) -> Matches:
    """Replace the approximate scores from ``find_candidate_matches`` with exact scores, in place.

    If ``thresholds`` are given, rescore only the pairs within rounding error of one of them.
    """
    needs_rescore = np.full(len(matches.score), not thresholds)
    for threshold in thresholds:
        needs_rescore |= np.abs(matches.score - threshold) <= float32_tolerance(queries)
    matches.score[needs_rescore] = rescore(
        queries, candidates, *matches.take(needs_rescore)[:2], COSINE
    ).score
    return matches


class _CandidateFilter:
    """Use approximate scores to find the pairs that may rank in a query's top ``count``.

    The ``query_rows`` and ``candidate_rows`` arguments are sorted subsets of the query and candidate row indices.
    """

    def __init__(
        self,
        queries: np.ndarray,
        candidates: np.ndarray,
        count: int,
        barred: np.ndarray,
        lowest: float | None,
    ):
        self._queries = queries.astype(np.float32)
        self._candidates = candidates.astype(np.float32)
        self._count = count
        self._lowest = np.finfo(np.float32).min if lowest is None else lowest
        self._barred = barred[1, np.argsort(barred[0])]
        self._barred_counts = np.bincount(barred[0], minlength=len(queries))
        self._barred_starts = np.cumsum(self._barred_counts) - self._barred_counts
        self._strips = min(len(candidates), max(_NUM_STRIPS, 8 * count))
        self._buffer = np.empty(0, np.float32)

    def batches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield all queries in batches, each with the candidates it must be scored against."""
        query_rows = np.arange(len(self._queries))
        candidate_rows = np.arange(len(self._candidates))
        step = max(_SCREEN_CELLS // len(candidate_rows), _MIN_SCREEN_ROWS)
        is_large = (
            len(query_rows) >= cones.QUERIES_PER_CONE
            and len(candidate_rows) >= 8 * cones.SHORTLIST_SIZE
        )
        if (
            is_large
            and np.isfinite(self._queries).all()
            and np.isfinite(self._candidates).all()
        ):
            return cones.prune_candidates(
                self._queries, self._candidates, self._safe_bars, step
            )
        return (
            (query_rows[start : start + step], candidate_rows)
            for start in range(0, len(query_rows), step)
        )

    def contenders(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores, strip_maxima, thresholds = self._scored(query_rows, candidate_rows)
        strip_idx, query_idx = np.divmod(
            np.flatnonzero(strip_maxima >= thresholds), len(query_rows)
        )
        layer_idx, hit_idx = np.nonzero(
            scores[:, strip_idx, query_idx] >= thresholds[query_idx]
        )
        return (
            query_rows[query_idx[hit_idx]],
            candidate_rows[layer_idx * self._strips + strip_idx[hit_idx]],
        )

    def _safe_bars(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> np.ndarray:
        return self._scored(query_rows, candidate_rows)[2] - float32_tolerance(
            self._queries
        )

    def _scored(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return approximate scores indexed by (layer, strip, query), per-strip maxima and per-query thresholds."""
        query_vectors = self._queries[query_rows]
        num_strips = self._strips
        padded_size = math.ceil(len(candidate_rows) / num_strips) * num_strips
        if len(self._buffer) < padded_size * len(query_vectors):
            self._buffer = np.empty(
                max(padded_size * len(query_vectors), 2 * len(self._buffer)), np.float32
            )
        scores = self._buffer[: padded_size * len(query_vectors)].reshape(
            padded_size, len(query_vectors)
        )
        scores[len(candidate_rows) :] = -np.inf
        excluded_cells = self._barred_cells(query_rows, candidate_rows)
        zero_queries = np.flatnonzero(~query_vectors.any(axis=1))
        strip_maxima = np.full((num_strips, len(query_vectors)), -np.inf, np.float32)
        step = max(_CANDIDATE_BATCH_SIZE // num_strips, 1) * num_strips
        for start in range(0, padded_size, step):
            batch_rows = candidate_rows[start : start + step]
            batch_scores = scores[start : start + step]
            np.matmul(
                self._candidates.take(batch_rows, axis=0),
                query_vectors.T,
                out=batch_scores[: len(batch_rows)],
            )
            if len(zero_queries):
                # All candidates tie for a zero query, so rank them by row order.
                batch_scores[: len(batch_rows), zero_queries] = -batch_rows[:, None]
            if len(excluded_cells):
                lo, hi = excluded_cells.searchsorted(
                    [start * len(query_vectors), (start + step) * len(query_vectors)]
                )
                self._buffer[excluded_cells[lo:hi]] = -np.inf
            for layer in batch_scores.reshape(-1, num_strips, len(query_vectors)):
                np.maximum(strip_maxima, layer, out=strip_maxima)
        # The `count`-th largest strip maximum gives a threshold that lets most strips be skipped.
        thresholds = np.maximum(
            np.partition(strip_maxima.T.copy(), -self._count)[:, -self._count],
            self._lowest,
        ) - float32_tolerance(query_vectors)
        return (
            scores.reshape(padded_size // num_strips, num_strips, len(query_vectors)),
            strip_maxima,
            thresholds,
        )

    def _barred_cells(
        self, query_rows: np.ndarray, candidate_rows: np.ndarray
    ) -> np.ndarray:
        """Return the sorted flat indices of excluded pairs in the (candidate, query) score matrix."""
        counts = self._barred_counts[query_rows]
        excluded_rows = self._barred[
            concat_ranges(self._barred_starts[query_rows], counts)
        ]
        lo, hi = (
            np.searchsorted(candidate_rows, excluded_rows, side)
            for side in ("left", "right")
        )
        return np.sort(
            (lo * len(query_rows) + np.repeat(np.arange(len(query_rows)), counts))[
                lo < hi
            ]
        )


def _iter_approx_cosines(
    queries: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start offset, normalized queries and float32 cosine similarities for each query batch."""
    left, right = (
        side.astype(np.float32) for side in COSINE.embed(queries, candidates)
    )
    step = max(_SCREEN_CELLS // len(right), _MIN_SCREEN_ROWS)
    buffer = np.empty((min(step, len(left)), len(right)), np.float32)
    for start in range(0, len(left), step):
        query_vectors = left[start : start + step]
        yield start, query_vectors, np.matmul(
            query_vectors, right.T, out=buffer[: len(query_vectors)]
        )


def float32_tolerance(vectors: np.ndarray) -> float:
    """Return twice the maximum float32 rounding error in a dot product of unit vectors."""
    return (vectors.shape[1] + 4) * float(np.finfo(np.float32).eps)


def rescore(
    queries: np.ndarray,
    candidates: np.ndarray,
    query_idx: np.ndarray,
    candidate_idx: np.ndarray,
    measure: Measure,
) -> Matches:
    scores = np.empty(len(query_idx))
    for start in range(0, len(query_idx), _RESCORE_BATCH_SIZE):
        batch = slice(start, start + _RESCORE_BATCH_SIZE)
        scores[batch] = measure.score(
            queries[query_idx[batch]], candidates[candidate_idx[batch]]
        )
    return Matches(query_idx, candidate_idx, scores)
