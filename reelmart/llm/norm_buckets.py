"""Exact top-k inner product search within one block, using norm buckets (Teflioudi et al., 2015).

An inner product is the product of two norms and a cosine. Buckets are scanned in descending norm
order, and each query's current k-th best score gives a cosine threshold for the bucket. If the
threshold exceeds one, the bucket is skipped. Otherwise candidates are pruned either by norm alone
or by the per-coordinate ranges that the threshold implies, whichever is cheaper. The remaining
candidates are verified with exact integer scores.
"""

from collections import Counter

import numpy as np

from reelmart.llm.arrays import concat_ranges

NO_SCORE = np.iinfo(np.int64).min

_BUCKET_SIZE_RANGE = range(64, 1025)
_BUCKET_NORM_RATIO = 0.9
_QUERY_BATCH_SIZE = 512
_NUM_FOCUS_COORDINATES = 3
# Approximate cost of a dot product on gathered rows, relative to one in a matrix multiplication.
_GATHER_COST = 16
# These tolerances loosen the bounds so that rounding errors never prune a valid result.
NORM_TOLERANCE = 1 + 1e-9
_ANGLE_TOLERANCE = 1e-6


def find_top_k_products(
    queries: np.ndarray,
    min_scores: np.ndarray,
    vectors: np.ndarray,
    k: int,
    choices: Counter | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query indices, vector indices and scores of each query's top ``k`` inner products.

    Ties go to the lower vector index, and scores below a query's entry in ``min_scores`` are
    ignored. ``choices`` counts how often a query skipped a bucket, or searched it with norm
    (``length``) or ``coordinate`` pruning.
    """
    choices = Counter() if choices is None else choices
    best_scores = np.full((len(queries), k), NO_SCORE)
    best_rows = np.full((len(queries), k), -1)
    query_norms = np.linalg.norm(queries, axis=1)
    norms = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-norms, kind="stable")
    while len(order):
        num_similar = np.count_nonzero(
            norms[order] >= _BUCKET_NORM_RATIO * norms[order[0]]
        )
        bucket_rows, order = np.split(
            order, [np.clip(num_similar, _BUCKET_SIZE_RANGE[0], _BUCKET_SIZE_RANGE[-1])]
        )
        thresholds = np.maximum(min_scores, best_scores[:, -1])
        active = np.flatnonzero(
            query_norms * norms[bucket_rows[0]] * NORM_TOLERANCE >= thresholds
        )
        choices["skipped"] += len(queries) - len(active)
        if not len(active):
            break
        bucket = _NormBucket(vectors[bucket_rows], norms[bucket_rows], choices)
        for batch in np.array_split(active, -(-len(active) // _QUERY_BATCH_SIZE)):
            query_idx, vector_idx, scores = bucket.search(
                queries[batch], thresholds[batch], k
            )
            _merge_top_k(
                best_scores,
                best_rows,
                batch[query_idx],
                bucket_rows[vector_idx],
                scores,
            )
    query_idx, ranks = np.nonzero(best_rows >= 0)
    return query_idx, best_rows[query_idx, ranks], best_scores[query_idx, ranks]


class _NormBucket:
    """Vectors of similar norm, largest first, with a sorted per-coordinate index of directions."""

    def __init__(
        self, vectors: np.ndarray, norms: np.ndarray, choices: Counter
    ) -> None:
        self._vectors = vectors
        self._lengths = norms * NORM_TOLERANCE
        self._choices = choices
        self._directions = vectors / np.maximum(norms, 1)[:, None]
        # Coordinates lie in [-1, 1], so an offset of 4 per dimension lets them share a sorted array.
        shifted = (self._directions + 4 * np.arange(vectors.shape[1])).T
        order = np.argsort(shifted, axis=1)
        self._listed_rows = order.ravel()
        self._listed_values = np.take_along_axis(shifted, order, axis=1).ravel()

    def search(
        self, queries: np.ndarray, thresholds: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, in-bucket indices and scores of top-k candidates that meet ``thresholds``."""
        norms = np.maximum(np.linalg.norm(queries, axis=1), 1)
        prefix_sizes = np.searchsorted(
            -self._lengths, -(thresholds / norms), side="right"
        )
        min_cosines = thresholds / (norms * max(self._lengths[0], 1))
        focus_dims, low, high = _compute_feasible_ranges(
            queries / norms[:, None], min_cosines
        )
        range_starts = np.searchsorted(
            self._listed_values, low[:, 0] + 4 * focus_dims[:, 0]
        )
        range_sizes = (
            np.searchsorted(self._listed_values, high[:, 0] + 4 * focus_dims[:, 0])
            - range_starts
        )

        # The angle bound requires a positive cosine. Otherwise smaller-norm vectors may qualify at
        # wider angles.
        use_coord_pruning = (min_cosines > 0) & (
            _GATHER_COST * range_sizes < prefix_sizes
        )
        coord_queries = np.flatnonzero(use_coord_pruning)
        norm_queries = np.flatnonzero(~use_coord_pruning)
        self._choices.update(coordinate=len(coord_queries), length=len(norm_queries))

        query_idx = np.repeat(coord_queries, range_sizes[coord_queries])
        vector_idx = self._listed_rows[
            concat_ranges(range_starts[coord_queries], range_sizes[coord_queries])
        ]
        values = self._directions[vector_idx[:, None], focus_dims[query_idx]]
        is_feasible = ((low[query_idx] <= values) & (values <= high[query_idx])).all(
            axis=1
        )
        query_idx = query_idx[is_feasible]
        vector_idx = vector_idx[is_feasible]
        scores = np.einsum("ij,ij->i", queries[query_idx], self._vectors[vector_idx])
        meets_threshold = scores >= thresholds[query_idx]
        coord_results = (
            query_idx[meets_threshold],
            vector_idx[meets_threshold],
            scores[meets_threshold],
        )

        prefix = self._vectors[: prefix_sizes[norm_queries].max(initial=0)]
        exact_dtype = np.float64 if norms.max() * self._lengths[0] < 2**53 else np.int64
        score_matrix = (
            queries[norm_queries].astype(exact_dtype) @ prefix.T.astype(exact_dtype)
        ).astype(np.int64)
        cutoffs = thresholds[norm_queries]
        if len(prefix) > k:
            cutoffs = np.maximum(cutoffs, np.partition(score_matrix, -k, axis=1)[:, -k])
        query_idx, vector_idx = np.nonzero(score_matrix >= cutoffs[:, None])
        norm_results = (
            norm_queries[query_idx],
            vector_idx,
            score_matrix[query_idx, vector_idx],
        )
        return tuple(map(np.concatenate, zip(coord_results, norm_results)))


def _compute_feasible_ranges(
    directions: np.ndarray, min_cosines: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each query's largest-magnitude dimensions and their feasible lower and upper bounds.

    A unit vector must lie within these bounds to reach the query's minimum cosine, because the
    angles of two vectors to an axis differ by at most the angle between them.
    """
    focus_dims = np.argsort(-np.abs(directions), axis=1)[:, :_NUM_FOCUS_COORDINATES]
    axis_angles = np.arccos(
        np.clip(np.take_along_axis(directions, focus_dims, axis=1), -1, 1)
    )
    max_angles = np.arccos(np.clip(min_cosines, -1, 1))[:, None] + _ANGLE_TOLERANCE
    low = np.cos(np.minimum(axis_angles + max_angles, np.pi)) - _ANGLE_TOLERANCE
    return (
        focus_dims,
        low,
        np.cos(np.maximum(axis_angles - max_angles, 0)) + _ANGLE_TOLERANCE,
    )


def _merge_top_k(
    best_scores: np.ndarray,
    best_rows: np.ndarray,
    query_idx: np.ndarray,
    vector_idx: np.ndarray,
    scores: np.ndarray,
) -> None:
    """Merge new results into each query's fixed-size top-k list, in place."""
    k = best_scores.shape[1]
    updated_queries = np.unique(query_idx)
    query_idx = np.concatenate([np.repeat(updated_queries, k), query_idx])
    vector_idx = np.concatenate([best_rows[updated_queries].ravel(), vector_idx])
    scores = np.concatenate([best_scores[updated_queries].ravel(), scores])
    order = np.lexsort((vector_idx, ~scores, query_idx))
    top_k_idx = order[
        np.searchsorted(query_idx[order], updated_queries)[:, None] + np.arange(k)
    ]
    best_scores[updated_queries], best_rows[updated_queries] = (
        scores[top_k_idx],
        vector_idx[top_k_idx],
    )
