"""Exact top-k maximum inner product search between two blocks of dense vectors, with norm-based pruning."""

from collections.abc import Iterator

import numpy as np

from matinee.kernels.arrays import rows_per_block
from matinee.kernels.selection import (
    MASKED_SCORE,
    Exclusions,
    TopKBatches,
    top_k_lower_bound,
    select_top_k_candidates,
    top_k_per_row,
)

# Each left vector is first scored against this many of the highest-norm right vectors.
HEAD_LENGTH = 1024


def _argsort_by_norm_desc(
    vectors: np.ndarray, norms: np.ndarray, max_copies: int
) -> np.ndarray:
    """Return row indices by descending norm, keeping only the first `max_copies` of each run of equal vectors."""
    order = np.argsort(-norms, kind="stable")
    is_duplicate = np.append(
        False, (vectors[order[1:]] == vectors[order[:-1]]).all(axis=1)
    )
    positions = np.arange(len(order))
    run_starts = np.maximum.accumulate(np.where(is_duplicate, 0, positions))
    return order[positions - run_starts < max_copies]


def _batch_by_depth(depths: np.ndarray) -> Iterator[tuple[np.ndarray, int]]:
    """Yield bounded-size batches of row indices, each with the maximum search depth of its rows."""
    remaining = np.argsort(-depths)
    while len(remaining):
        depth = depths[remaining[0]]
        rows, remaining = np.split(remaining, [rows_per_block(max(depth, HEAD_LENGTH))])
        yield rows, depth


def top_k_dot_products(
    left: np.ndarray, right: np.ndarray, k: int, exclusions: Exclusions
) -> TopKBatches:
    """Yield the top `k` right vectors by dot product for each left vector, breaking ties by lowest index.

    A dot product is bounded by the product of the two norms. Scoring the highest-norm right vectors
    first gives a threshold, and vectors whose norm is too small to reach it are pruned (Teflioudi,
    Gemulla and Mykytiuk, 2015). The rest are scored in single precision, allowing for worst-case
    rounding error, and only the resulting candidates are rescored in double precision.
    """
    tiny = np.finfo(np.float64).tiny
    left_norms, right_norms = (
        np.linalg.norm(side, axis=1) + tiny for side in (left, right)
    )
    # Equal vectors tie, so a duplicate beyond the first k is only selected if an earlier one is excluded.
    norm_order = _argsort_by_norm_desc(
        right, right_norms, k + np.bincount(exclusions.rows).max(initial=0)
    )
    left_scaled = (left / left_norms[:, None]).astype(np.float32)
    right_scaled = (right[norm_order] / right_norms.max()).astype(np.float32)
    upper_bounds = right_norms[norm_order] / right_norms.max()
    slack = (left.shape[1] + 4) * float(np.finfo(np.float32).eps)
    norm_ranks = np.full(len(right), len(right))
    norm_ranks[norm_order] = np.arange(len(norm_order))
    exclusions = exclusions._replace(columns=norm_ranks[exclusions.columns])

    def estimate_scores(rows: np.ndarray, depth: int) -> np.ndarray:
        return exclusions.hide(left_scaled[rows] @ right_scaled[:depth].T, rows)

    depths = np.empty(len(left), np.int64)
    for rows, depth in _batch_by_depth(np.full(len(left), HEAD_LENGTH)):
        thresholds = top_k_lower_bound(estimate_scores(rows, depth), k) - slack
        depths[rows] = np.searchsorted(-upper_bounds, -thresholds, side="right")

    for rows, depth in _batch_by_depth(depths):
        row_idx, col_idx = select_top_k_candidates(
            estimate_scores(rows, depth), k, above=MASKED_SCORE, slack=slack
        )
        left_idx, right_idx = np.divmod(
            np.sort(rows[row_idx] * len(right) + norm_order[col_idx]), len(right)
        )
        scores = _paired_dot_products(left, right, left_idx, right_idx)
        selected, ranks = top_k_per_row(left_idx, scores, k)
        yield left_idx[selected], ranks, right_idx[selected], scores[selected]


def _paired_dot_products(
    left: np.ndarray, right: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the dot products of the given index pairs in blocks, since ties can produce many pairs."""
    scores = np.empty(len(rows))
    block_size = rows_per_block(16 * left.shape[1])
    for start in range(0, len(rows), block_size):
        block = slice(start, start + block_size)
        scores[block] = (left[rows[block]] * right[columns[block]]).sum(axis=1)
    return scores
