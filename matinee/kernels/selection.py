"""Row-wise top-k selection on a score matrix without fully sorting each row."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from matinee.kernels.arrays import expand_ranges

# Sentinel score for excluded cells; valid scores lie between -1 and 1.
MASKED_SCORE = -2.0

# Batches of top-k results as (rows, 1-based ranks, columns, scores).
TopKBatches = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]


class Exclusions(NamedTuple):
    """Matrix cells excluded from selection, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray

    def hide(self, scores: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Mask excluded cells in place. `scores` holds the leading columns of the given rows."""
        starts = np.searchsorted(self.rows, rows)
        block_rows, indices = expand_ranges(
            starts, np.searchsorted(self.rows, rows, side="right") - starts
        )
        columns = self.columns[indices]
        in_block = columns < scores.shape[1]
        scores[block_rows[in_block], columns[in_block]] = MASKED_SCORE
        return scores


def top_k_lower_bound(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a lower bound on each row's top `k` scores that few other scores reach.

    The bound is the k-th highest of the maxima of strided column groups (stripes), which is much
    cheaper to compute than the exact k-th highest score.
    """
    n_rows, n_columns = scores.shape
    if n_columns < k:
        return np.full(n_rows, -np.inf, scores.dtype)
    n_stripes = min(n_columns, 4 * k + 128)
    stripe_maxima = (
        scores[:, : n_columns - n_columns % n_stripes]
        .reshape(n_rows, -1, n_stripes)
        .max(axis=1)
    )
    return np.partition(stripe_maxima, -k, axis=1)[:, -k]


def select_top_k_candidates(
    scores: np.ndarray, k: int, above: float, slack: float = 0.0
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of a small superset of each row's top `k` scores greater than `above`.

    Scores within `slack` of the top `k` are also included.
    """
    thresholds = np.maximum(
        top_k_lower_bound(scores, k) - slack,
        np.nextafter(scores.dtype.type(above), np.inf),
    )
    return np.divmod(np.flatnonzero(scores >= thresholds[:, None]), scores.shape[1])


def top_k_per_row(
    rows: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and 1-based ranks of each row's top `k` scores. Ties keep their input order."""
    order = np.lexsort((-scores, rows))
    sorted_rows = rows[order]
    ranks = np.arange(1, len(order) + 1) - np.searchsorted(sorted_rows, sorted_rows)
    return order[ranks <= k], ranks[ranks <= k].astype(np.int32)


def top_k_positive_scores(
    scores: np.ndarray, k: int, decimals: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the rows, columns and ranks of each row's top `k` positive scores.

    Scores are rounded to `decimals` decimal places for comparison, and ties are broken by lowest column index.
    """
    rows, columns = select_top_k_candidates(
        scores, k, above=0.0, slack=2 * 10.0**-decimals
    )
    selected, ranks = top_k_per_row(
        rows, np.rint(scores[rows, columns] * 10.0**decimals), k
    )
    return rows[selected], columns[selected], ranks


def top_k_counts(counts: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows and columns of each row's top `k` positive counts, breaking ties by lowest column index."""
    # All counts in a row can be equal. Add a fractional tiebreaker that decreases with the column
    # index so that the tied cells don't all become candidates.
    sort_keys = counts + np.linspace(0.5, 0, counts.shape[1])
    rows, columns = select_top_k_candidates(sort_keys, k, above=0.5)
    selected, _ = top_k_per_row(rows, sort_keys[rows, columns], k)
    return rows[selected], columns[selected]
