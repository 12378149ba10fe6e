"""Test the NumPy kernels against brute-force reference implementations."""

import numpy as np
import pytest

from matinee.kernels import arrays, dense
from matinee.kernels.least_squares import solve_nonnegative
from matinee.kernels.selection import Exclusions, top_k_positive_scores, top_k_counts


@pytest.mark.parametrize("width", [0, 1, 5, 6, 170, 1500])
@pytest.mark.parametrize("filled", [0.003, 0.9])
def test_top_k_selects_positive_scores_and_breaks_ties_by_column(width, filled):
    rng = np.random.default_rng(width)
    scores = rng.integers(1, 4, (40, width)) * (rng.random((40, width)) < filled) * 1.0
    expected = [
        (row, column, position)
        for row, values in enumerate(scores)
        for position, column in enumerate(
            sorted(np.flatnonzero(values), key=lambda c: -values[c])[:5], 1
        )
    ]
    assert list(zip(*top_k_positive_scores(scores, 5, decimals=0))) == expected
    assert list(zip(*top_k_counts(scores, 5))) == [entry[:2] for entry in expected]


@pytest.mark.parametrize("n_right", [1, 4, 30, 2000])
@pytest.mark.parametrize("lowest", [0, -3], ids=["non-negative", "signed"])
@pytest.mark.parametrize("excluded_shares", [[0], [0.001], [0, 0.1, 0.9, 1]])
def test_top_k_dot_products_match_full_sort(
    monkeypatch, n_right, lowest, excluded_shares
):
    monkeypatch.setattr(arrays, "BLOCK_CELLS", 5000)
    monkeypatch.setattr(dense, "HEAD_LENGTH", 20)
    rng = np.random.default_rng(n_right)
    # Small integers produce zero vectors, parallel vectors and many exact ties.
    left, right = (
        rng.integers(lowest, 4, (n, 3)) * rng.integers(0, 5, (n, 1)) * 1.0
        for n in (120, n_right)
    )
    right[::3] = 12
    excluded = rng.random((120, n_right)) < rng.choice(excluded_shares, (120, 1))
    scores = left @ right.T
    expected = [
        (row, position, column, scores[row, column])
        for row in range(120)
        for position, column in enumerate(
            sorted(np.flatnonzero(~excluded[row]), key=lambda c: -scores[row, c])[:5], 1
        )
    ]
    top_k_blocks = dense.top_k_dot_products(
        left, right, 5, Exclusions(*np.nonzero(excluded))
    )
    assert sorted(entry for block in top_k_blocks for entry in zip(*block)) == expected


@pytest.mark.parametrize("n_equations", [1, 7, 300])
@pytest.mark.parametrize("ridge", [1e-4, 0.1])
def test_nonnegative_solutions_are_optimal(n_equations, ridge):
    rng = np.random.default_rng(n_equations)
    features = np.maximum(rng.normal(0.2, 0.4, (200, n_equations, 40)), 0)
    features[0] = 0
    ratings = rng.integers(1, 11, (200, n_equations)) / 2
    gram_matrices = features.transpose(
        0, 2, 1
    ) @ features + ridge * n_equations * np.eye(40)
    targets = np.einsum("nef,ne->nf", features, ratings)

    x = solve_nonnegative(gram_matrices, targets)
    gradient = np.einsum("nij,nj->ni", gram_matrices, x) - targets
    assert (
        (x >= 0).all()
        and (gradient > -1e-6).all()
        and np.abs(x * gradient).max() < 1e-6
    )
