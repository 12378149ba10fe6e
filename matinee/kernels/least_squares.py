"""Batched non-negative least squares (NNLS) solver for many small problems."""

import numpy as np

TOLERANCE = 1e-10
MAX_PIVOT_ITERATIONS = 10_000


def solve_nonnegative(grams: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Find the x >= 0 that minimises x'Ax - 2b'x for each positive definite matrix A and vector b.

    Uses block principal pivoting (Kim and Park, 2011): solve for the passive (unconstrained) set, then
    exchange the infeasible variables between the passive and active sets. If that stops reducing their
    number, only the first infeasible variable is exchanged, which guarantees termination.
    """
    n_problems, n_variables = targets.shape
    solutions = np.zeros_like(targets)
    passive_sets = np.ones(targets.shape, bool)
    min_infeasible = np.full(n_problems, n_variables + 1)
    unsolved = np.arange(n_problems)
    for _ in range(MAX_PIVOT_ITERATIONS):
        gram = grams[unsolved]
        target = targets[unsolved]
        passive = passive_sets[unsolved]
        reduced_gram = np.where(
            passive[:, :, None] & passive[:, None, :], gram, np.eye(n_variables)
        )
        x = np.linalg.solve(reduced_gram, (target * passive)[:, :, None])[:, :, 0]
        solutions[unsolved] = np.maximum(x, 0.0)

        gradient = np.einsum("nij,nj->ni", gram, x) - target
        tolerance = TOLERANCE * np.abs(target).max(axis=1, keepdims=True)
        infeasible = (
            np.where(passive, x * np.einsum("nii->ni", gram), gradient) < -tolerance
        )
        n_infeasible = infeasible.sum(axis=1)
        improving = n_infeasible < min_infeasible[unsolved]
        min_infeasible[unsolved] = np.minimum(n_infeasible, min_infeasible[unsolved])
        passive_sets[unsolved] ^= infeasible & (
            improving[:, None] | (infeasible.cumsum(axis=1) == 1)
        )
        unsolved = unsolved[n_infeasible > 0]
        if len(unsolved) == 0:
            return solutions
    raise ArithmeticError("a least-squares problem is too badly conditioned to solve")
