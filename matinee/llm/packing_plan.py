"""Build a packing plan from a length histogram using non-negative least squares (Krell et al., 2021).

A pattern is a tuple of chunk lengths packed into one sequence, and a plan maps patterns to repeat counts.
Plan size and planning time depend only on the sequence length, not on the corpus.
"""

from collections import Counter, defaultdict

import numpy as np

Pattern = tuple[int, ...]

# Longer sequences use wider length bins, since the number of patterns is quadratic in the number of bins.
MAX_STEPS = 1024
# Counts are rounded to whole sequences, so the fit can stop once no pattern is short by more than a fraction of one.
TOLERANCE = 0.05
PATTERNS_PER_SCAN = 512


def enumerate_exact_patterns(is_present: np.ndarray) -> np.ndarray:
    """Return all combinations of up to three observed lengths that fill a sequence exactly; 0 marks an unused slot."""
    max_length = len(is_present) - 1
    is_usable = np.append(True, is_present[1:])
    shortest, middle = (
        grid.ravel()
        for grid in np.meshgrid(np.flatnonzero(is_usable), np.flatnonzero(is_usable))
    )
    patterns = np.column_stack([max_length - shortest - middle, middle, shortest])
    patterns = patterns[(shortest <= middle) & (middle <= patterns[:, 0])]
    return patterns[is_usable[patterns[:, 0]]]


class _ActiveSet:
    """Solver state: the active patterns, their repeat counts, and the inverse of their Gram matrix (`_room`)."""

    def __init__(self, histogram: np.ndarray):
        self.wanted = np.append(0.0, histogram[1:])
        self.patterns = np.empty((0, 3), np.int64)
        self.repeats = np.empty(0)
        self._room = np.zeros((len(histogram), len(histogram)))

    def lacking(self) -> np.ndarray:
        """Return the residual: the number of unassigned chunks of each length, negative if there are surplus slots."""
        slot_counts = np.bincount(
            self.patterns.ravel(), np.repeat(self.repeats, 3), len(self.wanted)
        )
        return np.append(0.0, (self.wanted - slot_counts)[1:])

    def admit(self, pattern: np.ndarray, gain: float) -> None:
        """Add a pattern and solve for the optimal non-negative counts, dropping patterns whose count reaches 0."""
        n = len(self.patterns)
        column = np.bincount(pattern[pattern > 0], minlength=len(self.wanted))
        dot_products = column[self.patterns].sum(axis=1)
        overlapping = np.flatnonzero(dot_products)
        projection = dot_products[overlapping] @ self._room[overlapping, :n]
        schur_complement = column @ column - dot_products @ projection
        if schur_complement < 1e-9:
            return
        direction = np.append(-projection, 1.0)
        self._room[n, : n + 1] = self._room[: n + 1, n] = 0
        self._update(direction, 1 / schur_complement)
        self.patterns, self.repeats = np.vstack([self.patterns, pattern]), np.append(
            self.repeats, 0.0
        )
        solution = self.repeats + direction * gain / schur_complement
        while len(negative := np.flatnonzero(solution < 0)):
            step_sizes = self.repeats[negative] / (
                self.repeats[negative] - solution[negative]
            )
            self.repeats = np.maximum(
                self.repeats + step_sizes.min() * (solution - self.repeats), 0
            )
            solution = self._drop(negative[step_sizes.argmin()], solution)
        self.repeats = solution

    def _update(self, vector: np.ndarray, factor: float) -> None:
        rows = np.flatnonzero(vector)
        if 2 * len(rows) < len(vector):
            self._room[np.ix_(rows, rows)] += np.outer(
                vector[rows] * factor, vector[rows]
            )
        else:
            self._room[: len(vector), : len(vector)] += np.outer(
                vector * factor, vector
            )

    def _drop(self, index: int, solution: np.ndarray) -> np.ndarray:
        last = len(solution) - 1
        row = self._room[index, : last + 1].copy()
        solution = solution - row * solution[index] / row[index]
        self._update(row, -1 / row[index])
        for values in (self._room, self._room.T, self.patterns, self.repeats, solution):
            values[index] = values[last]
        self.patterns, self.repeats = self.patterns[:last], self.repeats[:last]
        return solution[:last]


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, tolerance: float = TOLERANCE
) -> list[tuple]:
    """Return the (pattern, count) pairs that fit the length histogram with the least squared error.

    Uses the Lawson-Hanson active-set method. It selects no more patterns than there are
    lengths, so rounding the counts affects few sequences.
    """
    active = _ActiveSet(histogram)
    squared_error = np.inf
    residual = active.lacking()
    while len(patterns) and residual @ residual < squared_error:
        squared_error = residual @ residual
        gains = sum(residual[lengths] for lengths in patterns.T)
        candidates = patterns[
            np.argpartition(gains, -min(PATTERNS_PER_SCAN, len(gains)))[
                -PATTERNS_PER_SCAN:
            ]
        ]
        min_gain = max(tolerance, gains.max() / 2)
        for _ in candidates:
            gains = residual[candidates].sum(axis=1)
            if gains.max() <= min_gain:
                break
            active.admit(candidates[gains.argmax()], gains.max())
            residual = active.lacking()
    return [
        (tuple(filter(None, pattern)), n)
        for pattern, n in zip(active.patterns.tolist(), active.repeats.tolist())
    ]


def _allocate_pattern(
    binned_pattern: Pattern,
    repeats: int,
    bin_width: int,
    remaining: Counter,
    plan: Counter,
) -> None:
    """Add up to `repeats` sequences of a binned pattern to `plan`, consuming matching chunks from `remaining`."""

    def find_longest_available(bin_index: int) -> int:
        return next(
            (
                n
                for n in range(bin_index * bin_width, (bin_index - 1) * bin_width, -1)
                if remaining[n] >= binned_pattern.count(bin_index)
            ),
            0,
        )

    while repeats:
        pattern = tuple(
            find_longest_available(bin_index) for bin_index in binned_pattern
        )
        if 0 in pattern:
            return
        n_allocated = min(
            repeats, *(remaining[length] // pattern.count(length) for length in pattern)
        )
        plan[pattern] += n_allocated
        repeats -= n_allocated
        for length in pattern:
            remaining[length] -= n_allocated


def _pack_residuals(plan: Counter, remaining: Counter, max_length: int) -> Counter:
    """Pack the unassigned chunks using best-fit decreasing, filling identical sequences in bulk."""
    by_free_space = defaultdict(list)
    for pattern, repeats in plan.items():
        by_free_space[max_length - sum(pattern)].append((pattern, repeats))
    for length, count in sorted(remaining.items(), reverse=True):
        while count:
            free_space = next(
                (
                    space
                    for space in range(length, max_length)
                    if by_free_space.get(space)
                ),
                max_length,
            )
            pattern, repeats = (
                by_free_space[free_space].pop()
                if free_space < max_length
                else ((), count)
            )
            copies = min(free_space // length, count)
            n_filled = min(repeats, count // copies)
            by_free_space[free_space - copies * length].append(
                (pattern + (length,) * copies, n_filled)
            )
            if pattern and n_filled < repeats:
                by_free_space[free_space].append((pattern, repeats - n_filled))
            count -= n_filled * copies
    packed = Counter()
    for pattern, repeats in (
        entry for entries in by_free_space.values() for entry in entries
    ):
        packed[tuple(sorted(pattern, reverse=True))] += repeats
    return packed


def plan_packing(length_counts: dict[int, int], max_length: int) -> Counter:
    """Return pattern repeat counts that give every chunk a slot; `length_counts` maps each length to its chunk count."""
    bin_width = -(-max_length // MAX_STEPS)
    histogram = np.zeros(max_length // bin_width + 1)
    for length, count in length_counts.items():
        if (bin_index := -(-length // bin_width)) < len(histogram) - 1:
            histogram[bin_index] += count

    fitted = fit_pattern_counts(enumerate_exact_patterns(histogram > 0), histogram)
    plan = Counter()
    remaining = Counter(length_counts)
    # Rounding up would consume short chunks that the residual packing needs to fill its gaps.
    for binned_pattern, repeats in sorted(
        fitted, key=lambda entry: (len(entry[0]), -entry[0][0])
    ):
        _allocate_pattern(
            binned_pattern, int(repeats + 1e-6), bin_width, remaining, plan
        )
    return _pack_residuals(plan, remaining, max_length)
