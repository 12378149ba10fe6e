"""Collinear chaining of seed matches between two texts, and word-level alignment along a chain."""

from bisect import bisect_right
from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from matinee.llm.words import find_true_runs

# X-drop threshold: stop extending an alignment once its score falls below the best by the cost of this many edits.
DROP_EDITS = 4


class Match(NamedTuple):
    """An aligned span of length `size`, beginning at `start` in the text and at `source_start` in the source."""

    start: int
    source_start: int
    size: int

    @property
    def end(self) -> int:
        return self.start + self.size

    @property
    def source_end(self) -> int:
        return self.source_start + self.size

    def gap_to(self, later: "Match") -> int:
        """Return the number of edits needed to bridge the gap between this match and a later one."""
        return max(later.start - self.end, later.source_start - self.source_end)


class FenwickMax:
    """Fenwick tree over indices 1 to `size` that answers prefix-maximum queries in logarithmic time."""

    def __init__(self, size: int, identity: tuple):
        self._nodes = [identity] * (size + 1)
        self._nothing = identity

    def raise_to(self, place: int, value: tuple) -> None:
        while place < len(self._nodes):
            self._nodes[place] = max(self._nodes[place], value)
            place += place & -place

    def largest_up_to(self, place: int) -> tuple:
        prefix_max = self._nothing
        while place:
            prefix_max = max(prefix_max, self._nodes[place])
            place -= place & -place
        return prefix_max


def merge_diagonal_runs(
    places: np.ndarray, source_places: np.ndarray, max_step: int
) -> list[Match]:
    """Merge each run of seeds on the same diagonal, at most `max_step` apart, into a single match."""
    diagonals = source_places - places
    order = np.lexsort((places, diagonals))
    places = places[order]
    diagonals = diagonals[order]
    breaks = (
        np.flatnonzero((np.diff(diagonals) != 0) | (np.diff(places) > max_step)) + 1
    )
    first_idx = np.append(0, breaks)
    last_idx = np.append(breaks, len(places)) - 1
    columns = (
        places[first_idx],
        places[first_idx] + diagonals[first_idx],
        places[last_idx] - places[first_idx] + 1,
    )
    return sorted(map(Match, *(column.tolist() for column in columns)))


def score_chains(matches: list[Match], gap_cost: float) -> list[tuple[float, int]]:
    """Return the score of the best chain ending at each match, and the index of its predecessor (-1 if none).

    `matches` must be sorted. A chain advances in both texts. Its score is the total size of its matches
    minus `gap_cost` per position skipped in either text. The gap cost separates into one term per match,
    so the best predecessor is a prefix maximum over source positions, maintained in a Fenwick tree
    during a sweep over the text.
    """
    source_ends = sorted({match.source_end for match in matches})
    update_ranks = [bisect_right(source_ends, match.source_end) for match in matches]
    query_ranks = [bisect_right(source_ends, match.source_start) for match in matches]
    pending = sorted(range(len(matches)), key=lambda idx: -matches[idx].end)
    tree = FenwickMax(len(source_ends), (-np.inf, -1))
    scores = []
    for match, query_rank in zip(matches, query_ranks):
        while matches[pending[-1]].end <= match.start:
            ended_idx = pending.pop()
            gap_offset = gap_cost * (
                matches[ended_idx].end + matches[ended_idx].source_end
            )
            tree.raise_to(
                update_ranks[ended_idx], (scores[ended_idx][0] + gap_offset, ended_idx)
            )
        best_score, predecessor = tree.largest_up_to(query_rank)
        gain = best_score - gap_cost * (match.start + match.source_start)
        scores.append(
            (match.size + gain, predecessor) if gain > 0 else (match.size, -1)
        )
    return scores


def chains(
    matches: list[Match], gap_cost: float, max_gap: int
) -> Iterator[list[Match]]:
    """Partition the matches into chains, highest score first, splitting at gaps larger than `max_gap`."""
    scores = score_chains(matches, gap_cost)
    unused = set(range(len(matches)))
    for idx in sorted(unused, key=lambda idx: -scores[idx][0]):
        reversed_chain = []
        while idx in unused and not (
            reversed_chain and matches[idx].gap_to(reversed_chain[-1]) > max_gap
        ):
            unused.remove(idx)
            reversed_chain.append(matches[idx])
            idx = scores[idx][1]
        if reversed_chain:
            yield reversed_chain[::-1]


class _WavefrontPoint(NamedTuple):
    """A partial alignment: its position in the text, its number of matching words, and its matching blocks."""

    place: int
    n_equal: int
    blocks: tuple[Match, ...]


def _wavefronts(
    words: list[int], source: list[int]
) -> Iterator[dict[int, _WavefrontPoint]]:
    """Yield the furthest-reaching point on each diagonal for 0, 1, 2, ... edits (Ukkonen, 1985)."""
    n_words, n_source = len(words), len(source)
    starts = {0: (0, 0, ())}
    while starts:
        wavefront, next_starts = {}, {}
        for diag, (start, n_equal, blocks) in starts.items():
            pos, limit = start, min(n_words, n_source - diag)
            while pos < limit and words[pos] == source[pos + diag]:
                pos += 1
            if pos > start:
                n_equal = n_equal + pos - start
                blocks = (*blocks, Match(start, start + diag, pos - start))
            wavefront[diag] = _WavefrontPoint(pos, n_equal, blocks)
            for next_diag, next_pos in (
                (diag, pos + 1),
                (diag - 1, pos + 1),
                (diag + 1, pos),
            ):
                state = (next_pos, n_equal, blocks)
                if (
                    next_pos <= n_words
                    and next_pos + next_diag <= n_source
                    and state > next_starts.get(next_diag, ())
                ):
                    next_starts[next_diag] = state
        yield wavefront
        starts = next_starts


def _align_gap(words: np.ndarray, source: np.ndarray) -> tuple[Match, ...]:
    """Return the matching blocks of a minimum-edit-distance alignment of two short word sequences."""
    ends = (
        wavefront.get(len(source) - len(words))
        for wavefront in _wavefronts(words.tolist(), source.tolist())
    )
    return next(end.blocks for end in ends if end and end.place == len(words))


def _extend_alignment(
    words: np.ndarray, source: np.ndarray, edit_cost: float
) -> tuple[Match, ...]:
    """Return the matching blocks of the longest best-scoring prefix alignment of two word sequences."""
    words_view = memoryview(words)
    source_view = memoryview(source)
    prefix_len = 0
    limit = min(len(words_view), len(source_view))
    while prefix_len < limit and words_view[prefix_len] == source_view[prefix_len]:
        prefix_len += 1
    # Fast path for most isolated seeds: no matching word is reachable within the X-drop threshold.
    lookahead = slice(prefix_len, prefix_len + DROP_EDITS + 1)
    if set(words_view[lookahead]).isdisjoint(source_view[lookahead]):
        return (Match(0, 0, prefix_len),) if prefix_len else ()
    best_score, best_blocks = 0, ()
    for cost, wavefront in zip(
        count(0, edit_cost), _wavefronts(words.tolist(), source.tolist())
    ):
        n_equal, blocks = max(point[1:] for point in wavefront.values())
        if n_equal - cost >= best_score:
            best_score, best_blocks = n_equal - cost, blocks
        elif n_equal - cost <= best_score - DROP_EDITS * edit_cost:
            break
    return best_blocks


def _extension_upper_bounds(
    words: np.ndarray,
    source: np.ndarray,
    places: np.ndarray,
    source_places: np.ndarray,
    step: int,
    enough: int,
) -> np.ndarray:
    """Return an upper bound on the number of words `_extend_alignment` consumes from each pair of positions.

    The bound is infinite if the extension may continue past an edit or reach `enough` words.
    Out-of-range reads in either text are clipped, which can only raise the bound.
    """

    def gather_words(offsets: np.ndarray) -> list[np.ndarray]:
        sides = (words, places), (source, source_places)
        return [
            text.take(starts[:, None] + step * offsets, mode="clip")
            for text, starts in sides
        ]

    prefix_lens = np.equal(*gather_words(np.arange(enough))).argmin(axis=1)
    text_windows, source_windows = gather_words(
        prefix_lens[:, None] + np.arange(DROP_EDITS + 1)
    )
    return np.where(
        (text_windows[:, :, None] == source_windows[:, None, :]).any(axis=(1, 2)),
        np.inf,
        prefix_lens,
    )


def alignment_upper_bounds(
    words: np.ndarray,
    source: np.ndarray,
    starts: np.ndarray,
    source_starts: np.ndarray,
    sizes: np.ndarray,
    enough: int,
) -> np.ndarray:
    """Return an upper bound on the aligned words of each single-match chain. Only bounds below `enough` are tight."""
    left = _extension_upper_bounds(
        words, source, starts - 1, source_starts - 1, -1, enough
    )
    return (
        left
        + sizes
        + _extension_upper_bounds(
            words, source, starts + sizes, source_starts + sizes, 1, enough
        )
    )


def align(
    chain: list[Match],
    words: np.ndarray,
    source: np.ndarray,
    reach: int,
    edit_cost: float,
) -> list[Match]:
    """Return the matching blocks within and between a chain's matches, and up to `reach` words past each end."""
    start, source_start, _ = chain[0]
    left = _extend_alignment(
        words[:start][::-1][:reach], source[:source_start][::-1][:reach], edit_cost
    )
    blocks = [
        Match(start - block.end, source_start - block.source_end, block.size)
        for block in reversed(left)
    ]
    for match, next_match in zip(chain, [*chain[1:], None]):
        is_equal = (
            words[match.start : match.end]
            == source[match.source_start : match.source_end]
        )
        runs = (
            [(0, match.size)] if is_equal.all() else find_true_runs(is_equal).tolist()
        )
        blocks += [
            Match(match.start + lo, match.source_start + lo, hi - lo) for lo, hi in runs
        ]
        if next_match:
            right = _align_gap(
                words[match.end : next_match.start],
                source[match.source_end : next_match.source_start],
            )
        else:
            right = _extend_alignment(
                words[match.end :][:reach],
                source[match.source_end :][:reach],
                edit_cost,
            )
        blocks += [
            Match(match.end + pos, match.source_end + source_pos, size)
            for pos, source_pos, size in right
        ]
    return blocks


def find_best_segments(blocks: list[Match], edit_cost: float) -> Iterator[list[Match]]:
    """Yield an alignment's best-scoring segments, scoring one point per matching word minus `edit_cost` per edit."""
    first_idx = 0
    while first_idx < len(blocks):
        score = best_score = blocks[first_idx].size
        last_idx = first_idx
        for idx in range(first_idx + 1, len(blocks)):
            score -= edit_cost * blocks[idx - 1].gap_to(blocks[idx])
            if score < 0:
                break
            score += blocks[idx].size
            if score >= best_score:
                best_score, last_idx = score, idx
        yield blocks[first_idx : last_idx + 1]
        first_idx = last_idx + 1
