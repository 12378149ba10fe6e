"""Set similarity join within a single tile, using an R-tree over count vectors (Zhang et al., 2017).

Tokens are hashed into groups, and each set is represented as a point: its token count per group. The
overlap of two sets is at most the sum of their element-wise minima. The same bound holds for a set and
the upper corner of a bounding box, so the search prunes boxes, then individual points, and computes the
exact overlap only for the remaining candidates.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from matinee.kernels.arrays import expand_ranges

LEAF_POINTS = 16
FANOUT = 8
FEWEST_GROUPS, MOST_GROUPS = 16, 1024


@dataclass(frozen=True)
class _Box:
    members: np.ndarray
    upper_corner: np.ndarray
    least_size: int
    children: list["_Box"]


class CountTree:
    """R-tree over the `indexed` subset of a collection of sets, given by their `sizes` and concatenated `tokens`.

    Two sets are similar if 100 * intersection >= `percent` * union.
    """

    def __init__(
        self, sizes: np.ndarray, tokens: np.ndarray, indexed: np.ndarray, percent: int
    ):
        self.sizes = sizes.astype(np.int64)
        self.percent = percent
        self._starts = np.cumsum(self.sizes) - self.sizes
        _, self._codes, doc_freqs = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._is_marked = np.zeros(len(doc_freqs), bool)

        # A token that occurs in only one set can't contribute to an overlap, so excluding it tightens the bound.
        n_groups = int(np.clip(2 * self.sizes.mean(), FEWEST_GROUPS, MOST_GROUPS))
        flat_indices = (
            np.repeat(np.arange(len(sizes)), sizes) * n_groups
            + (tokens >> 8) % n_groups
        )
        counts = np.bincount(
            flat_indices[doc_freqs[self._codes] > 1], minlength=len(sizes) * n_groups
        )
        self.points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            len(sizes), n_groups
        )
        self._root = self._pack(indexed) if len(indexed) else None

    def _pack(self, members: np.ndarray) -> _Box:
        """Bulk-load top-down: sort along the highest-variance axis (including set size) and split into slabs."""
        children = []
        if len(members) > LEAF_POINTS:
            coords = np.column_stack([self.sizes[members], self.points[members]])
            sorted_members = members[
                np.argsort(coords[:, coords.var(axis=0).argmax()], kind="stable")
            ]
            slabs = np.array_split(
                sorted_members, min(FANOUT, -(-len(members) // LEAF_POINTS))
            )
            children = [self._pack(slab) for slab in slabs]
            members = np.concatenate([child.members for child in children])
        return _Box(
            members,
            self.points[members].max(axis=0),
            self.sizes[members].min(),
            children,
        )

    def _is_enough(self, overlap: np.ndarray, size_sums: np.ndarray) -> np.ndarray:
        return (100 + self.percent) * overlap >= self.percent * size_sums

    def candidates(self, probes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield indexed sets with their candidate probes, highest similarity bound first. No pair is repeated."""
        if self._root is None:
            return
        rank = np.full(len(self.sizes), -1)
        rank[self._root.members] = np.arange(len(self._root.members))
        stack = [(self._root, probes)]
        while stack:
            box, active = stack.pop()
            active = active[rank[active] < rank[box.members[-1]]]
            bounds = np.minimum(self.points[active], box.upper_corner).sum(
                axis=1, dtype=np.int64
            )
            active = active[
                self._is_enough(
                    bounds, self.sizes[active] + np.maximum(bounds, box.least_size)
                )
            ]
            if len(active) and box.children:
                stack += [(child, active) for child in reversed(box.children)]
            elif len(active):
                points = self.points[active]
                for member in box.members:
                    bounds = np.minimum(points, self.points[member]).sum(
                        axis=1, dtype=np.int64
                    )
                    size_sums = self.sizes[active] + self.sizes[member]
                    selected = np.flatnonzero(
                        self._is_enough(bounds, size_sums)
                        & (rank[active] < rank[member])
                    )
                    yield member, active[
                        selected[np.argsort(-bounds[selected] / size_sums[selected])]
                    ]

    def verify(
        self, member: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the `candidates` that are similar to `member`, and their exact intersection sizes."""
        member_codes = self._codes[
            self._starts[member] : self._starts[member] + self.sizes[member]
        ]
        candidate_idx, token_idx = expand_ranges(
            self._starts[candidates], self.sizes[candidates]
        )
        self._is_marked[member_codes] = True
        overlaps = np.bincount(
            candidate_idx[self._is_marked[self._codes[token_idx]]],
            minlength=len(candidates),
        )
        self._is_marked[member_codes] = False
        is_similar = self._is_enough(
            overlaps, self.sizes[candidates] + self.sizes[member]
        )
        return candidates[is_similar], overlaps[is_similar]

    def component_labels(self, probes: np.ndarray) -> np.ndarray:
        """Label each set with the lowest index in its connected component. Already connected pairs aren't verified."""
        labels = np.arange(len(self.sizes))
        for member, candidates in self.candidates(probes):
            batch_size = 1
            while len(candidates := candidates[labels[candidates] != labels[member]]):
                similar, _ = self.verify(member, candidates[:batch_size])
                if len(similar):
                    merged_labels = labels[np.append(similar, member)]
                    label_map = np.arange(len(labels))
                    label_map[merged_labels] = merged_labels.min()
                    labels = label_map[labels]
                candidates = candidates[batch_size:]
                batch_size = 8 * batch_size
        return labels
