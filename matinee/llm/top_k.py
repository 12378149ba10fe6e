"""Exact top-k inner product search using the three-phase uniform threshold algorithm (Cao and Wang, 2004).

The dimensions are split into `n_lists` slices. For a given query, each slice yields a list of local
scores, one per candidate. A candidate's full score is the sum of its local scores across all lists.

1. Gather the top k of each list. The k-th best of their full scores is a lower bound for the result.
2. Each list reports the local scores that meet the threshold, lower bound / n_lists. A candidate is
   pruned if no list reports it or if its upper bound is below the lower bound.
3. Compute the unreported local scores of the remaining candidates to get their exact scores.

Work is partitioned into tiles, each pairing a block of queries with a block of candidates. Blocks are
assigned by id, so duplicate vectors cause no skew. A tile holds all lists for its candidates, so
phases 2 and 3 run in a single pass and emit at most k rows per query.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from matinee.frames import n_parts, one_task_each, union_all
from matinee.kernels.arrays import flatten_lists, rows_per_block
from matinee.llm.tables import store
from matinee.operators.ranking import top_per_group
from matinee.sizes import broadcast_if_small

BLOCK_ROWS = 8192
SCORES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"
LOWEST, HIGHEST = -(2**63), 2**63 - 1


def quantize(vector: Column, scale: int) -> Column:
    """Return floor(scale * x) for each component, or null if any component is null or non-finite."""
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


@dataclass(frozen=True)
class _QueryBlock:
    """A batch of a tile's queries, paired with all of the tile's candidates."""

    query_ids: np.ndarray
    queries: np.ndarray
    floors: np.ndarray
    vec_ids: np.ndarray
    vectors: np.ndarray
    slices: list[slice]

    def local_scores(self, dimensions: slice) -> np.ndarray:
        """Return the query-by-candidate scores for one slice, with self-matches masked to -inf."""
        scores = self.queries[:, dimensions] @ self.vectors[:, dimensions].T
        _, rows, columns = np.intersect1d(
            self.query_ids, self.vec_ids, assume_unique=True, return_indices=True
        )
        scores[rows, columns] = -np.inf
        return scores

    def entries(
        self, rows: np.ndarray, columns: np.ndarray, dimensions: slice
    ) -> np.ndarray:
        """Compute local scores for the given (query, candidate) index pairs."""
        return (self.queries[rows, dimensions] * self.vectors[columns, dimensions]).sum(
            axis=1
        )

    def best(
        self, rows: np.ndarray, columns: np.ndarray, scores: np.ndarray, k: int
    ) -> pa.Table:
        """Return the top `k` of the given pairs for each query, excluding self-matches."""
        scores = np.clip(scores, LOWEST, HIGHEST).astype(np.int64)
        non_self = np.flatnonzero(self.query_ids[rows] != self.vec_ids[columns])
        order = non_self[
            np.lexsort(
                (self.vec_ids[columns[non_self]], ~scores[non_self], rows[non_self])
            )
        ]
        top_k = order[
            np.arange(len(order)) - np.searchsorted(rows[order], rows[order]) < k
        ]
        return _to_scores_table(
            self.query_ids[rows[top_k]], self.vec_ids[columns[top_k]], scores[top_k]
        )


def _to_scores_table(*columns) -> pa.Table:
    return pa.table(
        [pa.array(column, pa.int64()) for column in columns],
        ["query_id", "vec_id", "score"],
    )


def _iter_query_blocks(tile: pa.Table, n_lists: int) -> Iterator[_QueryBlock]:
    row_indices, values = flatten_lists(tile["vector"])
    dim_indices = np.arange(len(row_indices)) - np.searchsorted(
        row_indices, row_indices
    )
    n_dims = int(dim_indices.max(initial=0)) + 1
    # float64 represents integer sums exactly up to 2^53; fall back to Python integers for larger values.
    dtype = (
        np.float64
        if np.abs(values.astype(np.float64)).max(initial=0) ** 2 * n_dims < 2**50
        else object
    )
    vectors = np.zeros((len(tile), n_dims), dtype)
    vectors[row_indices, dim_indices] = values.astype(dtype)
    ids = tile["id"].to_numpy()
    is_query = tile["is_query"].to_numpy()
    lower_bounds = pc.fill_null(tile["floor"], LOWEST).to_numpy()
    slices = [
        slice(n_dims * i // n_lists, n_dims * (i + 1) // n_lists)
        for i in range(n_lists)
    ]
    query_rows = np.flatnonzero(is_query)
    vec_ids = ids[~is_query]
    candidates = vectors[~is_query]
    batch_size = rows_per_block(4 * len(vec_ids))
    for start in range(0, len(query_rows) if len(vec_ids) else 0, batch_size):
        rows = query_rows[start : start + batch_size]
        yield _QueryBlock(
            ids[rows],
            vectors[rows],
            lower_bounds[rows].astype(dtype),
            vec_ids,
            candidates,
            slices,
        )


def _gather_local_top_k(block: _QueryBlock, k: int) -> pa.Table:
    """Run phase 1. Local scores can be negative, so only full scores give a valid lower bound."""
    is_local_top_k = np.zeros((len(block.queries), len(block.vectors)), bool)
    effective_k = min(k, len(block.vectors))
    for dimensions in block.slices:
        top_indices = np.argpartition(
            block.local_scores(dimensions), -effective_k, axis=1
        )[:, -effective_k:]
        np.put_along_axis(is_local_top_k, top_indices, True, axis=1)
    rows, columns = np.nonzero(is_local_top_k)
    return block.best(rows, columns, block.entries(rows, columns, slice(None)), k)


def _collect_and_resolve(block: _QueryBlock, k: int) -> pa.Table:
    """Run phases 2 and 3. Scores are integers, so an unreported local score is at most threshold - 1."""
    has_lower_bound = block.floors > LOWEST
    lower_bounds = np.where(has_lower_bound, block.floors, -np.inf)
    thresholds = np.where(
        has_lower_bound, -(-block.floors // len(block.slices)), -np.inf
    )
    upper_bounds = [
        np.maximum(block.local_scores(dimensions), thresholds[:, None] - 1)
        for dimensions in block.slices
    ]
    rows, columns = np.nonzero(sum(upper_bounds) >= lower_bounds[:, None])

    scores = np.zeros(len(rows), block.queries.dtype)
    for dimensions, bounds in zip(block.slices, upper_bounds):
        local_scores = bounds[rows, columns]
        is_unreported = local_scores < thresholds[rows]
        local_scores[is_unreported] = block.entries(
            rows[is_unreported], columns[is_unreported], dimensions
        )
        scores += local_scores
    meets_bound = scores >= lower_bounds[rows]
    return block.best(rows[meets_bound], columns[meets_bound], scores[meets_bound], k)


def _prepare_vectors(df: DataFrame, id_column: str) -> DataFrame:
    vectors = df.select(
        col(id_column).cast("long").alias("id"), col("vector").cast("array<bigint>")
    )
    valid_vectors = vectors.filter(
        col("id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return store(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    n_lists: int = 2,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return up to `k` highest inner products per query as `query_id`, `rank`, `vec_id` and `score`.

    `queries` needs `query_id` and `candidates` needs `vec_id`, each with an integer `vector`; other
    columns are ignored. A query never matches the candidate with the same id. Ties go to the smaller id.
    Rows with a null id, vector or component are dropped. Duplicate ids keep the lexicographically
    smallest vector. Shorter vectors are zero-padded, and scores are clamped to the int64 range.
    The result is empty if either input is empty.
    """
    if min(k, n_lists, block_rows) < 1:
        raise ValueError("k, n_lists and block_rows must be positive")
    queries, candidates = _prepare_vectors(queries, "query_id"), _prepare_vectors(
        candidates, "vec_id"
    )
    grid_rows = n_parts(queries.count(), block_rows)
    grid_cols = n_parts(candidates.count(), block_rows)

    def run_phase(
        phase_queries: DataFrame, phase: Callable[[_QueryBlock, int], pa.Table]
    ) -> DataFrame:
        def score_tile(tile: pa.Table) -> pa.Table:
            return pa.concat_tables(
                [
                    _to_scores_table([], [], []),
                    *(phase(block, k) for block in _iter_query_blocks(tile, n_lists)),
                ]
            )

        row_start = pmod(xxhash64("id"), grid_rows) * grid_cols
        column = pmod(xxhash64("id"), grid_cols)
        sides = (
            (phase_queries, True, sequence(row_start, row_start + grid_cols - 1)),
            (
                candidates,
                False,
                sequence(column, lit(grid_rows * grid_cols - 1), lit(grid_cols)),
            ),
        )
        tiles = union_all(
            df.select(
                "*",
                lit(is_query).alias("is_query"),
                explode(tile_ids.cast("array<int>")).alias("tile"),
            )
            for df, is_query, tile_ids in sides
        )
        scores = one_task_each(tiles, "tile", grid_rows * grid_cols).applyInArrow(
            score_tile, SCORES_SCHEMA
        )
        return top_per_group(scores, "query_id", [desc("score"), "vec_id"], k)

    initial = run_phase(
        queries.withColumn("floor", lit(None).cast("long")), _gather_local_top_k
    )
    bounds = store(
        initial.filter(col("pos") == k).select(
            col("query_id").alias("id"), col("score").alias("floor")
        )
    )
    top_k = run_phase(
        queries.join(broadcast_if_small(bounds), "id", "left"), _collect_and_resolve
    )
    return top_k.select("query_id", col("pos").alias("rank"), "vec_id", "score")
