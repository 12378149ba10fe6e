"""Item-item co-occurrence: for each movie, the other movies most often liked by the same users.

The counts are the product of the movie-by-user like matrix with its transpose. A self-join would
expand one user's n likes into n^2 rows, so the product is computed in tiles instead. Each tile
covers two movie blocks and one user bucket and counts all their co-likes at once. This also limits
skew: a very active user is spread across blocks, and a popular movie across buckets.

Each tile emits its counts as one pair of arrays per movie. These are summed across buckets, one
strip of matrix rows at a time, and only each movie's top-k totals are expanded into rows.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, greatest, least

from matinee.defaults import LIKE_THRESHOLD, DEFAULT_TOP_K
from matinee.frames import USER_MOVIE_KEYS, n_parts, one_task_each
from matinee.functions.numeric import bucket, explode_buckets
from matinee.kernels.arrays import flatten_lists
from matinee.kernels.selection import top_k_counts
from matinee.kernels.sparse import SparseRows, products
from matinee.operators.ranking import top_per_group
from matinee.sources.scratch import materialize

MOVIES_PER_BLOCK = 8192
MOVIES_PER_STRIP = 1024
# Counting uses over 100 bytes of Python worker memory per like in the tile.
LIKES_PER_TILE = 2_000_000
# Each like is replicated once per block. Three blocks give six tiles, so small inputs also run in parallel.
MIN_BLOCKS = 3

PACKED_SCHEMA = "movie_id bigint, others array<bigint>, counts array<int>"
COUNT_SCHEMA = "movie_id bigint, other_movie_id bigint, n_both bigint"

# A block's sorted movie ids and its sparse binary movie-by-user like matrix.
MovieBlock = tuple[np.ndarray, SparseRows]


def _read_tile_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[MovieBlock]:
    """Yield the tile's lower and upper blocks. The upper block is empty for a diagonal tile."""
    tile = pa.Table.from_batches(batches)
    movie_ids, user_ids, is_upper = (
        tile[name].to_numpy() for name in ("movie_id", "user_id", "is_upper")
    )
    for indices in (np.flatnonzero(~is_upper), np.flatnonzero(is_upper)):
        indices = indices[np.argsort(movie_ids[indices])]
        unique_ids, like_counts = np.unique(movie_ids[indices], return_counts=True)
        rows = np.repeat(np.arange(len(unique_ids)), like_counts)
        yield unique_ids, SparseRows(
            len(unique_ids), rows, user_ids[indices], np.ones(len(rows))
        )


def _count_co_likes(
    block: MovieBlock, other_block: MovieBlock
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero co-like counts between two blocks, packed into one row per movie that has any."""
    (movie_ids, likes), (other_ids, other_likes) = block, other_block
    for row_offset, counts in products(likes, other_likes):
        batch_ids = movie_ids[row_offset : row_offset + len(counts)]
        _, rows, columns = np.intersect1d(
            batch_ids, other_ids, assume_unique=True, return_indices=True
        )
        counts[rows, columns] = 0
        rows, columns = np.nonzero(counts)
        offsets = np.flatnonzero(np.diff(rows, prepend=-1))
        entries = other_ids[columns], counts[rows, columns].astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(np.append(offsets, len(rows)), values)
            for values in entries
        )
        yield pa.record_batch(
            [batch_ids[rows[offsets]], *list_arrays], ["movie_id", "others", "counts"]
        )


def _merge_top_k_counts(batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
    """Sum one strip's packed counts batch by batch and return the top `k` per movie."""
    row_ids = col_ids = np.empty(0, np.int64)
    totals = np.zeros((0, 0))
    for batch in batches:
        batch_ids, (rows, other_ids) = batch["movie_id"].to_numpy(), flatten_lists(
            batch["others"]
        )
        all_row_ids = np.union1d(row_ids, batch_ids)
        all_col_ids = np.union1d(col_ids, pc.unique(other_ids))
        flat_indices = np.searchsorted(all_row_ids, batch_ids)[rows] * len(
            all_col_ids
        ) + pc.index_in(other_ids, pa.array(all_col_ids))
        merged = np.bincount(
            flat_indices,
            flatten_lists(batch["counts"])[1],
            len(all_row_ids) * len(all_col_ids),
        )
        merged = merged.reshape(len(all_row_ids), len(all_col_ids))
        merged[
            np.ix_(
                np.searchsorted(all_row_ids, row_ids),
                np.searchsorted(all_col_ids, col_ids),
            )
        ] += totals
        row_ids = all_row_ids
        col_ids = all_col_ids
        totals = merged
    rows, columns = top_k_counts(totals, k)
    n_both = totals[rows, columns].astype(np.int64)
    return pa.record_batch(
        {
            "movie_id": row_ids[rows],
            "other_movie_id": col_ids[columns],
            "n_both": n_both,
        }
    )


def also_liked(
    ratings: DataFrame, k: int = DEFAULT_TOP_K, like_threshold: float = LIKE_THRESHOLD
) -> DataFrame:
    """Return each movie's top `k` other movies by co-like count (`n_both`), with that count's share of its likes.

    The counts are exact and include every user.
    """
    likes = materialize(
        ratings.filter(col("rating") >= like_threshold).select(*USER_MOVIE_KEYS)
    )
    like_counts = materialize(likes.groupBy("movie_id").agg(count("*").alias("n_fans")))
    n_movies, n_likes, max_movie_likes = like_counts.agg(
        count("*"), F.sum("n_fans"), F.max("n_fans")
    ).first()

    n_blocks = max(MIN_BLOCKS, n_parts(n_movies, MOVIES_PER_BLOCK))
    n_buckets = n_parts(
        2 * ((n_likes or 0) // n_blocks + (max_movie_likes or 0)), LIKES_PER_TILE
    )
    n_block_pairs = n_blocks * (n_blocks + 1) // 2

    # The counts are symmetric, so one tile covers both directions of a block pair.
    block = bucket(n_blocks, "movie_id")
    other_block = col("partner")
    lower = least(block, other_block)
    upper = greatest(block, other_block)
    tile = (
        bucket(n_buckets, "user_id") * n_block_pairs
        + (upper * (upper + 1) / 2).cast("int")
        + lower
    )
    replicated = likes.withColumn("partner", explode_buckets(n_blocks)).select(
        *USER_MOVIE_KEYS,
        tile.alias("tile"),
        (lower == upper).alias("is_diagonal"),
        (block > other_block).alias("is_upper"),
    )

    def count_tile(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        _, is_diagonal = key
        first, second = _read_tile_blocks(batches)
        for block_pair in (
            [(first, first)]
            if is_diagonal.as_py()
            else [(first, second), (second, first)]
        ):
            yield from _count_co_likes(*block_pair)

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_top_k_counts(batches, k)

    packed = one_task_each(
        replicated, "tile", n_buckets * n_block_pairs, "is_diagonal"
    ).applyInArrow(count_tile, PACKED_SCHEMA)
    n_strips = n_parts(n_movies, MOVIES_PER_STRIP)
    strips = packed.withColumns(
        {
            "strip": bucket(n_strips, "movie_id"),
            "block": bucket(n_blocks, col("others")[0]),
        }
    )
    counts = strips.groupBy("strip", "block").applyInArrow(merge_counts, COUNT_SCHEMA)
    top_k = top_per_group(
        counts, "movie_id", [desc("n_both"), "other_movie_id"], k
    ).join(like_counts, "movie_id")
    fan_share = col("n_both") / col("n_fans")
    return top_k.select(
        "movie_id", "pos", "other_movie_id", "n_both", fan_share.alias("fan_share")
    )
