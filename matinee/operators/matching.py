"""Find each user's top-k movies by a score defined for every user-movie pair.

The cross join is never materialized. Each task multiplies a block of user vectors by the movie
vectors and emits only the top k per user. A movie table below the broadcast threshold is broadcast.
A larger one is sharded: every shard is scored against every user block, and the results are merged.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, collect_set

from matinee.frames import USER_MOVIE_KEYS, n_parts, one_task_each
from matinee.functions.numeric import bucket, explode_buckets
from matinee.kernels.arrays import flatten_lists
from matinee.kernels.selection import Exclusions, TopKBatches
from matinee.operators.joins import join_lookup
from matinee.operators.ranking import top_per_group
from matinee.session import get_shuffle_partitions
from matinee.sizes import fits_broadcast, measure_size_bytes
from matinee.sources.scratch import materialize

SHARD_BYTES = 16 * 2**20
USERS_PER_BLOCK = 50_000

LIST_SCHEMA = "user_id bigint, pos int, movie_id bigint, score double"
LIST_ARROW_SCHEMA = pa.schema(
    {
        "user_id": pa.int64(),
        "pos": pa.int32(),
        "movie_id": pa.int64(),
        "score": pa.float64(),
    }
)

# selector(users, movies, exclusions, k) selects each user's top k from the user-by-movie score matrix.
TopKSelector = Callable[[pa.Table, pa.Table, Exclusions, int], TopKBatches]


def _match_block(
    users: pa.Table, movies: pa.Table, selector: TopKSelector, k: int
) -> pa.Table:
    """Return the top-k lists for a block of users, preserving user order."""
    if users.num_rows == 0 or movies.num_rows == 0:
        return LIST_ARROW_SCHEMA.empty_table()
    movies = movies.sort_by("movie_id")
    movie_ids = movies["movie_id"].to_numpy()
    seen_rows, seen_ids = flatten_lists(users["seen"])
    exclusions = Exclusions(seen_rows, np.searchsorted(movie_ids, seen_ids))

    rows, positions, columns, scores = map(
        np.concatenate, zip(*selector(users, movies, exclusions, k))
    )
    top_k = pa.table(
        [users["user_id"].to_numpy()[rows], positions, movie_ids[columns], scores],
        LIST_ARROW_SCHEMA,
    )
    return top_k.take(np.argsort(rows, kind="stable"))


def _with_seen(users: DataFrame, seen: DataFrame | None, *keys: str) -> DataFrame:
    """Add a `seen` array of movie ids. The caller must limit each group in `seen` to one shard's movies."""
    if seen is None:
        return users.withColumn("seen", array().cast("array<bigint>"))
    return users.join(
        seen.groupBy(*keys).agg(collect_set("movie_id").alias("seen")),
        list(keys),
        "left",
    )


def _match_broadcast(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    selector: TopKSelector,
    k: int,
) -> DataFrame:
    broadcast_movies = users.sparkSession.sparkContext.broadcast(movies.toArrow())

    def match_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _match_block(
                pa.table(batch), broadcast_movies.value, selector, k
            ).to_batches()

    if seen is not None:
        seen = seen.join(broadcast(movies.select("movie_id")), "movie_id", "left_semi")
    # Scoring a user costs far more than shuffling one, so small partitions must not be coalesced.
    partitioned_users = users.repartition(
        get_shuffle_partitions(users.sparkSession), "user_id"
    )
    # Sort by user to enable data skipping in later single-user lookups.
    return (
        _with_seen(partitioned_users, seen, "user_id")
        .sortWithinPartitions("user_id")
        .mapInArrow(match_batches, LIST_SCHEMA)
    )


def _match_shards(
    users: DataFrame,
    movies: DataFrame,
    seen: DataFrame | None,
    selector: TopKSelector,
    k: int,
) -> DataFrame:
    users = materialize(users)
    n_shards = n_parts(measure_size_bytes(movies), SHARD_BYTES)
    parallelism = users.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(n_parts(users.count(), USERS_PER_BLOCK), parallelism // n_shards)
    shard_id = bucket(n_shards, "movie_id")
    tile_id = col("block") * n_shards + col("shard")

    def match_tile(user_block: pa.Table, movie_shard: pa.Table) -> pa.Table:
        return _match_block(user_block, movie_shard, selector, k)

    if seen is not None:
        seen = join_lookup(seen, movies.select("movie_id"), "movie_id", "left_semi")
        seen = seen.withColumn("shard", shard_id)
    replicated_users = _with_seen(
        users.withColumn("shard", explode_buckets(n_shards)), seen, "user_id", "shard"
    )
    replicated_users = replicated_users.withColumn("block", bucket(n_blocks, "user_id"))
    sharded_movies = movies.repartition(parallelism, "movie_id").withColumn(
        "shard", shard_id
    )
    replicated_movies = sharded_movies.withColumn("block", explode_buckets(n_blocks))
    user_tiles, movie_tiles = (
        one_task_each(df.withColumn("tile", tile_id), "tile", n_blocks * n_shards)
        for df in (replicated_users, replicated_movies)
    )
    return user_tiles.cogroup(movie_tiles).applyInArrow(match_tile, LIST_SCHEMA)


def find_top_k_matches(
    users: DataFrame,
    movies: DataFrame,
    selector: TopKSelector,
    sort_key: Column,
    k: int,
    seen: DataFrame | None = None,
) -> DataFrame:
    """Return `user_id`, `pos`, `movie_id` and `score` for each user's top `k` movies, excluding `seen` pairs.

    `selector` ranks one block of users against one shard of movies, which it receives sorted by id.
    `sort_key` must order scores the same way as `selector`.
    """
    if k < 1:
        raise ValueError(f"a list needs at least one entry, got {k}")
    seen = None if seen is None else seen.select(*USER_MOVIE_KEYS)
    if fits_broadcast(movies):
        return _match_broadcast(users, movies, seen, selector, k)
    return top_per_group(
        _match_shards(users, movies, seen, selector, k),
        "user_id",
        [sort_key.desc(), "movie_id"],
        k,
    )
