"""Compute user factors from ratings and fixed movie factors: half an ALS iteration for a subset of users."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    concat,
    count,
    flatten,
)

from matinee.frames import n_parts
from matinee.functions.numeric import bucket
from matinee.kernels.arrays import rows_per_block
from matinee.kernels.least_squares import solve_nonnegative
from matinee.model import TUNED_PARAMS, FactorModel
from matinee.operators.joins import LookupJoin, join_lookup
from matinee.session import get_shuffle_partitions

MOVIES_PER_CHUNK = 16_384
CHUNKS_PER_MERGE = 256
VECTOR_SCHEMA = "user_id bigint, n_ratings bigint, features array<float>, loss double"


def _iter_augmented_matrices(equations: pa.Array, rank: int) -> Iterator[np.ndarray]:
    """Yield one matrix per user, where each row is a movie's features followed by its rating."""
    return (values.values.to_numpy().reshape(-1, rank + 1) for values in equations)


def _solve_user_factors(
    users: pa.RecordBatch, rank: int, reg_param: float
) -> pa.RecordBatch:
    moments = np.stack(
        [
            matrix.T @ matrix
            for matrix in _iter_augmented_matrices(users["equations"], rank)
        ]
    )
    ridge = reg_param * users["n_ratings"].to_numpy()[:, None, None] * np.eye(rank)
    grams = moments[:, :rank, :rank] + ridge
    targets = moments[:, :rank, rank]
    vectors = solve_nonnegative(grams, targets)
    losses = moments[:, rank, rank] + (
        vectors * (np.einsum("nij,nj->ni", grams, vectors) - 2 * targets)
    ).sum(axis=1)
    features = pa.array(list(vectors.astype(np.float32)), pa.list_(pa.float32()))
    return pa.record_batch(
        {
            "user_id": users["user_id"],
            "n_ratings": users["n_ratings"],
            "features": features,
            "loss": losses,
        }
    )


def fold_in(
    model: FactorModel, ratings: DataFrame, reg_param: float = TUNED_PARAMS.reg_param
) -> DataFrame:
    """Fit non-negative `features` for each user who rated at least one movie in the model.

    The features minimise `loss`: the sum of squared errors plus `reg_param * n_ratings` times
    their squared L2 norm.

    Ratings are grouped by user and movie chunk to bound the group size. If there are multiple
    chunks, each is first reduced by QR decomposition to an equivalent least-squares problem of
    at most rank + 1 rows. These are then merged in a tree aggregation with bounded fan-in.
    """
    rank = model.rank

    @arrow_udf("array<double>")
    def qr_reduce(equations: pa.Array) -> pa.Array:
        r_factors = [
            np.linalg.qr(matrix, mode="r").ravel()
            for matrix in _iter_augmented_matrices(equations, rank)
        ]
        return pa.array(r_factors, pa.list_(pa.float64()))

    def solve_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_size = rows_per_block(rank * rank)
        for batch in batches:
            for offset in range(0, batch.num_rows, block_size):
                yield _solve_user_factors(
                    batch.slice(offset, block_size), rank, reg_param
                )

    n_chunks = n_parts(model.movie_factors.count(), MOVIES_PER_CHUNK)
    equation = concat(col("features").cast("array<double>"), array("rating"))
    lookup_join = LookupJoin.choose(ratings, model.movie_factors, "movie_id")
    chunked = ratings.withColumn("chunk", bucket(n_chunks, "movie_id"))
    if lookup_join.broadcast:
        # Repartition the narrow rating rows before the join so that the factor vectors are not shuffled.
        matched_ratings = lookup_join(
            chunked, model.movie_factors.select("movie_id"), "left_semi"
        )
        chunked = matched_ratings.repartition(
            get_shuffle_partitions(ratings.sparkSession), "user_id", "chunk"
        )
    linear_systems = (
        lookup_join(chunked, model.movie_factors)
        .groupBy("user_id", "chunk")
        .agg(
            count("*").alias("n_ratings"),
            flatten(collect_list(equation)).alias("equations"),
        )
    )
    while n_chunks > 1:
        n_chunks = n_parts(n_chunks, CHUNKS_PER_MERGE)
        linear_systems = (
            linear_systems.withColumn("equations", qr_reduce("equations"))
            .groupBy("user_id", (col("chunk") % n_chunks).alias("chunk"))
            .agg(
                F.sum("n_ratings").alias("n_ratings"),
                flatten(collect_list("equations")).alias("equations"),
            )
        )
    return linear_systems.mapInArrow(solve_batches, VECTOR_SCHEMA)


def fold_in_new_users(
    model: FactorModel, ratings: DataFrame, reg_param: float = TUNED_PARAMS.reg_param
) -> DataFrame:
    """Run `fold_in` for users who are not in the model."""
    new_user_ratings = join_lookup(
        ratings, model.user_factors.select("user_id"), "user_id", "left_anti"
    )
    return fold_in(model, new_user_ratings, reg_param)
