"""Generate top-k recommendations from a latent-factor model."""

from dataclasses import replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, posexplode, try_divide

from matinee.defaults import SEED
from matinee.functions.numeric import uniform
from matinee.kernels.arrays import to_matrix
from matinee.kernels.dense import top_k_dot_products
from matinee.kernels.selection import Exclusions, TopKBatches
from matinee.model import FactorModel
from matinee.operators.matching import find_top_k_matches
from matinee.operators.ranking import collect_ordered
from matinee.sources.scratch import materialize


def _top_k_by_dot_product(
    users: pa.Table, movies: pa.Table, seen: Exclusions, k: int
) -> TopKBatches:
    return top_k_dot_products(
        to_matrix(users["features"]), to_matrix(movies["features"]), k, seen
    )


def recommend(model: FactorModel, k: int, seen: DataFrame | None = None) -> DataFrame:
    """Return `user_id`, `pos`, `movie_id` and `score` for each user's `k` highest-scoring movies.

    Ties are broken by ascending movie id. All pairs in `seen` are excluded, regardless of its size.
    To recommend for a subset of users, pass `model.for_users(users)`.
    """
    return find_top_k_matches(
        model.user_factors,
        model.movie_factors,
        _top_k_by_dot_product,
        col("score"),
        k,
        seen,
    )


def recommend_from_shortlist(
    model: FactorModel,
    k: int,
    miss_rate: float = 0.02,
    pilot_size: int = 500,
    seed: int = SEED,
) -> DataFrame:
    """Approximate `recommend` cheaply with a candidate shortlist, since few movies reach any user's top k.

    The candidates for all users come from exact recommendations for a random pilot sample of users.
    The fraction of those entries whose movie appears only once estimates the miss rate for other users
    (Good, 1953). The sample grows, up to all users, until the estimate is at most `miss_rate`.
    """
    n_users = model.user_factors.count()
    while pilot_size < n_users:
        pilot_model = replace(
            model,
            user_factors=model.user_factors.filter(
                uniform(seed, "user_id") < pilot_size / n_users
            ),
        )
        candidates = materialize(recommend(pilot_model, k).groupBy("movie_id").count())
        estimated_miss_rate = candidates.agg(
            try_divide(count_if(col("count") == 1), F.sum("count"))
        ).first()[0]
        if estimated_miss_rate is not None and estimated_miss_rate <= miss_rate:
            return recommend(
                replace(
                    model,
                    movie_factors=model.movie_factors.join(
                        candidates, "movie_id", "left_semi"
                    ),
                ),
                k,
            )
        pilot_size *= 4
    return recommend(model, k)


def nest_lists(recommendations: DataFrame, *columns: str) -> DataFrame:
    """Return one row per user, with the given columns collected into an ordered `recommendations` array."""
    return recommendations.groupBy("user_id").agg(
        collect_ordered(*columns).alias("recommendations")
    )


def flatten_lists(nested: DataFrame) -> DataFrame:
    """Explode `recommendations` into one row per entry, reversing `nest_lists`. Extra columns come last."""
    extra_columns = [
        name for name in nested.columns if name not in ("user_id", "recommendations")
    ]
    exploded = nested.select("*", posexplode("recommendations").alias("place", "entry"))
    return exploded.select(
        "user_id", (col("place") + 1).alias("pos"), "entry.*", *extra_columns
    )
