"""Model training with MLlib's non-negative ALS.

MLlib requires 32-bit ids and solves each user or movie in a single task that holds all its ratings.
Ids are therefore mapped to dense indices first, and a hot id is salted across several indices, each
with a random subset of its ratings. A final iteration merges the splits: each split id is solved once,
exactly, from all its ratings, as is every user who rated a movie updated by that step.
"""

import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from math import inf

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matinee.frames import USER_MOVIE_KEYS, create_literal_df, n_parts
from matinee.functions.numeric import dot
from matinee.model import PARAM_GRID, AlsParams, FactorModel
from matinee.operators.activity import SIDES, activity, union_sides, select_side
from matinee.operators.fold_in import fold_in
from matinee.operators.joins import LookupJoin, join_lookup
from matinee.operators.ranking import with_position
from matinee.operators.scoring import HoldoutMetrics, evaluate_holdout
from matinee.session import ResourceBudget, run_concurrently
from matinee.sources.scratch import first_row, materialize, scratch_scope
from matinee.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

RATINGS_PER_PARTITION = 1_000_000

BLOCKS_SETTING = "spark.matinee.alsBlocks"
DEFAULT_BLOCKS = 8
# An MLlib block with more ratings than this puts its task under memory pressure.
MAX_BLOCK_RATINGS = 10_000_000
# MLlib retains the shuffle files of every iteration since its last checkpoint. Checkpoint early above this size.
MAX_RETAINED_SHUFFLE_BYTES = 2**28
# Fits run concurrently only while their combined shuffle bytes per iteration stay within this budget.
CONCURRENT_FIT_BUDGET = ResourceBudget(2**32)
# At or above this shuffle size per iteration, replicating user vectors costs more than extra movie tasks save.
LARGE_ITERATION_BYTES = 2**26

GRID_SCHEMA = (
    "als_rank int, reg_param double, max_iter int, "
    "n_scored bigint, rmse_validation double, baseline_rmse double, is_best boolean"
)
CURVE_SCHEMA = "n_iterations int, loss double, rmse_train double, n_scored bigint, rmse_validation double, baseline_rmse double"


def _rating_aggregates() -> list[Column]:
    return [
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        (count_if("is_split") > 0).alias("has_split_ids"),
    ]


def _checkpoint_interval(max_interval: int, iteration_bytes: int) -> int:
    """Return the largest interval within the shuffle retention limit that skips no requested checkpoint."""
    if max_interval < 1:
        return max_interval
    capped_interval = max(
        1, min(max_interval, MAX_RETAINED_SHUFFLE_BYTES // iteration_bytes)
    )
    return next(
        interval
        for interval in range(capped_interval, 0, -1)
        if max_interval % interval == 0
    )


def _choose_movie_block_count(
    n_blocks: int, n_ratings: int, iteration_bytes: int
) -> int:
    """Return the movie block count, reduced by up to half for a large fit if each block still fits in a task.

    Each iteration sends a user's vector to every block that holds one of their movies. Random
    initialization depends only on the user blocks, so the movie blocks affect only floating-point rounding.
    """
    if iteration_bytes < LARGE_ITERATION_BYTES:
        return n_blocks
    return min(
        n_blocks,
        max(2, n_parts(n_blocks, 2), n_parts(n_ratings, 2 * MAX_BLOCK_RATINGS)),
    )


def _release_fit_resources(als_model: ALSModel) -> None:
    """Release the cached factors and shuffle files that MLlib would retain until the next garbage collection."""
    for factors in (als_model.userFactors, als_model.itemFactors):
        cached_rdd = (
            factors._jdf.queryExecution().analyzed().collectLeaves().head().rdd()
        )
        cached_rdd.unpersist(True)
        cached_rdd.cleanShuffleDependencies(False)
    # The last checkpoint also stays cached. Unpersisting is safe: a running fit can reread its checkpoint files.
    for (
        cached_rdd
    ) in als_model.userFactors.sparkSession._jsc.getPersistentRDDs().values():
        if (cached_rdd.name() or "").startswith(
            "itemFactors-"
        ) and cached_rdd.isCheckpointed():
            cached_rdd.unpersist(True)


@dataclass(frozen=True)
class TrainingSet:
    """Ratings indexed by 32-bit ids, materialized once and reused across fits."""

    indexed: DataFrame
    id_mapping: DataFrame
    n_ratings: int = 0
    mean_rating: float | None = None
    has_split_ids: bool = False
    is_whole: bool = True

    @classmethod
    def of(
        cls,
        ratings: DataFrame,
        *extra_cols: str,
        ratings_per_part: int = RATINGS_PER_PARTITION,
    ) -> "TrainingSet":
        """Index the users and movies of a materialized ratings table, retaining `extra_cols` for use in `where`."""
        id_parts = (
            activity(ratings)
            .withColumn(
                "n_parts", ceil(col("n_ratings") / ratings_per_part).cast("int")
            )
            .withColumn("part", explode(sequence(lit(0), col("n_parts") - 1)))
        )
        id_mapping = with_position(
            id_parts, ["original_id", "part"], within="side"
        ).withColumnRenamed("pos", "model_id")
        base_ids = id_mapping.filter(col("part") == 0).select(
            "side", "original_id", "n_parts", "model_id"
        )

        indexed = ratings.select(
            *USER_MOVIE_KEYS, "rating", *extra_cols, lit(False).alias("is_split")
        )
        salt = pmod(xxhash64(*USER_MOVIE_KEYS), col("n_parts")).cast("int")
        for side in SIDES:
            side_mapping = select_side(base_ids, side)
            indexed = LookupJoin.choose(ratings, side_mapping, f"{side}_id")(
                indexed, side_mapping
            )
            is_split = col("is_split") | (col("n_parts") > 1)
            indexed = indexed.withColumns(
                {side: col("model_id") + salt, "is_split": is_split}
            )
            indexed = indexed.drop("n_parts", "model_id")
        stats = Observation()
        return cls(
            materialize(
                indexed.drop(*USER_MOVIE_KEYS).observe(stats, *_rating_aggregates())
            ),
            id_mapping,
            **stats.get,
        )

    def where(self, condition: Column) -> "TrainingSet":
        """Filter the ratings, keeping the id mapping. Models fitted on the subset cover only the ids it contains."""
        subset = self.indexed.filter(condition)
        return TrainingSet(
            subset,
            self.id_mapping,
            *subset.agg(*_rating_aggregates()).first(),
            is_whole=False,
        )

    def fit(self, params: AlsParams) -> FactorModel:
        """Train a model and materialize its factors, so a later executor loss does not trigger retraining."""
        spark = self.indexed.sparkSession
        params = replace(
            params,
            n_blocks=params.n_blocks
            or int(spark.conf.get(BLOCKS_SETTING, str(DEFAULT_BLOCKS))),
        )
        if self.n_ratings == 0:
            factors = [
                create_literal_df(spark, [], SCHEMAS[f"{side}_factors"])
                for side in SIDES
            ]
        else:
            iteration_bytes = self._iteration_bytes(params)
            with CONCURRENT_FIT_BUDGET.taking(iteration_bytes):
                factors = self._fit_factors(params, iteration_bytes)
        return FactorModel(
            *factors,
            params.als_rank,
            params,
            self.id_mapping if self.is_whole else None,
        )

    def _iteration_bytes(self, params: AlsParams) -> int:
        """Return the maximum shuffle bytes per iteration. Each vector goes to every block with one of its ratings."""
        return (
            4
            * params.als_rank
            * min(2 * self.n_ratings, params.n_blocks * self.id_mapping.count())
        )

    def _fit_factors(
        self, params: AlsParams, iteration_bytes: int
    ) -> Sequence[DataFrame]:
        log.info("fitting %s to %d ratings", params, self.n_ratings)
        if (min_blocks := n_parts(self.n_ratings, MAX_BLOCK_RATINGS)) > params.n_blocks:
            log.warning(
                "%d ratings call for at least %d blocks, not %d",
                self.n_ratings,
                min_blocks,
                params.n_blocks,
            )
        als_model = ALS(
            userCol="user",
            itemCol="movie",
            rank=params.als_rank,
            regParam=params.reg_param,
            maxIter=params.max_iter,
            seed=params.seed,
            checkpointInterval=_checkpoint_interval(
                params.checkpoint_interval, iteration_bytes
            ),
            nonnegative=True,
            numUserBlocks=params.n_blocks,
            numItemBlocks=_choose_movie_block_count(
                params.n_blocks, self.n_ratings, iteration_bytes
            ),
        ).fit(self.indexed)
        try:
            user_factors, movie_factors = run_concurrently(
                self.indexed.sparkSession,
                lambda: materialize(
                    self._of_unsplit_ids(als_model.userFactors, "user")
                ),
                lambda: materialize(
                    self._of_unsplit_ids(als_model.itemFactors, "movie")
                ),
            )
            if self.has_split_ids:
                return self._join_parts(
                    als_model.userFactors, user_factors, movie_factors, params
                )
            return user_factors, movie_factors
        finally:
            _release_fit_resources(als_model)

    def _of_unsplit_ids(self, factors: DataFrame, side: str) -> DataFrame:
        mapped = select_side(self.id_mapping, side).join(
            factors.withColumnRenamed("id", "model_id"), "model_id"
        )
        return mapped.filter(col("n_parts") == 1).select(f"{side}_id", "features")

    def _join_parts(
        self,
        raw_user_factors: DataFrame,
        user_factors: DataFrame,
        movie_factors: DataFrame,
        params: AlsParams,
    ) -> tuple[DataFrame, DataFrame]:
        """Solve the split movies from MLlib's user factors, then the affected users from the final movie factors."""

        def solve_factors(ratings: DataFrame, fixed_factors: DataFrame) -> DataFrame:
            """Run one ALS half-iteration on rows of (id to solve, id in `fixed_factors`, rating)."""
            model = FactorModel(
                user_factors,
                fixed_factors.toDF("movie_id", "features"),
                params.als_rank,
            )
            return fold_in(
                model, ratings.toDF(*USER_MOVIE_KEYS, "rating"), params.reg_param
            ).select("user_id", "features")

        def get_mapping(side: str) -> DataFrame:
            return select_side(self.id_mapping, side).select(
                f"{side}_id", col("model_id").alias(side), "n_parts"
            )

        split_movie_ratings = join_lookup(
            self.indexed, get_mapping("movie").filter(col("n_parts") > 1), "movie"
        )
        movie_factors = materialize(
            movie_factors.union(
                solve_factors(
                    split_movie_ratings.select("movie_id", "user", "rating"),
                    raw_user_factors,
                )
            )
        )

        affected_users = self.indexed.filter("is_split").select("user").distinct()
        user_ratings = join_lookup(
            self.indexed,
            materialize(get_mapping("user").join(affected_users, "user")),
            "user",
        )
        mapped = LookupJoin.choose(self.indexed, get_mapping("movie"), "movie")(
            user_ratings, get_mapping("movie")
        )
        updated = materialize(
            solve_factors(
                materialize(mapped.select(*USER_MOVIE_KEYS, "rating")), movie_factors
            )
        )
        return (
            materialize(
                user_factors.join(updated, "user_id", "left_anti").union(updated)
            ),
            movie_factors,
        )


def factor_table(model: FactorModel) -> DataFrame:
    """Return a trained model's factors keyed by `side` and `original_id`, with each id's `n_ratings`."""
    counts = model.id_mapping.filter(col("part") == 0).select(
        "side", "original_id", "n_ratings"
    )
    return counts.join(
        union_sides(model.user_factors, model.movie_factors), ["side", "original_id"]
    )


@dataclass(frozen=True)
class Trial:
    """A hyperparameter combination and its validation metrics."""

    params: AlsParams
    error: HoldoutMetrics


def search_grid(
    training: TrainingSet,
    validation: DataFrame,
    grid: Sequence[AlsParams] = PARAM_GRID,
    prior_trials: Sequence[Trial] = (),
) -> list[Trial]:
    """Fit and evaluate each hyperparameter combination not in `prior_trials`, with limited concurrency.

    Trials are sorted by ascending RMSE, with ties going to the simpler model. Each trial's factors
    are released as soon as it has been evaluated.
    """

    def run_trial(params: AlsParams) -> Trial:
        with scratch_scope(validation.sparkSession):
            metrics = evaluate_holdout(
                training.fit(params), validation, training.mean_rating
            )
        log.info("%s reaches a validation RMSE of %s", params, metrics.rmse)
        return Trial(params, metrics)

    trials = [trial for trial in prior_trials if trial.params in grid]
    pending_params = set(grid) - {trial.params for trial in trials}
    slowest_first = sorted(
        pending_params, key=lambda params: -params.als_rank * params.max_iter
    )
    trials += run_concurrently(
        validation.sparkSession,
        *(partial(run_trial, params) for params in slowest_first),
    )
    return sorted(
        trials,
        key=lambda trial: (
            inf if trial.error.rmse is None else trial.error.rmse,
            trial.params,
        ),
    )


def grid_table(spark: SparkSession, trials: Sequence[Trial]) -> DataFrame:
    """Build the grid search report from `trials`, which must be sorted best first."""
    rows = (
        asdict(trial.params)
        | asdict(trial.error)
        | {"rmse_validation": trial.error.rmse, "is_best": index == 0}
        for index, trial in enumerate(trials)
    )
    return create_literal_df(spark, rows, GRID_SCHEMA)


def learning_curve(
    train: DataFrame,
    validation: DataFrame,
    params: AlsParams,
    iteration_counts: Sequence[int] = (1, 5, 10, 15, 20),
) -> DataFrame:
    """Return the training loss and the training and validation RMSE for each value in `iteration_counts`.

    MLlib can't resume a fit, so each iteration count is trained from scratch with the same seed.
    """
    training = TrainingSet.of(train)

    def fit_and_evaluate(n_iterations: int) -> dict:
        with scratch_scope(train.sparkSession):
            model = training.fit(replace(params, max_iter=n_iterations))
            train_metrics = evaluate_holdout(model, train, training.mean_rating)
            validation_metrics = evaluate_holdout(
                model, validation, training.mean_rating
            )
            weighted_l2 = F.sum(
                col("n_ratings") * dot("features", "features", model.rank)
            )
            penalty = params.reg_param * (
                first_row(factor_table(model).agg(weighted_l2))[0] or 0.0
            )
        return asdict(validation_metrics) | {
            "n_iterations": n_iterations,
            "loss": train_metrics.n_scored * (train_metrics.rmse or 0.0) ** 2 + penalty,
            "rmse_train": train_metrics.rmse,
            "rmse_validation": validation_metrics.rmse,
        }

    spark = train.sparkSession
    rows = run_concurrently(
        spark,
        *(partial(fit_and_evaluate, n) for n in sorted(iteration_counts, reverse=True)),
    )
    return create_literal_df(spark, reversed(rows), CURVE_SCHEMA)
