"""Incrementally update a model and its recommendation lists from the ratings stream.

The model is first evaluated on each micro-batch as holdout data. While the error stays below the
limit, only the factors and lists of that batch's users are updated. When drift is detected, the
model is retrained on all ratings. In both cases, only the lists that changed are written.
"""

from dataclasses import dataclass, replace
from math import sqrt
from posixpath import join

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit

from matinee.defaults import DEFAULT_TOP_K, RMSE_LIMIT
from matinee.frames import create_literal_df
from matinee.model import TUNED_PARAMS, AlsParams, FactorModel
from matinee.operators.als import TrainingSet
from matinee.operators.cleaning import RATING_COLUMNS, filter_valid_ratings
from matinee.operators.fold_in import fold_in
from matinee.operators.recommend import flatten_lists, nest_lists, recommend
from matinee.operators.scoring import evaluate_holdout
from matinee.plans.merge import current_ratings, merge_ratings
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize
from matinee.sources.tables import SCHEMAS
from matinee.streaming.runner import run_stream

LISTS_SCHEMA = "user_id bigint, recommendations array<struct<movie_id:bigint,score:double>>, version int, reason string"
DRIFT_CHECKS_SCHEMA = "version int, n_scored bigint, rmse double, retrained boolean"


@dataclass(frozen=True)
class UpdatePolicy:
    """Retrain once the RMSE over at least `min_scored` new ratings reaches `rmse_limit`."""

    rmse_limit: float = RMSE_LIMIT
    min_scored: int = 100
    params: AlsParams = TUNED_PARAMS
    k: int = DEFAULT_TOP_K


class LiveModel:
    """Versioned tables of ratings, factors, recommendation lists and drift checks.

    Version 0 is the initial state. Each version depends only on the previous one, so an interrupted
    update can be resumed.
    """

    def __init__(
        self, start: FactorModel, history: DataFrame, folder: str, policy: UpdatePolicy
    ):
        if start.rank not in (0, policy.params.als_rank):
            raise ValueError(f"retraining must keep the model's rank of {start.rank}")
        self.spark = history.sparkSession
        self.policy = policy
        self.ratings = current_ratings(self.spark, folder)
        self.users = KeyedTable(
            self.spark,
            join(folder, "user_factors"),
            SCHEMAS["user_factors"],
            ("user_id",),
        )
        self.movies = KeyedTable(
            self.spark,
            join(folder, "movie_factors"),
            SCHEMAS["movie_factors"],
            ("movie_id",),
        )
        self.lists = KeyedTable(
            self.spark, join(folder, "lists"), LISTS_SCHEMA, ("user_id",)
        )
        self.checks = KeyedTable(
            self.spark,
            join(folder, "drift_checks"),
            DRIFT_CHECKS_SCHEMA,
            ("version",),
            n_buckets=1,
        )
        if self.lists.next_version() == 0:
            self.ratings.replace(history, 0)
            self._install(start, 0)
            self._publish(self.ratings.read(), 0, "initial")

    def advance(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of raw ratings, advancing the tables to the next version."""
        version = batch_id + 1
        changes_df = merge_ratings(self.ratings, batch_df, version)
        users = materialize(changes_df.select("user_id").distinct())
        model = self.model(version, users)
        if self._has_drifted(model, changes_df, version):
            ratings_df = self.ratings.read()
            self._install(TrainingSet.of(ratings_df).fit(self.policy.params), version)
            self._publish(ratings_df, version, "retrained")
        else:
            user_ratings_df = materialize(self.ratings.lookup(users))
            self.users.upsert(
                materialize(
                    fold_in(model, user_ratings_df, self.policy.params.reg_param)
                ),
                version,
            )
            self._publish(user_ratings_df, version, "folded_in", users)

    def model(
        self, before: int | None = None, users: DataFrame | None = None
    ) -> FactorModel:
        """Return the latest model, or the one preceding version `before`, optionally restricted to `users`."""
        user_factors = (
            self.users.read(before)
            if users is None
            else materialize(self.users.lookup(users, before))
        )
        return FactorModel(
            user_factors, self.movies.read(before), self.policy.params.als_rank
        )

    def _install(self, model: FactorModel, version: int) -> None:
        self.users.replace(model.user_factors, version)
        self.movies.replace(model.movie_factors, version)

    def _has_drifted(
        self, model: FactorModel, holdout_df: DataFrame, version: int
    ) -> bool:
        """Record the model's RMSE and check for drift. Batches below `min_scored` are pooled with the next."""
        metrics = evaluate_holdout(model, holdout_df)
        last_check = self.checks.read(before=version).orderBy(desc("version")).first()
        if last_check and 0 < last_check.n_scored < self.policy.min_scored:
            n_scored = last_check.n_scored + metrics.n_scored
            sum_squared_errors = (
                last_check.n_scored * last_check.rmse**2
                + metrics.n_scored * (metrics.rmse or 0.0) ** 2
            )
            metrics = replace(
                metrics, n_scored=n_scored, rmse=sqrt(sum_squared_errors / n_scored)
            )
        drifted = (
            metrics.n_scored >= max(1, self.policy.min_scored)
            and metrics.rmse >= self.policy.rmse_limit
        )
        check = {
            "version": version,
            "n_scored": metrics.n_scored,
            "rmse": metrics.rmse,
            "retrained": drifted,
        }
        self.checks.upsert(
            create_literal_df(self.spark, [check], DRIFT_CHECKS_SCHEMA), version
        )
        return drifted

    def _publish(
        self,
        seen_df: DataFrame,
        version: int,
        reason: str,
        users: DataFrame | None = None,
    ) -> None:
        """Recompute recommendation lists for `users` (all users by default) and upsert those that changed."""
        new_lists_df = nest_lists(
            recommend(self.model(users=users), self.policy.k, seen_df),
            "movie_id",
            "score",
        )
        previous_lists_df = (
            self.lists.read(version)
            if users is None
            else self.lists.lookup(users, version)
        )
        stored_df = previous_lists_df.select(
            "user_id", col("recommendations").alias("stored")
        )
        changed_df = new_lists_df.join(stored_df, "user_id", "full").filter(
            ~col("recommendations").eqNullSafe(col("stored"))
        )
        self.lists.upsert(
            changed_df.withColumns({"version": lit(version), "reason": lit(reason)}),
            version,
        )


def run_model_updates(
    ratings_df: DataFrame,
    history: DataFrame,
    model: FactorModel,
    output_dir: str,
    trigger_interval: str | None = None,
    policy: UpdatePolicy = UpdatePolicy(),
) -> DataFrame:
    """Update a model from a stream of raw ratings and return the current recommendation lists.

    The initial state is `model` and its cleaned rating `history`. Lists contain only unrated movies.
    Each row includes the `version` that wrote its list and the `reason`: 'initial', 'folded_in' or
    'retrained'.
    """
    live_model = LiveModel(model, history, output_dir, policy)
    run_stream(
        filter_valid_ratings(ratings_df).select(*RATING_COLUMNS),
        output_dir,
        live_model.advance,
        trigger_interval,
    )
    return flatten_lists(live_model.lists.read())
