"""Train, validation and test splits of the ratings."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    explode,
    lit,
    when,
)

from matinee.defaults import SEED
from matinee.frames import USER_MOVIE_KEYS, group_by_all_combinations
from matinee.functions.numeric import safe_divide, uniform
from matinee.operators.activity import SIDES, activity, select_side
from matinee.operators.joins import join_lookup
from matinee.operators.quantiles import quantiles
from matinee.sources.scratch import materialize

TRAIN, VALIDATION, TEST = SPLIT_NAMES = ("train", "validation", "test")
HISTORY_SPLIT = "train_validation"
COLD_STATUSES = ("warm", "cold_user", "cold_movie", "cold_both")


@dataclass(frozen=True)
class Splits:
    """Ratings labelled with a `split_name`, plus the inclusive train and validation `ts` cutoffs if known."""

    labelled: DataFrame
    cuts: tuple[int | None, int | None] = (None, None)

    def part(self, *split_names: str) -> DataFrame:
        """Return the ratings in the given splits, without the `split_name` column."""
        return self.labelled.filter(col("split_name").isin(*split_names)).drop(
            "split_name"
        )

    @property
    def train(self) -> DataFrame:
        """The training set, used to fit models during tuning."""
        return self.part(TRAIN)

    @property
    def validation(self) -> DataFrame:
        """The validation set, used to select hyperparameters."""
        return self.part(VALIDATION)

    @property
    def test(self) -> DataFrame:
        """The test set, used to evaluate the final model."""
        return self.part(TEST)

    @property
    def history(self) -> DataFrame:
        """The combined training and validation sets, used to fit the final model."""
        return self.part(TRAIN, VALIDATION)


def split_by_time(
    ratings: DataFrame,
    probabilities: tuple[float, float] = (0.8, 0.9),
    rank_error: float = 0.0,
) -> Splits:
    """Split chronologically at two quantiles of `ts` to avoid leaking future data into training.

    Ratings with the same timestamp go to the same split, which can leave validation or test empty.
    The input is scanned several times and should be materialized.
    """
    train_end, validation_end = quantiles(ratings, "ts", probabilities, rank_error)
    split_name = (
        when(col("ts") <= train_end, TRAIN)
        .when(col("ts") <= validation_end, VALIDATION)
        .otherwise(TEST)
    )
    return Splits(
        ratings.withColumn("split_name", split_name), (train_end, validation_end)
    )


def split_at_random(
    ratings: DataFrame, train_fraction: float = 0.8, seed: int = SEED
) -> Splits:
    """Assign each user-movie pair to train or test by hash, so the split is reproducible on any cluster."""
    return Splits(
        ratings.withColumn(
            "split_name",
            when(uniform(seed, *USER_MOVIE_KEYS) < train_fraction, TRAIN).otherwise(
                TEST
            ),
        )
    )


def _describe_periods(
    labelled: DataFrame,
    cutoffs: tuple,
    split_names: tuple[str, ...],
    *extra_aggs: Column,
) -> DataFrame:
    split_name = col("split_name")
    periods = group_by_all_combinations(labelled, split_name=split_names).agg(
        count("ts").alias("n_ratings"),
        F.min("ts").alias("min_ts"),
        F.max("ts").alias("max_ts"),
        *extra_aggs,
    )
    n_total = F.sum(when(split_name != HISTORY_SPLIT, col("n_ratings"))).over(
        Window.partitionBy()
    )
    upper_cutoff = (
        when(split_name == TRAIN, cutoffs[0])
        .when(split_name != TEST, cutoffs[1])
        .cast("bigint")
    )
    return periods.withColumn("n_total", n_total).select(
        "split_name",
        upper_cutoff.alias("upper_cut"),
        "n_ratings",
        safe_divide("n_ratings", "n_total").alias("share"),
        *periods.columns[2:],
        "n_total",
    )


def split_periods(splits: Splits) -> DataFrame:
    """Return the cutoff, row count, share of ratings and time range of each split."""
    return _describe_periods(splits.labelled, splits.cuts, SPLIT_NAMES)


def build_split_report(splits: Splits) -> DataFrame:
    """Extend `split_periods` with distinct user and movie counts and a combined train and validation row."""
    split_name = col("split_name")
    memberships = when(split_name == TEST, array(split_name)).otherwise(
        array(split_name, lit(HISTORY_SPLIT))
    )
    labelled = splits.labelled.withColumn("split_name", explode(memberships))
    distinct_counts = count_distinct("user_id").alias("n_users"), count_distinct(
        "movie_id"
    ).alias("n_movies")
    return _describe_periods(
        labelled, splits.cuts, (*SPLIT_NAMES, HISTORY_SPLIT), *distinct_counts
    ).drop("n_total")


def filter_warm_ratings(holdout: DataFrame, history: DataFrame) -> DataFrame:
    """Return the holdout ratings whose user and movie both appear in `history`."""
    known_ids = materialize(activity(history).drop("n_ratings"))
    for side in SIDES:
        holdout = join_lookup(
            holdout, select_side(known_ids, side), f"{side}_id", "left_semi"
        )
    return holdout


def cold_start_report(splits: Splits) -> DataFrame:
    """Count holdout ratings by cold-start status. A user or movie is cold if it appears in no earlier split."""
    split_name = col("split_name")
    ratings = splits.labelled.select(
        *USER_MOVIE_KEYS,
        split_name,
        array_position(lit(list(SPLIT_NAMES)), split_name).alias("stage"),
    )
    holdout = ratings.filter(split_name != TRAIN)
    for key in USER_MOVIE_KEYS:
        first_splits = ratings.groupBy(key).agg(F.min("stage").alias("debut"))
        cold_ids = materialize(first_splits.filter(col("debut") > 1))
        holdout = join_lookup(holdout, cold_ids, key, "left")
        holdout = holdout.withColumn(
            f"new_{key}", col("debut").eqNullSafe(col("stage"))
        ).drop("debut")

    status = lit(list(COLD_STATUSES))[
        col("new_user_id").cast("int") + 2 * col("new_movie_id").cast("int")
    ]
    groups = group_by_all_combinations(
        holdout.withColumn("status", status),
        split_name=(VALIDATION, TEST),
        status=COLD_STATUSES,
    )
    counts = groups.agg(count("stage").alias("n_ratings"))
    return counts.withColumn(
        "share",
        safe_divide(
            "n_ratings", F.sum("n_ratings").over(Window.partitionBy("split_name"))
        ),
    )
