"""Test physical plan properties that matter at scale but go unnoticed on small datasets."""

import re

import pytest

from matinee.model import FactorModel
from matinee.operators.cleaning import clean_ratings, filter_valid_ratings
from matinee.operators.fold_in import fold_in
from matinee.plans import serve
from matinee.plans.merge import current_ratings
from matinee.queries import inputs, recommending, scoring, statistics
from matinee.sources.scratch import materialize
from tests.support import make_df


@pytest.fixture
def plan_of(capsys):
    """Provide a function that returns a DataFrame's physical operators (root first) and full plan text."""

    def explain(df) -> tuple[list[str], str]:
        capsys.readouterr()
        df.explain("formatted")
        plan_text = capsys.readouterr().out
        tree = plan_text.split("\n\n")[0]
        return re.findall(r"^[ :+*-]*(\w+).*\(\d+\)$", tree, re.MULTILINE), plan_text

    return explain


def test_cleaning_deduplicates_before_single_shuffle_without_sorting(
    spark, small_dir, plan_of
):
    operators, plan_text = plan_of(inputs.ratings(spark, small_dir))
    assert operators[1:4] == ["HashAggregate", "Exchange", "HashAggregate"]
    assert operators.count("Exchange") == 1 and "Sort" not in operators
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(rating,5.0\)", plan_text)


def test_user_activity_skips_latest_rating_aggregation(spark, small_dir, plan_of):
    assert "max(" not in plan_of(statistics.user_activity(spark, small_dir))[1]


@pytest.mark.parametrize("look_up", [serve.recommendations_for, serve.history_for])
def test_lookup_pushes_down_user_filter(spark, small_dir, plan_of, look_up):
    assert re.search(
        r"PushedFilters: .*EqualTo\(user_id,12\)",
        plan_of(look_up(spark, small_dir, 12))[1],
    )


@pytest.mark.parametrize(
    "query",
    [
        scoring.score_ratings,
        scoring.model_drift_by_month,
        recommending.recommend_unseen,
    ],
)
def test_large_tables_are_not_broadcast_or_cross_joined(
    spark, small_dir, without_broadcast, plan_of, query
):
    operators, plan_text = plan_of(query(spark, small_dir))
    assert "Exchange" in operators and "SinglePartition" not in plan_text
    assert not {"BroadcastExchange", "CartesianProduct", "BatchEvalPython"} & set(
        operators
    )


REQUESTED_USERS_SQL = "SELECT user_id FROM lookup_requests WHERE route = 'history' AND coalesce(max_rows, 1) BETWEEN 1 AND 100"


def test_batch_lookup_does_not_shuffle_target_table(
    spark, configure, plan_of, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = current_ratings(spark, str(tmp_path))
    table.replace(make_df(spark, [(1, 1, 3.0, 0)]))
    operators, _ = plan_of(
        table.lookup(make_df(spark, [(1, 1, 4.0, 1), (2, 1, 4.0, 1)]))
    )
    target_operators = operators[: operators.index("BroadcastExchange")]
    assert "Scan" in target_operators and "Exchange" not in target_operators


def dense_ratings(spark):
    columns = "id div 10 AS user_id", "id % 10 AS movie_id", "4D AS rating"
    return materialize(spark.range(0, 400, numPartitions=2).selectExpr(*columns))


def test_fold_in_shuffles_ratings_without_factor_vectors(spark, plan_of):
    movies = materialize(
        spark.range(10).selectExpr("id AS movie_id", "array(1F, float(id)) AS features")
    )
    model = FactorModel(movies.toDF("user_id", "features"), movies, rank=2)
    _, plan_text = plan_of(fold_in(model, dense_ratings(spark)))
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_text)
    assert set(re.findall(r"(\w+)#", shuffled_columns)) == {
        "user_id",
        "movie_id",
        "rating",
        "chunk",
    }


def test_input_partition_size_is_capped_unless_overridden(spark, configure, tmp_path):
    columns = (
        "xxhash64(id) AS user_id",
        "xxhash64(id, 1) AS movie_id",
        "4D AS rating",
        "xxhash64(id, 2) AS ts",
    )
    spark.range(0, 600_000, numPartitions=3).selectExpr(*columns).write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    configure(
        {
            "spark.sql.files.minPartitionNum": "1",
            "spark.sql.files.maxPartitionBytes": "128m",
        }
    )
    assert inputs.load_valid_ratings(spark, str(tmp_path)).rdd.getNumPartitions() == 1
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert inputs.load_valid_ratings(spark, str(tmp_path)).rdd.getNumPartitions() == 3
