"""Test joins, ranking, quantiles and column functions against plain Python references."""

import random
from fractions import Fraction
from itertools import pairwise
from math import ceil

import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from matinee.functions.numeric import is_below_error_limit
from matinee.functions.text import format_score
from matinee.operators import quantiles as quantile_search
from matinee.operators.components import connected_components
from matinee.operators.joins import LookupJoin
from matinee.operators.quantiles import quantiles
from matinee.operators.ranking import with_position
from matinee.sizes import fits_broadcast, measure_size_bytes
from tests.datasets import GREATEST, LEAST
from tests.support import as_tuples, assert_same_rows, make_df


@pytest.fixture
def skewed_facts(spark):
    key = when(col("id") % 3 == 0, 7).when(col("id") % 100 != 1, col("id") % 5000)
    return spark.range(60_000, numPartitions=8).select("id", key.alias("key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed_facts, without_broadcast, how):
    lookup = spark.range(0, 4000).select(
        col("id").alias("key"), (col("id") * 2).alias("value")
    )
    join = LookupJoin.choose(skewed_facts, lookup, "key")
    assert not join.broadcast and join.hot == {7: pytest.approx(8 / 3, rel=0.2)}
    assert_same_rows(
        join(skewed_facts, lookup, how), skewed_facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize(
    "columns", [["id", "key"], ["key"]], ids=["distinct rows", "equal rows"]
)
def test_salted_join_spreads_hot_key_across_partitions(
    spark, skewed_facts, without_broadcast, columns
):
    facts = skewed_facts.select(*columns)
    lookup = spark.range(5000).select(col("id").alias("key"))
    joined = LookupJoin.choose(facts, lookup, "key")(facts, lookup)
    rows_per_task = (
        joined.select("key", spark_partition_id().alias("task"))
        .filter("key = 7")
        .groupBy("task")
        .count()
    )
    assert max(row["count"] for row in rows_per_task.collect()) < 20_000 / 2


def test_broadcast_check_uses_uncompressed_size(spark, tmp_path):
    path = str(tmp_path / "titles")
    spark.range(20_000).withColumn("title", repeat(lit("x"), 5000)).coalesce(
        1
    ).write.parquet(path)
    titles = spark.read.parquet(path)
    assert sum(part.stat().st_size for part in (tmp_path / "titles").iterdir()) < 2**20
    assert measure_size_bytes(titles) >= 20_000 * 5000
    assert not fits_broadcast(titles)
    assert fits_broadcast(titles.select("id"))


def test_positions_are_consecutive_across_range_partitions(spark, without_broadcast):
    values = random.Random(1).sample(range(-(10**6), 10**6), 3000)
    df = make_df(
        spark, [(value % 3, value) for value in values], "group bigint, value bigint"
    ).repartition(5)
    descending = sorted(values, reverse=True)
    assert_same_rows(
        with_position(df, [desc("value")]),
        [(v % 3, v, i) for i, v in enumerate(descending, 1)],
    )
    expected_by_group = [
        (g, v, i)
        for g in range(3)
        for i, v in enumerate((v for v in descending if v % 3 == g), 1)
    ]
    assert_same_rows(
        with_position(df, [desc("value")], within="group"), expected_by_group
    )


def _make_value_distributions() -> dict[str, list[int]]:
    rng = random.Random(2)
    return {
        "one value": [5],
        "all equal": [1_600_000_000] * 50,
        "a third equal": [
            1_600_000_000 + (rng.randrange(-900, 200) if i % 3 else 0)
            for i in range(3000)
        ],
        "whole range": [LEAST, GREATEST, 0, -1, 1]
        + [rng.randrange(LEAST, GREATEST) for _ in range(500)],
        "beyond doubles": [GREATEST - rng.randrange(300) for _ in range(1000)],
        "negative": [LEAST + rng.randrange(10**9) for _ in range(1000)],
        "thirty-five": list(range(35)),
    }


@pytest.mark.parametrize(
    "values", _make_value_distributions().values(), ids=_make_value_distributions()
)
def test_quantiles_are_exact(spark, monkeypatch, values):
    monkeypatch.setattr(quantile_search, "CELL_BITS", 4)
    probabilities = (0.001, 0.5, 0.8, 0.9, 1.0)
    df = make_df(
        spark, [(value,) for value in [None, *values]], "ts bigint"
    ).repartition(3)
    expected = [
        sorted(values)[ceil(Fraction(str(probability)) * len(values)) - 1]
        for probability in probabilities
    ]
    assert quantiles(df, "ts", probabilities) == expected


def test_approximate_quantiles_are_within_rank_error(spark):
    df = spark.range(200_000).select((1_300_000_000 + col("id") * 1000).alias("ts"))
    for probability, quantile in zip(
        (0.8, 0.9), quantiles(df, "ts", (0.8, 0.9), rank_error=0.001)
    ):
        rank, remainder = divmod(quantile - 1_300_000_000, 1000)
        assert remainder == 0 and abs(rank + 1 - probability * 200_000) <= 200


def test_scores_are_formatted_from_their_binary_value(spark):
    scores = [
        4.125,
        4.375,
        2.675,
        0.125,
        3.25,
        3.35,
        0.95,
        9.995,
        -0.001,
        1234567.891,
        0.0,
    ]
    df = make_df(spark, [(score,) for score in scores], "score double")
    formatted = df.select(
        "score", format_score(col("score"), 1, 5), format_score(col("score"), 2, 10)
    )
    assert_same_rows(
        formatted, [(score, f"{score:.1f}/5", f"{score:.2f}/10") for score in scores]
    )


def test_error_limit_is_exclusive(spark):
    errors = make_df(spark, [(1.1999,), (1.2,), (None,)], "rmse double")
    assert as_tuples(errors.select(is_below_error_limit("rmse"))) == [
        (True,),
        (False,),
        (False,),
    ]


def test_connected_components_on_chain_star_and_ring_graphs(spark):
    nodes = random.Random(3).sample(range(-500, 500), 300)
    chain = nodes[:20]
    star = nodes[20:290]
    ring = nodes[290:]
    edges = [
        *pairwise(chain),
        *((max(star), node) for node in star),
        *pairwise(ring + ring),
        (999, 999),
    ]
    expected = [
        (node, min(group))
        for group in (chain, star, ring)
        for node in group
        if node != min(group)
    ]
    assert_same_rows(
        connected_components(make_df(spark, edges, "a bigint, b bigint")), expected
    )
