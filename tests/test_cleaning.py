"""Test cleaning rules and reports on cleaned ratings, using inputs small enough to verify by hand."""

import random
from math import nextafter

import pytest

from matinee.operators import activity, cleaning
from matinee.operators.splits import split_by_time
from matinee.sources.tables import MOVIES_SCHEMA
from tests.datasets import GREATEST, LEAST, NAN
from tests.support import as_tuples, assert_same_rows, make_df


def test_invalid_ratings_are_filtered_before_deduplication(spark):
    rows = [
        (1, 1, 3.0, 10),
        (1, 1, 5.5, 20),
        (1, 1, NAN, 30),
        (1, 1, None, 40),
        (1, 1, 4.0, None),
        (None, 1, 4.0, 1),
    ]
    assert as_tuples(cleaning.clean_ratings(make_df(spark, rows))) == [(1, 1, 3.0, 10)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_deduplication_keeps_exact_latest_rating_for_boundary_values(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    bound = 2**59
    times = [
        LEAST,
        LEAST + 1,
        -bound - 1,
        -bound,
        -1,
        0,
        1,
        1_600_000_000,
        bound - 1,
        bound,
        GREATEST - 1,
        GREATEST,
    ]
    ratings = [
        0.5,
        nextafter(0.5, 1),
        0.7,
        3.3,
        nextafter(3.5, 0),
        3.5,
        nextafter(3.5, 5),
        nextafter(5.0, 0),
        5.0,
    ]
    rng = random.Random(3)
    groups = [
        [(ts, rng.choice(ratings)) for ts in rng.choices(rng.sample(times, 2), k=3)]
        for _ in range(3000)
    ]
    rows = [
        (user, 1, rating, ts)
        for user, group in enumerate(groups)
        for ts, rating in group
    ]

    cleaned = as_tuples(cleaning.clean_ratings(make_df(spark, rows).repartition(3)))
    assert {user: (ts, rating) for user, _, rating, ts in cleaned} == dict(
        enumerate(map(max, groups))
    )


def test_movie_deduplication_keeps_first_sorted_row_with_nonblank_title(spark):
    rows = [
        (1, "B", "A"),
        (1, "A", None),
        (1, "A", "Z"),
        (1, "  ", "A"),
        (2, "", "A"),
        (None, "A", "A"),
        (3, " A", ""),
    ]
    assert_same_rows(
        cleaning.clean_movies(make_df(spark, rows, MOVIES_SCHEMA)),
        [(1, "A", "Z"), (3, " A", "")],
    )


@pytest.mark.parametrize(
    "times, sizes",
    [(range(10), [8, 1, 1]), ([7] * 5, [5, 0, 0]), ([*range(7), 7, 7, 9], [9, 0, 1])],
    ids=["distinct", "all equal", "tied at the cut"],
)
def test_time_split_keeps_equal_timestamps_together(spark, times, sizes):
    splits = split_by_time(
        make_df(spark, [(user, 1, 3.0, ts) for user, ts in enumerate(times)])
    )
    assert [
        split.count() for split in (splits.train, splits.validation, splits.test)
    ] == sizes


def test_histogram_of_constant_activity_has_unit_range(spark):
    ratings = make_df(
        spark, [(user, movie, 3.0, 0) for user in range(3) for movie in range(2)]
    )
    bins = activity.activity_histograms(
        activity.activity_distribution(ratings), n_bins=2
    )
    assert_same_rows(
        bins.filter("side = 'user'"),
        [("user", 0, 1.5, 2.0, 0), ("user", 1, 2.0, 2.5, 3)],
    )
