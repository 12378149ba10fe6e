"""Test recommendation list metrics against a hand-computed example."""

import pytest
from matinee.operators.served import compare_lists
from tests.support import assert_same_rows, make_df


def make_recommendations_df(spark, movies_by_user: dict[int, list[int]]):
    rows = [
        (user, pos, movie)
        for user, movies in movies_by_user.items()
        for pos, movie in enumerate(movies, 1)
    ]
    return make_df(spark, rows, "user_id bigint, pos int, movie_id bigint")


@pytest.fixture
def lists(spark):
    return make_recommendations_df(
        spark, {1: [30, 11, 10], 2: [10, 12], 4: [10, 13], 5: [14]}
    )


def test_compare_lists_reports_changes_per_user(spark, lists):
    new_lists = make_recommendations_df(
        spark, {1: [30, 10], 2: [12, 10], 4: [7, 8, 9], 6: [1]}
    )
    expected = [
        (1, 2, 0, 1, True),
        (2, 2, 0, 0, False),
        (4, 0, 3, 2, False),
        (5, 0, 0, 1, False),
        (6, 0, 1, 0, False),
    ]
    assert_same_rows(compare_lists(lists, new_lists), expected)
