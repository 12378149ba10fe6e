"""Test single-user lookups and request log processing with synthetic users and movies."""

import pytest

from matinee.plans import serve
from tests import datasets
from tests.support import as_tuples, assert_same_rows

SECONDS_PER_DAY = 86_400


@pytest.fixture
def service_dir(tmp_path):
    requests = [
        ("recommendations", 1, 2),
        ("recommendations", 9, None),
        ("history", 1, None),
        ("history", 1, 101),
    ]
    return datasets.write_tables(
        tmp_path / "service",
        served_recs=[
            (1, 7, "Dune Road", 3.25),
            (1, 5, "Old Title", 4.75),
            (1, 6, None, 4.75),
            (2, 5, None, 1.0),
        ],
        movies=[(5, "Harbour (1999)", "Drama")],
        ratings=[
            (1, 5, 2.0, 0),
            (1, 5, 4.5, SECONDS_PER_DAY - 1),
            (1, 6, 1.0, SECONDS_PER_DAY),
            (1, 7, 9.0, SECONDS_PER_DAY),
            (2, 5, 3.0, 0),
        ],
        lookup_requests=[
            (request_id, datasets.NEW_YEAR, *request)
            for request_id, request in enumerate(requests)
        ],
    )


def test_user_recommendations_are_sorted_by_descending_score(spark, service_dir):
    expected = [(1, 5, "Old Title", 4.75, "als_model"), (2, 6, None, 4.75, "als_model")]
    assert (
        as_tuples(serve.recommendations_for(spark, service_dir, 1, limit=2)) == expected
    )
    assert as_tuples(serve.recommendations_for(spark, service_dir, 9)) == []


def test_user_history_is_cleaned_and_sorted_newest_first(spark, service_dir):
    expected = [
        (1, 6, None, 1.0, SECONDS_PER_DAY, "1970-01-02"),
        (2, 5, "Harbour (1999)", 4.5, SECONDS_PER_DAY - 1, "1970-01-01"),
    ]
    assert as_tuples(serve.history_for(spark, service_dir, 1)) == expected


@pytest.mark.parametrize("look_up", [serve.recommendations_for, serve.history_for])
@pytest.mark.parametrize("limit", [0, 101])
def test_lookup_rejects_out_of_range_limit(spark, service_dir, look_up, limit):
    with pytest.raises(ValueError, match="between 1 and 100"):
        look_up(spark, service_dir, 1, limit)


def test_every_logged_request_gets_a_response(spark, service_dir, tmp_path):
    assert as_tuples(serve.answer_requests(spark, service_dir, str(tmp_path))) == [
        ("history", "invalid_limit", 1),
        ("history", "ok", 1),
        ("recommendations", "no_recommendations", 1),
        ("recommendations", "ok", 1),
    ]
    responses = spark.read.parquet(str(tmp_path / "recommendations_answers.parquet"))
    assert_same_rows(
        responses.select("request_id", "pos", "movie_id"),
        [(0, 1, 5), (0, 2, 6), (1, 0, None)],
    )
