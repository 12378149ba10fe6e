"""Test that random and approximate results stay within their guaranteed bounds."""

from collections import Counter
from math import sqrt

import pytest
from matinee.operators.splits import split_at_random
from matinee.queries import scoring, splitting, statistics
from matinee.queries.inputs import CATALOG_CTE, CLEAN_CTE, IS_VALID, UTC_DATE_EXPR
from tests.support import as_tuples, assert_same_rows, sql_rows

DATASET_FIXTURES = ["medium_dir", "awkward_dir", "empty_dir"]

EXACT_PERIOD_COUNTS_SQL = f"""
SELECT period, count(*), count(DISTINCT user_id), count(DISTINCT movie_id), count(DISTINCT (user_id, movie_id))
FROM (SELECT *, unnest(['all', coalesce(year({UTC_DATE_EXPR})::TEXT, 'other')]) AS period FROM ratings WHERE {IS_VALID})
GROUP BY period"""

EXACT_AUDIENCE_COUNTS_SQL = f"""
WITH {CATALOG_CTE}
SELECT genre, count(*), count(DISTINCT user_id), count(DISTINCT user_id) FILTER (rating >= 4)
FROM ratings JOIN movie_genres USING (movie_id) WHERE {IS_VALID} GROUP BY genre"""

SCORED_TEST_RATINGS_SQL = f"""
WITH {scoring.SCORED_CTE}, {CATALOG_CTE}
SELECT user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY prediction DESC, movie_id),
    title, rating, prediction
FROM scored LEFT JOIN catalog USING (movie_id) WHERE split_name = 'test' AND prediction IS NOT NULL"""


@pytest.fixture(params=DATASET_FIXTURES)
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(
    estimated: list[tuple], exact: list[tuple]
) -> None:
    assert [row[:2] for row in sorted(estimated)] == [row[:2] for row in sorted(exact)]
    for estimates, counts in zip(sorted(estimated), sorted(exact)):
        assert estimates[2:] == pytest.approx(counts[2:], rel=0.05, abs=2)


def test_approx_dataset_stats_are_within_tolerance(spark, data_dir):
    rows = as_tuples(statistics.approx_dataset_stats(spark, data_dir))
    assert_estimates_within_tolerance(
        [row[:-1] for row in rows],
        sql_rows(data_dir, EXACT_PERIOD_COUNTS_SQL) or [("all", 0, 0, 0, 0)],
    )
    for *_, n_users, n_movies, n_pairs, density in rows:
        assert density == pytest.approx(n_pairs / max(n_users * n_movies, 1))


def test_approx_genre_audience_is_within_tolerance(spark, data_dir):
    assert_estimates_within_tolerance(
        as_tuples(statistics.approx_genre_audience(spark, data_dir)),
        sql_rows(data_dir, EXACT_AUDIENCE_COUNTS_SQL),
    )


def test_random_split_is_unbiased_by_user_movie_and_rating(spark, medium_dir):
    rows = as_tuples(splitting.random_split(spark, medium_dir))
    assert_same_rows(
        [row[:4] for row in rows],
        sql_rows(medium_dir, f"WITH {CLEAN_CTE} SELECT * FROM clean"),
    )
    groups = [rows]
    for column, n_values in ((0, 1), (1, 1), (2, 10)):
        most_common = Counter(row[column] for row in rows).most_common(n_values)
        groups += [
            [row for row in rows if row[column] == value] for value, _ in most_common
        ]
    for group in groups:
        assert (
            abs(sum(row[4] == "train" for row in group) - 0.8 * len(group))
            <= 2 * sqrt(len(group)) + 1
        )


def test_approximate_cutoffs_match_written_splits(spark, data_dir, tmp_path):
    times = [
        ts
        for (ts,) in sql_rows(
            data_dir, f"WITH {CLEAN_CTE} SELECT ts FROM clean ORDER BY ts"
        )
    ]
    periods = splitting.explore_and_split_large(spark, data_dir, str(tmp_path))
    report = {row.split_name: row for row in periods.collect()}
    n, start = len(times), 0
    for name, fraction in (("train", 0.8), ("validation", 0.9), ("test", None)):
        cutoff = report[name].upper_cut
        assert (cutoff is None) == (fraction is None or n == 0)
        end = n if cutoff is None else sum(ts <= cutoff for ts in times)
        if cutoff is not None:
            assert (
                times.index(cutoff) <= (fraction + 0.001) * n + 1
                and end >= (fraction - 0.001) * n - 1
            )
        split_times, start = times[start:end], end
        assert (
            sorted(
                row.ts
                for row in spark.read.parquet(str(tmp_path / "splits" / name)).collect()
            )
            == split_times
        )
        period = min(split_times, default=None), max(split_times, default=None)
        assert report[name][2:] == (
            len(split_times),
            len(split_times) / max(n, 1),
            *period,
            n,
        )


def test_example_predictions_are_scored_test_ratings(spark, data_dir):
    expected = {
        row[:2]: (*row[:2], *row[3:], abs(row[4] - row[5]))
        for row in sql_rows(data_dir, SCORED_TEST_RATINGS_SQL)
    }
    sampled = as_tuples(scoring.prediction_examples(spark, data_dir))
    assert sorted(row[0] for row in sampled) == list(
        range(1, min(20, len(expected)) + 1)
    )
    assert_same_rows(
        [row[1:] for row in sampled],
        [expected[pair] for pair in {row[1:3] for row in sampled}],
    )


def test_sampled_users_include_all_scored_test_ratings(spark, data_dir):
    expected = sql_rows(data_dir, SCORED_TEST_RATINGS_SQL)
    rows = as_tuples(scoring.sampled_user_predictions(spark, data_dir))
    users = {row[0] for row in rows}
    assert len(users) == min(5, len({row[0] for row in expected}))
    assert_same_rows(rows, [row for row in expected if row[0] in users])
