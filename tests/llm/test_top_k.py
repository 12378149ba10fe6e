"""Tests comparing threshold-based top-k search with brute-force scoring of every pair."""

import random

import pytest
from pyspark.sql.functions import col

from matinee.llm import queries
from matinee.llm.top_k import quantize, top_k_search
from tests.llm.corpora import with_conflicting_columns
from tests.support import as_tuples, assert_same_rows, make_df


def search(spark, query_rows: list[tuple], corpus_rows: list[tuple], k: int, **options):
    input_dfs = (
        with_conflicting_columns(
            make_df(spark, rows, f"{id_col} bigint, vector array<bigint>"),
            "score",
            "tile",
            "id",
            "floor",
        )
        for rows, id_col in ((query_rows, "query_id"), (corpus_rows, "vec_id"))
    )
    return top_k_search(*input_dfs, k, **options)


def brute_force_top_k(
    query_rows: list[tuple], corpus_rows: list[tuple], k: int
) -> list[tuple]:
    expected = []
    for query_id, query in query_rows:
        scores = {
            vec_id: sum(a * b for a, b in zip(query, vec))
            for vec_id, vec in corpus_rows
            if vec_id != query_id
        }
        scores = {
            vec_id: max(-(2**63), min(score, 2**63 - 1))
            for vec_id, score in scores.items()
        }
        top_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:k]
        expected += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(top_ids, 1)
        ]
    return expected


def test_query_matches_reference_sql(spark, medium_dir, corpus_sql):
    result = queries.nearest_vectors(spark, medium_dir)
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(result, corpus_sql(queries.NEAREST_VECTORS_SQL))


@pytest.mark.parametrize(
    "n_lists, block_rows, k", [(1, 1000, 5), (2, 40, 20), (3, 70, 1), (8, 90, 400)]
)
def test_handles_ties_duplicates_and_negative_scores_across_tiles(
    spark, n_lists, block_rows, k
):
    rng = random.Random(k)
    rows = [
        (vec_id, [rng.randint(-3, 3) for _ in range(6)]) for vec_id in range(-20, 150)
    ]
    rows += [(vec_id, [3, 3, 3, 0, 0, -1]) for vec_id in range(150, 240)] + [
        (240, [0] * 6)
    ]
    query_rows = rows[::4] + [(999, [-9] * 6)]
    result = search(spark, query_rows, rows, k, n_lists=n_lists, block_rows=block_rows)
    assert_same_rows(result, brute_force_top_k(query_rows, rows, k))


def test_finds_best_match_not_ranked_first_in_any_list(spark):
    rows = [(1, [10, -10]), (2, [-10, 10]), (3, [4, 4]), (4, [9, -2])]
    assert as_tuples(search(spark, [(0, [1, 1])], rows, 1)) == [(0, 1, 3, 8)]


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [2**62, 2**62]),
        (4, []),
        (5, [1, 2, 3]),
        (6, [-(2**62)]),
    ]
    invalid_rows = [(None, [1, 1]), (7, None), (8, [1, None]), (5, [1, 2, 3]), (5, [9])]
    assert_same_rows(
        search(spark, rows + invalid_rows, rows + invalid_rows, 5),
        brute_force_top_k(rows, rows, 5),
    )


def test_empty_queries_or_corpus_return_no_rows(spark):
    assert (
        as_tuples(search(spark, [], [(1, [1])], 3))
        == as_tuples(search(spark, [(1, [1])], [], 3))
        == []
    )


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    vectors = [
        ([0.5, -0.01, 0.0],),
        ([1.0, None],),
        ([float("nan")],),
        ([float("-inf")],),
        (None,),
        ([],),
    ]
    quantized = make_df(spark, vectors, "embedding array<float>").select(
        quantize(col("embedding"), 64)
    )
    assert as_tuples(quantized) == [
        ([32, -1, 0],),
        (None,),
        (None,),
        (None,),
        (None,),
        ([],),
    ]
