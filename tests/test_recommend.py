"""Test recommendations from saved factors, fold-in, and code paths that only run on large datasets."""

import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import GroupedData

from matinee.model import FactorModel
from matinee.operators import also_liked, baselines, fold_in, pruning
from matinee.operators.recommend import (
    flatten_lists,
    nest_lists,
    recommend,
    recommend_from_shortlist,
)
from matinee.operators.scoring import predict
from matinee.queries import recommending
from matinee.queries.inputs import IS_LATEST, IS_VALID
from matinee.sources.models import load_model
from matinee.sources.tables import SCHEMAS
from tests.support import (
    as_tuples,
    assert_same_rows,
    make_df,
    lists_by_user,
    sql,
    sql_rows,
    vectors,
)


def make_factor_model(spark, user_vectors, movie_vectors) -> FactorModel:
    factors = (
        make_df(
            spark,
            [(i, list(vector)) for i, vector in enumerate(matrix)],
            SCHEMAS[table],
        )
        for matrix, table in (
            (user_vectors, "user_factors"),
            (movie_vectors, "movie_factors"),
        )
    )
    return FactorModel(*factors, rank=len(movie_vectors[0]))


def compute_top_k_precision(model: FactorModel, recs, k: int) -> float:
    users = vectors(model.user_factors)
    movies = vectors(model.movie_factors)
    movie_matrix = np.array(list(movies.values()))
    recs_by_user = lists_by_user(recs, "movie_id", "score")
    assert recs_by_user.keys() == users.keys()
    n_hits = 0
    for user, entries in recs_by_user.items():
        assert len(dict(entries)) == k and entries == sorted(
            entries, key=lambda entry: (-entry[1], entry[0])
        )
        scores = np.array([score for _, score in entries])
        np.testing.assert_allclose(
            scores, [users[user] @ movies[movie] for movie, _ in entries], rtol=1e-12
        )
        n_hits += (
            scores >= np.sort(movie_matrix @ users[user])[-k] * (1 - 1e-12)
        ).sum()
    return n_hits / (k * len(users))


def test_recommend_distinguishes_scores_beyond_single_precision(spark):
    movies = [[1.0, 1e-9 * (i % 97)] for i in range(400)]
    model = make_factor_model(
        spark, [[1.0, 1.0], [1e30, 1e30], [1e-30, 1e-30], [0.0, 0.0]], movies
    )
    top_k = [(96,), (193,), (290,), (387,), (95,)]
    assert lists_by_user(recommend(model, 5), "movie_id") == {
        0: top_k,
        1: top_k,
        2: top_k,
        3: [(n,) for n in range(5)],
    }


def test_recommend_returns_fewer_than_k_only_when_candidates_are_exhausted(spark):
    model = make_factor_model(spark, [[1.0], [1.0], [1.0]], [[3.0], [2.0], [1.0]])
    seen = make_df(
        spark,
        [(0, 0), (0, 0), (0, 99), (1, 0), (1, 1), (1, 2)],
        "user_id bigint, movie_id bigint",
    )
    assert lists_by_user(recommend(model, 10, seen), "movie_id") == {
        0: [(1,), (2,)],
        2: [(0,), (1,), (2,)],
    }
    assert recommend(
        replace(model, movie_factors=model.movie_factors.limit(0)), 10
    ).isEmpty()
    with pytest.raises(ValueError):
        recommend(model, 0)


def test_nest_and_flatten_lists_round_trip(spark, awkward_dir):
    recs = recommend(load_model(spark, awkward_dir), 7)
    assert_same_rows(flatten_lists(nest_lists(recs, "movie_id", "score")), recs)


def test_clipping_keeps_null_predictions_for_unknown_pairs(spark):
    pairs = make_df(
        spark, [(0, 0), (0, 1), (0, 2), (0, 3)], "user_id bigint, movie_id bigint"
    )
    scored = predict(
        make_factor_model(spark, [[2.0]], [[0.0], [1.5], [4.0]]),
        pairs,
        keep_unknown=True,
        clip=True,
    )
    assert_same_rows(scored, [(0, 0, 0.5), (0, 1, 3.0), (0, 2, 5.0), (0, 3, None)])


def test_approx_recommendations_meet_precision_target(spark, medium_dir):
    recs = recommending.approx_recommendations(spark, medium_dir)
    assert compute_top_k_precision(load_model(spark, medium_dir), recs, 50) >= 0.95


def test_pilot_sample_grows_for_diverse_user_preferences(spark):
    rng = np.random.default_rng(3)
    users, movies = (rng.random((n, 40)) ** 12 for n in (3000, 6000))
    model = make_factor_model(
        spark, users, movies / np.linalg.norm(movies, axis=1, keepdims=True)
    )
    assert (
        compute_top_k_precision(
            model, recommend_from_shortlist(model, 10, pilot_size=50), 10
        )
        >= 0.95
    )


@pytest.mark.parametrize(
    "data, movies_per_chunk",
    [("medium_dir", 16_384), ("awkward_dir", 16_384), ("awkward_dir", 60)],
)
def test_fold_in_vectors_minimize_loss(
    spark, request, monkeypatch, data, movies_per_chunk
):
    monkeypatch.setattr(fold_in, "MOVIES_PER_CHUNK", movies_per_chunk)
    data_dir = request.getfixturevalue(data)
    training_rows = sql_rows(
        data_dir,
        f"""
        SELECT user_id, list(features ORDER BY movie_id), list(rating ORDER BY movie_id)
        FROM (SELECT * FROM new_ratings WHERE {IS_VALID} QUALIFY {IS_LATEST})
        ANTI JOIN user_factors USING (user_id) JOIN movie_factors USING (movie_id) GROUP BY user_id""",
    )
    solutions = {
        row.user_id: row
        for row in recommending.fold_in_users(spark, data_dir).collect()
    }
    assert len(solutions) == len(training_rows) > 10
    for user, features, ratings in training_rows:
        x = np.array(solutions[user].features)
        movies = np.array(features)
        n = len(ratings)
        residuals = movies @ x - ratings
        gradient = (movies.T @ residuals + 0.1 * n * x) / n
        assert solutions[user].n_ratings == n
        assert solutions[user].loss == pytest.approx(
            residuals @ residuals + 0.1 * n * x @ x
        )
        assert (
            (x >= 0).all()
            and (gradient > -1e-5).all()
            and np.abs(x * gradient).max() < 1e-5
        )


def test_tile_size_is_capped_at_two_million_likes(spark, monkeypatch):
    monkeypatch.setattr(
        also_liked,
        "one_task_each",
        partition_spy := Mock(wraps=also_liked.one_task_each),
    )
    also_liked.also_liked(
        spark.range(3_600_000).selectExpr(
            "id div 300 user_id", "id % 300 movie_id", "5D rating"
        )
    )
    sizes = [
        size
        for _, size in as_tuples(
            partition_spy.call_args.args[0].groupBy("tile").count()
        )
    ]
    assert sum(sizes) == 3 * 3_600_000 and max(sizes) <= 2_000_000


def test_also_liked_does_not_materialize_all_movie_pairs(spark, monkeypatch):
    monkeypatch.setattr(also_liked, "LIKES_PER_TILE", 2000)
    apply, stages = GroupedData.applyInArrow, []
    monkeypatch.setattr(
        GroupedData,
        "applyInArrow",
        lambda *args: stages.append(apply(*args)) or stages[-1],
    )
    top_k = also_liked.also_liked(
        make_df(
            spark, [(user, movie, 5.0, 0) for user in range(20) for movie in range(500)]
        )
    )
    assert as_tuples(top_k.groupBy("n_both").count()) == [(20, 500 * 10)]
    n_buckets, n_blocks = 4, 3
    assert [stage.count() for stage in stages] == [
        500 * n_blocks * n_buckets,
        500 * n_blocks * 10,
    ]


def test_top_k_unseen_scans_global_ranking_across_chunks(spark, monkeypatch):
    monkeypatch.setattr(baselines, "PLACES_PER_CHUNK", 16)
    ranking = make_df(
        spark, [(pos, -pos) for pos in range(1, 101)], "pos int, movie_id bigint"
    )
    users = make_df(spark, [(1,), (2,), (3,), (4,)], "user_id bigint")
    seen_pairs = [(2, -pos) for pos in range(1, 101) if pos not in (16, 17, 100)]
    seen_pairs += [(3, -pos) for pos in range(1, 101)] + [
        (4, -pos) for pos in range(1, 14)
    ]
    recs = baselines.top_k_unseen(
        ranking, users, make_df(spark, seen_pairs, "user_id bigint, movie_id bigint"), 4
    )
    assert lists_by_user(recs, "movie_id") == {
        1: [(-1,), (-2,), (-3,), (-4,)],
        2: [(-16,), (-17,), (-100,)],
        4: [(-14,), (-15,), (-16,), (-17,)],
    }


CORE_INTERACTIONS = [(-user, -movie) for user in range(1, 6) for movie in range(1, 6)]


@pytest.fixture
def prune(spark, monkeypatch):
    """Provide a pruning function that returns (remaining pairs, pass count) and asserts activity is computed once."""
    monkeypatch.setattr(
        pruning, "activity", activity_spy := Mock(wraps=pruning.activity)
    )
    monkeypatch.setattr(
        pruning, "_after_fall", pruning_pass_spy := Mock(wraps=pruning._after_fall)
    )

    def run_pruning(pairs: list[tuple]) -> tuple[list[tuple], int]:
        remaining = as_tuples(
            pruning.prune_rare(
                make_df(spark, [(*pair, 4.0, 1) for pair in pairs]).repartition(4)
            )
        )
        assert activity_spy.call_count == 1
        return sorted(row[:2] for row in remaining), pruning_pass_spy.call_count

    return run_pruning


@pytest.mark.parametrize("chain_length", [2000, 12])
def test_pruning_cascades_through_entire_chain_with_small_tasks(
    prune, monkeypatch, chain_length
):
    monkeypatch.setattr(pruning, "LINKS_PER_TASK", 20)
    ids = random.Random(1).sample(range(10**6), chain_length + 1)
    chain = [
        (user, movie)
        for user, next_id in pairwise(ids)
        for movie in (user, next_id, -1, -2, -3)
    ]
    chain += [(user, movie) for movie in ids for user in (-1, -2, -3)] + [(-4, ids[-1])]
    assert prune(CORE_INTERACTIONS + chain) == (
        sorted(CORE_INTERACTIONS),
        pruning.PASSES_BEFORE_LOOKAHEAD + 1,
    )


def test_pruning_cascades_when_ids_are_one_rating_above_threshold(prune, monkeypatch):
    monkeypatch.setattr(pruning, "LINKS_PER_TASK", 1500)
    layers = [(1000 + 2 * i, 1001 + 2 * i) for i in range(300)]
    edges = [
        (user, movie)
        for ids, next_ids in pairwise(layers)
        for user in ids
        for movie in (*ids, *next_ids, -1, -2)
    ]
    edges += [(user, movie) for layer in layers for movie in layer for user in (-1, -2)]
    remaining, n_passes = prune(CORE_INTERACTIONS + edges)
    assert remaining == sorted(CORE_INTERACTIONS) and n_passes < 20


def test_pruning_lookahead_preserves_k_core(prune, monkeypatch):
    monkeypatch.setattr(pruning, "PASSES_BEFORE_LOOKAHEAD", 0)
    monkeypatch.setattr(pruning, "LINKS_PER_TASK", 2000)
    rng = random.Random(2)
    remaining = pairs = sorted(
        {(rng.randrange(300), rng.randrange(300)) for _ in range(2200)}
    )
    for _ in pairs[:600]:
        user_counts, movie_counts = (Counter(ids) for ids in zip(*remaining))
        remaining = [
            (user, movie)
            for user, movie in remaining
            if min(user_counts[user], movie_counts[movie]) >= 5
        ]
    assert prune(pairs)[0] == remaining and 0 < len(remaining) < 0.9 * len(pairs)
