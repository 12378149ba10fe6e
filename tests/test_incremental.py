"""Test that micro-batch boundaries, failures and reruns do not change streaming or upsert results."""

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from matinee.model import AlsParams
from matinee.operators.fold_in import fold_in
from matinee.operators.recommend import recommend
from matinee.queries import cleaning, inputs, recommending, streams
from matinee.sources import keyed_table
from matinee.sources.models import load_model
from matinee.sources.tables import stream_table
from matinee.streaming.model_updates import LiveModel, UpdatePolicy, run_model_updates
from tests import datasets
from tests.support import as_tuples, assert_same_rows, make_df, sql, sql_rows, vectors

STREAMED_TABLES = {
    "stream_csv_ingest": "ratings_csv",
    "stream_clean_ratings": "new_ratings",
    "stream_top_rated_movies": "ratings",
    "stream_daily_genre_activity": "new_ratings",
    "stream_user_profiles": "ratings",
    "stream_model_rmse": "new_ratings",
}


def write_micro_batches(data_dir: Path, source_table: str, n_files: int):
    """Write the edge-case tables, shuffling the streaming source and yielding after each of its files."""
    tables = datasets.make_edge_case_tables()
    rows = tables.pop(source_table)
    random.Random(5).shuffle(rows)
    datasets.write_tables(data_dir, **tables)
    for batch in range(n_files):
        datasets.write_file(
            data_dir / f"{source_table}.parquet" / f"{batch}.parquet",
            source_table,
            rows[batch::n_files],
        )
        yield batch


def inject_commit_failure(monkeypatch, table: str = "", committed: bool = True) -> None:
    """Fail just before or just after the next write to a table is committed."""
    write_text = keyed_table.write_text

    def failing_commit(spark, path: str, text: str) -> None:
        if committed or table not in path:
            write_text(spark, path, text)
        if table in path:
            raise RuntimeError("simulated stop")

    monkeypatch.setattr(keyed_table, "write_text", failing_commit)


@pytest.mark.parametrize("name", STREAMED_TABLES)
def test_stream_resumes_without_data_loss_or_double_counting(
    spark, tmp_path, monkeypatch, name
):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    query = getattr(streams, name)
    for batch in write_micro_batches(tmp_path / "data", STREAMED_TABLES[name], 3):
        if batch > 0:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated stop"
            ):
                inject_commit_failure(patch, committed=batch == 1)
                query(spark, data_dir, output_dir)
        assert_same_rows(
            query(spark, data_dir, output_dir),
            sql(data_dir, getattr(streams, f"{name.upper()}_SQL")),
        )


@pytest.mark.parametrize(
    "name, table",
    [
        ("stream_user_profiles", "profiles"),
        ("stream_top_rated_movies", "current_ratings"),
    ],
)
def test_single_user_batch_writes_one_bucket(spark, tmp_path, name, table):
    for batch, users in enumerate([range(100), [7]]):
        rows = [(user, movie, 4.0, batch) for user in users for movie in range(3)]
        datasets.write_file(
            tmp_path / "ratings.parquet" / f"{batch}.parquet", "ratings", rows
        )
        getattr(streams, name)(
            spark, datasets.write_tables(tmp_path, movies=[]), str(tmp_path / "output")
        )
    assert [
        len(list(path.glob("bucket=*")))
        for path in sorted((tmp_path / "output" / table).iterdir())
    ] == [8, 1]


def test_ingested_lines_are_stored_exactly_once(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")
    for _ in write_micro_batches(tmp_path / "data", "ratings_csv", 2):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            inject_commit_failure(patch)
            streams.stream_csv_ingest(spark, data_dir, output_dir)
        streams.stream_csv_ingest(spark, data_dir, output_dir)
    records = sql_rows(data_dir, streams.READ_RATINGS_CSV_SQL)
    parsed, malformed = (
        spark.read.parquet(f"{output_dir}/{table}.parquet")
        for table in ("ratings", "ratings_malformed")
    )
    assert_same_rows(parsed.drop("batch"), [row[2:6] for row in records if not row[6]])
    assert_same_rows(
        malformed.select("file_name", "line_no"), [row[:2] for row in records if row[6]]
    )


@pytest.mark.parametrize("place", ["ratings_{} of 2+.csv", "ratings.csv/part{}"])
def test_csv_files_are_ingested_as_they_arrive(spark, tmp_path, place):
    expected = []
    for batch in (1, 2):
        path = tmp_path / "data" / place.format(batch)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(f"userId,movieId,rating,timestamp\n1,2,3.5,{batch}\n\nbroken\n")
        expected.append((path.name, 2, 1, 1, batch))
        assert_same_rows(
            streams.stream_csv_ingest(
                spark, str(tmp_path / "data"), str(tmp_path / "output")
            ),
            expected,
        )
    malformed = spark.read.parquet(
        str(tmp_path / "output" / "ratings_malformed.parquet")
    )
    assert_same_rows(
        malformed.drop("batch"), [(name, 4, "broken") for name, *_ in expected]
    )


def test_stream_leaves_session_config_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    streams.stream_clean_ratings(spark, empty_dir)
    assert spark.conf.getAll == original_conf


def test_merge_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    expected = sql_rows(awkward_dir, cleaning.MERGE_NEW_RATINGS_SQL)
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        inject_commit_failure(patch, "changes", committed=False)
        cleaning.merge_new_ratings(spark, awkward_dir, str(tmp_path / "table"))

    updates_dir = datasets.write_tables(
        tmp_path / "delivery",
        new_ratings=datasets.make_edge_case_tables()["new_ratings"],
    )
    assert_same_rows(
        cleaning.merge_new_ratings(spark, updates_dir, str(tmp_path / "table")),
        expected,
    )
    unchanged = [(*row[:4], "unchanged") for row in expected]
    assert_same_rows(
        cleaning.merge_new_ratings(spark, updates_dir, str(tmp_path / "table")),
        unchanged,
    )


def test_refresh_recovers_from_failure_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="simulated stop"
    ):
        inject_commit_failure(patch, "changes", committed=False)
        recommending.refresh_recommendations(spark, awkward_dir, str(tmp_path))
    for _ in range(2):
        recs = recommending.refresh_recommendations(spark, awkward_dir, str(tmp_path))
        assert_same_rows(
            recs, sql(awkward_dir, recommending.REFRESH_RECOMMENDATIONS_SQL)
        )


def run_and_verify_incremental_updates(
    spark, tmp_path: Path, policy: UpdatePolicy, monkeypatch
):
    """Apply three micro-batches to a live model, failing once in the second, and verify the final recommendations."""
    data_dir = str(tmp_path / "data")
    output_dir = str(tmp_path / "output")

    def process_pending_batches():
        stream = stream_table(spark, data_dir, "new_ratings")
        history = inputs.ratings(spark, data_dir)
        return run_model_updates(
            stream, history, load_model(spark, data_dir), output_dir, policy=policy
        )

    for batch in write_micro_batches(tmp_path / "data", "new_ratings", 3):
        if batch == 1:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="simulated stop"
            ):
                inject_commit_failure(patch, "user_factors")
                process_pending_batches()
        recs = process_pending_batches()

    live = LiveModel(
        load_model(spark, data_dir), inputs.ratings(spark, data_dir), output_dir, policy
    )
    assert_same_rows(
        live.ratings.read(),
        [row[:4] for row in sql_rows(data_dir, cleaning.MERGE_NEW_RATINGS_SQL)],
    )
    assert_same_rows(
        recs.drop("version", "reason"),
        recommend(live.model(), 10, seen=live.ratings.read()),
    )
    return live, recs


def test_only_active_users_are_updated_without_drift(spark, tmp_path, monkeypatch):
    live, recs = run_and_verify_incremental_updates(
        spark, tmp_path, UpdatePolicy(rmse_limit=99.0), monkeypatch
    )
    initial_model = load_model(spark, str(tmp_path / "data"))
    merged = sql_rows(str(tmp_path / "data"), cleaning.MERGE_NEW_RATINGS_SQL)
    active_users = {row[0] for row in merged if row[4] != "unchanged"}
    refitted = vectors(
        fold_in(initial_model, live.ratings.read()).select("user_id", "features")
    )
    expected = vectors(initial_model.user_factors) | {
        user: refitted[user] for user in active_users & refitted.keys()
    }

    actual = vectors(live.model().user_factors)
    assert actual.keys() == expected.keys()
    assert all(np.allclose(actual[user], expected[user], atol=1e-5) for user in actual)
    assert_same_rows(live.model().movie_factors, initial_model.movie_factors)
    assert all(
        (row.reason == "folded_in") == (row.user_id in active_users)
        for row in recs.collect()
    )


def test_drift_across_small_batches_triggers_retraining(spark, tmp_path, monkeypatch):
    policy = UpdatePolicy(rmse_limit=0.5, min_scored=110, params=AlsParams(40, 0.1, 2))
    live, recs = run_and_verify_incremental_updates(
        spark, tmp_path, policy, monkeypatch
    )
    assert [
        row.retrained for row in live.checks.read().orderBy("version").collect()
    ] == [False, True, False]
    assert set(as_tuples(recs.select("version", "reason"))) == {
        (2, "retrained"),
        (3, "folded_in"),
    }


def test_model_updates_handle_empty_input(spark, empty_dir):
    assert as_tuples(streams.stream_model_updates(spark, empty_dir)) == []


def test_model_updates_recommend_top_unseen_movies_from_current_model(
    spark, small_dir, tmp_path
):
    recs = streams.stream_model_updates(spark, small_dir, str(tmp_path))
    live = LiveModel(
        load_model(spark, small_dir),
        inputs.ratings(spark, small_dir),
        str(tmp_path),
        UpdatePolicy(),
    )
    merged = [row[:4] for row in sql_rows(small_dir, cleaning.MERGE_NEW_RATINGS_SQL)]
    assert_same_rows(
        recs.drop("version", "reason"),
        recommend(live.model(), 10, seen=make_df(spark, merged)),
    )
    assert recs.filter("version = 1").count() > 100
