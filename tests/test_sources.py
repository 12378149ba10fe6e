"""Tests for CSV ingestion, exports, scratch storage and keyed tables."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from matinee.plans.prepare import prepare
from matinee.queries import ingestion
from matinee.sources import named
from matinee.sources.deliveries import read_csv_lines
from matinee.sources.exports import read_csv, read_rmse, write_csv, write_rmse
from matinee.sources.files import MissingInputError
from matinee.sources.keyed_table import KeyedTable
from matinee.sources.scratch import materialize, scratch_scope, shared_folder
from matinee.sources.tables import read_table
from tests import datasets
from tests.support import as_tuples, assert_same_rows, make_df, read_report_rows


def write_lines(path: Path, lines: list[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(f"{line}\n" for line in lines).encode())


def test_line_numbers_are_independent_of_input_split_size(spark, configure, tmp_path):
    leading_lines = ["header", "", "odd\rline\r"]
    files = {
        f"ratings_{n}.csv": leading_lines + [f"{n},{i},4.0,{i}" for i in range(n)]
        for n in (5, 4000)
    }
    for name, lines in files.items():
        write_lines(tmp_path / name, lines)
    configure({"spark.sql.files.maxPartitionBytes": "5000"})
    lines_df = read_csv_lines(spark, str(tmp_path), "ratings")
    configure({"spark.sql.files.maxPartitionBytes": "7000"})
    assert_same_rows(
        lines_df,
        [
            row
            for name, lines in files.items()
            for row in datasets.number_lines(name, lines)
        ],
    )


def test_csv_files_and_line_table_produce_same_records(spark, awkward_dir, tmp_path):
    write_lines(
        tmp_path / "movies.csv" / "m.csv",
        [line for _, _, line in datasets.make_edge_case_csv()["movies_csv"]],
    )
    assert_same_rows(
        ingestion.read_movies_csv(spark, str(tmp_path)),
        ingestion.read_movies_csv(spark, awkward_dir),
    )


def test_prepare_quarantines_malformed_lines_and_skips_missing_input(
    spark, tmp_path, caplog
):
    lines = ["userId,movieId,rating,timestamp", "1,2,9.5,", "", "1,x,4,5", '"3",2,4,5']
    write_lines(tmp_path / "in" / "ratings.csv", lines)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        counts = prepare(spark, str(tmp_path / "in"), output_dir)
        assert_same_rows(counts, [("ratings", 2, 1, 1), ("movies", None, None, None)])
    assert "no movies CSV" in caplog.text
    assert_same_rows(
        read_table(spark, output_dir, "ratings"), [(1, 2, 9.5, None), (3, 2, 4.0, 5)]
    )
    assert_same_rows(
        spark.read.parquet(f"{output_dir}/ratings_malformed.parquet"),
        [("ratings.csv", 4, "1,x,4,5")],
    )


def test_read_table_accepts_csv_column_names_and_narrower_types(spark, tmp_path):
    source_df = make_df(
        spark, [(7, 1, 2, 3.5)], "timestamp int, userId int, movieId int, rating float"
    )
    source_df.write.parquet(str(tmp_path / "ratings.parquet"))
    assert as_tuples(read_table(spark, str(tmp_path), "ratings")) == [(1, 2, 3.5, 7)]


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    make_df(spark, [(1, 3.5)], "user_id bigint, rating double").write.parquet(
        str(tmp_path / "ratings.parquet")
    )
    with pytest.raises(MissingInputError, match="no column movie_id, ts in"):
        read_table(spark, str(tmp_path), "ratings")


def test_only_known_sources_resolve():
    assert (
        named.processed_folder("/data", named.processed_source("raw_big"))
        == "/data/processed/big"
    )
    with pytest.raises(ValueError, match="processed_small or processed_big"):
        named.processed_folder("/data", "raw_big")


def test_single_file_csv_export_is_readable_by_external_tools(spark, tmp_path):
    rows = [
        (datasets.GREATEST - i, title)
        for i, title in enumerate([None, *datasets.EDGE_CASE_TITLES])
    ]
    titles_df = make_df(spark, rows, "movie_id bigint, title string").repartition(4)
    write_csv(titles_df, str(tmp_path / "export"), single_file=True)
    assert len(list((tmp_path / "export").glob("part-*"))) == 1
    assert_same_rows(
        [
            (int(row["movie_id"]), row["title"] or None)
            for row in read_report_rows(tmp_path / "export")
        ],
        rows,
    )
    assert_same_rows(read_csv(spark, str(tmp_path / "export"), titles_df.schema), rows)


@pytest.mark.parametrize(
    "rmse, text, read_back", [(0.902036, "0.9020", 0.902), (None, "", None)]
)
def test_rmse_is_stored_with_four_decimal_places(
    spark, tmp_path, rmse, text, read_back
):
    write_rmse(spark, str(tmp_path), rmse)
    assert (tmp_path / "rmse.txt").read_text() == text
    assert read_rmse(spark, str(tmp_path)) == read_back


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    outer_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
    with scratch_scope(spark):
        scoped_file = Path(urlparse(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.exists() and scoped_file.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert outer_file.exists() and not scoped_file.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.fixture
def totals(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        "key bigint, total bigint",
        ("key",),
        compact_after=2,
        n_buckets=1,
    )


def test_keyed_table_preserves_version_history_after_compaction(spark, totals):
    snapshots = [{}]
    for version in range(7):
        increments = {version % 3: 10, 100 + version: 1}
        totals.add(make_df(spark, list(increments.items()), totals.schema), version)
        snapshots.append(
            snapshots[-1]
            | {key: snapshots[-1].get(key, 0) + n for key, n in increments.items()}
        )
    for version, expected in enumerate(snapshots):
        assert dict(as_tuples(totals.read(before=version))) == expected
    lookup_keys_df = make_df(spark, [(0,), (0,), (101,), (104,), (999,)], "key bigint")
    assert dict(as_tuples(totals.lookup(lookup_keys_df, before=6))) == {
        0: 20,
        101: 1,
        104: 1,
    }
    assert [int(Path(folder).name.split("-")[0]) for folder in totals.superseded()] == [
        0,
        1,
        2,
    ]


def test_keyed_table_ignores_replayed_and_uncommitted_writes(spark, totals):
    batch_df = make_df(spark, [(1, 1)], totals.schema)
    totals.add(batch_df, 0)
    totals.add(batch_df, 0)
    with pytest.raises(PySparkException):
        totals.upsert(
            spark.range(5).selectExpr(
                "id AS key", "bigint(raise_error('stop')) AS total"
            ),
            1,
        )
    assert as_tuples(totals.read()) == [(1, 1)]
    totals.add(batch_df, 1)
    assert as_tuples(totals.read()) == [(1, 2)]


def test_single_key_batch_reads_writes_and_compacts_only_its_bucket(spark, totals):
    table = replace(totals, n_buckets=5)
    batch_df = make_df(spark, [(7, 1)], totals.schema)
    table.replace(make_df(spark, [(key, 0) for key in range(200)], totals.schema))
    (bucket,) = {Path(file).parent.name for file in table.lookup(batch_df).inputFiles()}
    backups = {
        file: file.read_bytes()
        for file in Path(table.path).glob("*/*/part-*")
        if file.parent.name != bucket
    }
    # Temporarily corrupt the other buckets' files so that any attempt to read them fails.
    for file in backups:
        file.write_bytes(b"not Parquet")
    for _ in range(4):
        table.add(batch_df)
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(backups) == 4 and {
        folder.name for folder in Path(table.path).glob("*-changes/bucket=*")
    } == {bucket}
    assert len(table.lookup(batch_df).inputFiles()) == 2
    assert dict(as_tuples(table.read())) == dict.fromkeys(range(200), 0) | {7: 4}
