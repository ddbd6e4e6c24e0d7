"""Tests for file and table I/O: round trips, error handling and interrupted writes."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from shelfcast.sources import csv, merged, scratch, storage
from shelfcast.sources.merged import Layout, MergedTables, StagedBatch
from shelfcast.sources.parquet import read_table, write_table
from tests.support import (
    Stopped,
    assert_same_rows,
    list_checkpoint_folders,
    get_physical_plan,
    rows_of,
    stop,
    make_df,
)

DAY_SCHEMA = "d_num int, version int"


@pytest.fixture
def days(spark, tmp_path):
    initial_df = make_df(spark, [(1, 0), (2, 0), (40, 0)], DAY_SCHEMA)
    tables = MergedTables(spark, str(tmp_path))
    tables.declare("counts", Layout("d_num int, n bigint", ["d_num"]))
    tables.declare("days", Layout(DAY_SCHEMA, ["d_num"], ["version"]), initial_df)
    return tables


def test_csv_round_trip_preserves_special_characters(spark, odd_raw, tmp_path):
    csv.write_csv(odd_raw.wide, str(tmp_path))
    reloaded_df = csv.read_csv(
        spark, str(tmp_path), odd_raw.wide.schema, multiline=True
    )
    assert_same_rows(reloaded_df, odd_raw.wide)


def test_csv_types_are_inferred_and_empty_fields_are_null(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,units,price\n,,NaN\nx,2,1.5\n")
    assert rows_of(csv.read_csv(spark, str(tmp_path))) == [
        (None, None, None),
        ("x", 2, 1.5),
    ]


@pytest.mark.parametrize("text", ["a,b\n1,two\n", "b,a\n1,2\n"])
def test_csv_schema_mismatch_raises(spark, tmp_path, text):
    (tmp_path / "a.csv").write_text(text)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        csv.read_csv(spark, str(tmp_path), "a int, b int").collect()


def test_raw_inputs_allow_reordered_mixed_case_and_extra_columns(spark, tmp_path):
    (tmp_path / csv.SALES_FILE).write_text("d_1,id\n3,007\n")
    (tmp_path / csv.CALENDAR_FILE).write_text("snap_CA,d,rain\n1,d_1,0.5\n")
    (tmp_path / csv.PRICES_FILE).write_text("sell_price,item_id\n2,007\n")
    raw = csv.read_raw_inputs(spark, str(tmp_path))
    assert list(map(rows_of, raw)) == [[(3, "007")], [(1, "d_1", 0.5)], [(2.0, "007")]]


def test_write_overwrites_existing_table_and_nan_reads_as_null(spark, tmp_path):
    write_table(spark.range(9), str(tmp_path))
    write_table(spark.sql("SELECT double('NaN') AS price"), str(tmp_path))
    assert rows_of(read_table(spark, str(tmp_path))) == [(None,)]


def test_commits_preserve_existing_files_and_reader_snapshots(spark, days):
    snapshot_df = days.read("days")
    for version in (1, 3, 2):
        days.commit(days=make_df(spark, [(2, version), (90, version)], DAY_SCHEMA))
    assert set(snapshot_df.inputFiles()) < set(days.read("days").inputFiles())
    days.compact()
    assert rows_of(read_table(spark, days.path)) == [(1, 0), (2, 3), (40, 0), (90, 3)]
    assert rows_of(snapshot_df) == [(1, 0), (2, 0), (40, 0)]


def test_empty_batch_leaves_tables_unchanged(spark, days):
    empty_batch = StagedBatch(make_df(spark, [], DAY_SCHEMA), ["d_num"])
    days.commit(days=empty_batch.rows)
    assert (
        rows_of(days.look_up("days", empty_batch)) == rows_of(days.read("counts")) == []
    )
    assert rows_of(days.read("days")) == [(1, 0), (2, 0), (40, 0)]


@pytest.mark.parametrize(
    "listed, pushed", [(9, "In(d_num"), (0, "LessThanOrEqual(d_num,7)")]
)
def test_batch_key_filter_is_pushed_down_to_scan(
    spark, days, monkeypatch, listed, pushed
):
    monkeypatch.setattr(merged, "MAX_LISTED_KEYS", listed)
    matched_df = days.look_up(
        "days", StagedBatch(make_df(spark, [(1, 5), (7, 5)], DAY_SCHEMA), ["d_num"])
    )
    assert pushed in get_physical_plan(matched_df) and rows_of(matched_df) == [(1, 0)]


def test_small_folders_are_compacted_without_rewriting_large_folder(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(merged, "MAX_FOLDERS", 3)
    tables = MergedTables(spark, str(tmp_path))
    schema = "key bigint, n bigint"
    tables.declare(
        "sums", Layout(schema, ["key"]), spark.range(9000).selectExpr("id key", "id n")
    )
    (large_folder,) = tables.folders_in_force()
    for _ in range(5):
        tables.commit(sums=make_df(spark, [(7, 1)], schema))
    assert (
        tables.folders_in_force()[0] == large_folder
        and len(tables.folders_in_force()) <= 3
    )
    assert rows_of(tables.read("sums").filter("key != n")) == [(7, 12)]


def test_retention_cleanup_removes_only_folders_from_current_writer(
    spark, days, monkeypatch
):
    monkeypatch.setattr(merged, "RETENTION_SECONDS", 0)
    reopened = MergedTables(spark, days.path)
    reopened.commit(days=make_df(spark, [(2, 1)], DAY_SCHEMA))
    empty_base_folder, existing_folder, new_folder = map(
        Path, reopened.folders_in_force()
    )
    reopened.compact()
    assert (
        empty_base_folder.exists()
        and existing_folder.exists()
        and not new_folder.exists()
    )


def test_merge_failure_before_commit_leaves_tables_unchanged(spark, days, monkeypatch):
    counts_df = make_df(spark, [(1, 5)], "d_num int, n bigint")
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_note", stop)
        days.commit(
            days=make_df(spark, [(1, 7), (40, 7)], DAY_SCHEMA), counts=counts_df
        )
    days.commit(days=make_df(spark, [(2, 1)], DAY_SCHEMA), counts=counts_df)
    assert rows_of(days.read("days")) == [(1, 0), (2, 1), (40, 0)]
    assert rows_of(days.read("counts")) == [(1, 5)]


def test_truncated_commit_marker_falls_back_to_previous_version(spark, days, tmp_path):
    days.commit(days=make_df(spark, [(1, 1)], DAY_SCHEMA))
    markers = tmp_path.glob("_last_batch_*")
    latest_marker = max(
        markers, key=lambda path: json.loads(path.read_text())["batch_id"]
    )
    storage.write_bytes(days.spark, str(latest_marker), latest_marker.read_bytes()[:-5])
    assert rows_of(days.read("days")) == [(1, 0), (2, 0), (40, 0)]


def test_each_batch_is_a_standard_parquet_partition(spark, days):
    days.commit(days=make_df(spark, [(2, 1)], DAY_SCHEMA))
    stored_df = spark.read.parquet(f"{days.path}/_data/days").filter("d_num = 2")
    assert rows_of(stored_df, "batch_id", "version") == [(1, 0), (2, 1)]


def test_commit_marker_excludes_schema_and_does_not_grow_with_batches(
    spark, days, tmp_path
):
    def commit_twice_and_read_markers() -> str:
        for version in (1, 2):
            days.commit(days=make_df(spark, [(2, version)], DAY_SCHEMA))
        return "".join(
            path.read_text() for path in tmp_path.glob("_*") if path.is_file()
        )

    earlier = commit_twice_and_read_markers()
    later = commit_twice_and_read_markers()
    assert "d_num" not in later and len(later) == len(earlier) > 0


def test_uncommitted_batch_is_ignored_after_restart(spark, days, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(storage, "write_note", stop)
        days.commit(counts=make_df(spark, [(1, 5)], "d_num int, n bigint"))
    reopened = MergedTables(spark, days.path)
    reopened.commit(days=make_df(spark, [(2, 1)], DAY_SCHEMA))
    assert rows_of(reopened.read("counts")) == []
    reopened.compact()
    assert rows_of(reopened.read("counts")) == []
    assert rows_of(read_table(spark, days.path)) == [(1, 0), (2, 1), (40, 0)]


def test_manifest_based_tables_are_not_silently_reinitialized(spark, tmp_path):
    (tmp_path / "_manifest_1").write_text("{}")
    with pytest.raises(ValueError, match="new folder"):
        MergedTables(spark, str(tmp_path)).declare(
            "days", Layout(DAY_SCHEMA, ["d_num"], ["version"])
        )


def test_checkpoints_are_deleted_when_owning_context_exits(spark):
    initial_folders = list_checkpoint_folders(spark)
    with scratch.Checkpoints():
        with scratch.Checkpoints() as inner_scope:
            retained_df = scratch.materialize(
                scratch.materialize(spark.range(3)).filter("id > 0")
            )
            inner_scope.retain_only(retained_df)
        assert (
            retained_df.count() == 2
            and len(list_checkpoint_folders(spark) - initial_folders) == 1
        )
    assert list_checkpoint_folders(spark) <= initial_folders


def test_scratch_folder_is_created_under_shared_folder(spark):
    shared_folder = Path(spark.conf.get(scratch.CHECKPOINT_SETTING))
    assert Path(scratch.create_scratch_folder(spark, "test")).parent == shared_folder


def test_cluster_requires_configured_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
