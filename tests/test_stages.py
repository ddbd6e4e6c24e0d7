"""Tests for pipeline stage outputs and the command-line interface."""

from pathlib import Path

import pytest

from shelfcast import cli
from shelfcast.jobs import ingestion
from shelfcast.plans import scoring_sql
from shelfcast.sources import csv
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.tables import load
from tests.support import assert_same_rows, rows_of, run_sql, stop


@pytest.fixture(scope="module")
def csv_folder(odd_raw, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("raw")
    for df, file_name in zip(
        odd_raw, (csv.SALES_FILE, csv.CALENDAR_FILE, csv.PRICES_FILE)
    ):
        csv.write_csv(df, f"{folder}/{file_name}")
    return str(folder)


def list_parquet_files(folder) -> set[Path]:
    return set(Path(folder).rglob("*.parquet"))


def test_rejected_lines_are_quarantined_with_reason(spark, odd_folder, tmp_path):
    ingestion.ingest_sales(load(spark, odd_folder, "sales_csv_lines"), str(tmp_path))
    assert rows_of(read_table(spark, f"{tmp_path}/rejected").drop("line")) == [
        ("a.csv", 5, "wrong number of fields"),
        ("a.csv", 6, "bad cell"),
        ("a.csv", 7, "wrong number of fields"),
        ("a.csv", 8, "wrong number of fields"),
        ("a.csv", 9, "empty key"),
        *(("a.csv", line_no, "bad cell") for line_no in (10, 11, 12)),
        *(("c.csv", line_no, "header lacks a column") for line_no in (1, 2)),
        *(("d.csv", line_no, "header repeats a column") for line_no in (1, 2)),
        ("e.csv", 2, "no header"),
    ]


def test_cli_writes_named_query_result(spark, odd_folder, tmp_path):
    cli.main(["query", "pinball_loss", odd_folder, "--output", str(tmp_path)])
    expected = run_sql(odd_folder, scoring_sql.PINBALL_LOSS)
    assert_same_rows(read_table(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([command, "--help"])
    assert f"usage: shelfcast {command}" in capsys.readouterr().out
