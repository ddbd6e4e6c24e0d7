"""Tests for merging changes when the keys exceed the broadcast threshold."""

from shelfcast.functions import sizes
from shelfcast.operators import key_filter
from shelfcast.sources.merged import Layout, MergedTables
from tests.support import rows_of, make_df

SCHEMA = "key bigint, n bigint"


def test_unchanged_rows_are_not_reaggregated(spark, tmp_path, monkeypatch):
    aggregated_row_counts = []
    original_fold = Layout.fold
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        Layout,
        "fold",
        lambda *args: aggregated_row_counts.append(args[1].count())
        or original_fold(*args),
    )
    tables = MergedTables(spark, str(tmp_path))
    initial_df = spark.range(2000).selectExpr("nullif(id, 9) AS key", "0L AS n")
    tables.declare("sums", Layout(SCHEMA, ["key"]), initial_df)
    tables.commit(sums=make_df(spark, [(None, 1), (7, 2), (5000, 3)], SCHEMA))
    merged_rows = rows_of(tables.read("sums"))
    assert len(merged_rows) == 2001 and aggregated_row_counts == [5]
    assert [row for row in merged_rows if row[1]] == [(None, 1), (7, 2), (5000, 3)]


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(key_filter, "MAX_WORDS", 4)
    keys_df = spark.range(0, 500, 5).selectExpr("int(id) AS id")
    excluded, candidates = map(
        rows_of, key_filter.split_by_bloom_filter(spark.range(500), keys_df)
    )
    assert excluded and all(key % 5 for (key,) in excluded)
    assert sorted(excluded + candidates) == [(key,) for key in range(500)]
