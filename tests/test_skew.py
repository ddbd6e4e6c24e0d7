"""Tests for data skew (a hot key with a third of the rows) and lookups too large to broadcast."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelfcast.functions import sizes
from shelfcast.operators.joins import Lookup, join_lookup, salted_join
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.plans import (
    featuring,
    featuring_sql,
    preparing,
    preparing_sql,
    updating,
    updating_sql,
)
from tests.support import assert_same_rows, count_plan_operators, run_sql, make_df

N_ROWS = 6000


@pytest.fixture
def crowded(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 50 > 1 THEN id % 50 END AS key"
    return spark.range(N_ROWS).selectExpr("id", key_expr, "hash(id) % 7 AS value")


@pytest.fixture
def names(spark):
    return spark.range(40).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.fixture
def no_broadcasts(monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(crowded, names, how):
    assert_same_rows(
        salted_join(crowded, names, ["key"], how), crowded.join(names, "key", how)
    )


def test_salted_join_spreads_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 30)
    skewed_df = session.range(N_ROWS).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = salted_join(skewed_df, session.range(N_ROWS).toDF("key"), ["key"])
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 6


def test_small_lookup_is_broadcast(crowded, names):
    assert count_plan_operators(join_lookup(crowded, names, ["key"]), "Exchange") == 0


def test_large_lookup_is_shuffled(crowded, names, no_broadcasts):
    assert (
        count_plan_operators(join_lookup(crowded, names, ["key"]), "SortMergeJoin") == 1
    )


def test_lookup_size_includes_strings_and_arrays(spark):
    lookup_df = make_df(
        spark, [("x" * 5000, [0.5] * 1000), (None, None)], "a string, b array<double>"
    )
    assert Lookup.of(lookup_df).n_bytes >= 5000 + 8 * 1000


def test_left_join_with_empty_lookup_keeps_all_rows(crowded, names):
    empty_df = names.filter("name = 'nobody'").groupBy("key").count()
    assert join_lookup(crowded, empty_df, ["key"], "left").count() == N_ROWS


@pytest.mark.parametrize("by", [["key"], []])
def test_row_numbers_match_window_function(crowded, by):
    window = Window.partitionBy(*by)
    expected_df = crowded.withColumns(
        {
            "row_no": F.row_number().over(window.orderBy("value", "id")).cast("bigint"),
            "group_size": F.count("*").over(window),
        }
    )
    assert_same_rows(add_row_numbers(crowded, by, ["value", "id"]), expected_df)


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(N_ROWS).selectExpr("id", "id % 2 AS parity")
    assert (
        add_row_numbers(df, ["parity"], ["id"]).filter("row_no = id DIV 2 + 1").count()
        == N_ROWS
    )


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (featuring.hierarchy_lag_features, featuring_sql.HIERARCHY_LAG_FEATURES),
        (preparing.ingest_sales_csv, preparing_sql.INGEST_SALES_CSV),
        (updating.sales_as_first_known, updating_sql.SALES_AS_FIRST_KNOWN),
        (updating.upsert_prices, updating_sql.UPSERT_PRICES),
    ],
    ids=["group features", "deliveries", "reports", "merges"],
)
def test_results_are_the_same_without_broadcasts(
    spark, odd_folder, no_broadcasts, query, sql
):
    assert_same_rows(query(spark, odd_folder), run_sql(odd_folder, sql))
