"""Tests for the aggregates used in categorical encoding, on synthetic series."""

import pytest
from pyspark.sql import functions as F

from shelfcast.models.encoding import Encoder
from shelfcast.operators import categories
from tests.support import assert_same_rows

N_ROWS = 2000
STRING_COLUMNS = [
    "item_id",
    "dept_id",
    "store_id",
    "weekday",
    "event_name_1",
    "promo.kind",
]


@pytest.fixture
def train(spark):
    return spark.range(N_ROWS).selectExpr(
        "string(id div 200) AS item_id",
        "string(id div 600) AS dept_id",
        "string(id div 100 % 2) AS store_id",
        "string(id % 100 % 7) AS weekday",
        "CASE id % 25 WHEN 0 THEN 'fair' WHEN 1 THEN '' END AS event_name_1",
        "string(nullif(id % 3, 0)) AS `promo.kind`",
        "int(id % 11) AS sales",
    )


def test_each_row_is_aggregated_once_by_series_and_once_by_day(train, monkeypatch):
    input_dfs, group_by = [], type(train).groupBy
    monkeypatch.setattr(
        type(train), "groupBy", lambda *a: input_dfs.append(a[0]) or group_by(*a)
    )
    Encoder.fit(train, STRING_COLUMNS[:-1], "sales")
    assert max(df.count() for df in input_dfs) == 2 * N_ROWS


@pytest.mark.parametrize("by", [[], ["store_id"]])
@pytest.mark.parametrize("columns", [STRING_COLUMNS, ["store_id"], []])
def test_category_sums_match_per_column_aggregation(train, columns, by):
    expected = (
        categories.stack_categories(train, columns, keep=[*by, "sales"])
        .groupBy(*by, "column_name", "category")
        .agg(F.count("*").alias("n_rows"), F.sum("sales").alias("units"))
    )
    assert_same_rows(categories.category_sums(train, columns, "sales", by), expected)
