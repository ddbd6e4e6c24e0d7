"""Tests for the panel, features and holdout split, using small hand-checkable inputs."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfcast.functions.days import day_number
from shelfcast.operators import features, holdout, panel
from shelfcast.operators.categories import encode_categoricals
from shelfcast.operators.narrowing import narrow_types
from shelfcast.operators.series import last_day
from shelfcast.operators.series_features import feature_table, find_last_feature_day
from shelfcast.operators.validation import validate_inputs
from shelfcast.schema import SALES_FEATURES
from tests.odd_tables import N_DAYS
from tests.support import assert_same_rows, rows_of, make_df

MASTER_SCHEMA = "id string, d string, sales int, sell_price double"


@pytest.fixture(scope="module")
def sixty_days(spark):
    sales = {
        "ramp": {day: day for day in range(1, 61)},
        "late": {58: 3},
        "gap": {10: 5, 59: 2},
        "early": {10: 5},
        "never": {},
    }
    rows = [
        (id_, f"d_{n}", sales[id_].get(n, 0), 1.0)
        for id_ in sales
        for n in range(1, 61)
    ]
    return features.build_features(make_df(spark, rows, MASTER_SCHEMA))


def test_features_start_at_first_sale_after_warmup(sixty_days):
    expected_days = {"gap": range(59, 61), "late": range(58, 61), "ramp": range(56, 61)}
    assert rows_of(sixty_days, "id", "d_num") == [
        (id_, day) for id_ in expected_days for day in expected_days[id_]
    ]


def test_rolling_means_use_lagged_sales(sixty_days):
    first_day_df = sixty_days.filter("id = 'ramp' AND d_num = 56")
    assert rows_of(first_day_df, *SALES_FEATURES) == [(28, 21, 25, 14.5)]


@pytest.mark.parametrize(
    ("fill", "changes"),
    [
        (True, [None, None, 0, 0, 0.5, -1, None]),
        (False, [None, None, 0, None, None, -1, None]),
    ],
)
def test_price_change(spark, fill, changes):
    rows = [
        ("a", day, price)
        for day, price in enumerate([None, 2.0, 2.0, None, 3.0, 0.0, 1.0])
    ]
    prices_df = make_df(spark, rows, "id string, d_num int, sell_price double")
    result_df = features.add_price_change(prices_df, fill=fill)
    assert rows_of(result_df, "d_num", "price_change") == list(enumerate(changes))


def test_packed_series_features_match_window_features(odd_raw):
    windowed_df = features.build_features(panel.build_master(*odd_raw, state=None))
    assert_same_rows(feature_table(*odd_raw), windowed_df)


def test_last_feature_day_is_none_when_lagged_sales_are_null(odd_raw):
    assert find_last_feature_day(odd_raw.wide) == N_DAYS
    for days_back in (28, 55):
        null_day_df = odd_raw.wide.withColumn(
            f"d_{N_DAYS - days_back}", F.lit(None).cast("int")
        )
        assert find_last_feature_day(null_day_df) is None


def test_master_table_includes_extra_price_columns(odd_raw):
    prices_df = odd_raw.prices.selectExpr("*", "wm_yr_wk + 1 AS next_week")
    master_df = panel.build_master(odd_raw.wide, odd_raw.calendar, prices_df)
    week_diff_df = master_df.filter("sell_price > 0").selectExpr(
        "next_week - wm_yr_wk AS step"
    )
    assert rows_of(week_diff_df.distinct()) == [(1,)]


def test_unpivot_preserves_zeros_and_nulls_with_special_column_names(spark):
    wide_df = make_df(
        spark, [("a", 0, None), ("b", 2, 3)], "key string, `x.1` int, `y 2` int"
    )
    long_df = panel.unpivot_days(wide_df, ["key"], "day", "units")
    assert long_df.columns == ["key", "day", "units"]
    assert rows_of(long_df) == [
        ("a", "x.1", 0),
        ("a", "y 2", None),
        ("b", "x.1", 2),
        ("b", "y 2", 3),
    ]


def test_panel_sorts_days_numerically(spark):
    days_df = make_df(
        spark, [("b", "d_1"), ("a", "d_10"), ("a", "d_2")], "id string, d string"
    )
    sorted_df = panel.sort_panel(days_df.withColumn("d_num", day_number("d")))
    assert [row.d for row in sorted_df.collect()] == ["d_2", "d_10", "d_1"]


@pytest.mark.parametrize("label", ["d_x", "D_4", "d_04", "", None])
def test_malformed_day_label_raises(spark, label):
    master_df = make_df(spark, [("a", label, 1, 1.0)], MASTER_SCHEMA)
    with pytest.raises(PySparkException, match="malformed day label"):
        features.build_features(master_df).collect()


def test_last_day_rejects_missing_or_malformed_day_columns(odd_raw):
    with pytest.raises(ValueError, match="d_9 missing"):
        last_day(odd_raw.wide.drop("d_9"))
    with pytest.raises(ValueError, match="malformed day label: total"):
        last_day(odd_raw.wide.withColumnRenamed("d_9", "total"))


def test_validation_reports_missing_column(odd_raw):
    with pytest.raises(ValueError, match="price table lacks.*sell_price"):
        validate_inputs(
            odd_raw.wide, odd_raw.calendar, odd_raw.prices.drop("sell_price")
        )


def test_narrow_types_uses_exclusive_type_bounds(spark):
    rows = [
        (0, 0, -128, 0, 0, None, 1.5, "x"),
        (126, 127, 0, 32767, 2**31 - 1, None, 1e39, "y"),
    ]
    schema = (
        "a bigint, b bigint, c bigint, d bigint, e bigint, f int, g double, h string"
    )
    dtypes = [dtype for _, dtype in narrow_types(make_df(spark, rows, schema)).dtypes]
    assert dtypes == [
        "tinyint",
        "smallint",
        "smallint",
        "int",
        "bigint",
        "int",
        "double",
        "string",
    ]


def test_holdout_split_uses_global_cutoff(spark):
    rows = [("long", day) for day in range(1, 101)] + [("short", 5)]
    train_df, holdout_df = holdout.holdout_split(
        make_df(spark, rows, "id string, d_num int")
    )
    assert train_df.count() == 73
    assert rows_of(holdout_df) == [("long", day) for day in range(73, 101)]


def test_split_sizes_handles_empty_input(spark):
    empty_df = make_df(spark, [], "id string, d_num int")
    assert rows_of(holdout.split_sizes(empty_df)) == [(None, 0, 0, 0, 0, 0)]


def test_horizon_exceeding_smallest_lag_raises(sixty_days):
    with pytest.raises(ValueError, match="smallest lag"):
        holdout.split_sizes(sixty_days, horizon=29)


@pytest.mark.parametrize("n_categories", [3, 100])
def test_categorical_encoding_uses_code_point_order_and_preserves_nulls(
    spark, n_categories
):
    names = sorted(["", 'a "b" \\', *(f"é{k}" for k in range(n_categories - 2))])
    rows = [*enumerate(names), (None, None)]
    encoded_df = encode_categoricals(make_df(spark, rows, "expected int, name string"))
    assert rows_of(encoded_df) == [(None, None), *((k, k) for k in range(n_categories))]
