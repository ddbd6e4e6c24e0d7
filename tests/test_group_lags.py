"""Tests for hierarchy lag features aggregated from packed series."""

import re

from shelfcast.operators import groups
from tests.support import (
    get_physical_plan,
    rows_of,
    make_series_keys,
    make_wide_sales_df,
)


def test_group_aggregates_do_not_shuffle_daily_rows(spark, monkeypatch):
    plans, original_join = [], groups.join_lookup
    monkeypatch.setattr(
        groups,
        "join_lookup",
        lambda *args: plans.append(get_physical_plan(args[1])) or original_join(*args),
    )
    sales = {
        make_series_keys("s1", "a"): [1, None, 0, 9],
        make_series_keys("s2", "a"): [2, None, 4, 9],
        make_series_keys("s1", "b"): [3, 5, 0, 9],
    }
    result_df = groups.hierarchy_lag_features(make_wide_sales_df(spark, sales), lag=1)
    assert rows_of(result_df.filter("id = 'a_s1'").drop("id")) == [
        (2, 1.0, 1.5, 2.0, 0.25),
        (3, None, None, 5.0, None),
        (4, 0.0, 2.0, 0.0, None),
    ]
    shuffle_inputs = re.findall(
        r"^\(\d+\) Exchange\nInput.*$", "\n".join(plans), re.MULTILINE
    )
    assert shuffle_inputs and not any("d_num#" in columns for columns in shuffle_inputs)


def test_history_shorter_than_lag_returns_no_rows(spark):
    wide_df = make_wide_sales_df(spark, {make_series_keys("s", "a"): [1, 2]})
    assert groups.hierarchy_lag_features(wide_df).collect() == []
