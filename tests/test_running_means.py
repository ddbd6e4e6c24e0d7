"""Tests for rolling means computed from cumulative sums."""

from shelfcast.operators.features import add_rolling_means
from tests.support import get_physical_plan, rows_of, make_df


def compute_two_day_means(spark, values: list, dtype: str):
    rows = [("a", day, value) for day, value in enumerate(values)]
    return add_rolling_means(
        make_df(spark, rows, f"id string, d_num int, x {dtype}"), "x", [2]
    )


def test_integer_columns_avoid_sliding_window_frame(spark):
    means_df = compute_two_day_means(spark, [1, 2, None, 4, 8], "int")
    assert "RowFrame, -1," not in get_physical_plan(means_df)
    actual = rows_of(means_df, "d_num", "rolling_mean_2")
    assert actual == list(enumerate([None, 1.5, None, None, 6.0]))


def test_large_float_does_not_reduce_precision_of_later_means(spark):
    means_df = compute_two_day_means(spark, [1e30, 1.0, 2.0], "double")
    assert rows_of(means_df, "d_num", "rolling_mean_2")[-1] == (2, 1.5)
