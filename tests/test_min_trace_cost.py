"""Tests that MinT stores historical residuals once per series, regardless of forecast horizon."""

from shelfcast.operators import min_trace
from tests.support import make_forecast_df, make_series_keys, make_wide_sales_df


def test_residuals_are_not_duplicated_per_forecast_day(spark, monkeypatch):
    row_counts = []
    original_constraints = min_trace._constraints
    monkeypatch.setattr(
        min_trace,
        "_constraints",
        lambda *args: row_counts.append(args[0].count()) or original_constraints(*args),
    )
    sales = {
        make_series_keys("s", "a"): [1, 2, 0] * 20,
        make_series_keys("s", "b"): [4, 0] * 30,
    }
    rows = [(*keys, day, 1, 0.0, 1.0, 2.0) for keys in sales for day in (61, 62, 63)]
    reconciled_df = min_trace.reconcile_min_trace(
        make_forecast_df(spark, rows), make_wide_sales_df(spark, sales)
    )
    assert (
        row_counts == [2]
        and reconciled_df.filter("level = 'Item' AND forecast IS NOT NULL").count() == 6
    )
