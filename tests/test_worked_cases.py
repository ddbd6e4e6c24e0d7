"""Tests for forecasting methods and metrics against hand-computed results and invariants."""

from math import sqrt

import numpy as np
import pytest

from shelfcast.models.baselines import croston_baseline, smoothing_baseline
from shelfcast.operators import blending, reconciliation, scaled_errors
from shelfcast.operators.demand import demand_classes
from shelfcast.operators.intervals import conformal_intervals
from shelfcast.operators.pricing import price_elasticity
from shelfcast.operators.stockouts import stockout_spells
from tests.support import (
    make_forecast_df,
    make_raw_inputs,
    rows_of,
    make_series_keys,
    make_wide_sales_df,
)

A = make_series_keys("s", "a")
B = make_series_keys("s", "b", "D2")
C = make_series_keys("t", "c")


def medians(spark, rows: list[tuple]):
    """Build a forecast DataFrame from (series keys, day, actual, median) tuples."""
    return make_forecast_df(
        spark,
        [
            (*keys, day, actual, 0.0, float(median), 9.0)
            for keys, day, actual, median in rows
        ],
    )


def collect_column(df, column: str) -> list:
    """Return a column's values ordered by series and day."""
    return [value for *_, value in rows_of(df, "id", "d_num", column)]


def test_rmsse_scales_by_daily_differences_since_first_sale(spark):
    # Of the pairs (2, 4), (4, null), (null, 1) and (1, 5), only the two without nulls count.
    # Forecast days 7 and 8 are excluded from the scale.
    wide_df = make_wide_sales_df(spark, {A: [0, 2, 4, None, 1, 5, 99, 0], B: [3] * 8})
    forecast_df = medians(
        spark, [(A, 7, 5, 4), (A, 8, 0, 7), (B, 7, 3, 1), (B, 8, None, 1)]
    )
    assert rows_of(scaled_errors.rmsse_by_series(forecast_df, wide_df)) == [
        ("a_s", 2, 5.0, 10.0, pytest.approx(5 / sqrt(10))),
        ("b_s", 1, 2.0, 0.0, None),
    ]


def test_wrmsse_weights_each_entity_by_its_revenue(spark):
    # A has scale 4, error 2 and revenue 5; B has scale 1, error -3 and revenue 15. The aggregate
    # series is 3, 4, 3 with error -1.
    raw = make_raw_inputs(
        spark, {A: [1, 3, 1, 0], B: [2, 1, 2, 0]}, {A: [1.0], B: [3.0]}
    )
    scores_df = scaled_errors.wrmsse_by_level(
        medians(spark, [(A, 4, 3, 1), (B, 4, 0, 3)]), *raw
    )
    expected = [
        ("Department", 2, 2.5),
        ("Series", 2, 2.5),
        ("Store", 1, 1.0),
        ("Total", 1, 1.0),
    ]
    assert rows_of(scores_df) == expected


def test_conformal_bounds_shift_by_extreme_residuals_without_leakage(spark):
    # With 28 calibration rows, k is 1. Sales run from 1 to 14 against bounds of 0 and 9.
    calibration_rows = [(keys, day, day, 4) for keys in (A, B) for day in range(1, 15)]
    for holdout_sales, covered in ((14, True), (500, False), (None, None)):
        intervals_df = conformal_intervals(
            medians(
                spark, [*calibration_rows, (A, 15, holdout_sales, 4), (C, 15, 9, 4)]
            )
        )
        assert rows_of(intervals_df, "id", "low_bound", "high_bound", "covered") == [
            ("a_s", 1.0, 14.0, covered),
            ("c_t", 0.0, 9.0, True),
        ]


def test_top_down_allocates_by_recent_sales_with_equal_split_fallback(spark):
    new_series = make_series_keys("t", "d")
    wide_df = make_wide_sales_df(spark, {A: [2, 1, 50], B: [1, None, 0], C: [0, 0, 7]})
    forecast_df = medians(
        spark, [(A, 3, 0, 1), (B, 3, 0, 7), (C, 3, 0, 5), (new_series, 3, 0, 1)]
    )
    assert collect_column(
        reconciliation.reconcile_top_down(forecast_df, wide_df), "forecast"
    ) == [6, 2, 3, 3]


def test_proportional_scaling_preserves_ratios_and_matches_store_totals(spark):
    sibling_series = make_series_keys("s", "b")
    wide_df = make_wide_sales_df(
        spark, {A: [5] + [0] * 28, sibling_series: [3] + [0] * 28}
    )
    for base_medians, expected in (((1, 3), [2, 6]), ((-4, 0.07), [1, 7])):
        forecast_df = medians(
            spark,
            [(A, 29, 0, base_medians[0]), (sibling_series, 29, 0, base_medians[1])],
        )
        reconciled_df = reconciliation.reconcile_proportional(forecast_df, wide_df)
        assert collect_column(reconciled_df, "forecast") == pytest.approx(expected)


def test_least_squares_averages_single_series_with_its_two_aggregates(spark):
    wide_df = make_wide_sales_df(spark, {A: [7] + [0] * 28})
    reconciled_df = reconciliation.reconcile_least_squares(
        medians(spark, [(A, 29, 0, 1)]), wide_df
    )
    assert collect_column(reconciled_df, "forecast") == pytest.approx([(1 + 7 + 7) / 3])


def test_least_squares_leaves_coherent_forecasts_unchanged(spark):
    series = [make_series_keys(store, dept, dept) for dept in "ab" for store in "st"]
    wide_df = make_wide_sales_df(spark, dict.fromkeys(series, [5] + [0] * 28))
    forecast_df = medians(
        spark, [(keys, 29, 0, median) for keys, median in zip(series, (7, 3, 3, 7))]
    )
    reconciled_df = reconciliation.reconcile_least_squares(forecast_df, wide_df)
    assert collect_column(reconciled_df, "forecast") == pytest.approx([7, 3, 3, 7])


def test_temporal_reconciliation_matches_weighted_least_squares(spark):
    rng = np.random.default_rng(0)
    sales = rng.poisson(4, 56)
    daily_forecasts = 5 * rng.random(28)
    forecast_df = medians(
        spark, [(A, 57 + k, 0, value) for k, value in enumerate(daily_forecasts)]
    )
    summing_matrix = np.vstack([np.eye(28), np.eye(4).repeat(7, axis=1), np.ones(28)])
    base_forecasts = np.concatenate(
        [daily_forecasts, sales[28:].reshape(4, 7).sum(axis=1), [28 * sales.mean()]]
    )
    weighted_transpose = summing_matrix.T / summing_matrix.sum(axis=1)
    reconciled_df = blending.reconcile_temporal(
        forecast_df, make_wide_sales_df(spark, {A: sales.tolist()})
    )
    expected = np.linalg.solve(
        weighted_transpose @ summing_matrix, weighted_transpose @ base_forecasts
    )
    assert collect_column(reconciled_df, "forecast") == pytest.approx(expected)


def test_blending_recovers_true_weight(spark):
    forecast_df = medians(
        spark, [(A, day, 4 if day < 71 else 99, 10) for day in range(57, 72)]
    )
    blended_df = blending.blend_forecasts(
        forecast_df, make_wide_sales_df(spark, {A: [2] * 56})
    )
    assert rows_of(blended_df, "d_num", "weight", "forecast") == [(71, 0.25, 4.0)]


def test_croston_smooths_demand_sizes_and_intervals(spark):
    wide_df = make_wide_sales_df(
        spark, {A: [0, 10, None, 0, 20, 0, 9, None], B: [0] * 7 + [1]}
    )
    expected_forecast = 11 / 1.2
    (row,) = rows_of(croston_baseline(wide_df, horizon=2))
    assert row == pytest.approx(
        ("a_s", 2, 11, 1.2, expected_forecast, expected_forecast - 9)
    )


def test_smoothing_selects_lowest_error_alpha_and_smallest_on_ties(spark):
    wide_df = make_wide_sales_df(spark, {A: [0, 2, None, 6, 6, 8], B: [3] * 6})
    assert rows_of(smoothing_baseline(wide_df, horizon=1)) == [
        ("a_s", 0.5, 16.0 + 4.0, 5.0, 3.0),
        pytest.approx(("b_s", 0.05, 0, 3, 0)),
    ]


def test_stockouts_are_zero_sales_runs_of_at_least_a_week_after_first_sale(spark):
    sales = [*[0] * 7, 16, *[0] * 7, None, *[0] * 6, 6, *[0] * 8, 1, *[0] * 7]
    assert rows_of(
        stockout_spells(make_wide_sales_df(spark, {A: sales})).drop("id")
    ) == [
        (9, 15, 7, 2.0, 14.0, "missing"),
        (24, 31, 8, 1.0, 8.0, "sale"),
        pytest.approx((33, 39, 7, 23 / 27, 7 * 23 / 27, "end")),
    ]


def test_demand_class_thresholds_are_inclusive_lower_bounds(spark):
    # Sales on 25 of 33 days give an ADI of 1.32; demand sizes of 3 and 17 give a CV^2 of 0.49.
    sales_by_class = {
        "smooth": [1] * 25 + [0] * 7 + [None],
        "intermittent": [1] * 25 + [0] * 8,
        "erratic": [0] * 31 + [3, 17],
        "lumpy": [3, 17] + [0] * 31,
        "never_sold": [0] * 33,
    }
    wide_df = make_wide_sales_df(
        spark,
        {make_series_keys("s", name): sales for name, sales in sales_by_class.items()},
    )
    rows = rows_of(demand_classes(wide_df), "id", "demand_class")
    assert dict(rows) == {f"{name}_s": name for name in sales_by_class}


def test_elasticity_is_within_series_slope_regardless_of_price_level(spark):
    # Doubling the price cuts units by 75% in both a low-priced and a high-priced, high-volume series.
    sales = {A: [4] * 7 + [1] * 7, C: [40] * 7 + [10] * 7, B: [5] * 7 + [1] * 7}
    raw = make_raw_inputs(
        spark, sales, {A: [1.0, 2.0], C: [300.0, 600.0], B: [2.0, 2.0]}
    )
    assert rows_of(price_elasticity(*raw)) == [("D1", 2, 4, pytest.approx(-2))]
