"""Tests for bottom-up reconciliation, the scorecard and the extract, using hand-computed cases."""

import pytest

from shelfcast.functions.metrics import quantile_names
from shelfcast.operators import hierarchy, scoring
from shelfcast.operators.intervals import repair_quantiles
from shelfcast.schema import QUANTILE_COLUMNS
from tests.support import make_forecast_df, rows_of, make_series_keys, make_df


@pytest.fixture(scope="module")
def constant_forecasts(spark):
    rows = [
        (*make_series_keys(store, item, department), day, 2, 1.0, 2.5, 4.0)
        for store in ("s1", "s2")
        for item, department in (("i1", "d1"), ("i2", "d1"), ("i3", "d2"))
        for day in range(1, 29)
    ]
    return make_forecast_df(spark, rows)


def test_zero_baseline_inflates_model_improvement_at_aggregate_levels(
    constant_forecasts,
):
    scores_df = scoring.scorecard(hierarchy.reconcile_bottom_up(constant_forecasts))
    assert rows_of(scores_df) == [
        ("Department", "d1", 28, 2, 4, 2, 100),
        ("Department", "d2", 28, 1, 2, 1, 100),
        *(("Item", item, 42, 0.5, 0, -0.5, 100) for item in ("i1", "i2", "i3")),
        *(("Store", store, 28, 1.5, 3, 1.5, 100) for store in ("s1", "s2")),
    ]


def test_dropping_missing_baselines_gives_zero_baseline_rmse_on_constant_sales(
    constant_forecasts,
):
    reconciled_df = hierarchy.reconcile_bottom_up(
        constant_forecasts, missing_baseline="drop"
    )
    assert reconciled_df.count() == 210
    assert set(rows_of(scoring.scorecard(reconciled_df), "snaive_rmse")) == {(0,)}


def test_invalid_missing_baseline_option_raises(constant_forecasts):
    with pytest.raises(ValueError, match="missing_baseline"):
        hierarchy.reconcile_bottom_up(constant_forecasts, missing_baseline="mean")


def test_intervals_include_their_bounds_unless_crossed_or_missing(spark):
    rows = [(1, 1, 3), (3, 1, 3), (4, 1, 3), (2, 3, 1), (2, None, 3), (None, 1, 3)]
    intervals_df = make_df(spark, rows, "sales int, pred_q5 int, pred_q95 int")
    assert rows_of(scoring.interval_coverage(intervals_df)) == [(40,)]


def test_quantile_repair_is_idempotent(spark):
    crossed_df = make_forecast_df(
        spark, [(*make_series_keys("s", "i"), 1, 0, 2.0, -1.0, 1.0)]
    )
    repaired_twice_df = repair_quantiles(repair_quantiles(crossed_df))
    assert rows_of(repaired_twice_df, *QUANTILE_COLUMNS, "was_crossed") == [
        (0, 1, 2, False)
    ]


def test_quantile_names_round_to_nearest_percent():
    assert list(quantile_names([0.05, 0.29, 0.95])) == [
        "pred_q5",
        "pred_q29",
        "pred_q95",
    ]
    with pytest.raises(ValueError, match="different percents"):
        quantile_names([0.99, 0.994])
