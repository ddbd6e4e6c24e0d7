"""Tests for physical plan properties that determine whether jobs scale on a large cluster."""

import re

import pytest

from shelfcast.operators import features, hierarchy, holdout, series
from shelfcast.operators.forecast_history import add_lagged_sales
from shelfcast.operators.panel import build_master, build_master_type_plan
from shelfcast.operators.series_features import feature_table
from shelfcast.plans import inputs, scoring
from tests.support import count_plan_operators, get_physical_plan, make_df


@pytest.fixture
def forecasts(spark, odd_folder):
    return inputs.forecasts(spark, odd_folder)


@pytest.mark.parametrize("build", [build_master, feature_table])
def test_state_filter_is_pushed_down_and_daily_rows_are_not_shuffled(odd_raw, build):
    plan = get_physical_plan(build(*odd_raw, "CA"))
    assert "EqualTo(state_id,CA)" in plan
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput.*$", plan, re.MULTILINE)
    assert shuffle_inputs and not any("sales#" in columns for columns in shuffle_inputs)


def test_feature_windows_share_one_shuffle_and_one_sort(spark):
    schema = "id string, d string, sales int, sell_price double"
    features_df = features.build_features(
        make_df(spark, [("a", "d_1", 1, 1.0)], schema)
    )
    assert [
        count_plan_operators(features_df, operator)
        for operator in ("Exchange", "Sort", "Window")
    ] == [1, 1, 2]


def test_only_small_tables_are_repartitioned_for_parallelism(odd_raw, monkeypatch):
    assert count_plan_operators(series.pack_series(odd_raw.wide), "Exchange") == 1
    monkeypatch.setattr(series, "TASK_BYTES", 100)
    assert count_plan_operators(series.pack_series(odd_raw.wide), "Exchange") == 0


def test_unused_day_columns_are_pruned(forecasts, odd_raw):
    scanned_days = re.findall(
        r"\bd_(\d+):int", get_physical_plan(add_lagged_sales(forecasts, odd_raw.wide))
    )
    assert list(map(int, scanned_days)) == list(range(88, 116))


def test_holdout_cutoff_filter_is_pushed_down(forecasts):
    _, holdout_df = holdout.holdout_split(forecasts, horizon=7)
    assert "GreaterThanOrEqual(d_num,137)" in get_physical_plan(holdout_df)


def test_totals_use_partial_aggregation_before_shuffle(forecasts):
    assert "partial_sum(pred_q50" in get_physical_plan(
        hierarchy.reconcile_bottom_up(forecasts)
    )


def test_items_and_totals_share_one_scan_and_one_baseline_shuffle(forecasts):
    reconciled_df = hierarchy.reconcile_bottom_up(forecasts)
    reconciled_df.collect()
    final_plan = get_physical_plan(reconciled_df).partition("== Initial Plan ==")[0]
    assert final_plan.count("Scan parquet") == final_plan.count("ReusedExchange") == 1


def test_master_types_are_planned_without_unpivoting_or_joining(odd_raw):
    plan = get_physical_plan(build_master_type_plan(*odd_raw))
    assert "inline(" not in plan and "sell_price" not in plan
    assert get_physical_plan(build_master(*odd_raw)).count("inline(") == 1


def test_worst_series_applies_window_group_limit_before_shuffle(spark, odd_folder):
    assert "row_number(), 10, Partial" in get_physical_plan(
        scoring.worst_series(spark, odd_folder)
    )
