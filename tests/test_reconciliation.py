"""Tests for reconciliation methods with no SQL equivalent, against formulas and known cases."""

from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfcast.operators.distributions import reconcile_distributions
from shelfcast.operators.min_trace import VARIANCE_FLOOR, reconcile_min_trace
from shelfcast.plans import reconciling
from shelfcast.plans.inputs_sql import RECONCILED_CTE
from shelfcast.schema import QUANTILE_COLUMNS, QUANTILES
from shelfcast.sources.tables import load
from tests.odd_tables import FORECAST_DAYS
from tests.support import (
    EDGE_CASES,
    assert_same_rows,
    data_folder,
    make_forecast_df,
    rows_of,
    run_sql,
    make_series_keys,
    make_wide_sales_df,
)

START = 170


def pairwise_shrinkage(residuals: np.ndarray) -> float:
    residuals = residuals[residuals.any(axis=1)]
    scaled = residuals / np.sqrt(np.square(residuals).mean(axis=1, keepdims=True))
    products = (scaled[:, None] * scaled[None])[~np.eye(len(residuals), dtype=bool)]
    correlation_variance = products.var(axis=1, ddof=1).sum() / residuals.shape[1]
    return min(1.0, correlation_variance / np.square(products.mean(axis=1)).sum())


def test_min_trace_matches_dense_formula(spark):
    rng = np.random.default_rng(3)
    series_keys = [
        make_series_keys(f"s{k % 3}", f"i{k}", f"d{k % 2}") for k in range(9)
    ]
    sales = rng.poisson(rng.gamma(2, size=(9, 1)) * rng.gamma(3, size=START + 1))
    medians = rng.random(9) * 9
    history_days = np.arange(START - 14, START)
    sales[0] = medians[0] = 0
    # On the second day, one store and one department have no rows.
    items_by_day = {START: list(range(9)), START + 1: [0, 4, 6]}
    rows = [
        (*series_keys[k], day, sales[k, day - 1], 0.0, medians[k], 9.0)
        for day in [*history_days, *items_by_day]
        for k in items_by_day.get(day, range(9))
    ]
    wide_df = make_wide_sales_df(spark, dict(zip(series_keys, sales.tolist())))
    forecasts_df = make_forecast_df(spark, rows)
    reconciled_df = reconcile_min_trace(
        forecasts_df.where(f"d_num >= {START}"), wide_df, forecasts_df
    )

    def compute_weekday_baseline(days) -> np.ndarray:
        return np.mean([sales[:, days - lag - 1] for lag in (28, 35, 42, 49)], axis=0)

    item_residuals = sales[:, history_days - 1] - medians[:, None]
    baseline_residuals = sales[:, history_days - 1] - compute_weekday_baseline(
        history_days
    )
    shrinkage = pairwise_shrinkage(item_residuals)
    expected = {}
    assert 0.01 < shrinkage < 1
    for day, items in items_by_day.items():
        groups = sorted(
            {series_keys[k][key_index] for k in items for key_index in (2, 4)}
        )
        membership = np.array(
            [[group in series_keys[k] for k in items] for group in groups], float
        )
        summing_matrix = np.vstack([np.eye(len(items)), membership])
        residuals = np.vstack(
            [item_residuals[items], membership @ baseline_residuals[items]]
        )
        sample_cov = residuals @ residuals.T / len(history_days)
        shrunk_cov = (
            shrinkage * np.diag(sample_cov.diagonal() + VARIANCE_FLOOR)
            + (1 - shrinkage) * sample_cov
        )
        base_forecasts = np.concatenate(
            [medians[items], membership @ compute_weekday_baseline(day)[items]]
        )
        weights = summing_matrix.T @ np.linalg.inv(shrunk_cov)
        coherent = summing_matrix @ np.linalg.solve(
            weights @ summing_matrix, weights @ base_forecasts
        )
        entities = [*(series_keys[k][1] for k in items), *groups]
        expected |= {(entity, day): value for entity, value in zip(entities, coherent)}
    actual = {(row.entity, row.d_num): row.forecast for row in reconciled_df.collect()}
    assert actual == pytest.approx(expected, abs=1e-8)


def test_min_trace_has_no_target_leakage(spark, odd_folder, odd_raw):
    forecasts_df = load(spark, odd_folder, "base_forecasts")
    perturbed_sales_df = odd_raw.wide.withColumns(
        {f"d_{day}": F.lit(77) for day in FORECAST_DAYS}
    )
    reconciled_df = reconcile_min_trace(
        forecasts_df.withColumn("sales", F.lit(77)), perturbed_sales_df
    )
    assert_same_rows(reconciled_df, reconcile_min_trace(forecasts_df, odd_raw.wide))
    adjusted_days_df = reconciled_df.where(
        "level = 'Item' AND forecast != base_forecast"
    ).select("d_num")
    assert rows_of(adjusted_days_df.distinct()) == list(zip(FORECAST_DAYS))


def test_min_trace_handles_more_than_1000_departments(spark):
    series_keys = [make_series_keys(f"s{k % 2}", f"i{k}", f"d{k}") for k in range(1100)]
    sales_matrix = np.random.default_rng(6).poisson(3, (1100, 60)).tolist()
    forecasts_df = make_forecast_df(
        spark, [(*keys, 61, 0, 0.0, 1.0, 9.0) for keys in series_keys]
    )
    reconciled_pdf = reconcile_min_trace(
        forecasts_df, make_wide_sales_df(spark, dict(zip(series_keys, sales_matrix)))
    ).toPandas()
    assert (
        len(reconciled_pdf) == 2202
        and 1 < reconciled_pdf.query("level == 'Item'").forecast.mean() < 3
    )


@pytest.mark.result_of(reconciling.reconcile_min_trace, EDGE_CASES)
def test_min_trace_preserves_rows_and_is_coherent(result, folder):
    reconciled_pdf = result.to_pandas()
    assert (reconciled_pdf.level == "Item").sum() == len(
        run_sql(folder, "FROM base_forecasts")
    )
    assert np.isfinite(reconciled_pdf.forecast).all()
    totals = reconciled_pdf.pivot_table("forecast", "d_num", "level", "sum")
    assert np.allclose(totals.Item, totals.Store) and np.allclose(
        totals.Item, totals.Department
    )


@pytest.mark.result_of(reconciling.reconcile_min_trace, "sf0.01")
def test_min_trace_reduces_total_squared_error_across_levels(result, folder):
    errors_sql = f"""WITH {RECONCILED_CTE}
        SELECT sum(pow(sales - forecast, 2)) AS after, sum(pow(sales - base_forecast, 2)) AS before
        FROM result r JOIN stacked s USING (level, entity, d_num)
        WHERE r.store_id IS NOT DISTINCT FROM s.store_id"""
    (squared_errors,) = run_sql(folder, errors_sql, result=result).to_pylist()
    assert squared_errors["after"] < 0.9 * squared_errors["before"]


def test_aggregate_interval_width_reflects_series_correlation(spark):
    rng, n_series = np.random.default_rng(4), 25
    shared_sales = rng.normal(100, 10, START)
    sales = {
        make_series_keys("together", f"i{k}"): shared_sales for k in range(n_series)
    }
    sales |= {
        make_series_keys("apart", f"i{k}"): rng.normal(100, 10, START)
        for k in range(n_series)
    }
    wide_df = make_wide_sales_df(
        spark,
        {keys: daily_sales.astype(int).tolist() for keys, daily_sales in sales.items()},
    )
    forecasts_df = make_forecast_df(
        spark, [(*keys, START, 0, 84.0, 100.0, 116.0) for keys in sales]
    )
    totals = (
        reconcile_distributions(forecasts_df, wide_df).toPandas().set_index("entity")
    )
    widths = totals.pred_q95 - totals.pred_q5
    assert widths["together"] == pytest.approx(32 * n_series, rel=0.02)
    assert widths["apart"] == pytest.approx(32 * np.sqrt(n_series), rel=0.2)
    assert totals.pred_q50["apart"] == pytest.approx(100 * n_series, rel=0.01)


@pytest.mark.result_of(reconciling.reconcile_distributions, EDGE_CASES)
def test_aggregate_quantiles_are_ordered_and_non_negative(result, folder):
    totals = result.to_pandas()
    groups_sql = (
        "SELECT 1 FROM base_forecasts GROUP BY d_num, GROUPING SETS (store_id, dept_id)"
    )
    assert len(totals) == len(run_sql(folder, groups_sql))
    assert totals.eval("0 <= pred_q5 <= pred_q50 <= pred_q95").all()


def pinball_losses(pdf, prefix: str) -> np.ndarray:
    residuals = (
        pdf[[f"{prefix}_q{k}" for k in (5, 50, 95)]].rsub(pdf.sales, axis=0).to_numpy()
    )
    return np.maximum(QUANTILES * residuals, QUANTILES * residuals - residuals).mean(
        axis=0
    )


def test_aggregate_quantiles_beat_summed_quantiles_given_true_item_quantiles(spark):
    rng = np.random.default_rng(5)
    n_series = 120
    days = range(START, START + 28)
    shocks = 0.2 * rng.normal(size=days[-1]) + 0.8 * rng.normal(
        size=(n_series, days[-1])
    )
    sales_matrix = np.rint(50 * np.exp(shocks)).astype(int).tolist()
    sales = {
        make_series_keys(f"s{k % 4}", f"i{k}", f"d{k % 3}"): sales_matrix[k]
        for k in range(n_series)
    }
    true_quantiles = [
        50 * np.exp(NormalDist(0, np.hypot(0.2, 0.8)).inv_cdf(alpha))
        for alpha in QUANTILES
    ]
    rows = [
        (*keys, day, sales[keys][day - 1], *true_quantiles)
        for keys in sales
        for day in days
    ]
    totals = reconcile_distributions(
        make_forecast_df(spark, rows), make_wide_sales_df(spark, sales)
    )
    totals = totals.toPandas()
    assert (pinball_losses(totals, "pred") < pinball_losses(totals, "summed")).all()


def assert_calibrated(totals) -> None:
    """Assert coverage is within 0.03 of nominal for tails and 0.07 for medians; ties count half."""
    for column, alpha, tolerance in zip(
        QUANTILE_COLUMNS, QUANTILES, (0.03, 0.07, 0.03)
    ):
        coverage = (np.sign(totals[column] - totals.sales).mean() + 1) / 2
        assert coverage == pytest.approx(alpha, abs=tolerance), column


def test_aggregate_quantiles_are_calibrated_given_true_item_quantiles(spark):
    rng = np.random.default_rng(8)
    n_series = 1000
    days = range(START, START + 28)
    store_shocks = rng.normal(size=(50, days[-1]))[np.arange(n_series) % 50]
    sales_matrix = np.rint(
        50 * np.exp(0.3 * store_shocks + 0.6 * rng.normal(size=store_shocks.shape))
    ).astype(int)
    sales = {
        make_series_keys(f"s{k % 50}", f"i{k}", f"d{k % 25}"): sales_matrix[k].tolist()
        for k in range(n_series)
    }
    true_quantiles = [
        50 * np.exp(NormalDist(0, np.hypot(0.3, 0.6)).inv_cdf(alpha))
        for alpha in QUANTILES
    ]
    rows = [
        (*keys, day, sales[keys][day - 1], *true_quantiles)
        for keys in sales
        for day in days
    ]
    totals = reconcile_distributions(
        make_forecast_df(spark, rows), make_wide_sales_df(spark, sales)
    )
    for _, level_totals in totals.toPandas().groupby("level"):
        assert_calibrated(level_totals)


def test_aggregate_quantiles_are_calibrated_given_earlier_forecast_origins(spark):
    folder = data_folder("sf0.1")
    forecasts_df = load(spark, folder, "calibrated_forecasts")
    wide_df = load(spark, folder, "wide_sales")
    totals = reconcile_distributions(
        forecasts_df.where("origin_day = 392"), wide_df, earlier=forecasts_df
    )
    assert_calibrated(totals.toPandas())


@pytest.mark.result_of(reconciling.reconcile_distributions, "sf0.01")
def test_aggregate_intervals_beat_summed_intervals_on_actual_sales(result):
    # In this dataset, item medians are as high as mean sales, so their sum already approximates the
    # aggregate median well. The median is therefore only checked as part of the overall loss.
    totals = result.to_pandas()
    q5_gain, q50_gain, q95_gain = pinball_losses(totals, "summed") - pinball_losses(
        totals, "pred"
    )
    assert q5_gain > 0 and q95_gain > 0 and q5_gain + q50_gain + q95_gain > 0
    assert 0.85 < totals.sales.between(totals.pred_q5, totals.pred_q95).mean() < 0.95


@pytest.mark.result_of(reconciling.reconcile_distributions, "sf0.1")
def test_aggregate_quantiles_centred_on_historical_medians_are_calibrated(result):
    totals = result.to_pandas()
    assert_calibrated(totals)
    assert (pinball_losses(totals, "pred") < pinball_losses(totals, "summed")).all()
