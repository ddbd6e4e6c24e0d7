"""Tests that each analysis detects effects injected into synthetic data with few false positives."""

import numpy as np
import pyarrow as pa
import pytest

from shelfcast.operators.demand import launch_curves
from shelfcast.operators.drift import feature_drift
from shelfcast.operators.pricing import promotion_lift
from shelfcast.operators.significance import gain_significance
from shelfcast.operators.stockouts import hidden_demand
from tests.support import make_raw_inputs, rows_of, make_series_keys, make_wide_sales_df


def make_single_store_sales(sales_matrix: np.ndarray) -> dict[tuple, list]:
    return {
        make_series_keys("s", str(k)): row
        for k, row in enumerate(sales_matrix.tolist())
    }


def compute_winner_shares(spark, n_days: int, model_noise: float):
    rng = np.random.default_rng(n_days)
    n_rows = 4000 * n_days
    columns = {
        "level": ["Item"] * n_rows,
        "entity": (np.arange(n_rows) // n_days).astype(str),
        "d_num": np.arange(n_rows) % n_days,
        "sales": np.full(n_rows, 20.0),
        "pred_q50": rng.normal(20, model_noise, n_rows),
        "snaive": rng.normal(20, 3, n_rows),
    }
    significance_pdf = gain_significance(
        spark.createDataFrame(pa.table(columns))
    ).toPandas()
    return significance_pdf.winner.value_counts(normalize=True)


@pytest.mark.parametrize("n_days", [14, 21, 100])
def test_gain_significance_false_positive_rate_is_near_five_percent(spark, n_days):
    assert (
        0.03
        <= 1 - compute_winner_shares(spark, n_days, model_noise=3).undecided
        <= 0.07
    )


def test_gain_significance_detects_true_improvement(spark):
    shares = compute_winner_shares(spark, 21, model_noise=1)
    assert shares.model > 0.5 and "baseline" not in shares


@pytest.mark.parametrize("rate", [0.05, 0.2])
def test_slow_moving_items_are_rarely_classified_as_launches(spark, rate):
    sales_matrix = np.random.default_rng(1).poisson(rate, (3000, 300))
    curves_df = launch_curves(
        make_wide_sales_df(spark, make_single_store_sales(sales_matrix))
    )
    assert all(n_series <= 15 for (n_series,) in rows_of(curves_df, "n_series"))


@pytest.mark.parametrize(
    "rate, ramp", [(0.3, [1] * 8), (10, [0.3, 0.5, 0.7, 0.9, 1, 1, 1, 1])]
)
def test_launch_curves_recover_simulated_ramp(spark, rate, ramp):
    rates = rate * np.concatenate(
        [np.zeros(60), ramp[:1], np.repeat(ramp, 7), np.ones(80)]
    )
    sales_matrix = np.random.default_rng(2).poisson(rates, (3000, len(rates)))
    curve = rows_of(
        launch_curves(make_wide_sales_df(spark, make_single_store_sales(sales_matrix))),
        "week_no",
        "vs_settled",
    )
    assert [ratio for _, ratio in curve] == pytest.approx(ramp, abs=0.04)


@pytest.mark.parametrize("first_price", [2.0, 200.0])
def test_promotion_lift_is_robust_to_price_outlier(spark, first_price):
    keys = make_series_keys("s", "a")
    raw = make_raw_inputs(
        spark, {keys: [2] * 63 + [3] * 7}, {keys: [first_price, *[2.0] * 8, 1.6]}
    )
    actual = rows_of(promotion_lift(*raw), "depth", "units_lift", "revenue_lift")
    assert actual == [pytest.approx(("medium", 0.5, 0.2))]


def test_feature_drift_detects_small_and_large_price_shifts(spark):
    rng = np.random.default_rng(3)
    store_factors = {"same": 1, "up": 1.5, "nudged": 1.1, "down": 0.7}
    is_holdout = np.tile(np.arange(5000) >= 4000, len(store_factors))
    row_factors = np.where(is_holdout, np.repeat(list(store_factors.values()), 5000), 1)
    columns = {
        "store_id": np.repeat(list(store_factors), 5000),
        "is_holdout": is_holdout,
        "sell_price": rng.uniform(4.1, 5.1, len(row_factors)) * row_factors,
    }
    drift_df = feature_drift(spark.createDataFrame(pa.table(columns)), ["sell_price"])
    psi = dict(rows_of(drift_df, "store_id", "psi"))
    assert psi.pop("same") < 0.03 and min(psi.values()) > 0.25


def test_hidden_demand_recovers_injected_stockouts_and_lost_sales(spark):
    rng = np.random.default_rng(4)
    demand = rng.poisson(rng.uniform(1.5, 8, (400, 1)), (400, 300))
    starts = rng.integers([30, 170], [130, 270], (400, 2))
    days = np.arange(300)[:, None]
    is_stockout = ((starts[:, None] <= days) & (days < starts[:, None] + 14)).any(
        axis=2
    )
    detected_pdf = hidden_demand(
        make_wide_sales_df(spark, make_single_store_sales(demand * ~is_stockout))
    ).toPandas()
    is_true_positive = is_stockout[
        detected_pdf.id.str.removesuffix("_s").astype(int), detected_pdf.d_num - 1
    ]
    assert (
        is_true_positive.sum() > 0.9 * is_stockout.sum()
        and is_true_positive.mean() > 0.95
    )
    assert detected_pdf.demand.sum() == pytest.approx(
        demand[is_stockout].sum(), rel=0.1
    )


def test_intermittent_demand_is_rarely_flagged_as_stockout(spark):
    rng, shape = np.random.default_rng(5), (300, 400)
    bursty_sales = rng.poisson(4, shape) * (
        (rng.random(shape) < 0.1).cumsum(axis=1) % 2
    )
    lumpy_sales = rng.poisson(0.1, shape) + 60 * (rng.random(shape) < 0.02)
    detected_df = hidden_demand(
        make_wide_sales_df(
            spark, make_single_store_sales(np.vstack([bursty_sales, lumpy_sales]))
        )
    )
    assert detected_df.select("id").distinct().count() < 0.05 * 600
