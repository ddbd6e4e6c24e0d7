"""Simple per-series baseline forecasts that any model should outperform.

Each is computed over the packed series arrays, so no daily rows are shuffled.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, int_array, evaluate_once
from shelfcast.functions.matrices import to_matrix
from shelfcast.functions.metrics import (
    mean_absolute_error,
    root_mean_squared_error,
    squared_error,
)
from shelfcast.operators.series import cell, last_day, pack_launched_series
from shelfcast.schema import DAYS_PER_WEEK, HORIZON
from shelfcast.sources.scratch import ship_package

SMOOTHING_WEIGHTS = (0.05, 0.1, 0.2, 0.3, 0.5)
# SSE values within this factor of the minimum count as ties, which go to the smaller weight.
TIE_FACTOR = 1.000000001
CROSTON_WEIGHT = 0.1
MEAN_DAYS = 28


def rolling_origin_baselines(
    wide_df: DataFrame, n_origins: int = 6, horizon: int = HORIZON
) -> DataFrame:
    """Compute naive, seasonal naive and 28-day mean forecast errors per origin and store."""
    origins = int_array(
        last_day(wide_df) - horizon * k for k in range(1, n_origins + 1)
    )
    origin = F.col("origin_day")
    window_days = F.least(origin, F.lit(MEAN_DAYS))
    targets_df = (
        pack_launched_series(wide_df)
        .select("*", F.explode(origins).alias("origin_day"))
        .filter(F.col("first_sale_day") <= origin)
        .withColumn(
            "mean", array_mean(F.slice("cells", origin - window_days + 1, window_days))
        )
        .select("*", F.explode(F.sequence(origin + 1, origin + horizon)).alias("d_num"))
    )
    same_weekday = origin - F.pmod(origin - F.col("d_num"), F.lit(DAYS_PER_WEEK))
    forecasts = {
        "naive": F.get("cells", origin - 1),
        "seasonal_naive": F.get("cells", same_weekday - 1),
        f"mean_{MEAN_DAYS}": F.col("mean"),
    }
    scores = (
        F.struct(
            F.lit(name).alias("baseline"),
            F.count(squared_error("sales", name)).alias("n_rows"),
            root_mean_squared_error("sales", name).alias("rmse"),
            mean_absolute_error("sales", name).alias("mae"),
        )
        for name in forecasts
    )
    return (
        targets_df.withColumns({"sales": cell(), **forecasts})
        .groupBy("origin_day", "store_id")
        .agg(F.array(*scores).alias("scores"))
        .select("origin_day", "store_id", F.inline_outer("scores"))
        .filter(F.col("n_rows") > 0)
        .select("origin_day", "baseline", "store_id", "n_rows", "rmse", "mae")
    )


def smoothing_baseline(
    wide_df: DataFrame,
    weights: Sequence[float] = SMOOTHING_WEIGHTS,
    horizon: int = HORIZON,
) -> DataFrame:
    """Fit simple exponential smoothing, selecting each series' weight by one-day-ahead error."""
    ship_package(wide_df.sparkSession)
    train_end = last_day(wide_df) - horizon
    alphas = np.sort(weights)[:, None]

    # Use a UDF because this recurrence per series and weight is many times slower as a SQL lambda.
    @F.arrow_udf("alpha double, train_sse double, forecast double")
    def fit_smoothing(cells: pa.Array) -> pa.Array:
        level = np.full((len(alphas), len(cells)), np.nan)
        sse = np.zeros_like(level)
        for sales in to_matrix(cells).T[:train_end]:
            level = np.where(np.isnan(level) & (sales > 0), sales, level)
            residual = np.nan_to_num(sales - level)
            sse = sse + residual**2
            level = level + alphas * residual
        alpha_index = (sse <= TIE_FACTOR * sse.min(axis=0)).argmax(axis=0)
        best = alpha_index, np.arange(len(cells))
        return pa.StructArray.from_arrays(
            [alphas[alpha_index, 0], sse[best], level[best]],
            ["alpha", "train_sse", "forecast"],
        )

    fitted_df = (
        _filter_trainable_series(wide_df, train_end)
        .withColumn("fit", fit_smoothing("cells"))
        .select("*", "fit.*")
    )
    return fitted_df.select("id", "alpha", "train_sse", "forecast", _holdout_rmse())


def croston_baseline(
    wide_df: DataFrame, weight: float = CROSTON_WEIGHT, horizon: int = HORIZON
) -> DataFrame:
    """Forecast with Croston's method (1972): smoothed demand size divided by smoothed interval."""
    train_end = last_day(wide_df) - horizon

    def make_state(size: Column, interval: Column, day: Column) -> Column:
        return F.struct(
            size.alias("sale_size"), interval.alias("sale_gap"), day.alias("sale_day")
        )

    def update_state(state: Column, day: Column) -> Column:
        size = (1 - weight) * state["sale_size"] + weight * F.get("cells", day - 1)
        interval = (1 - weight) * state["sale_gap"] + weight * (day - state["sale_day"])
        return make_state(size, interval, day)

    first_sale_day = F.col("first_sale_day")
    later_sale_days = F.filter(
        F.sequence(first_sale_day, F.lit(train_end)),
        lambda day: (F.get("cells", day - 1) > 0) & (day > first_sale_day),
    )
    initial_state = make_state(
        F.get("cells", first_sale_day - 1).cast("double"), F.lit(1.0), first_sale_day
    )
    return (
        _filter_trainable_series(wide_df, train_end)
        .select("*", evaluate_once(later_sale_days).alias("later_sales"))
        .select(
            "*",
            F.inline(F.array(F.aggregate("later_sales", initial_state, update_state))),
        )
        .withColumn("n_sales", F.size("later_sales") + 1)
        .withColumn("forecast", F.col("sale_size") / F.col("sale_gap"))
        .select("id", "n_sales", "sale_size", "sale_gap", "forecast", _holdout_rmse())
    )


def _filter_trainable_series(wide_df: DataFrame, train_end: int) -> DataFrame:
    """Return series with a sale on or before ``train_end``, adding later values as ``holdout``."""
    series_df = pack_launched_series(wide_df).filter(
        F.col("first_sale_day") <= train_end
    )
    return series_df.withColumn(
        "holdout",
        F.slice("cells", max(train_end, 0) + 1, last_day(wide_df) - train_end),
    )


def _holdout_rmse() -> Column:
    squared_errors = F.transform(
        "holdout", lambda value: squared_error(value, "forecast")
    )
    return F.sqrt(array_mean(squared_errors)).alias("holdout_rmse")
