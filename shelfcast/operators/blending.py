"""Blend and reconcile median forecasts with baselines from each series' sales history.

Medians of slow-moving items are mostly 0, so summing them underestimates weekly and store totals.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean
from shelfcast.operators.forecast_history import get_forecast_day_range
from shelfcast.operators.joins import join_lookup, join_series
from shelfcast.operators.series import cell, pack_series
from shelfcast.schema import DAYS_PER_WEEK, HORIZON, STORE_ITEM_KEYS
from shelfcast.sources.scratch import materialize

FITTING_DAYS = 14
LEVEL_DAYS = 56
STORE_DEPARTMENT_KEYS = ["store_id", "dept_id"]


def blend_forecasts(
    forecasts: DataFrame, wide_df: DataFrame, fitting_days: int = FITTING_DAYS
) -> DataFrame:
    """Blend each median after the fitting period with its series' trailing eight-week mean.

    ``weight`` is the weight on the median, from 0 to 1, that minimizes squared error over the
    fitting period per store and department (Bates and Granger, 1969). It defaults to 1 when it
    cannot be estimated.
    """
    start, _ = get_forecast_day_range(forecasts)
    joined = _with_history(forecasts, wide_df, start)
    df = materialize(
        joined.select(
            "id", "d_num", *STORE_DEPARTMENT_KEYS, "sales", "pred_q50", "level"
        )
    )
    is_fit_day = F.col("d_num") < start + fitting_days
    level = F.col("level")
    delta = F.col("pred_q50") - level
    residual = F.col("sales") - level
    slopes = (
        df.filter(is_fit_day & residual.isNotNull())
        .groupBy(*STORE_DEPARTMENT_KEYS)
        .agg(F.try_divide(F.sum(delta * residual), F.sum(delta * delta)).alias("slope"))
    )
    weight = F.greatest(F.least("slope", F.lit(1.0)), F.lit(0.0))
    return join_lookup(
        df.filter(~is_fit_day), slopes, STORE_DEPARTMENT_KEYS, "left"
    ).select(
        "id",
        "d_num",
        "sales",
        weight.alias("weight"),
        (level + weight * delta).alias("forecast"),
    )


def reconcile_temporal(forecasts: DataFrame, wide_df: DataFrame) -> DataFrame:
    """Reconcile each series' daily, weekly and full-horizon forecasts so that their sums agree.

    The base forecasts are the medians for days, sales lagged 28 days for weeks, and the trailing
    eight-week mean for the horizon. They are combined by least squares, with each period's variance
    proportional to its length (Athanasopoulos, Hyndman, Kourentzes and Petropoulos, 2017). This
    hierarchy has a closed-form solution: adjust by half of each week's discrepancy, then by a
    third of the remaining discrepancy over the horizon.
    """
    start, _ = get_forecast_day_range(forecasts)
    median = F.col("pred_q50")
    daily = F.col("forecast")
    lagged_sales = F.coalesce(cell(HORIZON + start - LEVEL_DAYS - 1), "level")
    week_no = (F.floor((F.col("d_num") - start) / DAYS_PER_WEEK) + 1).cast("int")
    df = _with_history(forecasts, wide_df, start).withColumn("week_no", week_no)

    # Both windows are partitioned within a series, so they need no shuffle after the join.
    by_series = Window.partitionBy(*STORE_ITEM_KEYS)
    by_week = Window.partitionBy(*STORE_ITEM_KEYS, "week_no")
    return (
        df.withColumn(
            "forecast", median + F.avg(lagged_sales - median).over(by_week) / 2
        )
        .withColumn(
            "forecast", daily + F.avg(F.col("level") - daily).over(by_series) / 3
        )
        .select(
            "id",
            "d_num",
            "week_no",
            "sales",
            "forecast",
            F.sum(daily).over(by_week).alias("week_forecast"),
            F.sum(daily).over(by_series).alias("horizon_forecast"),
        )
    )


def _with_history(forecasts: DataFrame, wide_df: DataFrame, start: int) -> DataFrame:
    """Join recent sales before ``start`` as ``cells``, and their mean as ``level``.

    For series without history, ``level`` falls back to the median forecast.
    """
    history = pack_series(wide_df, start - LEVEL_DAYS, start - 1)
    series = history.select(
        *STORE_ITEM_KEYS, "cells", array_mean("cells").alias("level")
    )
    joined = join_series(forecasts, series, STORE_ITEM_KEYS)
    return joined.withColumn("level", F.coalesce("level", "pred_q50"))
