"""Forecast error metrics scaled by each series' history.

Scales use only days before the first forecast day, which avoids leakage from the forecast period.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import (
    error,
    mean_absolute_error,
    root_mean_squared_error,
    squared_error,
)
from shelfcast.functions.values import total
from shelfcast.operators.forecast_history import (
    add_lagged_sales,
    get_forecast_day_range,
)
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.operators.scoring import mean_pinball_losses, drop_missing_actuals
from shelfcast.operators.series import cell, last_day, pack_launched_series, unpack_days
from shelfcast.operators.series_prices import (
    attach_prices,
    get_weeks_by_day,
    price_on_day,
)
from shelfcast.schema import HORIZON, UPPER_LEVELS
from shelfcast.sources.scratch import materialize

SUMMED_LEVELS = {**UPPER_LEVELS, "Total": None}


def rmsse_by_series(forecasts: DataFrame, wide: DataFrame) -> DataFrame:
    """Compute RMSSE per series, using its mean squared day-to-day change as ``scale``."""
    rmse = root_mean_squared_error("sales", "pred_q50").alias("rmse")
    errors = (
        drop_missing_actuals(forecasts)
        .groupBy("id")
        .agg(F.count("*").alias("n_days"), rmse)
    )
    scales = _compute_scales(forecasts, wide, F.avg(squared_error("sales", cell(1))))
    return errors.join(scales, "id", "left").withColumn(
        "rmsse", F.try_divide("rmse", F.sqrt("scale"))
    )


def scaled_pinball_by_store(forecasts: DataFrame, wide: DataFrame) -> DataFrame:
    """Scale each series' pinball loss by its mean absolute daily change, then average by store."""
    losses = mean_pinball_losses()
    per_series = (
        drop_missing_actuals(forecasts).groupBy("id", "store_id").agg(*losses.values())
    )
    scales = _compute_scales(forecasts, wide, mean_absolute_error("sales", cell(1)))
    scaled_losses = (
        F.avg(F.col(name) / F.col("scale")).alias(name.replace("loss_", "spl_"))
        for name in losses
    )
    return (
        per_series.join(scales.filter(F.col("scale") > 0), "id")
        .groupBy("store_id")
        .agg(F.count("*").alias("n_series"), *scaled_losses)
    )


def wrmsse_by_level(
    forecasts: DataFrame, wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute mean RMSSE per level, weighted by revenue in the 28 days before the forecast period.

    An entity's history is the summed daily sales of its forecast series, with nulls treated as 0.
    Entities with no error rows or without a positive scale are excluded.
    """
    history = _build_revenue_history(forecasts, wide, calendar, prices)
    errors = drop_missing_actuals(forecasts).join(wide, "id", "left_semi")
    errors = errors.withColumn("error", error("sales", "pred_q50"))
    entities = _compute_series_wrmsse_terms(history, errors).unionByName(
        _compute_aggregate_wrmsse_terms(history, errors)
    )
    weighted_rmsse = F.col("weight") * F.sqrt(F.col("mse") / F.col("scale"))
    return (
        entities.filter(F.col("scale") > 0)
        .groupBy("level")
        .agg(
            F.count("*").alias("n_entities"),
            F.try_divide(F.sum(weighted_rmsse), F.sum("weight")).alias("wrmsse"),
        )
    )


def error_by_horizon(forecasts: DataFrame, wide: DataFrame) -> DataFrame:
    """Compute bias, MAE and RMSE by category and horizon, plus a 28-day lag baseline's RMSE."""
    start, _ = get_forecast_day_range(forecasts)
    rows = add_lagged_sales(forecasts, wide).dropna(subset=["sales", "earlier_sales"])
    return rows.groupBy("cat_id", (F.col("d_num") - (start - 1)).alias("horizon")).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.col("pred_q50") - F.col("sales")).alias("bias"),
        mean_absolute_error("sales", "pred_q50").alias("mae"),
        root_mean_squared_error("sales", "pred_q50").alias("rmse"),
        root_mean_squared_error("sales", "earlier_sales").alias("baseline_rmse"),
    )


def _compute_scales(forecasts: DataFrame, wide: DataFrame, scale: Column) -> DataFrame:
    """Compute ``scale`` per series over the days after its first sale and before the forecasts."""
    end = min(get_forecast_day_range(forecasts)[0] - 1, last_day(wide))
    daily_df = unpack_days(
        pack_launched_series(wide, end), F.col("first_sale_day") + 1, end
    )
    return daily_df.groupBy("id").agg(scale.alias("scale"))


def _build_revenue_history(
    forecasts: DataFrame, wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return daily ``units`` and recent ``revenue`` per forecast series, from its first sale."""
    start, _ = get_forecast_day_range(forecasts)
    revenue_start = max(start - HORIZON, 1)
    end = min(start - 1, last_day(wide))
    weeks = get_weeks_by_day(calendar, end)
    day = F.col("d_num")
    recent_weeks = set(weeks[revenue_start - 1 :]) - {None}
    series = pack_launched_series(wide, end).join(
        forecasts.select("id").distinct(), "id", "left_semi"
    )
    recent_prices = prices.filter(F.col("wm_yr_wk").isin(recent_weeks))
    series_with_prices = materialize(attach_prices(series, recent_prices, weeks))
    return unpack_days(series_with_prices, F.col("first_sale_day"), end).withColumns(
        {
            "units": F.zeroifnull("sales"),
            "previous": F.when(day > F.col("first_sale_day"), F.zeroifnull(cell(1))),
            "revenue": F.when(
                day >= revenue_start, F.col("sales") * price_on_day(day, weeks)
            ),
        }
    )


def _compute_series_wrmsse_terms(history: DataFrame, errors: DataFrame) -> DataFrame:
    return (
        _compute_wrmsse_terms(history, errors, ["id"])
        .drop("id")
        .withColumn("level", F.lit("Series"))
    )


def _compute_aggregate_wrmsse_terms(history: DataFrame, errors: DataFrame) -> DataFrame:
    def sum_by_entity_day(df: DataFrame, *measures: str) -> DataFrame:
        sums = [total(name).alias(name) for name in measures]
        subtotals = df.groupBy(*UPPER_LEVELS.values(), "d_num").agg(*sums)
        return (
            expand_levels(subtotals, SUMMED_LEVELS)
            .groupBy("level", "entity", "d_num")
            .agg(*sums)
        )

    previous_units = F.lag("units").over(
        Window.partitionBy("level", "entity").orderBy("d_num")
    )
    totals = sum_by_entity_day(history, "units", "revenue").withColumn(
        "previous", previous_units
    )
    return _compute_wrmsse_terms(
        totals, sum_by_entity_day(errors, "error"), ["level", "entity"]
    ).drop("entity")


def _compute_wrmsse_terms(
    history: DataFrame, errors: DataFrame, keys: list[str]
) -> DataFrame:
    """Compute each entity's ``scale``, ``weight`` and ``mse`` from its daily history and errors."""
    history_stats = history.groupBy(*keys).agg(
        F.avg(squared_error("units", "previous")).alias("scale"),
        total("revenue").alias("weight"),
    )
    return history_stats.join(
        errors.groupBy(*keys).agg(F.avg(F.col("error") ** 2).alias("mse")), keys
    )
