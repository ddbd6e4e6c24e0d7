"""Queries that evaluate stored item forecasts and simple baseline models."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import reporting
from shelfcast.models import baselines
from shelfcast.operators import hierarchy, scaled_errors, scoring, significance
from shelfcast.plans.inputs import forecasts, store_reconciled, wide_sales
from shelfcast.sources.tables import load_raw


def scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Score every store, department and item against the seasonal-naive baseline."""
    return reporting.score_stored(spark, store_reconciled(spark, folder))


def scorecard_fair_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Score forecasts, excluding aggregate rows whose missing baseline would count as zero."""
    reconciled_df = hierarchy.reconcile_bottom_up(
        forecasts(spark, folder), missing_baseline="drop"
    )
    return scoring.scorecard(reconciled_df)


def gain_significance(spark: SparkSession, folder: str) -> DataFrame:
    """Test whether the model's gain or loss against the baseline is statistically significant."""
    reconciled_df = hierarchy.reconcile_bottom_up(
        forecasts(spark, folder), missing_baseline="drop"
    )
    return significance.gain_significance(reconciled_df)


def pinball_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the pinball (quantile) loss per store and department."""
    return scoring.pinball_loss(forecasts(spark, folder), by=["store_id", "dept_id"])


def quantile_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Check quantile calibration against actuals, grouped by forecast magnitude."""
    return scoring.quantile_calibration(forecasts(spark, folder))


def worst_series(spark: SparkSession, folder: str) -> DataFrame:
    """List the ten series per store where the model most underperforms the baseline."""
    return scoring.worst_series(forecasts(spark, folder))


def approx_error_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate quantiles of item-level errors per store, per department and overall."""
    return scoring.approx_error_quantiles(forecasts(spark, folder))


def rmsse_by_series(spark: SparkSession, folder: str) -> DataFrame:
    """Compute RMSSE per series, so that errors are comparable across sales volumes."""
    return scaled_errors.rmsse_by_series(
        forecasts(spark, folder), wide_sales(spark, folder)
    )


def wrmsse_by_level(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the revenue-weighted RMSSE for each level of the hierarchy."""
    return scaled_errors.wrmsse_by_level(
        forecasts(spark, folder), *load_raw(spark, folder)
    )


def scaled_pinball_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Compute scaled pinball loss per store, so that stores of different volume are comparable."""
    wide_df = wide_sales(spark, folder)
    return scaled_errors.scaled_pinball_by_store(forecasts(spark, folder), wide_df)


def error_by_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Report error and bias by forecast horizon, against a baseline with the same data cutoff."""
    return scaled_errors.error_by_horizon(
        forecasts(spark, folder), wide_sales(spark, folder)
    )


def rolling_origin_baselines(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest three simple baselines at six rolling forecast origins."""
    return baselines.rolling_origin_baselines(wide_sales(spark, folder))


def smoothing_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Fit simple exponential smoothing to every series, and score it on the last 28 days."""
    return baselines.smoothing_baseline(wide_sales(spark, folder))


def croston_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast every series with Croston's method, and score it on the last 28 days."""
    return baselines.croston_baseline(wide_sales(spark, folder))
