"""Queries that reconcile stored item forecasts across the hierarchy."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import reporting
from shelfcast.operators import (
    blending,
    distributions,
    hierarchy,
    intervals,
    min_trace,
    reconciliation,
)
from shelfcast.plans.inputs import forecasts, past_forecasts, wide_sales
from shelfcast.schema import QUANTILE_COLUMNS
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import table_path


def reconcile_bottom_up(spark: SparkSession, folder: str) -> DataFrame:
    """Add the baseline, aggregate items to departments and stores, and write all three levels."""
    output_path = create_scratch_folder(spark, "reconciled")
    return reporting.store_reconciled(
        spark, table_path(folder, "base_forecasts"), output_path
    )


def reconcile_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate forecasts and actuals to all twelve combinations of location and product level."""
    return hierarchy.reconcile_all_levels(forecasts(spark, folder))


def reconcile_top_down(spark: SparkSession, folder: str) -> DataFrame:
    """Disaggregate each store's daily forecast to its series in proportion to recent sales."""
    return reconciliation.reconcile_top_down(
        forecasts(spark, folder), wide_sales(spark, folder)
    )


def reconcile_proportional(spark: SparkSession, folder: str) -> DataFrame:
    """Scale item forecasts towards department and store forecasts, keeping them non-negative."""
    wide_df = wide_sales(spark, folder)
    return reconciliation.reconcile_proportional(forecasts(spark, folder), wide_df)


def reconcile_least_squares(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile item, department and store forecasts by least squares."""
    wide_df = wide_sales(spark, folder)
    return reconciliation.reconcile_least_squares(forecasts(spark, folder), wide_df)


def reconcile_min_trace(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile item, department and store forecasts with MinT, using past error covariance."""
    past_forecasts_df = past_forecasts(spark, folder)
    return min_trace.reconcile_min_trace(
        forecasts(spark, folder), wide_sales(spark, folder), past_forecasts_df
    )


def reconcile_distributions(spark: SparkSession, folder: str) -> DataFrame:
    """Derive quantiles of department and store totals from the dependence between their series."""
    wide_df = wide_sales(spark, folder)
    totals_df = distributions.reconcile_distributions(forecasts(spark, folder), wide_df)
    return distributions.centre_totals(totals_df, past_forecasts(spark, folder))


def reconcile_temporal(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each series' daily, weekly and four-week forecasts."""
    return blending.reconcile_temporal(
        forecasts(spark, folder), wide_sales(spark, folder)
    )


def blend_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Blend medians with each series' recent mean, using weights fitted on the first two weeks."""
    return blending.blend_forecasts(forecasts(spark, folder), wide_sales(spark, folder))


def aggregate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute department and store intervals, both summed and assuming independent series."""
    return intervals.aggregate_intervals(forecasts(spark, folder))


def conformal_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each store's intervals on the first two weeks, then adjust those of later days."""
    return intervals.conformal_intervals(forecasts(spark, folder))


def repair_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sort separately fitted quantiles to fix quantile crossing, and clip negatives to zero."""
    repaired_df = intervals.repair_quantiles(forecasts(spark, folder))
    return repaired_df.select(
        "id", "d_num", *QUANTILE_COLUMNS, "was_crossed", "was_negative"
    )
