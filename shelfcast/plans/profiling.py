"""Queries that profile historical demand and prices across all stores."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import clustering
from shelfcast.operators import demand, groups, pricing, stockouts
from shelfcast.plans.inputs import calendar, wide_sales
from shelfcast.sources.tables import load_raw


def series_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Report each series' selling period and the days dropped from the feature table, by reason."""
    return demand.series_lifecycle(wide_sales(spark, folder))


def stockout_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find long runs of zero sales that may indicate stockouts."""
    return stockouts.stockout_spells(wide_sales(spark, folder))


def hidden_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate daily demand during likely stockouts, when recorded sales understate it."""
    return stockouts.hidden_demand(wide_sales(spark, folder))


def launch_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Measure sales of new series by department in the weeks before lag features are available."""
    return demand.launch_curves(wide_sales(spark, folder))


def demand_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each series as smooth, erratic, intermittent or lumpy to guide model selection."""
    return demand.demand_classes(wide_sales(spark, folder))


def lag_autocorrelation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each series' autocorrelation to justify the choice of lags and baseline."""
    return demand.lag_autocorrelation(wide_sales(spark, folder))


def approx_sales_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate sales quantiles per store and department, as a constant baseline forecast."""
    return demand.sales_quantiles(wide_sales(spark, folder))


def cluster_series(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster series by weekly pattern, so that similar series can share a seasonal profile."""
    return clustering.cluster_series(wide_sales(spark, folder))


def calendar_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the effect of weekdays, months, events and SNAP benefit days on sales."""
    return groups.calendar_effects(wide_sales(spark, folder), calendar(spark, folder))


def approx_selling_items(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the weekly count of distinct items sold per store, per state and overall."""
    return groups.approx_selling_items(
        wide_sales(spark, folder), calendar(spark, folder)
    )


def weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily sales to units and revenue per store, department and retail week."""
    return pricing.weekly_revenue(*load_raw(spark, folder))


def price_change_events(spark: SparkSession, folder: str) -> DataFrame:
    """List the days on which a series' price changed, including changes to or from null."""
    return pricing.price_change_events(*load_raw(spark, folder))


def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the price elasticity of weekly unit sales for each department."""
    return pricing.price_elasticity(*load_raw(spark, folder))


def promotion_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure unit and revenue lift by department and discount depth."""
    return pricing.promotion_lift(*load_raw(spark, folder))
