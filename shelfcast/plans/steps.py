"""Individual steps of the main stages, run on the full tables to inspect intermediate results."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions import days, metrics
from shelfcast.models import boosted
from shelfcast.operators import (
    categories,
    extract,
    features,
    hierarchy,
    holdout,
    joins,
    narrowing,
    panel,
    scoring,
)
from shelfcast.plans import inputs
from shelfcast.plans.inputs import ALL_STATES
from shelfcast.sources import parquet
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load_raw, table_path


def read_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read the price table as every stage does, converting NaN to null."""
    return parquet.read_table(spark, table_path(folder, "sell_prices"))


def write_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the prices as a stage output and return the stored table."""
    return parquet.write_table(
        inputs.prices(spark, folder), create_scratch_folder(spark, "prices")
    )


def load_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the stored extract and cache it for repeated lookups."""
    return parquet.load_forecasts(spark, inputs.store_extract(spark, folder))


def filter_state(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the wide sales table to California."""
    return panel.filter_state(inputs.wide_sales(spark, folder))


def unpivot_days(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot sales for all states to one row per series and day."""
    return panel.unpivot_days(inputs.wide_sales(spark, folder))


def join_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily sales to the calendar."""
    sales = unpivot_days(spark, folder).select("id", "d", "sales")
    return joins.join_calendar(sales, inputs.calendar(spark, folder))


def join_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Join daily sales to weekly prices."""
    week_lookup = inputs.calendar(spark, folder).select("d", "wm_yr_wk")
    sales_with_week = joins.join_calendar(unpivot_days(spark, folder), week_lookup)
    sales_with_price = joins.join_prices(sales_with_week, inputs.prices(spark, folder))
    return sales_with_price.select("id", "d", "sales", "wm_yr_wk", "sell_price")


def column_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the minimum, maximum and null count of each daily sales column."""
    return narrowing.column_ranges(inputs.wide_sales(spark, folder)).drop("column_type")


def narrow_types(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast the price table's columns to the narrowest types that fit their values."""
    return narrowing.narrow_types(inputs.prices(spark, folder))


def day_number(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily sales with the day number parsed from each day label."""
    return unpivot_days(spark, folder).select(
        "id", days.day_number("d").alias("d_num"), "sales"
    )


def sort_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Sort daily sales by series and day."""
    return panel.sort_panel(day_number(spark, folder))


def add_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Add 28-day and 35-day lags to daily sales."""
    return features.add_lags(day_number(spark, folder))


def add_rolling_means(spark: SparkSession, folder: str) -> DataFrame:
    """Add lags and rolling means to daily sales."""
    return features.add_rolling_means(add_lags(spark, folder))


def add_price_change(spark: SparkSession, folder: str) -> DataFrame:
    """Add the day-over-day change to daily prices."""
    master = panel.build_master(*load_raw(spark, folder), inputs.ALL_STATES)
    daily_prices = master.select(
        "id", days.day_number("d").alias("d_num"), "sell_price"
    )
    return features.add_price_change(daily_prices)


def drop_warmup(spark: SparkSession, folder: str) -> DataFrame:
    """Keep only the days with enough history for every rolling mean."""
    return features.drop_warmup(add_rolling_means(spark, folder))


def trim_prelaunch(spark: SparkSession, folder: str) -> DataFrame:
    """Drop the days before each series' first sale."""
    return features.trim_prelaunch(day_number(spark, folder))


def holdout_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first day of the holdout period, computed over all states."""
    return holdout.holdout_cutoff(inputs.features(spark, folder, ALL_STATES))


def holdout_split(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the feature rows for all states as training or holdout."""
    flagged = inputs.features_with_holdout_flag(spark, folder, ALL_STATES)
    return flagged.select("id", "d_num", "sales", "is_holdout")


def select_features(spark: SparkSession, folder: str) -> DataFrame:
    """Select the feature and label columns used to train the models on all states."""
    return holdout.select_features(inputs.features(spark, folder, ALL_STATES))


def encode_categoricals(spark: SparkSession, folder: str) -> DataFrame:
    """Encode the hierarchy keys of the item forecasts as category codes."""
    return categories.encode_categoricals(inputs.forecasts(spark, folder))


def fit_point_model(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the point model on all states and return its tree splits."""
    train_df, _ = inputs.load_holdout_split(spark, folder, ALL_STATES)
    return boosted.fit_point_model(train_df).splits()


def fit_quantile_models(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the quantile models on all states and return their tree splits."""
    train_df, _ = inputs.load_holdout_split(spark, folder, ALL_STATES)
    return boosted.fit_quantile_models(train_df).splits()


def predict_point(spark: SparkSession, folder: str) -> DataFrame:
    """Predict expected sales for the holdout rows of all states, keeping every column."""
    train_df, holdout_df = inputs.load_holdout_split(spark, folder, ALL_STATES)
    return boosted.predict_point(boosted.fit_point_model(train_df), holdout_df)


def predict_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the three quantiles for the holdout rows of all states, keeping every column."""
    train_df, holdout_df = inputs.load_holdout_split(spark, folder, ALL_STATES)
    return boosted.predict_quantiles(
        [boosted.fit_quantile_models(train_df)], holdout_df
    )


def save_model(spark: SparkSession, folder: str) -> DataFrame:
    """Save and reload a point model fitted on all states, and return its category dictionary."""
    train_df, _ = inputs.load_holdout_split(spark, folder, ALL_STATES)
    path = create_scratch_folder(spark, "model")
    boosted.save_model(boosted.fit_point_model(train_df), path)
    return boosted.load_model(spark, path).encoder.dictionary


def add_seasonal_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Add the seasonal naive baseline to the item forecasts."""
    return hierarchy.add_seasonal_naive(inputs.forecasts(spark, folder))


def drop_missing_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Drop item forecasts with a null baseline."""
    return hierarchy.drop_missing_baseline(add_seasonal_naive(spark, folder))


def sum_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Sum actuals, forecasts and the baseline by department and day."""
    return hierarchy.sum_by_department(add_seasonal_naive(spark, folder))


def sum_by_store(spark: SparkSession, folder: str) -> DataFrame:
    """Sum actuals, forecasts and the baseline by store and day."""
    return hierarchy.sum_by_store(add_seasonal_naive(spark, folder))


def tag_level(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the item-level forecasts to the reconciled schema."""
    return hierarchy.tag_level(add_seasonal_naive(spark, folder), "Item", "item_id")


def stack_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Union the three hierarchy levels, including rows with a null baseline."""
    return hierarchy.stack_levels(
        tag_level(spark, folder),
        hierarchy.tag_level(sum_by_department(spark, folder), "Department", "dept_id"),
        hierarchy.tag_level(sum_by_store(spark, folder), "Store", "store_id"),
    )


def filter_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the reconciled forecasts to the store and department levels."""
    return extract.filter_levels(
        inputs.reconciled(spark, folder), ["Store", "Department"]
    )


def first_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items included in the extract."""
    return extract.first_entities(_reconciled_items(spark, folder))


def keep_entities(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the reconciled forecasts to the items included in the extract."""
    items = _reconciled_items(spark, folder)
    return extract.keep_entities(items, extract.first_entities(items))


def cast_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the measures of the reconciled forecasts to 32-bit floats."""
    return hierarchy.cast_measures(inputs.reconciled(spark, folder))


def within_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether actual sales fall within each item forecast's prediction interval."""
    covered = metrics.within_interval("sales", "pred_q5", "pred_q95").alias("covered")
    return inputs.forecasts(spark, folder).select("id", "d_num", covered)


def rmse(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the RMSE of the median prediction over all item forecasts."""
    return scoring.rmse(inputs.forecasts(spark, folder))


def gain_over_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the median forecast's RMSE improvement over the baseline for each entity."""
    return scoring.gain_over_naive(inputs.reconciled(spark, folder))


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coverage of the 90% prediction interval for each hierarchy level."""
    return scoring.interval_coverage(inputs.reconciled(spark, folder), by=["level"])


def _reconciled_items(spark: SparkSession, folder: str) -> DataFrame:
    return extract.filter_levels(inputs.reconciled(spark, folder), ["Item"])
