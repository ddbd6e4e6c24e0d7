"""Input DataFrames and intermediate tables shared by multiple queries."""

from pyspark.sql import Column, DataFrame, SparkSession

from shelfcast.jobs import reporting
from shelfcast.operators.hierarchy import reconcile_bottom_up
from shelfcast.operators.holdout import holdout_split, mark_holdout
from shelfcast.operators.series_features import feature_table, find_last_feature_day
from shelfcast.schema import DEFAULT_STATE
from shelfcast.sources import storage
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load, load_raw, table_path

ALL_STATES = None


def wide_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Load the sales history in wide format, one row per series."""
    return load(spark, folder, "wide_sales")


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Load the retail calendar."""
    return load(spark, folder, "retail_calendar")


def prices(spark: SparkSession, folder: str) -> DataFrame:
    """Load the weekly prices."""
    return load(spark, folder, "sell_prices")


def forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the item-level base forecasts with their actuals."""
    return load(spark, folder, "base_forecasts")


def past_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Load the same model's median forecasts from earlier origins; empty if the table is absent."""
    exists = storage.exists(spark, table_path(folder, "past_forecasts"))
    return (
        load(spark, folder, "past_forecasts")
        if exists
        else forecasts(spark, folder).limit(0)
    )


def reconciled(spark: SparkSession, folder: str) -> DataFrame:
    """Load the base forecasts and reconcile them bottom-up."""
    return reconcile_bottom_up(forecasts(spark, folder))


def features(
    spark: SparkSession, folder: str, state: str | None = DEFAULT_STATE
) -> DataFrame:
    """Build the feature table lazily, so Spark can prune columns that a query does not use."""
    return feature_table(*load_raw(spark, folder), state)


def get_features_and_last_day(
    spark: SparkSession, folder: str, state: str | None = DEFAULT_STATE
) -> tuple[DataFrame, int | None]:
    """Return :func:`features` and their last day, if it is known without computing them."""
    raw_tables = load_raw(spark, folder)
    return feature_table(*raw_tables, state), find_last_feature_day(
        raw_tables.wide, state
    )


def features_with_holdout_flag(
    spark: SparkSession, folder: str, state: str | None = DEFAULT_STATE
) -> DataFrame:
    """Return :func:`features` with an ``is_holdout`` column."""
    features_df, last_day = get_features_and_last_day(spark, folder, state)
    return mark_holdout(features_df, last_day=last_day)


def store_features(
    spark: SparkSession,
    folder: str,
    state: str | None = DEFAULT_STATE,
    **extra_columns: Column
) -> str:
    """Write the feature table to a scratch folder and return its path."""
    path = create_scratch_folder(spark, "features")
    write_table(feature_table(*load_raw(spark, folder), state, **extra_columns), path)
    return path


def load_holdout_split(
    spark: SparkSession, folder: str, state: str | None = DEFAULT_STATE
) -> tuple[DataFrame, DataFrame]:
    """Materialise the feature table and split it into training and holdout sets."""
    return holdout_split(read_table(spark, store_features(spark, folder, state)))


def store_reconciled(spark: SparkSession, folder: str) -> str:
    """Write the reconciled table to a scratch folder and return its path."""
    path = create_scratch_folder(spark, "reconciled")
    reporting.store_reconciled(spark, table_path(folder, "base_forecasts"), path)
    return path


def store_extract(spark: SparkSession, folder: str) -> str:
    """Write the extract to a scratch folder and return its path."""
    path = create_scratch_folder(spark, "extract")
    reporting.store_extract(spark, store_reconciled(spark, folder), path)
    return path
