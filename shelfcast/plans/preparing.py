"""Queries that ingest, validate and prepare the raw data."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import ingestion, preparation
from shelfcast.operators import panel, pricing, validation
from shelfcast.plans import inputs
from shelfcast.sources.parquet import write_table
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import RAW_TABLES, load, load_raw


def build_features(spark: SparkSession, folder: str) -> DataFrame:
    """Write California's master table, then build and write the feature table from it."""
    master_path = create_scratch_folder(spark, "master")
    write_table(panel.build_master(*load_raw(spark, folder)), master_path)
    return preparation.store_features(
        spark, master_path, create_scratch_folder(spark, "features")
    )


def prepare_all_states(spark: SparkSession, folder: str) -> DataFrame:
    """Write master and feature tables for every state, and return summary statistics per store."""
    return preparation.prepare_states(
        load_raw(spark, folder), create_scratch_folder(spark, "states")
    )


def ingest_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest wide sales CSV files into one long-format table, quarantining invalid lines."""
    lines_df = load(spark, folder, "sales_csv_lines")
    return ingestion.ingest_sales(
        lines_df, create_scratch_folder(spark, "sales-delivery")
    )


def ingest_price_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest price CSV files into one price table, quarantining invalid lines."""
    lines_df = load(spark, folder, "price_csv_lines")
    return ingestion.ingest_prices(
        lines_df, create_scratch_folder(spark, "price-delivery")
    )


def validate_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Count data quality issues in the raw tables that downstream stages would silently ignore."""
    return validation.validate_inputs(*load_raw(spark, folder))


def price_coverage_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales without a valid price, which degrade features and revenue weights."""
    return pricing.price_coverage_audit(*load_raw(spark, folder))


def column_type_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw tables downcast to the narrowest types, and report numeric column ranges."""
    tables = dict(zip(RAW_TABLES, load_raw(spark, folder)))
    return preparation.store_narrowed(tables, create_scratch_folder(spark, "narrowed"))


def sample_series(spark: SparkSession, folder: str) -> DataFrame:
    """Write a 10% sample of the series, stratified by store and department."""
    output_path = create_scratch_folder(spark, "sample")
    return preparation.store_sample(inputs.wide_sales(spark, folder), output_path)
