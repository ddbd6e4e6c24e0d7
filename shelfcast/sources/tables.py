"""Loaders for a folder of retail tables, each stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.csv import RawInputs
from shelfcast.sources.parquet import read_table

RAW_TABLES = ("wide_sales", "retail_calendar", "sell_prices")


def table_path(folder: str, name: str) -> str:
    """Return the path of the named table."""
    return f"{folder}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table."""
    return read_table(spark, table_path(folder, name))


def load_raw(spark: SparkSession, folder: str) -> RawInputs:
    """Read the wide sales, calendar and price tables."""
    return RawInputs(*(load(spark, folder, name) for name in RAW_TABLES))
