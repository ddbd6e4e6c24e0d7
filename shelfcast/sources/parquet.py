"""Readers and writers for the Parquet tables passed between pipeline stages."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.values import nan_to_null
from shelfcast.schema import forecast_schema
from shelfcast.sources import storage
from shelfcast.sources.merged import MergedTables

log = logging.getLogger(__name__)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet table, normalizing NaN so that missing values are always null.

    For a folder of merged tables, read the last declared table, which is the job's output.
    """
    tables = MergedTables(spark, path)
    names = tables.names()
    return nans_to_nulls(tables.read(names[-1]) if names else spark.read.parquet(path))


def nans_to_nulls(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    float_cols = [name for name, dtype in df.dtypes if dtype in ("float", "double")]
    return (
        df.withColumns({name: nan_to_null(name) for name in float_cols})
        if float_cols
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a Parquet table and return a DataFrame that reads it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_forecasts(
    spark: SparkSession, path: str, measure_type: str = "double"
) -> DataFrame:
    """Read reconciled forecasts. Warn and return an empty DataFrame if the table is missing."""
    if not storage.exists(spark, path):
        log.warning("No forecasts at %s; run the stage that writes them first.", path)
        return spark.createDataFrame([], forecast_schema(measure_type))
    return read_table(spark, path)


def load_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read the extract and cache it for repeated lookups; the caller must unpersist it."""
    return read_forecasts(spark, path, "float").cache()
