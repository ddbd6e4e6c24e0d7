"""Ingest delivered CSV files into tables and quarantine invalid lines."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from shelfcast.operators import deliveries
from shelfcast.sources.parquet import write_table
from shelfcast.sources.scratch import cached


def ingest_sales(lines: DataFrame, output_folder: str) -> DataFrame:
    """Unpivot wide sales deliveries into the ``sales`` table; write bad lines to ``rejected``."""
    validated = deliveries.validate_sales_lines(lines)
    return _write_valid_and_rejected(
        validated, deliveries.delivered_sales, output_folder, "sales"
    )


def ingest_prices(lines: DataFrame, output_folder: str) -> DataFrame:
    """Load price deliveries into the ``prices`` table; write bad lines to ``rejected``."""
    validated = deliveries.validate_price_lines(lines)
    return _write_valid_and_rejected(
        validated, deliveries.delivered_prices, output_folder, "prices"
    )


def _write_valid_and_rejected(
    validated: DataFrame,
    to_table: Callable[[DataFrame], DataFrame],
    folder: str,
    table_name: str,
) -> DataFrame:
    with cached(validated):
        write_table(deliveries.get_rejected_lines(validated), f"{folder}/rejected")
        return write_table(to_table(validated), f"{folder}/{table_name}")
