"""Queries that extract, look up, chart and export stored item forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.jobs import reporting
from shelfcast.operators import extract
from shelfcast.operators.hierarchy import stack_levels
from shelfcast.plans import inputs
from shelfcast.schema import LEVELS
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import table_path


def build_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Write a small extract of the reconciled table: aggregate levels and the first 200 items."""
    reconciled = inputs.store_reconciled(spark, folder)
    return reporting.store_extract(
        spark, reconciled, create_scratch_folder(spark, "extract")
    )


def list_entities(spark: SparkSession, folder: str) -> DataFrame:
    """List the stores, departments and items that have reconciled forecasts."""
    return extract.list_entities(inputs.reconciled(spark, folder))


def entity_series(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each level's first entity in the extract, simulating an initial dashboard load."""
    with reporting.ForecastBrowser(
        spark, inputs.store_extract(spark, folder)
    ) as browser:
        first_entities = dict(
            browser.entities(*LEVELS).groupBy("level").agg(F.min("entity")).collect()
        )
        return stack_levels(
            *(browser.series(level, first_entities.get(level)) for level in LEVELS)
        )


def forecast_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Build chart data per entity: actual, median, baseline and the 90% prediction interval."""
    return extract.forecast_bands(inputs.reconciled(spark, folder))


def preview_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first five stored forecasts as a sanity check of a run."""
    return extract.preview_forecasts(inputs.forecasts(spark, folder))


def export_forecasts_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Export forecasts to CSV in the same wide format as the sales input: one column per day."""
    output_path = create_scratch_folder(spark, "export")
    return reporting.export_wide(
        spark, table_path(folder, "base_forecasts"), output_path
    )
