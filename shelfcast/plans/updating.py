"""Queries that merge the archived feeds into stored tables, in batches or as streams."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import refresh
from shelfcast.jobs.upserts import PriceBook, SalesHistory, arrival_batches
from shelfcast.operators import feeds
from shelfcast.plans.inputs import calendar, forecasts, prices, wide_sales
from shelfcast.schema import LABEL, SALES_FEATURES
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load, load_raw
from shelfcast.streaming.features import LatestFeatures
from shelfcast.streaming.revenue import WeeklyRevenue, union_streams
from shelfcast.streaming.running import process_available, replay_archive
from shelfcast.streaming.sales import DailySales, FeedHealth, HierarchyTotals
from shelfcast.streaming.scorecard import (
    LiveScorecard,
    aggregate_daily_totals,
    create_scorecard_session,
)


def upsert_daily_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Merge sparse daily reports and late corrections into the stored sales history."""
    output_dir = create_scratch_folder(spark, "history")
    history = SalesHistory(
        output_dir, wide_sales(spark, folder), calendar(spark, folder)
    )
    for batch_id, batch in arrival_batches(
        load(spark, folder, "sales_feed"), "report_id"
    ):
        history.apply(batch, batch_id)
    history.compact()
    return history.read()


def upsert_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Apply weekly price inserts, updates and deletes to the stored price table."""
    output_dir = create_scratch_folder(spark, "prices")
    price_book = PriceBook(output_dir, prices(spark, folder), calendar(spark, folder))
    for batch_id, batch in arrival_batches(
        load(spark, folder, "price_feed"), "change_id"
    ):
        price_book.apply(batch, batch_id)
    price_book.compact()
    return price_book.read()


def refresh_features(spark: SparkSession, folder: str) -> DataFrame:
    """Refresh the stored features for all states from the sales feed and return the changes."""
    reports = load(spark, folder, "sales_feed")
    output_dir = create_scratch_folder(spark, "features")
    changes = refresh.refresh_features(load_raw(spark, folder), reports, output_dir)
    return changes.select(
        "id", "d_num", "change_kind", LABEL, *SALES_FEATURES, "price_change"
    )


def sales_as_first_known(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each store's reported sales as of the end of the next day with its final values."""
    reports = load(spark, folder, "sales_feed")
    return feeds.sales_as_first_known(
        reports, wide_sales(spark, folder), calendar(spark, folder)
    )


def stream_sales_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Stream reports into a daily sales table, handling duplicates, corrections and late data."""
    return _stream_reports(spark, folder, DailySales)


def stream_hierarchy_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update daily store and department totals as reports arrive."""
    return _stream_reports(spark, folder, HierarchyTotals)


def stream_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Update each series' latest lag and rolling-mean features as reports arrive."""
    return _stream_reports(spark, folder, LatestFeatures)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Count duplicate, invalid and late reports per store to detect feed problems early."""
    return _stream_reports(spark, folder, FeedHealth)


def stream_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Monitor store and department error and coverage as forecasts arrive with their actuals."""
    work_dir = create_scratch_folder(spark, "stream")
    job = LiveScorecard(spark, work_dir)
    stream = replay_archive(
        forecasts(create_scorecard_session(spark), folder),
        ["d_num", "id"],
        f"{work_dir}/inbox",
    )
    process_available(
        aggregate_daily_totals(stream),
        job.apply,
        f"{work_dir}/checkpoint",
        mode="complete",
    )
    return job.read()


def stream_weekly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Update weekly store revenue from reports and price changes, regardless of arrival order."""
    work_dir = create_scratch_folder(spark, "stream")
    job = WeeklyRevenue(work_dir, load_raw(spark, folder))
    reports = replay_archive(
        load(spark, folder, "sales_feed"), ["report_id"], f"{work_dir}/report_inbox"
    )
    price_changes = replay_archive(
        load(spark, folder, "price_feed"), ["change_id"], f"{work_dir}/change_inbox"
    )
    process_available(
        union_streams(reports, price_changes), job.apply, f"{work_dir}/checkpoint"
    )
    return job.read()


def _stream_reports(spark: SparkSession, folder: str, job_class: type) -> DataFrame:
    work_dir = create_scratch_folder(spark, "stream")
    job = job_class(work_dir, wide_sales(spark, folder), calendar(spark, folder))
    stream = replay_archive(
        load(spark, folder, "sales_feed"), ["report_id"], f"{work_dir}/inbox"
    )
    process_available(stream, job.apply, f"{work_dir}/checkpoint")
    return job.read()
