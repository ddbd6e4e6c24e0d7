"""Tests that merges and streams produce the same tables after replays, reordering and crashes."""

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shelfcast.jobs.refresh import refresh_features
from shelfcast.operators.features import build_features
from shelfcast.operators.joins import join_calendar, join_prices
from shelfcast.plans import updating_sql
from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.parquet import read_table
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load, load_raw
from shelfcast.streaming.revenue import WeeklyRevenue, union_streams
from shelfcast.streaming.running import process_available, replay_archive
from shelfcast.streaming.sales import DailySales
from shelfcast.streaming.scorecard import LiveScorecard, aggregate_daily_totals
from tests.support import assert_same_rows, rows_of, run_sql, stop


def make_shuffled_stream(spark, folder: str, table_name: str):
    """Stream a table in random order, spreading days and duplicate messages across batches."""
    df = load(spark, folder, table_name).selectExpr("*", "rand(1) AS turn")
    return replay_archive(
        df, ["turn"], f"{create_scratch_folder(spark, 'test')}/inbox"
    ).drop("turn")


def crash_and_restart(spark, stream_df, job_factory, output_mode: str = "append"):
    """Crash a stream after its second batch is written but before Spark commits it, then restart."""
    work_dir = create_scratch_folder(spark, "test")
    applied_batch_ids = []

    def apply_batch(job, batch_df, batch_id):
        job.apply(batch_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            stop()

    with pytest.raises(StreamingQueryException, match="Stopped"):
        process_available(
            stream_df,
            partial(apply_batch, job_factory(work_dir)),
            f"{work_dir}/checkpoint",
            output_mode,
        )
    job = job_factory(work_dir)
    process_available(
        stream_df, partial(apply_batch, job), f"{work_dir}/checkpoint", output_mode
    )
    assert applied_batch_ids == [0, 1, 1, 2]
    return job.read()


def run_reports_with_restart(job_class, spark, folder):
    wide_df, calendar_df, _ = load_raw(spark, folder)
    stream_df = make_shuffled_stream(spark, folder, "sales_feed")
    return crash_and_restart(
        spark, stream_df, lambda work_dir: job_class(work_dir, wide_df, calendar_df)
    )


def run_revenue_with_restart(spark, folder):
    streams = (
        make_shuffled_stream(spark, folder, name)
        for name in ("sales_feed", "price_feed")
    )
    job_factory = partial(WeeklyRevenue, raw=load_raw(spark, folder))
    return crash_and_restart(spark, union_streams(*streams), job_factory)


def run_scorecard_with_restart(spark, folder):
    daily_totals_df = aggregate_daily_totals(
        make_shuffled_stream(spark, folder, "base_forecasts")
    )
    return crash_and_restart(
        spark, daily_totals_df, partial(LiveScorecard, spark), "complete"
    )


def apply_out_of_order(table_factory, batches):
    """Apply the last batch first, compact and reopen the table, then apply all batches in order."""
    first, second, third = batches
    table = table_factory()
    table.apply(third[1], third[0])
    table.compact()
    reopened = table_factory()
    for batch_id, batch_df in (first, second, third):
        reopened.apply(batch_df, batch_id)
    return reopened.read()


def test_invalid_reports_are_quarantined_once_with_reason(
    spark, odd_folder, odd_raw, tmp_path
):
    reports_df = load(spark, odd_folder, "sales_feed").distinct()
    job = DailySales(str(tmp_path), odd_raw.wide, odd_raw.calendar)
    job.apply(reports_df, 0)
    job.apply(reports_df, 0)
    job.apply(reports_df.limit(0), 1)
    invalid_df = read_table(spark, f"{tmp_path}/unusable_reports")
    reasons = {reason for (reason,) in rows_of(invalid_df, "reason")}
    assert reasons == {
        "unknown series",
        "unknown day",
        "missing sales",
        "negative sales",
    }
    assert (
        invalid_df.count() + job.read().groupBy().sum("n_reports").first()[0]
        == reports_df.count()
    )


def test_incremental_refresh_matches_full_rebuild_and_is_idempotent(
    spark, odd_folder, odd_raw, tmp_path
):
    reports_df = load(spark, odd_folder, "sales_feed")
    changes_df = refresh_features(odd_raw, reports_df, str(tmp_path))
    assert set(rows_of(changes_df, "change_kind")) == {
        ("insert",),
        ("update",),
        ("delete",),
    }
    assert refresh_features(odd_raw, reports_df, str(tmp_path)).isEmpty()

    merged_df = spark.createDataFrame(
        run_sql(odd_folder, updating_sql.UPSERT_DAILY_SALES)
    )
    with_keys_df = merged_df.join(odd_raw.wide, "id")
    daily_sales_df = with_keys_df.selectExpr(
        *SERIES_KEYS, "concat('d_', d_num) AS d", "sales"
    )
    master_df = join_prices(
        join_calendar(daily_sales_df, odd_raw.calendar), odd_raw.prices
    )
    assert_same_rows(read_table(spark, str(tmp_path)), build_features(master_df))
