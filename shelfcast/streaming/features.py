"""Maintain the latest lag features per series for scoring as sales reports arrive."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.operators import feeds
from shelfcast.operators.joins import join_series
from shelfcast.operators.series import pack_series
from shelfcast.schema import LAGS, ROLLING_SIZES, SALES_FEATURES
from shelfcast.sources.merged import VERSION, Layout, MergedTables, StagedBatch
from shelfcast.sources.scratch import Checkpoints

REPORT_COLUMNS = ("d_num", *feeds.REPORT_ORDER, "sales")
WINDOW_DAYS = max(*ROLLING_SIZES, max(LAGS) - min(LAGS) + 1)
FEATURES_LAYOUT = Layout(
    f"id string, d_num int, {', '.join(f'{name} double' for name in SALES_FEATURES)}, "
    "reports array<struct<d_num int, sent_at timestamp, report_id bigint, sales int>>, "
    f"{VERSION} bigint",
    ["id"],
    [VERSION],
)


class LatestFeatures:
    """Maintain each series' features for the day ``min(LAGS)`` days after its last reported day.

    The last reported day never decreases, so state is bounded: a series keeps only the latest
    report per day in a trailing 28-day window. Unreported days fall back to the history, or to 0
    past its end. The history is sorted by series ID, so a small batch can skip most of it.
    """

    def __init__(self, folder: str, wide_sales: DataFrame, calendar: DataFrame) -> None:
        self.check = feeds.ReportChecker(wide_sales, calendar)
        history = pack_series(wide_sales).select("id", "cells").orderBy("id")
        self.tables = MergedTables(wide_sales.sparkSession, folder)
        self.tables.declare("history", Layout.versioned(history, ["id"]), history)
        self.tables.declare("features", FEATURES_LAYOUT)

    def apply(self, batch: DataFrame, _batch_id: int) -> None:
        """Process one micro-batch of reports."""
        with Checkpoints():
            latest_reports = feeds.winning_reports(
                feeds.usable(self.check(batch)).select("id", *REPORT_COLUMNS)
            )
            self.tables.commit(
                features=self._update(StagedBatch(latest_reports, ["id"]))
            )

    def read(self) -> DataFrame:
        """Return the current features."""
        return self.tables.read("features").drop("reports")

    def _update(self, staged: StagedBatch) -> DataFrame:
        existing_reports = self.tables.look_up("features", staged).select(
            "id", F.inline("reports")
        )
        latest_reports = feeds.winning_reports(
            existing_reports.unionByName(staged.rows)
        )
        last_day, day = F.col("last_day"), F.col("d_num")
        recent_reports = (
            latest_reports.withColumn(
                "last_day", F.max(day).over(Window.partitionBy("id"))
            )
            .filter(day > last_day - WINDOW_DAYS)
            .groupBy("id", "last_day")
            .agg(F.collect_list(F.struct(*REPORT_COLUMNS)).alias("reports"))
        )
        series = join_series(
            recent_reports, self.tables.look_up("history", staged), ["id"], "inner"
        )
        sales_newest_first = F.transform(
            F.sequence(last_day, last_day - (WINDOW_DAYS - 1)), _sales_on_day
        )
        return series.select(
            "*", evaluate_once(sales_newest_first).alias("recent")
        ).select(
            "id",
            (last_day + min(LAGS)).alias("d_num"),
            *(F.get("recent", lag - min(LAGS)).alias(f"lag_{lag}") for lag in LAGS),
            *(
                _trailing_mean(size).alias(f"rolling_mean_{size}")
                for size in ROLLING_SIZES
            ),
            "reports",
        )


def _sales_on_day(day: Column) -> Column:
    reported = F.get(
        "reports.sales", F.array_position("reports.d_num", day).cast("int") - 1
    )
    fallback = F.when(day > F.size("cells"), 0).otherwise(F.get("cells", day - 1))
    return F.coalesce(reported, fallback).cast("double")


def _trailing_mean(size: int) -> Column:
    return (
        F.aggregate(F.slice("recent", 1, size), F.lit(0.0), lambda acc, x: acc + x)
        / size
    )
