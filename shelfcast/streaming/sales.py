"""Incrementally update daily sales and their aggregates from store reports.

Each job reads only the stored rows affected by a batch and appends only the changes.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.days import utc_date
from shelfcast.jobs.upserts import quarantine
from shelfcast.operators import feeds
from shelfcast.operators.feeds import REPORT_ORDER, SERIES_DAY
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.sources.merged import Layout, MergedTables, StagedBatch
from shelfcast.sources.scratch import Checkpoints, cached

REPORT_SCHEMA = "id string, d_num int, sent_at timestamp, report_id bigint, sales int"
REPORT_COLUMNS = (*SERIES_DAY, *REPORT_ORDER, "sales")
LATEST_REPORT_COLUMNS = (*REPORT_COLUMNS, "store_id", "item_id", "dept_id", "wm_yr_wk")

# The latest report per series and day, with the grouping keys used to aggregate it.
LATEST_REPORTS_LAYOUT = Layout(
    f"{REPORT_SCHEMA}, store_id string, item_id string, dept_id string, wm_yr_wk int",
    SERIES_DAY,
    REPORT_ORDER,
)
REPORTS_LAYOUT = Layout(REPORT_SCHEMA, (*SERIES_DAY, "report_id"), ["sent_at"])
# A day's distinct report count never decreases, so it serves as the row version.
DAILY_SALES_LAYOUT = Layout(
    "id string, d_num int, sales int, report_id bigint, n_reports bigint",
    SERIES_DAY,
    ["n_reports"],
)
TOTALS_LAYOUT = Layout(
    "level string, entity string, d_num int, units bigint, n_series bigint",
    ["level", "entity", "d_num"],
)
DELIVERIES_LAYOUT = Layout("report_id bigint, n_deliveries bigint", ["report_id"])
HEALTH_LAYOUT = Layout(
    "store_id string, sent_date date, n_deliveries bigint, n_reports bigint, n_unusable bigint, "
    "n_late bigint",
    ["store_id", "sent_date"],
)


class DailySales:
    """Maintain the latest report and the distinct report count per series and day."""

    def __init__(self, folder: str, wide_sales: DataFrame, calendar: DataFrame) -> None:
        self.check = feeds.ReportChecker(wide_sales, calendar)
        self.tables = MergedTables(wide_sales.sparkSession, folder)
        self.tables.declare("reports", REPORTS_LAYOUT)
        self.tables.declare("sales", DAILY_SALES_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of reports."""
        with Checkpoints(), cached(self.check(batch)) as checked_reports:
            quarantine(
                checked_reports,
                batch.columns,
                f"{self.tables.path}/unusable_reports",
                batch_id,
            )
            staged = StagedBatch(
                feeds.usable(checked_reports).select(*REPORT_COLUMNS).distinct(),
                SERIES_DAY,
            )
            all_reports = (
                self.tables.look_up("reports", staged)
                .unionByName(staged.rows)
                .distinct()
            )
            latest_report = F.max(F.struct(*REPORT_ORDER, "sales"))
            sales = all_reports.groupBy(*SERIES_DAY).agg(
                latest_report["sales"].alias("sales"),
                latest_report["report_id"].alias("report_id"),
                F.count("*").alias("n_reports"),
            )
            self.tables.commit(reports=staged.rows, sales=sales)

    def read(self) -> DataFrame:
        """Return the current daily sales."""
        return self.tables.read("sales")


class HierarchyTotals:
    """Maintain daily units per store and department: add new reports, retract superseded ones."""

    def __init__(self, folder: str, wide_sales: DataFrame, calendar: DataFrame) -> None:
        self.check = feeds.ReportChecker(wide_sales, calendar)
        self.tables = MergedTables(wide_sales.sparkSession, folder)
        self.tables.declare("winners", LATEST_REPORTS_LAYOUT)
        self.tables.declare("totals", TOTALS_LAYOUT)

    def apply(self, batch: DataFrame, _batch_id: int) -> None:
        """Process one micro-batch of reports."""
        with Checkpoints():
            staged = StagedBatch(get_latest_reports(self.check(batch)), SERIES_DAY)
            existing = self.tables.look_up("winners", staged)
            deltas = expand_levels(
                build_signed_deltas(
                    LATEST_REPORTS_LAYOUT.fold(existing.unionByName(staged.rows)),
                    existing,
                )
            )
            totals = deltas.selectExpr(
                *TOTALS_LAYOUT.keys, "sign * sales AS units", "sign AS n_series"
            )
            self.tables.commit(winners=staged.rows, totals=TOTALS_LAYOUT.fold(totals))

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self.tables.read("totals")


class FeedHealth:
    """Track duplicate, invalid and late reports per store and UTC send date."""

    def __init__(self, folder: str, wide_sales: DataFrame, calendar: DataFrame) -> None:
        self.check = feeds.ReportChecker(wide_sales, calendar)
        self.tables = MergedTables(wide_sales.sparkSession, folder)
        self.tables.declare("deliveries", DELIVERIES_LAYOUT)
        self.tables.declare("health", HEALTH_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Skip a replay of the last one, which would be counted twice."""
        if self.tables.notes().get("last_batch") == batch_id:
            return
        is_invalid = F.col("reason").isNotNull()
        is_new = F.col("earlier").isNull()
        with Checkpoints():
            grouped_reports = self.check(batch).groupBy(
                "report_id",
                "store_id",
                utc_date("sent_at").alias("sent_date"),
                is_invalid.alias("unusable"),
                (~is_invalid & F.col("is_late")).alias("late"),
            )
            staged = StagedBatch(
                grouped_reports.agg(F.count("*").alias("n_deliveries")),
                DELIVERIES_LAYOUT.keys,
            )
            prior_deliveries = self.tables.look_up("deliveries", staged).toDF(
                "report_id", "earlier"
            )
            health = (
                staged.rows.join(prior_deliveries.hint("merge"), "report_id", "left")
                .groupBy(*HEALTH_LAYOUT.keys)
                .agg(
                    F.sum("n_deliveries").alias("n_deliveries"),
                    F.count_if(is_new).alias("n_reports"),
                    F.count_if(is_new & F.col("unusable")).alias("n_unusable"),
                    F.count_if(is_new & F.col("late")).alias("n_late"),
                )
            )
            deliveries = staged.rows.select("report_id", "n_deliveries")
            self.tables.commit(
                {"last_batch": batch_id}, deliveries=deliveries, health=health
            )

    def read(self) -> DataFrame:
        """Return the current feed health counts."""
        return self.tables.read("health")


def get_latest_reports(checked_reports: DataFrame) -> DataFrame:
    """Return the latest valid report per series and day, matching ``LATEST_REPORTS_LAYOUT``."""
    return LATEST_REPORTS_LAYOUT.fold(
        feeds.usable(checked_reports).select(*LATEST_REPORT_COLUMNS)
    )


def build_signed_deltas(after: DataFrame, before: DataFrame) -> DataFrame:
    """Union ``after`` (``sign`` +1) and ``before`` (-1), so a signed sum gives the net change."""
    plus, minus = (F.lit(sign).cast("bigint") for sign in (1, -1))
    return after.withColumn("sign", plus).unionByName(before.withColumn("sign", minus))
