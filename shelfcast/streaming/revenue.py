"""Incrementally update weekly store revenue from sales reports and price changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import total
from shelfcast.jobs.upserts import PriceBook
from shelfcast.operators import feeds
from shelfcast.operators.joins import join_prices
from shelfcast.schema import PRICE_KEYS
from shelfcast.sources.csv import RawInputs
from shelfcast.sources.merged import Layout, StagedBatch
from shelfcast.sources.scratch import Checkpoints, materialize
from shelfcast.streaming.sales import (
    LATEST_REPORTS_LAYOUT,
    get_latest_reports,
    build_signed_deltas,
)

# Use decimals so that retracting a sale cancels it exactly; floats would leave rounding errors.
MONEY_TYPE = "decimal(38, 12)"
REVENUE_LAYOUT = Layout(
    f"store_id string, wm_yr_wk int, units bigint, revenue {MONEY_TYPE}, unpriced_units bigint",
    ["store_id", "wm_yr_wk"],
)


def union_streams(reports: DataFrame, price_changes: DataFrame) -> DataFrame:
    """Union both streams, wrapping each row in either a ``report`` or a ``change`` struct.

    This lets a single query write the tables and a single checkpoint track both streams' offsets.
    """
    return reports.select(F.struct("*").alias("report")).unionByName(
        price_changes.select(F.struct("*").alias("change")), allowMissingColumns=True
    )


class WeeklyRevenue:
    """Maintain weekly revenue, recomputing only the series-weeks with new reports or prices."""

    def __init__(self, folder: str, raw: RawInputs) -> None:
        self.check = feeds.ReportChecker(raw.wide, raw.calendar)
        self.prices = PriceBook(folder, raw.prices, raw.calendar)
        self.tables = self.prices.tables
        self.tables.declare("winners", LATEST_REPORTS_LAYOUT)
        self.tables.declare("revenue", REVENUE_LAYOUT)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process one micro-batch from :func:`union_streams`."""
        with Checkpoints():
            price_updates = materialize(
                self.prices.accept(_extract_messages(batch, "change"), batch_id)
            )
            latest_reports = materialize(
                get_latest_reports(self.check(_extract_messages(batch, "report")))
            )
            keys = price_updates.select(*PRICE_KEYS).union(
                latest_reports.select(*PRICE_KEYS)
            )
            affected_keys = StagedBatch(keys.distinct(), PRICE_KEYS)
            old_sales = materialize(self.tables.look_up("winners", affected_keys))
            old_prices = materialize(self.tables.look_up("prices", affected_keys))
            new_prices = self.prices.layout.fold(old_prices.unionByName(price_updates))
            updated_sales = _join_current_prices(
                LATEST_REPORTS_LAYOUT.merge(latest_reports, old_sales), new_prices
            )
            revenue_deltas = _aggregate_weekly_revenue(
                build_signed_deltas(
                    updated_sales, _join_current_prices(old_sales, old_prices)
                )
            )
            self.tables.commit(
                prices=price_updates, winners=latest_reports, revenue=revenue_deltas
            )

    def read(self) -> DataFrame:
        """Return the current weekly revenue."""
        return self.tables.read("revenue").withColumn(
            "revenue", F.col("revenue").cast("double")
        )


def _join_current_prices(sales: DataFrame, price_versions: DataFrame) -> DataFrame:
    return join_prices(sales, feeds.prices_in_force(price_versions))


def _aggregate_weekly_revenue(deltas: DataFrame) -> DataFrame:
    units = F.col("sign") * F.col("sales")
    price = F.col("sell_price")
    return deltas.groupBy(*REVENUE_LAYOUT.keys).agg(
        F.sum(units).alias("units"),
        total((units * price).cast(MONEY_TYPE)).alias("revenue"),
        total(F.when(price.isNull(), units)).alias("unpriced_units"),
    )


def _extract_messages(batch: DataFrame, message_type: str) -> DataFrame:
    return batch.filter(F.col(message_type).isNotNull()).select(f"{message_type}.*")
