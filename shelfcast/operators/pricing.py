"""Price change, revenue, elasticity and promotion analysis."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import int_array
from shelfcast.functions.values import nan_to_null, relative_change, total
from shelfcast.operators.joins import join_series
from shelfcast.operators.series import last_day, pack_columns, pack_series, unpack_days
from shelfcast.operators.series_prices import (
    attach_prices,
    forward_filled_price_change,
    forward_fill_prices,
    get_weeks_by_day,
    price_on_day,
    aggregate_series_by_week,
)
from shelfcast.schema import STORE_ITEM_KEYS

TASK_ROWS = 500_000
# Minimum discount for each band, in descending order.
DISCOUNT_BANDS = {"deep": 0.3, "medium": 0.15, "shallow": 0.05}


def price_change_events(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the days on which a series' price changed, including to or from null.

    ``strict_change`` requires a price on both days; ``filled_change`` forward-fills missing
    prices. Prices are weekly, so only week boundaries are checked.
    """
    weeks = get_weeks_by_day(calendar, last_day(wide))
    day = F.col("d_num")
    week_starts = [n for n in range(2, len(weeks) + 1) if weeks[n - 1] != weeks[n - 2]]
    series = forward_fill_prices(attach_prices(pack_columns(wide, []), prices, weeks))
    events = series.select(
        "*", F.explode(int_array(week_starts)).alias("d_num")
    ).select(
        "id",
        "d_num",
        price_on_day(day, weeks).alias("sell_price"),
        price_on_day(day - 1, weeks).alias("previous_price"),
        forward_filled_price_change(day, weeks).alias("filled_change"),
    )
    return events.filter(~F.equal_null("sell_price", "previous_price")).select(
        "id",
        "d_num",
        "sell_price",
        "previous_price",
        relative_change("sell_price", "previous_price").alias("strict_change"),
        "filled_change",
    )


def relative_price_features(wide: DataFrame, prices: DataFrame) -> DataFrame:
    """Compare each positive weekly price to its running max, department mean and item mean.

    The partition count scales with the number of price rows, which bounds the sort size per task.
    Each window covers one series, one week of an item, or one week of a store's department.
    """
    price = F.col("sell_price")
    series_keys = list(STORE_ITEM_KEYS)
    parallelism = prices.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, math.ceil(prices.count() / TASK_ROWS))
    series = wide.select("id", "dept_id", *series_keys).repartition(
        n_partitions, *series_keys
    )
    positive_prices = prices.filter(nan_to_null(price) > 0).repartition(
        n_partitions, *series_keys
    )
    matched_prices = join_series(positive_prices, series, series_keys, "inner")

    series_window = Window.partitionBy(*series_keys).orderBy("wm_yr_wk")
    running_window = series_window.rowsBetween(Window.unboundedPreceding, 0)
    week_no = F.row_number().over(series_window)
    price_history = matched_prices.withColumns(
        {
            "vs_peak": price / F.max(price).over(running_window),
            "week_no": week_no,
            "run_start": F.when(
                ~price.eqNullSafe(F.lag(price).over(series_window)), week_no
            ),
        }
    )
    run_length = F.col("week_no") - F.max("run_start").over(running_window) + 1
    features = price_history.withColumn("weeks_at_price", run_length)

    peer_keys = {
        "vs_department": ["store_id", "dept_id", "wm_yr_wk"],
        "vs_item": ["item_id", "wm_yr_wk"],
    }
    for name, keys in peer_keys.items():
        # Sum in a fixed order so floating-point rounding does not depend on the partition count.
        peer_window = Window.partitionBy(*keys).orderBy(*series_keys)
        full_window = peer_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        mean_price = F.avg(price).over(full_window)
        features = features.repartition(n_partitions, *keys).withColumn(
            name, price / mean_price
        )
    features = features.dropna(subset=["dept_id", "wm_yr_wk"])
    return features.select(
        "id", "wm_yr_wk", "sell_price", "vs_peak", *peer_keys, "weeks_at_price"
    )


def weekly_revenue(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Aggregate units, revenue and share of store revenue by store, department and week."""
    units, price = F.col("units"), F.col("sell_price")
    totals = (
        aggregate_series_by_week(wide, calendar, prices)
        .groupBy("store_id", "dept_id", "wm_yr_wk")
        .agg(
            F.sum(units).alias("units"),
            total(units * price).alias("revenue"),
            total(F.when(price.isNull(), units)).alias("unpriced_units"),
            F.sum("missing_days").alias("missing_cells"),
        )
    )
    # The window runs after aggregation, so it holds only one row per department.
    store_revenue = F.sum("revenue").over(Window.partitionBy("store_id", "wm_yr_wk"))
    return totals.withColumn("store_share", F.try_divide("revenue", store_revenue))


def price_coverage_audit(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Summarize sales with a missing or non-positive price by store and department."""
    end, sales = last_day(wide), F.col("sales")
    weeks = get_weeks_by_day(calendar, end)
    price = price_on_day(F.col("d_num"), weeks)
    selling_days = unpack_days(
        attach_prices(pack_series(wide), prices, weeks), 1, end
    ).filter(sales > 0)
    per_series = (
        selling_days.withColumn(
            "unpriced", F.when(F.coalesce(price <= 0, F.lit(True)), sales)
        )
        .groupBy("id", "dept_id", *STORE_ITEM_KEYS)
        .agg(
            F.count("*").alias("selling_days"),
            F.sum(sales).alias("units"),
            F.count("unpriced").alias("unpriced_days"),
            total("unpriced").alias("unpriced_units"),
        )
    )
    measures = ("selling_days", "units", "unpriced_days", "unpriced_units")
    return per_series.groupBy("store_id", "dept_id").agg(
        *(F.sum(name).alias(name) for name in measures),
        F.count_if(F.col("unpriced_days") > 0).alias("unpriced_series"),
        (F.sum("unpriced_units") / F.sum("units")).alias("unpriced_share"),
    )


def price_elasticity(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Estimate each department's within-series slope of log weekly units on log price."""
    weekly_df = aggregate_series_by_week(wide, calendar, prices).filter(
        "reported_days = 7 AND units > 0 AND sell_price > 0"
    )
    log_units = F.log("units")
    log_price = F.log("sell_price")
    per_series = weekly_df.groupBy("dept_id", *STORE_ITEM_KEYS).agg(
        F.count("*").alias("n_weeks"),
        F.regr_sxy(log_units, log_price).alias("sxy"),
        F.regr_sxx(log_units, log_price).alias("sxx"),
        (F.min("sell_price") < F.max("sell_price")).alias("price_moved"),
    )
    return (
        per_series.filter("price_moved")
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("n_series"),
            F.sum("n_weeks").alias("n_weeks"),
            F.try_divide(F.sum("sxy"), F.sum("sxx")).alias("elasticity"),
        )
    )


def promotion_lift(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute the unit and revenue lift of discounted weeks by department and discount band.

    Only fully reported weeks with a positive price are included. A series' regular price is its
    median price over those weeks. The baseline is the mean units of its undiscounted weeks, valued
    at the regular price so that a mistyped high price cannot inflate baseline revenue. Lift is a
    fraction: 0.5 means a 50% increase.
    """
    weekly_df = aggregate_series_by_week(wide, calendar, prices).filter(
        "reported_days = 7 AND sell_price > 0"
    )
    # The rows are already partitioned by series, so these windows need no shuffle.
    series_window = Window.partitionBy(*STORE_ITEM_KEYS)
    price = F.col("sell_price")
    regular_price = F.expr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY sell_price)"
    ).over(series_window)
    bands = (
        F.when(F.col("discount") >= threshold, name)
        for name, threshold in DISCOUNT_BANDS.items()
    )
    banded_df = (
        weekly_df.withColumn("regular", regular_price)
        .withColumn("discount", 1 - price / F.col("regular"))
        .withColumns({"depth": F.coalesce(*bands), "revenue": F.col("units") * price})
    )
    measures = ("units", "revenue")
    is_discounted = F.col("depth").isNotNull()
    baseline_units = F.avg(F.when(~is_discounted, F.col("units"))).over(series_window)
    baselines = {
        "usual_units": baseline_units,
        "usual_revenue": baseline_units * F.col("regular"),
    }
    lifts = (
        relative_change(F.sum(m), F.sum(f"usual_{m}")).alias(f"{m}_lift")
        for m in measures
    )
    return (
        banded_df.withColumns(baselines)
        .filter(is_discounted)
        .groupBy("dept_id", "depth")
        .agg(
            F.count("*").alias("n_weeks"),
            F.avg("discount").alias("mean_discount"),
            *lifts,
        )
    )
