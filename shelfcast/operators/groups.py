"""Aggregate sales over groups of series: calendar effects, weekly totals and lag features."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.days import day_label
from shelfcast.functions.matrices import sum_by_consecutive_keys, to_matrix
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.series import (
    active_days,
    cell,
    last_day,
    pack_series,
    unpack_days,
)
from shelfcast.operators.series_prices import aggregate_series_by_week
from shelfcast.schema import HORIZON
from shelfcast.sources.scratch import materialize, ship_package

# The calendar column that flags each state's SNAP benefit days.
BENEFIT_FLAGS = {"CA": "snap_ca", "TX": "snap_tx", "WI": "snap_wi"}
# HyperLogLog sketches have 2**14 registers, for a standard error of 0.8%.
SKETCH_BITS = 14


def calendar_effects(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean sales by weekday, month, event type and benefit day, per state and category.

    ``sales_index`` is the ratio of that mean to the overall mean for the state and category.
    """
    group_keys = ["state_id", "cat_id"]
    daily = (
        active_days(wide)
        .groupBy(*group_keys, "d_num")
        .agg(F.count("*").alias("n_cells"), F.sum("sales").alias("units"))
        .withColumn("d", day_label("d_num"))
    )
    state = F.col("state_id")
    flags = (F.when(state == name, F.col(flag)) for name, flag in BENEFIT_FLAGS.items())
    factors = {
        "weekday": F.col("weekday"),
        "month": F.col("month").cast("string"),
        "event": F.coalesce("event_type_1", F.lit("none")),
        "benefit": F.when(F.coalesce(*flags) == 1, "yes").otherwise("no"),
    }
    sums = (
        daily.join(calendar, "d")
        .withColumns(factors)
        .unpivot(
            [*group_keys, "n_cells", "units"], list(factors), "factor", "factor_value"
        )
        .groupBy(*group_keys, "factor", "factor_value")
        .agg(F.sum("n_cells").alias("n_cells"), F.sum("units").alias("units"))
    )
    # The window runs over aggregated sums, with one row per factor value.
    factor_window = Window.partitionBy(*group_keys, "factor")
    mean = F.col("units") / F.col("n_cells")
    overall_mean = F.sum("units").over(factor_window) / F.sum("n_cells").over(
        factor_window
    )
    return sums.withColumns(
        {"mean_sales": mean, "sales_index": F.try_divide(mean, overall_mean)}
    ).drop("units")


def approx_selling_items(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return weekly units and approximate distinct items sold per store, state and chain.

    One HyperLogLog sketch is built per store and week, then merged for the higher levels.
    """
    store_sketches = (
        aggregate_series_by_week(wide, calendar)
        .filter(F.col("units") > 0)
        .groupBy("state_id", "store_id", "wm_yr_wk")
        .agg(
            F.sum("units").alias("units"),
            F.hll_sketch_agg(F.xxhash64("item_id"), SKETCH_BITS).alias("items"),
        )
    )
    return (
        expand_levels(
            store_sketches, {"Store": "store_id", "State": "state_id", "Total": None}
        )
        .groupBy("level", "entity", "wm_yr_wk")
        .agg(
            F.sum("units").alias("units"),
            F.hll_sketch_estimate(F.hll_union_agg("items")).alias("n_items"),
        )
    )


def hierarchy_lag_features(wide: DataFrame, lag: int = HORIZON) -> DataFrame:
    """Return each series' lagged sales, item mean, store-department mean and share of store sales.

    Daily group aggregates are computed from the packed series and joined back to them, so daily
    rows are never shuffled.
    """
    ship_package(wide.sparkSession)
    end = last_day(wide)
    packed = pack_series(wide, last=end - lag)
    series = materialize(packed.select("id", "item_id", "dept_id", "store_id", "cells"))
    mean = F.zip_with("units", "reported", lambda units, n: F.try_divide(units, n))
    feature_specs = {
        "item_mean": (["item_id"], mean),
        "store_dept_mean": (["store_id", "dept_id"], mean),
        "store_units": (["store_id"], F.col("units")),
    }
    joined = series
    for name, (keys, feature_expr) in feature_specs.items():
        daily = _sum_packed_series(series, keys).select(*keys, feature_expr.alias(name))
        joined = join_lookup(joined, daily, keys)
    day_index = F.col("d_num") - (lag + 1)
    return unpack_days(joined, lag + 1, end).select(
        "id",
        "d_num",
        cell(lag).cast("double").alias(f"lag_{lag}"),
        F.get("item_mean", day_index).alias("item_mean"),
        F.get("store_dept_mean", day_index).alias("store_dept_mean"),
        F.try_divide(cell(lag), F.get("store_units", day_index)).alias("store_share"),
    )


def _sum_packed_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum daily ``units`` and non-null counts (``reported``) per group, pre-aggregating per task."""

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sales = to_matrix(batch["cells"]).astype(float)
            is_observed = ~np.isnan(sales)
            yield sum_by_consecutive_keys(
                batch,
                keys,
                units=np.where(is_observed, sales, 0),
                reported=1.0 * is_observed,
            )

    def sum_elementwise(name: str) -> Column:
        # Unlike ``sum_arrays``, this is exact for integer values.
        partial_sums = F.collect_list(name)
        rest = F.slice(partial_sums, 2, F.size(partial_sums))
        return F.aggregate(
            rest,
            partial_sums[0],
            lambda acc, arr: F.zip_with(acc, arr, lambda x, y: x + y),
        )

    sorted_series = (
        series.dropna(subset=keys).select(*keys, "cells").sortWithinPartitions(*keys)
    )
    schema = f"{sorted_series.drop('cells').schema.toDDL()}, units array<double>, reported array<double>"
    totals = (sum_elementwise(name).alias(name) for name in ("units", "reported"))
    return sorted_series.mapInArrow(sum_batches, schema).groupBy(*keys).agg(*totals)
