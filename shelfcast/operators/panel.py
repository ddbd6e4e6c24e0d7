"""Unpivot wide sales into the daily panel, with one row per series and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import int_array, text_array
from shelfcast.operators.joins import join_calendar, join_series
from shelfcast.operators.narrowing import INTEGER_TYPES, build_type_plan
from shelfcast.operators.series import get_day_columns, pack_columns
from shelfcast.operators.series_prices import (
    attach_prices,
    filter_calendar_days,
    get_extra_price_columns,
    price_columns,
    get_weeks_for_labels,
)
from shelfcast.schema import DEFAULT_STATE, PRICE_TYPES, SERIES_KEYS, STORE_ITEM_KEYS


def filter_state(df: DataFrame, state: str | None = DEFAULT_STATE) -> DataFrame:
    """Keep one state's rows, or all rows if ``state`` is ``None``."""
    return df if state is None else df.filter(F.col("state_id") == state)


def filter_prices_by_state(
    prices: DataFrame, wide: DataFrame, state: str | None
) -> DataFrame:
    """Filter prices to the state's ``store_id`` range, a superset of the prices it needs.

    A range filter is much cheaper than a join. When store ids are prefixed with their state, it
    prunes all prices from other states.
    """
    if state is None:
        return prices
    series = filter_state(wide, state)
    min_store, max_store = (
        series.agg(agg_fn("store_id")).scalar() for agg_fn in (F.min, F.max)
    )
    return prices.filter(F.col("store_id").between(min_store, max_store))


def unpivot_days(
    wide: DataFrame,
    id_cols: Sequence[str] = SERIES_KEYS,
    var_name: str = "d",
    value_name: str = "sales",
) -> DataFrame:
    """Unpivot all columns not in ``id_cols``, keeping zeros and nulls."""
    value_cols = [name for name in wide.columns if name not in id_cols]
    packed = pack_columns(wide, value_cols, id_cols)
    return packed.select(
        *id_cols, _explode_columns(value_cols).alias(var_name, value_name)
    )


def build_master(
    wide: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    state: str | None = DEFAULT_STATE,
) -> DataFrame:
    """Join each series' daily sales with the calendar columns and the weekly price.

    Prices, including any extra columns in the price table, are joined before the unpivot, so the
    daily rows are never shuffled.
    """
    day_cols = get_day_columns(wide)
    packed = pack_columns(filter_state(wide, state), day_cols)
    weeks = get_weeks_for_labels(calendar, day_cols)
    series = attach_prices(packed, filter_prices_by_state(prices, wide, state), weeks)
    day_structs = F.arrays_zip(
        text_array(day_cols), "cells", int_array(range(1, len(day_cols) + 1))
    )
    daily_df = series.select(
        *SERIES_KEYS, "prices", F.inline(day_structs).alias("d", "sales", "_day")
    )
    master_df = join_calendar(daily_df, calendar).withColumns(
        price_columns(F.col("_day"), weeks, prices)
    )
    return master_df.drop("prices", "_day")


def build_master_type_plan(
    wide: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    state: str | None = DEFAULT_STATE,
) -> DataFrame:
    """Find the narrowest types for the master table's integer columns without unpivoting."""
    series = filter_state(wide, state)
    day_cols = get_day_columns(wide)
    min_max = F.explode(F.array(F.array_min("cells"), F.array_max("cells"))).alias(
        "sales"
    )
    sales = pack_columns(series, day_cols, STORE_ITEM_KEYS).select(min_max)
    plan = build_type_plan(sales, INTEGER_TYPES).union(
        build_type_plan(filter_calendar_days(calendar, day_cols), INTEGER_TYPES)
    )
    if not get_extra_price_columns(prices):
        return plan
    period_prices = prices.filter(
        F.array_contains(
            int_array(get_weeks_for_labels(calendar, day_cols)), F.col("wm_yr_wk")
        )
    )
    matched_prices = join_series(
        period_prices, series, STORE_ITEM_KEYS, "left_semi"
    ).drop(*PRICE_TYPES)
    return plan.union(build_type_plan(matched_prices, INTEGER_TYPES))


def sort_panel(
    df: DataFrame, keys: Sequence[str] = ("id",), time_col: str = "d_num"
) -> DataFrame:
    """Sort by series and day number. Only needed for output, as windows do their own sorting."""
    return df.orderBy(*keys, time_col)


def _explode_columns(names: Sequence[str]) -> Column:
    """Explode into (column name, value) rows. Unlike ``unpivot``, the query plan does not grow."""
    return F.inline(F.arrays_zip(text_array(names), "cells"))
