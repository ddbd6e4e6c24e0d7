"""Data quality checks for raw input issues that would silently drop, duplicate or corrupt rows."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import text_array
from shelfcast.functions.values import nan_to_null, total
from shelfcast.operators.joins import broadcast_if_small
from shelfcast.operators.series import get_day_columns, pack_columns
from shelfcast.schema import (
    CALENDAR_TYPES,
    PRICE_KEYS,
    PRICE_TYPES,
    SERIES_KEYS,
    STORE_ITEM_KEYS,
)


def require_columns(df: DataFrame, table_name: str, required: Iterable[str]) -> None:
    """Raise ``ValueError`` with the table and column names if any required column is missing."""
    existing = {name.lower() for name in df.columns}
    if missing := [name for name in required if name not in existing]:
        raise ValueError(
            f"{table_name} lacks the required column(s) {', '.join(missing)}"
        )


def validate_inputs(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame
) -> DataFrame:
    """Validate the raw inputs and return one row per check with checked and failed counts."""
    require_columns(wide, "the wide sales table", SERIES_KEYS)
    require_columns(calendar, "the calendar", CALENDAR_TYPES)
    require_columns(prices, "the price table", PRICE_TYPES)
    reports = [
        _check_cells(wide),
        _check_items(wide),
        _check_days(wide, calendar),
        _check_prices(wide, calendar, prices),
    ]
    return reduce(DataFrame.unionByName, reports)


def _evaluate_checks(
    df: DataFrame, checks: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Compute the checked and failed counts for all checks in a single pass."""
    result_structs = (
        F.struct(
            F.lit(name).alias("check_name"),
            n_checked.cast("bigint").alias("n_checked"),
            n_failed.cast("bigint").alias("n_failed"),
        )
        for name, (n_checked, n_failed) in checks.items()
    )
    return df.agg(F.array(*result_structs).alias("checks")).select(F.inline("checks"))


def _check_cells(wide: DataFrame) -> DataFrame:
    n_missing = F.size("cells") - F.size(F.array_compact("cells"))
    never_sold = F.zeroifnull(F.array_max("cells")) <= 0
    return _evaluate_checks(
        pack_columns(wide, get_day_columns(wide)),
        {
            "missing_cell": (total(F.size("cells")), total(n_missing)),
            "never_sold": (F.count("*"), F.count_if(never_sold)),
        },
    )


def _check_items(wide: DataFrame) -> DataFrame:
    items = wide.groupBy("item_id").agg(
        (F.min("dept_id") != F.max("dept_id")).alias("torn")
    )
    return _evaluate_checks(
        items, {"item_in_several_departments": (F.count("*"), F.count_if("torn"))}
    )


def _check_days(wide: DataFrame, calendar: DataFrame) -> DataFrame:
    day_columns = get_day_columns(wide)
    matched_days = calendar.filter(
        F.array_contains(text_array(day_columns), F.col("d"))
    )
    n_days = F.lit(len(day_columns))
    return _evaluate_checks(
        matched_days, {"day_not_in_calendar": (n_days, n_days - F.count_distinct("d"))}
    )


def _check_prices(wide: DataFrame, calendar: DataFrame, prices: DataFrame) -> DataFrame:
    price = nan_to_null("sell_price")
    n_prices = F.col("n_prices")
    n_series = F.col("n_series")
    calendar_weeks = calendar.select(
        "wm_yr_wk", F.lit(True).alias("known_week")
    ).distinct()
    price_counts = (
        prices.groupBy(*PRICE_KEYS)
        .agg(
            F.count("*").alias("n_prices"),
            F.count_if(price.isNull()).alias("missing"),
            F.count_if(price <= 0).alias("nonpositive"),
        )
        .join(broadcast_if_small(calendar_weeks), "wm_yr_wk", "left")
        .groupBy(*STORE_ITEM_KEYS)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_prices", "missing", "nonpositive")
            ),
            F.sum(F.when(F.col("known_week").isNull(), n_prices)).alias("undated"),
            F.sum(F.when(n_prices > 1, n_prices)).alias("repeated"),
        )
    )
    series_counts = wide.groupBy(*STORE_ITEM_KEYS).agg(F.count("*").alias("n_series"))
    return _evaluate_checks(
        price_counts.join(series_counts, list(STORE_ITEM_KEYS), "full"),
        {
            "series_without_price": (
                total(n_series),
                total(F.when(n_prices.isNull(), n_series)),
            ),
            "missing_price": (total(n_prices), total("missing")),
            "nonpositive_price": (total(n_prices), total("nonpositive")),
            "price_without_series": (
                total(n_prices),
                total(F.when(n_series.isNull(), n_prices)),
            ),
            "week_not_in_calendar": (total(n_prices), total("undated")),
            "repeated_price_key": (total(n_prices), total("repeated")),
        },
    )
