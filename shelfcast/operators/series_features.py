"""Build the feature table directly from raw inputs, without an intermediate master table.

The output matches :func:`shelfcast.operators.features.build_features`, but each feature is an
array lookup on the packed series. Daily rows are never shuffled or sorted, and any day range, past
or future, can be generated without generating rows for earlier days.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.functions.days import day_label, day_name
from shelfcast.operators.holdout import validate_horizon
from shelfcast.operators.joins import join_calendar
from shelfcast.operators.panel import filter_state, filter_prices_by_state
from shelfcast.operators.series import (
    cell,
    last_day,
    pack_series,
    pack_launched_series,
    unpack_days,
)
from shelfcast.operators.series_prices import (
    attach_prices,
    forward_filled_price_change,
    forward_fill_prices,
    get_weeks_by_day,
    price_columns,
)
from shelfcast.schema import HORIZON, LAGS, ROLLING_SIZES, SERIES_KEYS, WARMUP_DAYS

# Rolling means are computed from partial sums over blocks of this many days.
BLOCK_DAYS = math.gcd(*ROLLING_SIZES)


def add_block_sums(series: DataFrame) -> DataFrame:
    """Add ``block_sums``: each day's trailing ``BLOCK_DAYS`` sum, null if any value is null."""
    lag_sum_sql = " + ".join(f"get(cells, i - {k})" for k in range(1, BLOCK_DAYS))
    block_sums = F.expr(f"transform(cells, (cell, i) -> double(cell) + {lag_sum_sql})")
    return series.select("*", evaluate_once(block_sums).alias("block_sums"))


def rolling_mean(window_size: int = max(ROLLING_SIZES)) -> Column:
    """Compute the rolling mean ending at ``d_num - min(LAGS)``; null if any value is null."""
    return F.expr(f"({_rolling_sum_sql('d_num', window_size)}) / {window_size}")


def launch_day() -> Column:
    """Return the first day with a sale and a non-null longest rolling mean, or null if none."""
    is_launch_sql = f"get(cells, n - 1) > 0 AND ({_rolling_sum_sql('n', max(ROLLING_SIZES))}) IS NOT NULL"
    first_match_sql = (
        f"(found, n) -> coalesce(found, CASE WHEN {is_launch_sql} THEN n END)"
    )
    return F.expr(
        f"aggregate(sequence({WARMUP_DAYS}, size(cells)), int(NULL), {first_match_sql})"
    )


def find_last_feature_day(wide: DataFrame, state: str | None = None) -> int | None:
    """Return the last history day if it is known to have a feature row, otherwise ``None``.

    One series with a sale on that day and no nulls in its lag window is enough to guarantee a row.
    """
    end_day = last_day(wide)
    if end_day <= WARMUP_DAYS:
        return None
    lag_columns = map(day_name, range(end_day - WARMUP_DAYS, end_day - min(LAGS) + 1))
    predicate = " AND ".join(
        [f"{day_name(end_day)} > 0", *(f"{name} IS NOT NULL" for name in lag_columns)]
    )
    return None if filter_state(wide, state).filter(predicate).isEmpty() else end_day


def build_post_launch_features(
    series: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    first: Column | int,
    last: int,
    **extra: Column,
) -> DataFrame:
    """Build post-launch feature rows from packed series for days ``first`` through ``last``.

    Keyword arguments define extra columns, which may reference ``cells`` and ``d_num``.
    """
    start_day = F.greatest(F.lit(first), F.coalesce(launch_day(), F.lit(last + 1)))
    daily_features = _build_daily_features(
        series, calendar, prices, start_day, last, **extra
    )
    return daily_features.dropna(subset=["sales", f"rolling_mean_{max(ROLLING_SIZES)}"])


def feature_table(
    wide: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    state: str | None = None,
    **extra: Column,
) -> DataFrame:
    """Build the feature table for one state, or for all states by default."""
    series = pack_series(filter_state(wide, state))
    state_prices = filter_prices_by_state(prices, wide, state)
    return build_post_launch_features(
        series, calendar, state_prices, 1, last_day(wide), **extra
    )


def future_features(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame, horizon: int = HORIZON
) -> DataFrame:
    """Build features over the forecast horizon for every series with at least one sale."""
    return build_features_after(
        pack_launched_series(wide), calendar, prices, last_day(wide), horizon
    )


def build_features_after(
    series: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    origin: int,
    horizon: int = HORIZON,
) -> DataFrame:
    """Build features for ``horizon`` days after ``origin`` from series packed through that day."""
    validate_horizon(horizon)
    return _build_daily_features(
        series, calendar, prices, origin + 1, origin + horizon
    ).drop("sales")


def _build_daily_features(
    series: DataFrame,
    calendar: DataFrame,
    prices: DataFrame,
    first: Column | int,
    last: int,
    **extra: Column,
) -> DataFrame:
    weeks = get_weeks_by_day(calendar, last)
    day = F.col("d_num")
    with_prices = forward_fill_prices(attach_prices(series, prices, weeks))
    with_block_sums = add_block_sums(with_prices).withColumn("first", F.lit(first))
    feature_exprs = {
        **price_columns(day, weeks, prices),
        "d_num": day,
        **{f"lag_{k}": cell(k).cast("double") for k in LAGS},
        **{f"rolling_mean_{size}": rolling_mean(size) for size in ROLLING_SIZES},
        "price_change": forward_filled_price_change(day, weeks),
        **extra,
    }
    daily_features = unpack_days(with_block_sums, F.col("first"), last).select(
        *SERIES_KEYS,
        day_label(day).alias("d"),
        "sales",
        *(expr.alias(name) for name, expr in feature_exprs.items()),
    )
    calendar_columns = [name for name in calendar.columns if name != "d"]
    return join_calendar(daily_features, calendar).select(
        *SERIES_KEYS, "d", "sales", *calendar_columns, *feature_exprs
    )


def _rolling_sum_sql(day_sql: str, window_size: int) -> str:
    block_offsets = range(min(LAGS), min(LAGS) + window_size, BLOCK_DAYS)
    return " + ".join(
        f"get(block_sums, {day_sql} - {offset + 1})" for offset in block_offsets
    )
