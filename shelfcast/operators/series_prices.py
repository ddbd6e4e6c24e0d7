"""Weekly prices and retail weeks for packed series."""

from collections.abc import Sequence
from itertools import accumulate, groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, int_array, evaluate_once, text_array
from shelfcast.functions.days import day_name
from shelfcast.functions.values import as_column, nan_to_null, relative_change
from shelfcast.operators.joins import join_series
from shelfcast.operators.series import repartition_by_store_item, last_day, pack_columns
from shelfcast.schema import PRICE_TYPES, SERIES_KEYS, STORE_ITEM_KEYS

DayWeeks = Sequence[int | None]


def get_weeks_by_day(calendar: DataFrame, n_days: int) -> DayWeeks:
    """Return the retail week for days 1 through ``n_days``; ``None`` if not in the calendar."""
    return get_weeks_for_labels(
        calendar, [day_name(day) for day in range(1, n_days + 1)]
    )


def get_weeks_for_labels(calendar: DataFrame, labels: Sequence[str]) -> DayWeeks:
    """Return the retail week for each day label; ``None`` if not in the calendar."""
    rows = (
        filter_calendar_days(calendar, labels)
        .select("d", "wm_yr_wk")
        .take(len(labels) + 1)
    )
    week_by_label = dict(rows)
    if len(week_by_label) < len(rows):
        raise ValueError("the calendar lists a day more than once")
    return [week_by_label.get(label) for label in labels]


def filter_calendar_days(calendar: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Filter the calendar to the given day labels."""
    return calendar.filter(F.array_contains(text_array(labels), F.col("d")))


def get_extra_price_columns(prices: DataFrame) -> list[str]:
    """Return column names other than the keys and the price, such as promotion flags."""
    return [name for name in prices.columns if name.lower() not in PRICE_TYPES]


def attach_prices(series: DataFrame, prices: DataFrame, weeks: DayWeeks) -> DataFrame:
    """Add a ``prices`` struct of arrays for ``sell_price`` and extra columns; null if unmatched.

    Each array has one element per run of consecutive days in the same week. Duplicate rows for a
    store, item and week raise an error.
    """
    value_columns = ["sell_price", *get_extra_price_columns(prices)]
    weekly_prices = prices.filter(F.col("wm_yr_wk").isNotNull())
    weekly_prices = weekly_prices.withColumn(
        "sell_price", nan_to_null("sell_price").cast("double")
    )
    entries = F.collect_list(
        F.struct("wm_yr_wk", *map(as_column, value_columns))
    ).alias("entries")
    entry_weeks = F.col("entries.wm_yr_wk")
    error_message = F.format_string(
        "store %s has several prices for item %s in one week", *STORE_ITEM_KEYS
    )
    validated_weeks = F.when(
        F.size(F.array_distinct(entry_weeks)) == F.size(entry_weeks), entry_weeks
    )

    def align_to_weeks(name: str) -> Column:
        def lookup_value(week: Column) -> Column:
            return F.get(
                "entries", F.array_position("own_weeks", week).cast("int") - 1
            )[name]

        return F.transform(
            int_array(week for week, _ in groupby(weeks)), lookup_value
        ).alias(name)

    packed_prices = (
        weekly_prices.groupBy(*STORE_ITEM_KEYS)
        .agg(entries)
        .withColumn(
            "own_weeks",
            evaluate_once(validated_weeks.otherwise(F.raise_error(error_message))),
        )
        .select(
            *STORE_ITEM_KEYS,
            F.struct(*map(align_to_weeks, value_columns)).alias("prices"),
        )
    )
    return join_series(
        repartition_by_store_item(series), packed_prices, STORE_ITEM_KEYS
    )


def price_on_day(day: Column, weeks: DayWeeks, field: str = "sell_price") -> Column:
    """Look up a ``prices`` field for ``day``, a 1-based index into ``weeks``; null if missing."""
    return F.get(
        F.col("prices")[field], F.get(int_array(_number_week_runs(weeks)), day - 1) - 1
    )


def price_columns(day: Column, weeks: DayWeeks, prices: DataFrame) -> dict[str, Column]:
    """Build lookup expressions for ``sell_price`` and each extra price column on ``day``."""
    value_columns = ("sell_price", *get_extra_price_columns(prices))
    return {name: price_on_day(day, weeks, name) for name in value_columns}


def forward_fill_prices(series: DataFrame) -> DataFrame:
    """Add ``carried``: forward-filled weekly prices, with a leading null before the first week."""
    filled_prices = F.aggregate(
        "prices.sell_price",
        F.array(F.lit(None).cast("double")),
        lambda acc, price: F.array_append(
            acc, F.coalesce(price, F.element_at(acc, -1))
        ),
    )
    return series.withColumn("carried", filled_prices)


def forward_filled_price_change(day: Column, weeks: DayWeeks) -> Column:
    """Compute the relative day-over-day price change; requires :func:`forward_fill_prices`."""
    week_indices = int_array([0, *_number_week_runs(weeks)])
    filled_prices = F.col("carried")
    return relative_change(
        filled_prices[week_indices[day]], filled_prices[week_indices[day - 1]]
    )


def aggregate_series_by_week(
    wide: DataFrame, calendar: DataFrame, prices: DataFrame | None = None
) -> DataFrame:
    """Aggregate sales by series and retail week, excluding days missing from the calendar.

    Each row has ``units``, ``reported_days`` and ``missing_days``, plus ``sell_price`` if prices
    are given. Daily values are summed within the packed row, so no ``groupBy`` is needed.
    """
    weeks = get_weeks_by_day(calendar, last_day(wide))
    week_day_pairs = sorted(
        (week, day) for day, week in enumerate(weeks, start=1) if week is not None
    )
    week_lengths = {
        week: len(list(days))
        for week, days in groupby(week for week, _ in week_day_pairs)
    }
    week_starts = list(accumulate(week_lengths.values(), initial=1))[:-1]
    week_slices = F.arrays_zip(
        *map(
            int_array,
            (
                range(len(week_lengths)),
                week_lengths,
                week_starts,
                week_lengths.values(),
            ),
        )
    )

    series = pack_columns(wide, [day_name(day) for _, day in week_day_pairs])
    if prices is not None:
        series = attach_prices(series, prices, list(week_lengths))
    exploded = series.select(
        "*", F.inline(week_slices).alias("slot", "wm_yr_wk", "start", "length")
    )
    weekly_sales = exploded.select(
        *SERIES_KEYS,
        "wm_yr_wk",
        *([] if prices is None else [F.expr("prices.sell_price[slot] AS sell_price")]),
        F.slice("cells", "start", "length").alias("cells"),
    )
    n_reported = F.size(F.array_compact("cells"))
    return weekly_sales.withColumns(
        {
            "units": array_sum("cells"),
            "reported_days": n_reported,
            "missing_days": F.size("cells") - n_reported,
        }
    ).drop("cells")


def _number_week_runs(weeks: DayWeeks) -> list[int]:
    return [
        run_no for run_no, (_, days) in enumerate(groupby(weeks), start=1) for _ in days
    ]
