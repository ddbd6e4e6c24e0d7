"""Packed series: one row per series, with daily values in an array column named ``cells``.

A sales history has far fewer series than series-days. Joins therefore run on packed rows, and the
arrays are exploded last, in the task that aggregates or writes them, so daily rows are never
shuffled. The size of a packed row depends only on the number of days.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import first_sale_day, evaluate_once
from shelfcast.functions.days import DAY_PREFIX, day_name
from shelfcast.functions.values import quoted
from shelfcast.schema import SERIES_KEYS, STORE_ITEM_KEYS
from shelfcast.sources.storage import estimate_input_bytes

DAY_COLUMN = re.compile(rf"{DAY_PREFIX}[1-9][0-9]*")
# Typical size of a Parquet row group, the smallest unit a task can read.
TASK_BYTES = 128 * 2**20


def get_day_columns(wide: DataFrame) -> list[str]:
    """Return the names of all columns in a wide table except the series keys."""
    return [name for name in wide.columns if name not in SERIES_KEYS]


def last_day(wide: DataFrame) -> int:
    """Return the last day number, validating that day columns are contiguous from ``d_1``."""
    day_columns = get_day_columns(wide)
    if malformed := [name for name in day_columns if not DAY_COLUMN.fullmatch(name)]:
        raise ValueError(f"malformed day label: {', '.join(malformed)}")
    if missing := {day_name(day) for day in range(1, len(day_columns) + 1)} - set(
        day_columns
    ):
        raise ValueError(f"day columns have gaps: {', '.join(sorted(missing))} missing")
    return len(day_columns)


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` if the input is too small to use every core.

    Intended for compute-heavy stages, which Spark would otherwise run with too little parallelism.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if estimate_input_bytes(df) >= parallelism * TASK_BYTES
        else df.repartition(parallelism, *keys)
    )


def repartition_by_store_item(series: DataFrame) -> DataFrame:
    """Repartition packed series on the store-item join key with an explicit partition count.

    Otherwise AQE would coalesce partitions by size, although each row later explodes into hundreds.
    """
    spark = series.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    target_partitions = min(
        estimate_input_bytes(series) // TASK_BYTES, shuffle_partitions
    )
    return series.repartition(
        max(target_partitions, spark.sparkContext.defaultParallelism), *STORE_ITEM_KEYS
    )


def pack_columns(
    wide: DataFrame, columns: Sequence[str], keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Select the keys and pack ``columns`` into ``cells``, pruning other columns from the scan.

    A column missing from the table becomes a null element.
    """
    existing = set(wide.columns)
    exprs = [
        quoted(name) if name in existing else "CAST(NULL AS INT)" for name in columns
    ]
    cells = (
        F.expr(f"array({', '.join(exprs)})") if exprs else F.array().cast("array<int>")
    )
    packed = wide.select(*keys, evaluate_once(cells).alias("cells"))
    return spread(
        packed, STORE_ITEM_KEYS if set(STORE_ITEM_KEYS) <= set(keys) else keys
    )


def pack_series(
    wide: DataFrame,
    first: int = 1,
    last: int | None = None,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Pack days ``first`` through ``last``, defaulting to the full history."""
    last = last_day(wide) if last is None else last
    return pack_columns(wide, [day_name(day) for day in range(first, last + 1)], keys)


def cell(days_back: int = 0) -> Column:
    """Look up the packed value ``days_back`` days before ``d_num``; null if out of bounds."""
    return F.expr(f"get(cells, d_num - {days_back + 1})")


def unpack_days(series: DataFrame, first: Column | int, last: int) -> DataFrame:
    """Explode each series into one row per ``d_num`` from ``first`` through ``last``.

    Adds ``sales`` and keeps the packed columns. ``first`` may vary by series; a series produces
    no rows if its ``first`` is null or after ``last``.
    """
    first = F.lit(first)
    day_range = F.when(first <= last, F.sequence(first, F.lit(last)))
    return series.select("*", F.explode(day_range).alias("d_num")).withColumn(
        "sales", cell()
    )


def pack_series_with_first_sale(wide: DataFrame, last: int | None = None) -> DataFrame:
    """Pack series through day ``last`` and add ``first_sale_day`` (null if there is no sale)."""
    packed = pack_series(wide, last=last)
    return packed.select(
        "*", evaluate_once(first_sale_day("cells")).alias("first_sale_day")
    )


def pack_launched_series(wide: DataFrame, last: int | None = None) -> DataFrame:
    """Filter :func:`pack_series_with_first_sale` to series with a sale by day ``last``."""
    return pack_series_with_first_sale(wide, last).filter(
        F.col("first_sale_day").isNotNull()
    )


def active_days(wide: DataFrame) -> DataFrame:
    """Return daily rows with non-null sales, starting at each series' first sale.

    Leading zeros are excluded because they carry no information about demand.
    """
    daily_sales = unpack_days(
        pack_launched_series(wide), F.col("first_sale_day"), last_day(wide)
    )
    return daily_sales.filter(F.col("sales").isNotNull())
