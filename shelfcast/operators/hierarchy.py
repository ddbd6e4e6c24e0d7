"""Aggregate item forecasts up the hierarchy.

Departments span stores and stores span departments, so the two levels are separate grouping sets
rather than a rollup. All sums are partially aggregated within each task before the shuffle, so a
large store or department does not cause skew.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import total
from shelfcast.operators.features import series_window
from shelfcast.operators.narrowing import cast_columns
from shelfcast.schema import (
    DAYS_PER_WEEK,
    MEASURES,
    QUANTILE_COLUMNS,
    STORE_ITEM_KEYS,
    UPPER_LEVELS,
)

# The key column of each level used in location and product combinations.
CROSS_LEVEL_KEYS = {
    "all": None,
    "state": "state_id",
    "store": "store_id",
    "category": "cat_id",
    "department": "dept_id",
    "item": "item_id",
}
CROSS_LEVEL_MEASURES = ("n_series", "sales", *QUANTILE_COLUMNS)

MissingBaseline = Literal["zero", "drop"]


def expand_levels(
    df: DataFrame, levels: Mapping[str, str | None] = UPPER_LEVELS
) -> DataFrame:
    """Explode each row into one row per level, adding ``level`` and ``entity`` grouping columns.

    ``levels`` maps each level to its key column. A level without one has a single entity, which
    is named after the level.
    """
    level_structs = (
        F.struct(
            F.lit(level).alias("level"),
            (F.col(key) if key else F.lit(level)).alias("entity"),
        )
        for level, key in levels.items()
    )
    return df.select(F.inline(F.array(*level_structs)), "*")


def add_seasonal_naive(
    df: DataFrame,
    keys: Sequence[str] = STORE_ITEM_KEYS,
    season_length: int = DAYS_PER_WEEK,
) -> DataFrame:
    """Add the baseline ``snaive``: the series' actual sales ``season_length`` rows earlier.

    This is a strong baseline: it uses week-old sales, while the models use sales at least 28 days old.
    """
    return df.withColumn(
        "snaive", F.lag("sales", season_length).over(series_window(keys))
    )


def sum_by_department(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return daily totals for each department across all stores."""
    return df.groupBy("d_num", "dept_id").agg(*_sum_measures(measures))


def sum_by_store(df: DataFrame, measures: Sequence[str] = MEASURES) -> DataFrame:
    """Return daily totals for each store."""
    return df.groupBy("d_num", "store_id").agg(*_sum_measures(measures))


def tag_level(df: DataFrame, level: str, entity_col: str) -> DataFrame:
    """Convert one level's rows to the reconciled schema; ``store_id`` is null if absent."""
    store = (
        F.col("store_id") if "store_id" in df.columns else F.lit(None).cast("string")
    )
    return _to_reconciled_schema(df, F.lit(level), F.col(entity_col), store)


def stack_levels(*level_dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, level_dfs)


def drop_missing_baseline(df: DataFrame) -> DataFrame:
    """Drop rows with no baseline to compare against."""
    return df.filter(F.col("snaive").isNotNull())


def cast_measures(df: DataFrame, dtype: str = "float") -> DataFrame:
    """Cast actuals, quantiles and the baseline to one type."""
    return cast_columns(df, dict.fromkeys(MEASURES, dtype))


def reconcile_bottom_up(
    predictions: DataFrame,
    levels: Mapping[str, str] = UPPER_LEVELS,
    missing_baseline: MissingBaseline = "zero",
) -> DataFrame:
    """Union the unaggregated item rows with their daily totals at each upper level.

    No series has a baseline in its first week. With ``"zero"``, upper levels keep those days with
    a baseline of 0, which biases results in the model's favour; ``"drop"`` excludes them for a fair
    comparison. Summed quantiles assume that all series are perfectly correlated; see
    :mod:`shelfcast.operators.distributions` for quantiles of the totals.
    """
    if missing_baseline not in ("zero", "drop"):
        raise ValueError(
            f"missing_baseline must be 'zero' or 'drop', not {missing_baseline!r}"
        )
    baseline = total("snaive") if missing_baseline == "zero" else F.sum("snaive")
    # A series has one row per day, so the extra sort keys do not affect the order. They make the
    # item and aggregate branches need the same columns, so Spark reuses one scan and one shuffle.
    window = Window.partitionBy(*STORE_ITEM_KEYS).orderBy("d_num", *levels.values())
    items = predictions.withColumn("snaive", F.lag("sales", DAYS_PER_WEEK).over(window))
    sums = (
        expand_levels(items, levels)
        .groupBy("level", "entity", "d_num")
        .agg(*_sum_measures(["sales", *QUANTILE_COLUMNS]), baseline.alias("snaive"))
    )
    level, entity = F.col("level"), F.col("entity")
    is_store = level.isin([name for name, key in levels.items() if key == "store_id"])
    upper_totals = _to_reconciled_schema(sums, level, entity, F.when(is_store, entity))
    return drop_missing_baseline(
        stack_levels(tag_level(items, "Item", "item_id"), upper_totals)
    )


def reconcile_all_levels(forecasts: DataFrame) -> DataFrame:
    """Return daily totals for all twelve combinations of location level and product level.

    Store-item rows are the input grain and need no aggregation. The nine combinations above item
    level are built from store-department totals to avoid replicating input rows twelve times.
    """
    base_df = forecasts.withColumns(
        {
            "n_series": F.lit(1).cast("bigint"),
            "sales": F.zeroifnull("sales").cast("bigint"),
        }
    )
    by_store_dept = base_df.groupBy(
        "state_id", "store_id", "cat_id", "dept_id", "d_num"
    )
    store_items = base_df.select(
        F.lit("store"),
        "store_id",
        F.lit("item"),
        "item_id",
        "d_num",
        *CROSS_LEVEL_MEASURES,
    )
    upper_totals = _sum_level_combinations(
        by_store_dept.agg(*_sum_measures(CROSS_LEVEL_MEASURES)),
        places=["all", "state", "store"],
        products=["all", "category", "department"],
    )
    return upper_totals.union(
        _sum_level_combinations(base_df, ["all", "state"], ["item"])
    ).union(store_items)


def _sum_level_combinations(
    df: DataFrame, places: Sequence[str], products: Sequence[str]
) -> DataFrame:
    for dimension, levels in (("place", places), ("product", products)):
        expanded = expand_levels(
            df, {level: CROSS_LEVEL_KEYS[level] for level in levels}
        )
        df = expanded.withColumnsRenamed(
            {"level": f"{dimension}_level", "entity": dimension}
        )
    keys = ["place_level", "place", "product_level", "product", "d_num"]
    return df.groupBy(*keys).agg(*_sum_measures(CROSS_LEVEL_MEASURES))


def _sum_measures(measures: Sequence[str]) -> list[Column]:
    return [total(name).alias(name) for name in measures]


def _to_reconciled_schema(
    df: DataFrame, level: Column, entity: Column, store: Column
) -> DataFrame:
    keys = (
        level.alias("level"),
        entity.alias("entity"),
        store.alias("store_id"),
        "d_num",
    )
    return cast_measures(df.select(*keys, *MEASURES), "double")
