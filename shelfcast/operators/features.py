"""Build lag, rolling-mean and price features from a stored daily panel.

Lags are row offsets, so the panel must have exactly one row per series and day. All windows share
the same partitioning and ordering, so they need only one shuffle and one sort. Each window
partition holds one series, so its size depends only on the number of days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shelfcast.functions.days import day_number
from shelfcast.functions.values import relative_change
from shelfcast.schema import LAGS, ROLLING_SIZES

SERIES_PARTITION_KEYS = ("id",)
# Running totals of these types neither round nor overflow.
EXACT_SUM_TYPES = ("tinyint", "smallint", "int")


def series_window(keys: Sequence[str] = SERIES_PARTITION_KEYS) -> WindowSpec:
    """Return a window partitioned by series and ordered by day."""
    return Window.partitionBy(*keys).orderBy("d_num")


def add_lags(
    df: DataFrame,
    value_col: str = "sales",
    lags: Sequence[int] = LAGS,
    keys: Sequence[str] = SERIES_PARTITION_KEYS,
) -> DataFrame:
    """Add ``lag_k``: the value k rows earlier in the series, null in its first k rows."""
    return df.withColumns(_lags(value_col, lags, keys))


def add_rolling_means(
    df: DataFrame,
    value_col: str = "lag_28",
    sizes: Sequence[int] = ROLLING_SIZES,
    keys: Sequence[str] = SERIES_PARTITION_KEYS,
) -> DataFrame:
    """Add ``rolling_mean_n``: the mean over the last n rows, null unless all n have a value."""
    return df.withColumns(_rolling_means(df, value_col, sizes, keys))


def add_price_change(
    df: DataFrame,
    value_col: str = "sell_price",
    fill: bool = True,
    keys: Sequence[str] = SERIES_PARTITION_KEYS,
) -> DataFrame:
    """Add ``price_change`` relative to the previous row; ``fill`` forward-fills missing prices."""
    return df.withColumn("price_change", _price_change(value_col, fill, keys))


def drop_warmup(
    df: DataFrame, subset: Sequence[str] = ("lag_28", "rolling_mean_28")
) -> DataFrame:
    """Drop rows whose history is too short or has gaps. Nulls in other columns are kept."""
    return df.dropna(subset=list(subset))


def trim_prelaunch(
    df: DataFrame, value_col: str = "sales", keys: Sequence[str] = SERIES_PARTITION_KEYS
) -> DataFrame:
    """Drop rows before each series' first sale and rows where ``value_col`` is null."""
    cumulative_df = df.withColumn(
        "_sold", F.sum(value_col).over(_cumulative_window(keys))
    )
    return cumulative_df.filter(
        (F.col("_sold") > 0) & F.col(value_col).isNotNull()
    ).drop("_sold")


def build_features(master: DataFrame) -> DataFrame:
    """Build the model-ready feature table from a master table.

    Warm-up rows are dropped before launch detection, so a sale during warm-up is not a launch.
    """
    # Adding these columns together takes one pass over each series instead of one per feature.
    features = {
        **_lags("sales", LAGS, SERIES_PARTITION_KEYS),
        **_rolling_means(
            master, "sales", ROLLING_SIZES, SERIES_PARTITION_KEYS, lag=min(LAGS)
        ),
        "price_change": _price_change("sell_price", True, SERIES_PARTITION_KEYS),
    }
    panel = master.withColumn("d_num", day_number("d"))
    return trim_prelaunch(drop_warmup(panel.withColumns(features)))


def _lags(
    value_col: str, lags: Sequence[int], keys: Sequence[str]
) -> dict[str, Column]:
    return {
        f"lag_{k}": F.lag(value_col, k).over(series_window(keys)).cast("double")
        for k in lags
    }


def _rolling_means(
    df: DataFrame,
    value_col: str,
    sizes: Sequence[int],
    keys: Sequence[str],
    lag: int = 0,
) -> dict[str, Column]:
    """Build rolling-mean columns, using differences of running totals where those are exact.

    This is cheaper than a sliding frame, which Spark re-aggregates for every row.
    """

    def rolling_agg(size: int, agg_expr: Column) -> Column:
        if dict(df.dtypes).get(value_col) not in EXACT_SUM_TYPES:
            return agg_expr.over(series_window(keys).rowsBetween(1 - size - lag, -lag))
        total_before_frame = F.coalesce(
            agg_expr.over(_cumulative_window(keys, lag + size)), F.lit(0)
        )
        return agg_expr.over(_cumulative_window(keys, lag)) - total_before_frame

    def rolling_mean(size: int) -> Column:
        return F.when(
            rolling_agg(size, F.count(value_col)) == size,
            rolling_agg(size, F.sum(value_col)) / size,
        )

    return {f"rolling_mean_{size}": rolling_mean(size) for size in sizes}


def _price_change(value_col: str, fill: bool, keys: Sequence[str]) -> Column:
    if not fill:
        return relative_change(value_col, F.lag(value_col).over(series_window(keys)))
    last_price = F.last(value_col, ignorenulls=True)
    return relative_change(
        last_price.over(_cumulative_window(keys)),
        last_price.over(_cumulative_window(keys, lag=1)),
    )


def _cumulative_window(keys: Sequence[str], lag: int = 0) -> WindowSpec:
    return series_window(keys).rowsBetween(Window.unboundedPreceding, -lag)
