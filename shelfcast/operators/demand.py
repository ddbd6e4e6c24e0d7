"""Demand profiles, computed from each series' own sales history."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_mean, int_array, evaluate_once
from shelfcast.functions.metrics import quantile_names
from shelfcast.operators.series import (
    active_days,
    cell,
    pack_series_with_first_sale,
    last_day,
    pack_series,
    pack_launched_series,
    unpack_days,
)
from shelfcast.operators.series_features import add_block_sums, launch_day, rolling_mean
from shelfcast.operators.stockouts import MIN_MISSED_UNITS
from shelfcast.schema import DAYS_PER_WEEK, WARMUP_DAYS

# Thresholds from Syntetos, Boylan and Croston (2005) for the average demand interval (ADI) and the
# squared coefficient of variation (CV2) of demand sizes.
ADI_THRESHOLD = Fraction("1.32")
CV2_THRESHOLD = Fraction("0.49")

LAUNCH_WEEKS = 8
STEADY_STATE_DAYS = 28
CORRELATION_LAGS = (1, 7, 14, 28, 35)
SALES_QUANTILES = (0.05, 0.5, 0.95, 0.99)


def series_lifecycle(wide_df: DataFrame) -> DataFrame:
    """Return each series' selling period and the days the feature table drops, by reason."""
    series = add_block_sums(pack_series(wide_df)).withColumn("launch_day", launch_day())
    day, sales = F.col("d_num"), F.col("sales")
    classes = {
        "warmup_days": day <= WARMUP_DAYS,
        "incomplete_days": sales.isNull() | rolling_mean().isNull(),
        "prelaunch_days": F.col("launch_day").isNull() | (day < F.col("launch_day")),
        "kept_days": F.lit(True),
    }
    first_match = F.coalesce(
        *(F.when(cond, k) for k, cond in enumerate(classes.values()))
    )
    daily_df = unpack_days(series, 1, last_day(wide_df)).withColumn(
        "class_no", first_match
    )
    return daily_df.groupBy("id").agg(
        F.min(F.when(sales > 0, day)).alias("first_sale_day"),
        F.max(F.when(sales > 0, day)).alias("last_sale_day"),
        F.max("launch_day").alias("launch_day"),
        *(_count(F.col("class_no") == k).alias(name) for k, name in enumerate(classes)),
    )


def launch_curves(wide_df: DataFrame, weeks: int = LAUNCH_WEEKS) -> DataFrame:
    """Compare new series' sales in each week after launch with their steady-state level.

    Lag features are uninformative in those weeks, so a department's curve can serve as a proxy.
    Week 1 starts the day after the first sale, since that sale's day is nonzero by definition. The
    steady-state level is the mean of the 28 days after the launch weeks. Series too recent to
    cover that period are excluded.

    A series is new if its first sale follows at least 28 days without sales, and that gap is
    unlikely to be chance given its later sales rate. Otherwise every slow-moving item would be
    classified as new.
    """
    idle_days = F.col("first_sale_day") - 1
    week = F.col("week_no")
    span = weeks * DAYS_PER_WEEK
    start = F.col("first_sale_day") + 1
    end = last_day(wide_df)
    post_launch_rate = array_mean(F.slice("cells", start, end))
    steady_state_mean = array_mean(F.slice("cells", start + span, STEADY_STATE_DAYS))
    week_mean = array_mean(
        F.slice("cells", start + (week - 1) * DAYS_PER_WEEK, DAYS_PER_WEEK)
    )
    return (
        pack_launched_series(wide_df)
        .filter(
            (idle_days >= STEADY_STATE_DAYS)
            & (start + span + STEADY_STATE_DAYS - 1 <= end)
        )
        .filter(idle_days * post_launch_rate >= MIN_MISSED_UNITS)
        .select("*", evaluate_once(steady_state_mean).alias("settled"))
        .select("*", F.explode(int_array(range(1, weeks + 1))).alias("week_no"))
        .select("dept_id", "week_no", "settled", evaluate_once(week_mean).alias("sold"))
        .dropna()
        .groupBy("dept_id", "week_no")
        .agg(
            F.count("*").alias("n_series"),
            F.avg("sold").alias("mean_sales"),
            F.try_divide(F.sum("sold"), F.sum("settled")).alias("vs_settled"),
        )
    )


def demand_classes(wide_df: DataFrame) -> DataFrame:
    """Classify each series by average demand interval (``adi``) and size variability (``cv2``).

    Thresholds are compared in integer arithmetic, so rounding cannot misclassify boundary cases.
    """
    sales = F.col("sales")
    is_active = (F.col("d_num") >= F.col("first_sale_day")) & sales.isNotNull()
    sums = (
        unpack_days(pack_series_with_first_sale(wide_df), 1, last_day(wide_df))
        .groupBy("id")
        .agg(
            _count(is_active).alias("active_days"),
            _count(sales > 0).alias("selling_days"),
            F.sum(sales).cast("decimal(16,0)").alias("units"),
            F.sum((sales.cast("bigint") * sales).cast("decimal(19,0)")).alias(
                "squares"
            ),
        )
    )
    selling_days = F.col("selling_days")
    squared_units = F.col("units") * F.col("units")
    cv2_numerator = selling_days * F.col("squares") - squared_units
    is_low_adi = _is_below(F.col("active_days"), selling_days, ADI_THRESHOLD)
    is_low_cv2 = _is_below(cv2_numerator, squared_units, CV2_THRESHOLD)
    demand_class = (
        F.when(selling_days == 0, "never_sold")
        .when(is_low_adi & is_low_cv2, "smooth")
        .when(is_low_adi, "erratic")
        .when(is_low_cv2, "intermittent")
        .otherwise("lumpy")
    )
    return sums.select(
        "id",
        "active_days",
        "selling_days",
        F.try_divide("active_days", selling_days).alias("adi"),
        F.try_divide(cv2_numerator.cast("double"), squared_units.cast("double")).alias(
            "cv2"
        ),
        demand_class.alias("demand_class"),
    )


def lag_autocorrelation(
    wide_df: DataFrame, lags: Sequence[int] = CORRELATION_LAGS
) -> DataFrame:
    """Compute the autocorrelation at each lag for every series with sales, from its first sale."""

    def summarize_lag(lag: int) -> Column:
        current = F.col("sales")
        lagged = F.col(f"lag_{lag}")
        denominator = F.sqrt(F.regr_sxx(current, lagged) * F.regr_syy(current, lagged))
        correlation = F.try_divide(F.regr_sxy(current, lagged), denominator)
        return F.struct(
            F.lit(lag).alias("lag_days"),
            F.regr_count(current, lagged).cast("int").alias("n_pairs"),
            # Clamp to [-1, 1], as rounding can push a perfect correlation just out of range.
            (F.signum(correlation) * F.least(F.abs(correlation), F.lit(1.0))).alias(
                "correlation"
            ),
        )

    age = F.col("d_num") - F.col("first_sale_day")
    pairs = active_days(wide_df).withColumns(
        {f"lag_{k}": F.when(age >= k, cell(k)) for k in lags}
    )
    summaries = pairs.groupBy("id").agg(
        F.array(*map(summarize_lag, lags)).alias("lags")
    )
    return summaries.select("id", F.inline_outer("lags"))


def sales_quantiles(
    wide_df: DataFrame, quantiles: Sequence[float] = SALES_QUANTILES
) -> DataFrame:
    """Compute quantiles of daily units per store and department, from each series' first sale.

    Units are integers, so a frequency table is both exact and cheaper than a sketch. The window
    stays small: it has one row per distinct value, and k distinct values require about k * k / 2
    units sold.
    """
    keys = ["store_id", "dept_id"]
    n_cells = F.sum("count")
    window = Window.partitionBy(*keys)
    cdf = n_cells.over(window.orderBy("sales")) / n_cells.over(window)
    histogram = (
        active_days(wide_df).groupBy(*keys, "sales").count().withColumn("reached", cdf)
    )
    quantile_cols = (
        F.min(F.when(F.col("reached") >= level, F.col("sales"))).alias(name)
        for name, level in quantile_names(quantiles, prefix="").items()
    )
    return histogram.groupBy(*keys).agg(n_cells.alias("n_cells"), *quantile_cols)


def _count(condition: Column) -> Column:
    return F.count_if(condition).cast("int")


def _is_below(numerator: Column, denominator: Column, threshold: Fraction) -> Column:
    return numerator * threshold.denominator < denominator * threshold.numerator
