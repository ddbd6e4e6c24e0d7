"""Measure feature drift between training and scoring data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column

MONITORED_COLUMNS = ("sell_price", "lag_28", "rolling_mean_28")
# Values are counted in log buckets about 2% wide; the lowest holds all values up to SMALLEST_VALUE.
STEPS_PER_DOUBLING = 32
SMALLEST_VALUE = 2.0**-10
N_BINS = 10
# Added to each bin's training and holdout counts to keep the logarithm finite for empty bins.
PSEUDOCOUNT = 0.5


def feature_drift(
    df: DataFrame, columns: Sequence[str] = MONITORED_COLUMNS
) -> DataFrame:
    """Compute the population stability index (PSI) of ``is_holdout`` rows per store and column.

    Columns must be non-negative. Bins are the deciles of the store's training values, plus one for
    values above the training range and one for nulls. ``psi`` is 0 if training and holdout rows
    have the same bin distribution; above 0.25 usually warrants investigating the store's data.
    """
    is_holdout = F.col("is_holdout")
    bucketed = df.select(
        "store_id", is_holdout, *(_log_bucket(name).alias(name) for name in columns)
    )
    # The windows run over aggregated counts, with one row per log bucket.
    feature_window = Window.partitionBy("store_id", "feature")
    has_value = F.col("step").isNotNull()
    train_count = F.sum(F.when(has_value, F.col("train")))
    doubled_midpoint = 2 * train_count.over(feature_window.orderBy("step")) - F.col(
        "train"
    )
    decile = F.floor(
        F.try_divide(N_BINS * doubled_midpoint, 2 * train_count.over(feature_window))
    )
    counts = (
        bucketed.unpivot(["store_id", "is_holdout"], None, "feature", "step")
        .groupBy("store_id", "feature", "step")
        .agg(
            F.count_if(~is_holdout).alias("train"),
            F.count_if(is_holdout).alias("holdout"),
        )
        .withColumn("band", F.when(has_value, F.coalesce(decile, F.lit(N_BINS))))
        .groupBy("store_id", "feature", "band")
        .agg(F.sum("train").alias("train"), F.sum("holdout").alias("holdout"))
    )
    train_share = _bin_proportion("train")
    holdout_share = _bin_proportion("holdout")
    return (
        counts.withColumn(
            "term", (holdout_share - train_share) * F.log(holdout_share / train_share)
        )
        .groupBy("store_id", "feature")
        .agg(
            F.sum("train").alias("train_rows"),
            F.sum("holdout").alias("holdout_rows"),
            F.sum("term").alias("psi"),
        )
        .filter("train_rows > 0 AND holdout_rows > 0")
    )


def _log_bucket(name: str) -> Column:
    value = as_column(name).cast("double")
    log2_value = F.log2(F.greatest(value, F.lit(SMALLEST_VALUE)))
    return F.when(value.isNotNull(), F.floor(STEPS_PER_DOUBLING * log2_value + 0.5))


def _bin_proportion(count_col: str) -> Column:
    """Return a bin's smoothed share of ``count_col``. The window has one row per bin, at most 12."""
    smoothed_count = F.col(count_col) + PSEUDOCOUNT
    return smoothed_count / F.sum(smoothed_count).over(
        Window.partitionBy("store_id", "feature")
    )
