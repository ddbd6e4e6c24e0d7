"""Split the feature table by time, training on earlier days and holding out the latest."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import total
from shelfcast.schema import HORIZON, LABEL, LAGS, NON_FEATURES


def validate_horizon(horizon: int) -> None:
    """Require a horizon from 1 to the smallest lag, so holdout sales cannot leak into features."""
    if not 1 <= horizon <= min(LAGS):
        raise ValueError(
            f"horizon must be from 1 to the smallest lag, {min(LAGS)}; got {horizon}"
        )


def holdout_cutoff(df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Return one row with ``cutoff_day``, the first of the whole table's last ``horizon`` days."""
    validate_horizon(horizon)
    return df.agg((F.max("d_num") - (horizon - 1)).alias("cutoff_day"))


def cutoff_day(
    df: DataFrame, horizon: int = HORIZON, last_day: int | None = None
) -> Column:
    """Return the cutoff as a literal to allow predicate pushdown; null for an empty table.

    Pass ``last_day``, if known, to avoid a table scan.
    """
    validate_horizon(horizon)
    cutoff = (
        holdout_cutoff(df, horizon).first()[0]
        if last_day is None
        else last_day - horizon + 1
    )
    return F.lit(cutoff).cast("int")


def holdout_split(
    df: DataFrame, horizon: int = HORIZON, last_day: int | None = None
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into training and holdout DataFrames."""
    cutoff = cutoff_day(df, horizon, last_day)
    return df.filter(F.col("d_num") < cutoff), df.filter(F.col("d_num") >= cutoff)


def mark_holdout(
    df: DataFrame, horizon: int = HORIZON, last_day: int | None = None
) -> DataFrame:
    """Add ``is_holdout``, which is true on and after the cutoff day."""
    return df.withColumn(
        "is_holdout", F.col("d_num") >= cutoff_day(df, horizon, last_day)
    )


def split_sizes(
    df: DataFrame, horizon: int = HORIZON, last_day: int | None = None
) -> DataFrame:
    """Return one row with the cutoff day and the row and series counts of each split."""
    cutoff = cutoff_day(df, horizon, last_day)
    day = F.col("d_num")
    per_series = df.groupBy("id").agg(
        F.count_if(day < cutoff).alias("train"),
        F.count_if(day >= cutoff).alias("holdout"),
    )
    return per_series.agg(
        cutoff.alias("cutoff_day"),
        total("train").alias("train_rows"),
        total("holdout").alias("holdout_rows"),
        F.count_if(F.col("train") > 0).alias("train_series"),
        F.count_if(F.col("holdout") > 0).alias("holdout_series"),
        F.count_if(F.col("train") == 0).alias("unseen_series"),
    )


def get_feature_names(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = NON_FEATURES
) -> list[str]:
    """Return all column names except the label and excluded columns, in schema order."""
    return [name for name in df.columns if name != label and name not in exclude]


def select_features(
    df: DataFrame, label: str = LABEL, exclude: Sequence[str] = NON_FEATURES
) -> DataFrame:
    """Select the feature columns followed by the label."""
    return df.select(*get_feature_names(df, label, exclude), label)
