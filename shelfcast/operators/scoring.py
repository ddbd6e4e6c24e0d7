"""Forecast evaluation metrics. Rows with a null actual are excluded from scoring."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import (
    coverage_pct,
    pinball,
    quantile_names,
    root_mean_squared_error,
    share,
    squared_error,
    within_interval,
)
from shelfcast.operators.hierarchy import (
    add_seasonal_naive,
    drop_missing_baseline,
    expand_levels,
)
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.schema import QUANTILE_COLUMNS, QUANTILES, UPPER_LEVELS

ENTITY_KEYS = ("level", "entity")
# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def drop_missing_actuals(df: DataFrame, actual_col: str = "sales") -> DataFrame:
    """Drop rows with a null actual, which cannot be scored."""
    return df.filter(F.col(actual_col).isNotNull())


def rmse(
    df: DataFrame,
    actual_col: str = "sales",
    pred_col: str = "pred_q50",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the root mean squared error, overall or per group."""
    return df.groupBy(*by).agg(
        root_mean_squared_error(actual_col, pred_col).alias("rmse")
    )


def gain_over_naive(
    reconciled: DataFrame, by: Sequence[str] = ENTITY_KEYS
) -> DataFrame:
    """Compare median forecast and baseline RMSE; a positive ``gain`` means the model is better."""
    return (
        drop_missing_actuals(drop_missing_baseline(reconciled))
        .groupBy(*by)
        .agg(*_errors_and_gain())
    )


def interval_coverage(
    df: DataFrame,
    lower_col: str = "pred_q5",
    upper_col: str = "pred_q95",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the percentage of actuals within the prediction interval, overall or per group."""
    return (
        drop_missing_actuals(df)
        .groupBy(*by)
        .agg(coverage_pct("sales", lower_col, upper_col).alias("coverage_pct"))
    )


def scorecard(reconciled: DataFrame) -> DataFrame:
    """Compute RMSE, gain and interval coverage per entity, pooling item rows across stores."""
    return (
        drop_missing_actuals(drop_missing_baseline(reconciled))
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.count("*").alias("n_rows"),
            *_errors_and_gain(),
            coverage_pct("sales", "pred_q5", "pred_q95").alias("coverage_pct"),
        )
    )


def mean_pinball_losses(quantiles: Sequence[float] = QUANTILES) -> dict[str, Column]:
    """Build a mean pinball loss aggregate per quantile, e.g. ``loss_q5`` for ``pred_q5``."""
    return {
        f"loss_{name}": F.avg(pinball("sales", f"pred_{name}", alpha)).alias(
            f"loss_{name}"
        )
        for name, alpha in quantile_names(quantiles, prefix="").items()
    }


def pinball_loss(
    forecasts: DataFrame, by: Sequence[str] = (), quantiles: Sequence[float] = QUANTILES
) -> DataFrame:
    """Compute the mean pinball loss per quantile and across quantiles, overall or per group."""
    losses = mean_pinball_losses(quantiles)
    grouped = drop_missing_actuals(forecasts).groupBy(*by)
    scored = grouped.agg(F.count("*").alias("n_rows"), *losses.values())
    return scored.withColumn("mean_loss", sum(map(F.col, losses)) / len(losses))


def quantile_calibration(forecasts: DataFrame) -> DataFrame:
    """Compute empirical quantile coverage for each exact decile of the median forecast."""
    with_actuals = drop_missing_actuals(forecasts).select(
        "id", "d_num", "sales", *QUANTILE_COLUMNS
    )
    ranked = add_row_numbers(with_actuals, by=[], order=["pred_q50", "id", "d_num"])
    decile = F.expr("int(10 * (row_no - 1) DIV group_size) + 1").alias("decile")
    sales = F.col("sales")
    return ranked.groupBy(decile).agg(
        F.count("*").alias("n_rows"),
        F.avg("pred_q50").alias("mean_forecast"),
        F.avg(sales).alias("mean_sales"),
        share(sales < F.col("pred_q5")).alias("below_q5"),
        share(sales <= F.col("pred_q50")).alias("at_most_q50"),
        share(sales > F.col("pred_q95")).alias("above_q95"),
        share(within_interval(sales, "pred_q5", "pred_q95")).alias("covered"),
    )


def worst_series(forecasts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each store's top series by the median's excess squared error over the baseline.

    Spark applies the rank limit in every task before the shuffle, so a store's window partition
    receives at most ``top_n`` rows per task.
    """
    errors = (
        drop_missing_actuals(
            drop_missing_baseline(add_seasonal_naive(forecasts, keys=["id"]))
        )
        .groupBy("store_id", "id")
        .agg(
            F.count("*").alias("n_days"),
            F.sum(squared_error("sales", "pred_q50")).alias("model_sse"),
            F.sum(squared_error("sales", "snaive")).alias("snaive_sse"),
        )
        .withColumn("excess", F.col("model_sse") - F.col("snaive_sse"))
    )
    rank_window = Window.partitionBy("store_id").orderBy(F.desc("excess"), "id")
    return (
        errors.filter(F.col("excess") > 0)
        .withColumn("rank_no", F.row_number().over(rank_window))
        .filter(F.col("rank_no") <= top_n)
        .select(
            "store_id", "rank_no", "id", "n_days", "model_sse", "snaive_sse", "excess"
        )
    )


def approx_quantile_columns(
    column: Column | str, quantiles: Sequence[float]
) -> list[Column]:
    """Build the aggregates ``q5``, ``q50``, ... from a single bounded-size, mergeable sketch."""
    estimates = F.percentile_approx(column, list(quantiles), QUANTILE_ACCURACY)
    names = quantile_names(quantiles, prefix="")
    return [estimates[index].alias(name) for index, name in enumerate(names)]


def approx_error_quantiles(forecasts: DataFrame) -> DataFrame:
    """Compute approximate quantiles of item-level errors per store, per department and overall."""
    residual = F.col("sales") - F.col("pred_q50")
    return (
        expand_levels(drop_missing_actuals(forecasts), {**UPPER_LEVELS, "Total": None})
        .groupBy(*ENTITY_KEYS)
        .agg(
            F.count("*").alias("n_rows"), *approx_quantile_columns(residual, QUANTILES)
        )
    )


def _errors_and_gain() -> list[Column]:
    model_rmse = root_mean_squared_error("sales", "pred_q50")
    snaive_rmse = root_mean_squared_error("sales", "snaive")
    return [
        model_rmse.alias("model_rmse"),
        snaive_rmse.alias("snaive_rmse"),
        (snaive_rmse - model_rmse).alias("gain"),
    ]
