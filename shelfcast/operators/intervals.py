"""Repair, recalibrate and aggregate prediction intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.metrics import error
from shelfcast.functions.values import total
from shelfcast.operators.forecast_history import get_forecast_day_range
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.operators.scoring import drop_missing_actuals
from shelfcast.schema import QUANTILE_COLUMNS

CALIBRATION_DAYS = 14
# Each tail of a 90% interval has probability 1/20.
TAIL_PROBABILITY_DENOMINATOR = 20


def repair_quantiles(forecasts: DataFrame) -> DataFrame:
    """Sort each row's quantiles and clip them at 0, flagging crossed or negative quantiles."""
    raw_quantiles = F.array(*QUANTILE_COLUMNS)
    sorted_quantiles = F.sort_array(raw_quantiles)
    low, median, high = map(F.col, QUANTILE_COLUMNS)
    return forecasts.withColumns(
        {
            **{
                name: F.greatest(sorted_quantiles[k], F.lit(0.0))
                for k, name in enumerate(QUANTILE_COLUMNS)
            },
            "was_crossed": (low > median) | (median > high),
            "was_negative": F.array_min(raw_quantiles) < 0,
        }
    )


def conformal_intervals(
    forecasts: DataFrame, calibration_days: int = CALIBRATION_DAYS
) -> DataFrame:
    """Adjust each store's later intervals using exact order statistics of its calibration errors.

    This is conformalised quantile regression with a separate correction for each bound (Romano,
    Patterson and Candès, 2019). A store with too few calibration rows keeps its bounds.
    """
    is_calibration = (
        F.col("d_num") < get_forecast_day_range(forecasts)[0] + calibration_days
    )
    # Signed margin between the actual and each bound; the smallest values are the worst violations.
    margins = F.create_map(
        F.lit("low"),
        error("sales", "pred_q5"),
        F.lit("high"),
        -error("sales", "pred_q95"),
    )
    calibration = drop_missing_actuals(forecasts.filter(is_calibration))
    # Many margins are exactly 0. Break ties to spread them across tasks and avoid skew.
    tiebreaker = F.xxhash64("id", "d_num").alias("lot")
    ranked = add_row_numbers(
        calibration.select(
            "store_id", tiebreaker, F.explode(margins).alias("bound", "margin")
        ),
        by=["store_id", "bound"],
        order=["margin", "lot"],
    )
    corrections = (
        ranked.filter(
            F.expr(f"row_no = (group_size + 1) DIV {TAIL_PROBABILITY_DENOMINATOR}")
        )
        .groupBy("store_id")
        .agg(
            *(
                _margin_for_bound(bound).alias(f"{bound}_slack")
                for bound in ("low", "high")
            )
        )
    )
    low = F.col("pred_q5") + F.zeroifnull("low_slack")
    high = F.col("pred_q95") - F.zeroifnull("high_slack")
    return join_lookup(
        forecasts.filter(~is_calibration), corrections, ["store_id"], "left"
    ).select(
        "id",
        "d_num",
        "store_id",
        low.alias("low_bound"),
        high.alias("high_bound"),
        F.col("sales").between(low, high).alias("covered"),
    )


def aggregate_intervals(forecasts: DataFrame) -> DataFrame:
    """Compute upper-level intervals under perfect correlation (summed) and independence (pooled)."""

    def pooled_half_width(lower: str, upper: str) -> Column:
        return F.sqrt(F.sum(F.greatest(F.col(upper) - F.col(lower), F.lit(0.0)) ** 2))

    centre = F.sum("pred_q50")
    return (
        expand_levels(forecasts)
        .groupBy("level", "entity", "d_num")
        .agg(
            total("sales").alias("sales"),
            centre.alias("centre"),
            F.sum("pred_q5").alias("summed_low"),
            F.sum("pred_q95").alias("summed_high"),
            (centre - pooled_half_width("pred_q5", "pred_q50")).alias("pooled_low"),
            (centre + pooled_half_width("pred_q50", "pred_q95")).alias("pooled_high"),
        )
    )


def _margin_for_bound(bound: str) -> Column:
    return F.max(F.when(F.col("bound") == bound, F.col("margin")))
