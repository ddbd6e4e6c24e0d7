"""Statistical significance of a model's gain over the baseline."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.metrics import squared_error
from shelfcast.operators.hierarchy import drop_missing_baseline
from shelfcast.operators.scoring import ENTITY_KEYS, drop_missing_actuals
from shelfcast.schema import DAYS_PER_WEEK

# Two-sided 5% fixed-b critical value for the Bartlett kernel, as a cubic in bandwidth / sample size
# (Kiefer and Vogelsang, 2005). It approaches the normal value of 1.96 only for large samples.
CRITICAL_VALUE_COEFFICIENTS = (1.96, 2.9694, 0.4160, -0.5324)


def gain_significance(
    reconciled: DataFrame, bandwidth: int = DAYS_PER_WEEK
) -> DataFrame:
    """Run the Diebold-Mariano (1995) test on each entity's daily gain in squared error.

    Daily gains are autocorrelated, so the variance includes Bartlett-weighted autocovariances at
    lags of fewer than ``bandwidth`` rows. ``winner`` is ``model`` or ``baseline`` if the absolute
    statistic exceeds the small-sample ``critical_value``, and ``undecided`` otherwise. The
    statistic is null if the daily gain is constant.
    """
    gain = squared_error("sales", "snaive") - squared_error("sales", "pred_q50")
    valid_forecasts = drop_missing_actuals(drop_missing_baseline(reconciled))
    daily_gains = valid_forecasts.groupBy(*ENTITY_KEYS, "d_num").agg(
        F.avg(gain).alias("gain")
    )

    # The windows run over daily means, so each partition has one row per forecast day.
    entity_window = Window.partitionBy(*ENTITY_KEYS)
    deviation = F.col("surprise")
    weighted_lag_sum = sum(
        (1 - k / bandwidth)
        * F.lag(deviation, k, 0.0).over(entity_window.orderBy("d_num"))
        for k in range(1, bandwidth)
    )
    variance_terms = daily_gains.withColumn(
        "surprise", F.col("gain") - F.avg("gain").over(entity_window)
    )
    variance_terms = variance_terms.withColumn(
        "spread", deviation * (deviation + 2 * weighted_lag_sum)
    )
    has_variance = F.min("gain") < F.max("gain")
    test_results = variance_terms.groupBy(*ENTITY_KEYS).agg(
        F.count("*").alias("n_days"),
        F.avg("gain").alias("mean_gain"),
        F.when(
            has_variance, F.try_divide(F.sum("gain"), F.sqrt(F.sum("spread")))
        ).alias("statistic"),
    )
    statistic = F.col("statistic")
    bandwidth_ratio = bandwidth / F.col("n_days")
    cubic = sum(
        coef * F.least(bandwidth_ratio, F.lit(1)) ** k
        for k, coef in enumerate(CRITICAL_VALUE_COEFFICIENTS)
    )
    # A bandwidth larger than the sample size only scales the variance down proportionally.
    critical_value = cubic * F.sqrt(F.greatest(bandwidth_ratio, F.lit(1)))
    winner = (
        F.when(statistic > critical_value, "model")
        .when(statistic < -critical_value, "baseline")
        .otherwise("undecided")
    )
    return test_results.withColumns(
        {"critical_value": critical_value, "winner": winner}
    )
