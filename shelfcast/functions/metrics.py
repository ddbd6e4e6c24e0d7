"""Forecast error metrics as row-level and aggregate expressions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, as_column


def error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return actual minus forecast, in double precision regardless of the input types."""
    return as_column(actual).cast("double") - as_column(forecast).cast("double")


def squared_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Return the square of :func:`error`."""
    residual = error(actual, forecast)
    return residual * residual


def root_mean_squared_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Compute the RMSE over rows where both values are non-null."""
    return F.sqrt(F.avg(squared_error(actual, forecast)))


def mean_absolute_error(actual: ColumnOrName, forecast: ColumnOrName) -> Column:
    """Compute the MAE over rows where both values are non-null."""
    return F.avg(F.abs(error(actual, forecast)))


def pinball(actual: ColumnOrName, forecast: ColumnOrName, alpha: float) -> Column:
    """Return the per-row pinball loss, whose mean is minimised by the ``alpha`` quantile."""
    residual = error(actual, forecast)
    return F.when(residual >= 0, alpha * residual).otherwise((alpha - 1) * residual)


def within_interval(
    actual: ColumnOrName, low: ColumnOrName, high: ColumnOrName
) -> Column:
    """Check ``low <= actual <= high``; false if ``low > high`` or any value is null."""
    return F.coalesce(
        as_column(actual).between(as_column(low), as_column(high)), F.lit(False)
    )


def share(condition: Column) -> Column:
    """Compute the fraction of rows where the condition is true, ignoring nulls."""
    return F.avg(condition.cast("int"))


def coverage_pct(actual: ColumnOrName, low: ColumnOrName, high: ColumnOrName) -> Column:
    """Compute the percentage of rows whose actual value is within the prediction interval."""
    return 100 * share(within_interval(actual, low, high))


def quantile_names(
    quantiles: Sequence[float], prefix: str = "pred_"
) -> dict[str, float]:
    """Map column names to quantiles, naming each by its nearest percent, as in ``pred_q95``."""
    names = {f"{prefix}q{round(alpha * 100)}": alpha for alpha in quantiles}
    if len(names) < len(quantiles):
        raise ValueError(
            f"quantiles {list(quantiles)} do not round to different percents"
        )
    return names
