"""Estimate quantiles of department and store totals, since item quantiles are not additive.

This follows the empirical-copula method of Ben Taieb, Taylor and Hyndman (2017). Each historical
day is one scenario, in which each series takes the forecast quantile that matches the rank of its
residual on that day. This preserves the dependence between series. The quantiles of a total are
then computed from its summed scenarios.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.matrices import (
    from_matrix,
    sum_arrays,
    sum_by_consecutive_keys,
    to_matrix,
)
from shelfcast.functions.values import total
from shelfcast.operators.forecast_history import (
    get_forecast_day_range,
    get_history_before,
    pack_by_store_department,
    iter_forecast_day_slices,
)
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.reconciliation import STORE_DEPARTMENT_DAY_KEYS
from shelfcast.schema import (
    DAYS_PER_WEEK,
    QUANTILE_COLUMNS,
    QUANTILES,
    SEED,
    STORE_ITEM_KEYS,
)
from shelfcast.sources.scratch import materialize, ship_package

MIN_SCENARIOS = 56
# The increment and multipliers of the SplitMix64 generator.
MIX_STEP, *MIX_FACTORS = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)
ENTITY_DAY_KEYS = ["level", "entity", "d_num"]
SCENARIO_SCHEMA = "d_num int, store_id string, dept_id string, units array<double>"


def reconcile_distributions(
    forecasts: DataFrame,
    wide: DataFrame,
    earlier: DataFrame | None = None,
    seed: int = SEED,
) -> DataFrame:
    """Return daily quantiles, actuals and summed item quantiles for each department and store.

    A bias that is negligible in a single series accumulates in a total. If ``earlier`` provides the
    same model's past quantiles and actuals, each level's quantiles are recalibrated using its
    errors on the days before these forecasts, normalised by interval width.
    """
    totals = _aggregate_distributions(forecasts, wide, seed)
    if earlier is None:
        return totals
    past_totals = _aggregate_distributions(
        earlier.filter(F.col("d_num") < get_forecast_day_range(forecasts)[0]),
        wide,
        seed,
    )
    median = F.col("pred_q50")
    width = F.col("pred_q95") - F.col("pred_q5")
    error_quantiles = F.percentile_approx(
        F.try_divide(F.col("sales") - median, width), list(QUANTILES)
    )
    calibration = past_totals.groupBy("level").agg(error_quantiles.alias("misses"))
    calibrated = {
        name: F.greatest(
            F.coalesce(median + F.col("misses")[k] * width, name), F.lit(0.0)
        )
        for k, name in enumerate(QUANTILE_COLUMNS)
    }
    return (
        join_lookup(totals, calibration, ["level"], "left")
        .withColumns(calibrated)
        .drop("misses")
    )


def centre_totals(totals: DataFrame, past_medians: DataFrame) -> DataFrame:
    """Bias-correct the output of :func:`reconcile_distributions` using only past median forecasts.

    Each entity's quantiles are scaled so that the ratio of their median to the summed item medians
    matches the median historical ratio of sales to summed medians. Entities without usable history
    are left unchanged.
    """
    totals = materialize(totals)
    history = past_medians.filter(
        F.col("d_num") < get_forecast_day_range(totals)[0]
    ).dropna(subset=["sales"])
    daily_ratio = F.try_divide(F.sum("sales"), F.sum("pred_q50")).alias("ratio")
    entity_days = expand_levels(history).groupBy(*ENTITY_DAY_KEYS).agg(daily_ratio)
    ratios = entity_days.groupBy("level", "entity").agg(
        F.median("ratio").alias("ratio")
    )
    raw_scale = F.try_divide(F.col("ratio") * F.col("summed_q50"), "pred_q50")
    scale = F.when((raw_scale > 0) & (F.col("ratio") > 0), raw_scale).otherwise(1)
    scaled = {name: F.col(name) * scale for name in QUANTILE_COLUMNS}
    joined = join_lookup(totals, ratios, ["level", "entity"], "left")
    return joined.withColumns(scaled).drop("ratio")


def _aggregate_distributions(
    forecasts: DataFrame, wide: DataFrame, seed: int
) -> DataFrame:
    ship_package(forecasts.sparkSession)
    start, _ = get_forecast_day_range(forecasts)
    n_scenarios = max(start - 1, MIN_SCENARIOS)
    seeds = F.xxhash64(F.lit(seed), *STORE_ITEM_KEYS)
    series = get_history_before(forecasts, wide, start, n_scenarios).withColumn(
        "seed", seeds
    )
    packed = pack_by_store_department(forecasts, series, *QUANTILE_COLUMNS)
    partial_sums = packed.mapInArrow(_sum_scenarios, SCENARIO_SCHEMA)
    grouped_scenarios = expand_levels(partial_sums).groupBy(*ENTITY_DAY_KEYS)
    sorted_scenarios = grouped_scenarios.agg(
        F.sort_array(sum_arrays("units")).alias("units")
    )
    quantiles = (
        _quantile(alpha, n_scenarios).alias(name)
        for name, alpha in zip(QUANTILE_COLUMNS, QUANTILES)
    )
    sums = (
        F.sum(name).alias(name.replace("pred_", "summed_")) for name in QUANTILE_COLUMNS
    )
    grouped_forecasts = expand_levels(forecasts).groupBy(*ENTITY_DAY_KEYS)
    return grouped_forecasts.agg(
        F.count("*").alias("n_series"), total("sales").alias("sales"), *sums
    ).join(sorted_scenarios.select(*ENTITY_DAY_KEYS, *quantiles), ENTITY_DAY_KEYS)


def _compute_scenario_positions(sales_history: pa.Array, seeds: pa.Array) -> pa.Array:
    """Map each historical day to a position: -1 is the low quantile, 0 the median and 1 the high.

    Ties are broken randomly per series to avoid spurious correlation between sparse series.
    Unreported days and days before the first sale carry no information and get a random rank.
    """
    sales = to_matrix(sales_history).astype(float)
    sales[np.cumsum(sales > 0, axis=1) == 0] = np.nan
    is_observed = ~np.isnan(sales)
    draws = _generate_uniform_draws(seeds.to_numpy().view(np.uint64), sales.shape[1])
    ranks = np.lexsort((draws, _compute_weekday_residuals(sales))).argsort()
    probs = np.where(
        is_observed,
        (ranks + 0.5) / is_observed.sum(axis=1, keepdims=True).clip(1),
        draws,
    )
    return from_matrix(
        np.take_along_axis(
            _compute_normalised_quantiles(sales), probs.argsort().argsort(), axis=1
        )
    )


def _compute_weekday_residuals(sales: np.ndarray) -> np.ndarray:
    """Subtract each day's weekday mean. Level shifts are kept, as they also cause forecast errors."""
    padded = np.pad(
        sales, ((0, 0), (0, -sales.shape[1] % DAYS_PER_WEEK)), constant_values=np.nan
    )
    weeks = np.ma.masked_invalid(padded.reshape(len(sales), -1, DAYS_PER_WEEK))
    residuals = (weeks - weeks.mean(axis=1, keepdims=True)).filled(np.nan)
    return residuals.reshape(padded.shape)[:, : sales.shape[1]]


def _generate_uniform_draws(seeds: np.ndarray, n_days: int) -> np.ndarray:
    """Return a deterministic uniform draw between 0 and 1 for each seed and day."""
    state = seeds[:, None] + MIX_STEP * np.arange(n_days, dtype=np.uint64)
    for shift, factor in zip((30, 27), MIX_FACTORS):
        state = (state ^ state >> shift) * factor
    return (state ^ state >> 31) / 2.0**64


def _compute_normalised_quantiles(sales: np.ndarray) -> np.ndarray:
    """Return evenly spaced sales quantiles, normalised to each series' low, median and high ones.

    These supply the distribution shape that three quantiles leave unspecified. Where two of the
    three coincide, as with intermittent demand, the position falls back to the lower one.
    """
    sorted_sales = np.nan_to_num(np.sort(sales))
    n_observed = np.isfinite(sales).sum(axis=1, keepdims=True)
    probs = (np.arange(sales.shape[1]) + 0.5) / sales.shape[1]
    values, low, median, high = (
        np.take_along_axis(sorted_sales, (prob * n_observed).astype(int), axis=1)
        for prob in (probs, *QUANTILES)
    )
    spans = np.where(probs < 0.5, median - low, high - median)
    fallback = np.tile(np.digitize(probs, QUANTILES[1:]) - 1.0, (len(sales), 1))
    return np.divide(values - median, spans, out=fallback, where=spans > 0).astype(
        "float32"
    )


def _sum_scenarios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum scenario sales, clipped at 0, over consecutive rows of one store, department and day."""
    for batch in batches:
        positions = to_matrix(
            _compute_scenario_positions(batch["cells"], batch["seed"])
        )
        sums = [
            _sum_daily_scenarios(days, positions[parent_indices])
            for days, parent_indices in iter_forecast_day_slices(batch)
        ]
        yield from pa.Table.from_batches(sums).combine_chunks().to_batches()


def _sum_daily_scenarios(days: pa.RecordBatch, positions: np.ndarray) -> pa.RecordBatch:
    low, median, high = np.sort([days[name] for name in QUANTILE_COLUMNS], axis=0)[
        ..., None
    ]
    spans = np.where(positions < 0, median - low, high - median)
    return sum_by_consecutive_keys(
        days, STORE_DEPARTMENT_DAY_KEYS, units=np.maximum(median + positions * spans, 0)
    )


def _quantile(alpha: float, n_scenarios: int) -> Column:
    """Interpolate the sorted ``units`` array, where element k is the (k + 0.5) / n quantile."""
    index, fraction = divmod(alpha * n_scenarios - 0.5, 1)
    return (1 - fraction) * F.get("units", int(index)) + fraction * F.get(
        "units", int(index) + 1
    )
