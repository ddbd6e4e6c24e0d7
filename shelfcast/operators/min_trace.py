"""Minimum-trace reconciliation (Wickramasuriya, Athanasopoulos and Hyndman, 2019).

The base forecast of a series is its predicted median. For stores and departments, it is the mean
sales on the same weekday four to seven weeks earlier. Base forecasts are adjusted to the coherent
forecasts with minimum error variance, given the covariance W of their errors before the first
forecast day.

W is the sample covariance over T past days, shrunk towards its diagonal. It is therefore a diagonal
matrix plus a rank-T matrix, so it is never materialized and needs no pairwise computation over
series. Each day has one constraint per store and per department. The stores' Lagrange multipliers
are eliminated exactly, leaving a linear system with one unknown per department and per past day,
built as a distributed sum over stores. Its size does not depend on the number of items or stores.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum, int_array, evaluate_once, text_array
from shelfcast.functions.matrices import (
    from_matrix,
    sum_arrays,
    sum_by_consecutive_keys,
    to_matrix,
)
from shelfcast.operators.forecast_history import (
    get_forecast_day_range,
    get_history_before,
    pack_by_store_department,
    iter_forecast_day_slices,
)
from shelfcast.operators.hierarchy import expand_levels
from shelfcast.operators.joins import join_lookup, join_series
from shelfcast.operators.reconciliation import (
    DEPARTMENT_DAY_KEYS,
    STORE_DEPARTMENT_DAY_KEYS,
    STORE_DAY_KEYS,
)
from shelfcast.operators.series import pack_series
from shelfcast.schema import STORE_ITEM_KEYS
from shelfcast.sources.scratch import Checkpoints, materialize, ship_package

WEEKDAY_LAGS = (28, 35, 42, 49)
# Keeps W invertible for series whose past errors were all 0.
VARIANCE_FLOOR = 1e-3
MIN_SHRINKAGE = 0.01
ITEM_COLUMNS = ["item_id", *STORE_DEPARTMENT_DAY_KEYS, "pred_q50", "target"]


def reconcile_min_trace(
    forecasts: DataFrame,
    wide: DataFrame,
    past_forecasts: DataFrame | None = None,
    shrinkage: float | None = None,
) -> DataFrame:
    """Return ``base_forecast`` and the reconciled ``forecast`` per item, department and store.

    W is estimated over all days that ``past_forecasts`` spans before the first forecast day, or
    over the full earlier history if there are none. A missing past median falls back to the
    series' weekday mean. ``shrinkage`` is the weight of the diagonal in W; by default it is
    estimated from the errors.
    """
    if shrinkage is not None and not 0 < shrinkage <= 1:
        raise ValueError(f"shrinkage must be above 0 and at most 1; got {shrinkage}")
    ship_package(forecasts.sparkSession)
    first, last = get_forecast_day_range(forecasts)
    past_df = forecasts.limit(0) if past_forecasts is None else past_forecasts
    past_df = past_df.filter(F.col("d_num") < first)
    past_start, past_end = past_df.agg(F.min("d_num"), F.max("d_num")).first()
    days = range(
        past_start or min(max(WEEKDAY_LAGS) + 1, first - 1), (past_end or first - 1) + 1
    )
    dept_ids = sorted(
        row.dept_id for row in forecasts.select("dept_id").distinct().collect()
    )
    with Checkpoints() as checkpoints:
        series = materialize(_compute_past_errors(forecasts, wide, past_df, days))
        shrinkage = shrinkage or estimate_shrinkage(
            series.select(F.col("own").alias("errors"))
        )
        series = series.withColumn("variance", _variance("own", shrinkage))
        items = _add_targets(forecasts, wide, first, last)
        packed = materialize(
            pack_by_store_department(items, series, "pred_q50", "target")
        )
        stores, departments = _constraints(packed, dept_ids, shrinkage)
        solutions = _solve(stores, departments, dept_ids, (1 - shrinkage) / len(days))
        reconciled = materialize(
            _adjust_item_forecasts(packed, stores, solutions, dept_ids)
        )
        checkpoints.retain_only(reconciled)
    return _aggregate_all_levels(reconciled)


def estimate_shrinkage(series: DataFrame) -> float:
    """Estimate the shrinkage intensity (Schäfer and Strimmer, 2005) from the ``errors`` arrays.

    The sums over all pairs of series are derived from a single Gram matrix over the past days.
    """

    def compute_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            errors = to_matrix(batch["errors"])
            errors = errors[errors.any(axis=1)]
            scaled = errors / np.sqrt(np.square(errors).mean(axis=1, keepdims=True))
            sums = np.append(scaled.T @ scaled, [len(scaled), (scaled**4).sum()])
            yield pa.record_batch({"sums": from_matrix(sums[None])})

    partial_sums = series.mapInArrow(compute_moments, "sums array<double>")
    totals = (
        partial_sums.groupBy(F.lit(True)).agg(sum_arrays("sums").alias("sums")).first()
    )
    if totals is None:
        return 1.0
    *gram, n_series, fourth_powers = totals.sums
    n_days = round(len(gram) ** 0.5)
    gram = np.reshape(gram, (n_days, n_days))
    squared_correlations = np.square(gram).sum() / n_days**2 - n_series
    squared_products = np.square(gram.diagonal()).sum() - fourth_powers
    variance = (squared_products - n_days * squared_correlations) / (
        n_days * max(n_days - 1, 1)
    )
    if squared_correlations < 1e-9:
        return 1.0
    return float(np.clip(variance / squared_correlations, MIN_SHRINKAGE, 1.0))


def _add_targets(
    forecasts: DataFrame, wide: DataFrame, first: int, last: int
) -> DataFrame:
    """Add ``target``, each row's contribution to its store and department base forecasts."""
    start = first - max(WEEKDAY_LAGS)
    history = pack_series(wide, start, last - min(WEEKDAY_LAGS), STORE_ITEM_KEYS)
    joined = join_series(forecasts, history, STORE_ITEM_KEYS)
    return joined.withColumn("target", _weekday_mean(F.col("d_num") - start)).select(
        *ITEM_COLUMNS
    )


def _weekday_mean(position: Column) -> Column:
    return sum(
        F.zeroifnull(F.get("cells", position - k)) / len(WEEKDAY_LAGS)
        for k in WEEKDAY_LAGS
    )


def _compute_past_errors(
    forecasts: DataFrame, wide: DataFrame, past_df: DataFrame, days: range
) -> DataFrame:
    """Compute the ``own`` and ``gap`` error arrays for each series.

    ``own`` is the series' forecast error, and ``own + gap`` is its contribution to the store and
    department errors. Both are 0 on days with no actual.
    """
    start = days.start - max(WEEKDAY_LAGS)
    medians = F.map_from_entries(F.collect_list(F.struct("d_num", "pred_q50"))).alias(
        "medians"
    )
    history = get_history_before(forecasts, wide, days.stop, days.stop - start)
    series = join_series(
        history, past_df.groupBy(*STORE_ITEM_KEYS).agg(medians), STORE_ITEM_KEYS
    )

    def compute_errors(day: Column) -> Column:
        sales = F.get("cells", day - start)
        target = _weekday_mean(day - start)
        median = F.coalesce(F.try_element_at("medians", day), target)
        fields = {
            "own": sales - median,
            "gap": F.when(sales.isNotNull(), median - target),
        }
        return F.struct(
            *(F.zeroifnull(value).alias(name) for name, value in fields.items())
        )

    errors_df = series.select(
        *STORE_ITEM_KEYS,
        evaluate_once(F.transform(int_array(days), compute_errors)).alias("errors"),
    )
    return errors_df.select(*STORE_ITEM_KEYS, "errors.own", "errors.gap")


def _constraints(
    rows: DataFrame, names: list[str], shrinkage: float
) -> tuple[DataFrame, DataFrame]:
    """Build the daily store and department constraints.

    Each constraint has a ``mismatch`` (base forecast minus the sum of its series), the independent
    ``variance`` of that mismatch, and its historical values in ``gap``. A store's ``links`` holds
    its coefficients for the remaining unknowns: the variance it shares with each department,
    followed by its ``gap``.
    """
    keys_df = rows.select(F.inline("days"), "store_id", "dept_id").select(
        *STORE_DEPARTMENT_DAY_KEYS
    )
    sums_ddl = "mismatch double, variance double, own array<double>, gap array<double>"
    schema = f"{keys_df.schema.toNullable().toDDL()}, {sums_ddl}"
    store_dept_totals = materialize(rows.mapInArrow(_sum_by_store_department, schema))
    covariances = F.transform(
        text_array(names),
        lambda name: (name == F.col("dept_id")).cast("int") * F.col("variance"),
    )
    store_dept_totals = store_dept_totals.withColumns(
        {
            "errors": F.zip_with("own", "gap", lambda x, y: x + y),
            "links": F.concat(covariances, "gap"),
        }
    )

    def aggregate_by(keys: list[str], vector_col: str) -> DataFrame:
        return store_dept_totals.groupBy(*keys).agg(
            F.sum("mismatch").alias("mismatch"),
            (F.sum("variance") + _variance(sum_arrays("errors"), shrinkage)).alias(
                "variance"
            ),
            sum_arrays(vector_col).alias(vector_col),
        )

    return materialize(aggregate_by(STORE_DAY_KEYS, "links")), aggregate_by(
        DEPARTMENT_DAY_KEYS, "gap"
    )


def _sum_by_store_department(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        series = {"variance": batch["variance"].to_numpy()}
        series |= {name: to_matrix(batch[name]) for name in ("own", "gap")}
        for days, parent_indices in iter_forecast_day_slices(batch):
            mismatch = days["target"].to_numpy() - days["pred_q50"].to_numpy()
            measures = {name: values[parent_indices] for name, values in series.items()}
            yield sum_by_consecutive_keys(
                days, STORE_DEPARTMENT_DAY_KEYS, mismatch=mismatch, **measures
            )


def _solve(
    stores: DataFrame, departments: DataFrame, names: list[str], sample_weight: float
) -> DataFrame:
    """Solve the reduced linear systems, returning one ``solution`` row per day."""
    sorted_stores = stores.sortWithinPartitions("d_num")
    partial_sums = sorted_stores.mapInArrow(
        _eliminate_stores, "day int, sums array<double>"
    )
    systems = partial_sums.groupBy("day").agg(sum_arrays("sums").alias("sums"))
    cogrouped = systems.groupBy("day").cogroup(departments.groupBy("d_num"))
    return materialize(
        cogrouped.applyInArrow(
            lambda store_sums, dept_rows: _solve_day(
                names, sample_weight, store_sums, dept_rows
            ),
            "d_num int, solution array<double>",
        )
    )


def _adjust_item_forecasts(
    rows: DataFrame, stores: DataFrame, solutions: DataFrame, names: list[str]
) -> DataFrame:
    multiplier = (F.col("mismatch") - _dot("links", "solution")) / F.col("variance")
    store_solutions = join_lookup(stores, solutions, ["d_num"])
    store_multipliers = store_solutions.select(
        *STORE_DAY_KEYS, multiplier.alias("store_pull")
    )
    dept_position = F.array_position(text_array(names), F.col("dept_id")).cast("int")
    items = join_lookup(
        _add_shared_adjustment(rows, solutions, len(names)), solutions, ["d_num"]
    )
    items = items.withColumn("department_pull", F.element_at("solution", dept_position))
    adjustment = F.col("variance") * (F.col("store_pull") + F.col("department_pull"))
    forecast = (F.col("pred_q50") + adjustment - F.col("shared")).alias("forecast")
    return join_lookup(items, store_multipliers, STORE_DAY_KEYS).select(
        *ITEM_COLUMNS, forecast
    )


def _add_shared_adjustment(
    rows: DataFrame, solutions: DataFrame, n_departments: int
) -> DataFrame:
    """Explode to daily rows with ``shared``, the day's weighted sum of the series' past errors."""
    # Safe to collect: one small row per forecast day, regardless of the number of series.
    weights = {
        day: np.array(solution[n_departments:]) for day, solution in solutions.collect()
    }

    @F.arrow_udf("array<double>")
    def sum_weighted_errors(own: pa.Array, days: pa.Array) -> pa.Array:
        unique_days, day_indices = np.unique(
            days.flatten().to_numpy(), return_inverse=True
        )
        weighted_sums = to_matrix(own) @ np.column_stack(
            [weights[day] for day in unique_days]
        )
        offsets = days.offsets.to_numpy()
        adjustments = weighted_sums[days.value_parent_indices().to_numpy(), day_indices]
        return pa.ListArray.from_arrays(offsets - offsets[0], adjustments)

    weighted_df = rows.withColumn("shared", sum_weighted_errors("own", "days.d_num"))
    series_cols = [*STORE_ITEM_KEYS, "dept_id", "variance"]
    daily_df = weighted_df.select(
        *series_cols, F.inline(F.arrays_zip("days", "shared")).alias("day", "shared")
    )
    return daily_df.select(*series_cols, "day.*", "shared")


def _eliminate_stores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum a partition's store elimination terms, to be subtracted from each day's linear system.

    The last column holds the terms for the right-hand side.
    """
    terms = (term for batch in batches for term in _eliminate_batch(batch))
    for day, group in groupby(terms, itemgetter(0)):
        yield pa.record_batch(
            {"day": [day], "sums": [sum(matrix for _, matrix in group).ravel()]}
        )


def _eliminate_batch(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    days = batch["d_num"].to_numpy()
    coeffs = to_matrix(batch["links"])
    scaled = (
        np.column_stack([coeffs, batch["mismatch"]])
        / batch["variance"].to_numpy()[:, None]
    )
    return (
        (day, coeffs[days == day].T @ scaled[days == day]) for day in np.unique(days)
    )


def _solve_day(
    names: list[str], sample_weight: float, stores: pa.Table, own: pa.Table
) -> pa.Table:
    """Solve one day's system for the department multipliers, followed by the past-day weights."""
    dept_indices = [names.index(name) for name in own["dept_id"].to_pylist()]
    gaps = to_matrix(own["gap"].combine_chunks())
    n_departments = len(names)
    size = n_departments + gaps.shape[1]
    system = -np.reshape(stores["sums"][0].as_py(), (size, size + 1))
    system[dept_indices, n_departments:size] += gaps
    system[n_departments:, dept_indices] += gaps.T
    system[dept_indices, size] += own["mismatch"].to_numpy()
    system[n_departments:] *= -sample_weight
    # A department with no rows on this day keeps a 1 on the diagonal, so its multiplier is 0.
    diagonal = np.ones(size)
    diagonal[dept_indices] = own["variance"].to_numpy()
    solution = np.linalg.solve(system[:, :size] + np.diag(diagonal), system[:, size])
    return pa.table({"d_num": stores["day"], "solution": [solution]})


def _aggregate_all_levels(items: DataFrame) -> DataFrame:
    level, entity = F.col("level"), F.col("entity")
    upper = (
        expand_levels(items)
        .groupBy(
            level, entity, F.when(level == "Store", entity).alias("store_id"), "d_num"
        )
        .agg(
            F.sum("target").alias("base_forecast"), F.sum("forecast").alias("forecast")
        )
    )
    bottom = items.select(
        F.lit("Item"), "item_id", "store_id", "d_num", "pred_q50", "forecast"
    )
    return upper.union(bottom)


def _variance(errors: Column, shrinkage: float) -> Column:
    return shrinkage * (_dot(errors, errors) / F.size(errors) + VARIANCE_FLOOR)


def _dot(left: Column | str, right: Column | str) -> Column:
    return array_sum(F.zip_with(left, right, lambda x, y: x * y), "double")
