"""Reconcile item forecasts with store and department forecasts.

The base forecast of a store or department, its ``target``, is its series' sales 28 days earlier.
Each method treats all series in a store and department alike, so it is solved on aggregates
(one row per day, store and department) and joined back to the series once.
"""

import math
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import array_sum
from shelfcast.functions.values import total
from shelfcast.operators.forecast_history import (
    add_lagged_sales,
    get_forecast_day_range,
)
from shelfcast.operators.joins import MAX_BROADCAST_ROWS, join_lookup, join_series
from shelfcast.operators.series import pack_series
from shelfcast.schema import HORIZON
from shelfcast.sources.scratch import materialize

STORE_DAY_KEYS = ["d_num", "store_id"]
DEPARTMENT_DAY_KEYS = ["d_num", "dept_id"]
STORE_DEPARTMENT_DAY_KEYS = ["d_num", "store_id", "dept_id"]

PROPORTIONAL_ITERATIONS = 10
PROPORTIONAL_FLOOR = 0.01
LEAST_SQUARES_ITERATIONS = 10


def reconcile_top_down(forecasts: DataFrame, wide: DataFrame) -> DataFrame:
    """Allocate each store's daily median forecast to its series by share of recent sales."""
    start, _ = get_forecast_day_range(forecasts)
    recent_sales = pack_series(wide, start - HORIZON, start - 1, ["id"])
    recent_units = recent_sales.select("id", array_sum("cells").alias("recent_units"))
    rows = join_series(forecasts, recent_units, ["id"]).fillna({"recent_units": 0})
    rows = materialize(rows.select("id", *STORE_DAY_KEYS, "recent_units", "pred_q50"))
    store_totals = rows.groupBy(*STORE_DAY_KEYS).agg(
        F.sum("pred_q50").alias("store_forecast"),
        F.sum("recent_units").alias("store_units"),
        F.count("*").alias("n_series"),
    )
    share = F.coalesce(
        F.try_divide("recent_units", "store_units"), 1 / F.col("n_series")
    )
    return join_lookup(rows, store_totals, STORE_DAY_KEYS).select(
        "id",
        *STORE_DAY_KEYS,
        "recent_units",
        share.alias("sales_share"),
        (share * F.col("store_forecast")).alias("forecast"),
    )


def reconcile_proportional(
    forecasts: DataFrame, wide: DataFrame, iterations: int = PROPORTIONAL_ITERATIONS
) -> DataFrame:
    """Reconcile median forecasts using iterative proportional fitting.

    Each iteration scales to the department targets and then to the store targets. A row always
    equals its initial value times a department factor and a store factor. A group's total is 0
    only when its target is also 0, so a factor of 0 leaves such a group unchanged.
    """
    rows = _add_targets(
        forecasts, wide, F.greatest("pred_q50", F.lit(PROPORTIONAL_FLOOR))
    )
    base = F.col("base")
    store_window = Window.partitionBy(*STORE_DAY_KEYS)
    department_term = F.try_divide(F.sum("target"), F.sum(base * F.col("store_term")))
    store_term = F.try_divide(
        F.sum("target").over(store_window),
        F.sum(base * F.col("department_term")).over(store_window),
    )
    updates = [F.zeroifnull(department_term)] * iterations
    terms = _run_alternating_updates(
        _sum_by_store_department(rows), 1.0, updates, F.zeroifnull(store_term)
    )
    return _apply_adjustments(
        rows, terms, lambda value, department, store: value * department * store
    )


def reconcile_least_squares(forecasts: DataFrame, wide: DataFrame) -> DataFrame:
    """Find the coherent forecasts closest to the medians and targets by weighted least squares.

    A group's squared distance from its target is divided by its number of series. At the minimum,
    each row is its median plus a department term and a store term, and each term equals its
    group's residual per series.

    Alternating between departments and stores is a linear iteration whose eigenvalues lie in
    [0, 1/4] for any data. Chebyshev step sizes for that range reduce the error about 14-fold per
    iteration, so a fixed ten iterations leave less than 1e-10 of the initial error.
    """
    rows = _add_targets(forecasts, wide, F.col("pred_q50"))
    n_series = F.col("n_series")
    store_window = Window.partitionBy(*STORE_DAY_KEYS)
    residual = F.col("target") - F.col("base")
    store_term = F.sum(residual - n_series * F.col("department_term")).over(
        store_window
    ) / (2 * F.sum(n_series).over(store_window))
    optimal = F.sum(residual - n_series * F.col("store_term")) / (2 * F.sum(n_series))
    current = F.max("department_term")
    updates = [
        current + (optimal - current) * step
        for step in _chebyshev_steps(LEAST_SQUARES_ITERATIONS)
    ]
    # The first update only initializes the store terms, with the department terms held at 0.
    terms = _run_alternating_updates(
        _sum_by_store_department(rows), 0.0, [current, *updates], store_term
    )
    return _apply_adjustments(
        rows, terms, lambda value, department, store: value + department + store
    )


def _add_targets(forecasts: DataFrame, wide: DataFrame, base: Column) -> DataFrame:
    rows = add_lagged_sales(forecasts, wide)
    return materialize(
        rows.select(
            "id", *STORE_DEPARTMENT_DAY_KEYS, base.alias("base"), "earlier_sales"
        )
    )


def _sum_by_store_department(rows: DataFrame) -> DataFrame:
    return materialize(
        rows.groupBy(*STORE_DEPARTMENT_DAY_KEYS).agg(
            F.count("*").alias("n_series"),
            F.sum("base").alias("base"),
            total("earlier_sales").alias("target"),
        )
    )


def _run_alternating_updates(
    store_dept_totals: DataFrame,
    initial_value: float,
    department_updates: Iterable[Column],
    store_term: Column,
) -> DataFrame:
    """Apply each aggregate update to ``department_term``, recomputing ``store_term`` after each.

    The totals are shuffled by store once for all iterations; each store window has one row per
    department. Only the department terms are exchanged, by broadcast if their row count is small.
    """
    can_broadcast = (
        store_dept_totals.select(*DEPARTMENT_DAY_KEYS).distinct().count()
        <= MAX_BROADCAST_ROWS
    )
    by_store = store_dept_totals.repartition(*STORE_DAY_KEYS)
    terms = store_dept_totals.withColumns(
        {"department_term": F.lit(initial_value), "store_term": F.lit(initial_value)}
    )
    for update in department_updates:
        dept_terms = terms.groupBy(*DEPARTMENT_DAY_KEYS).agg(
            update.alias("department_term")
        )
        terms = by_store.join(
            F.broadcast(dept_terms) if can_broadcast else dept_terms,
            DEPARTMENT_DAY_KEYS,
        )
        terms = terms.withColumn("store_term", store_term)
    return terms.select(*STORE_DEPARTMENT_DAY_KEYS, "department_term", "store_term")


def _apply_adjustments(
    rows: DataFrame, terms: DataFrame, combine: Callable[..., Column]
) -> DataFrame:
    forecast = combine(F.col("base"), F.col("department_term"), F.col("store_term"))
    return join_lookup(rows, terms, STORE_DEPARTMENT_DAY_KEYS).select(
        "id", *STORE_DEPARTMENT_DAY_KEYS, forecast.alias("forecast")
    )


def _chebyshev_steps(n_steps: int) -> list[float]:
    """Return the reciprocals of the roots of the Chebyshev polynomial on [3/4, 1]."""
    return [8 / (7 + math.cos(math.pi * (k + 0.5) / n_steps)) for k in range(n_steps)]
