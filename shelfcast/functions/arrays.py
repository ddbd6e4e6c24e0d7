"""Expressions over arrays that hold one series' values in day order."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, as_column


def int_array(values: Iterable[int | None]) -> Column:
    """Build an integer array literal, parsed in a single call regardless of length."""
    items = ", ".join("NULL" if value is None else str(int(value)) for value in values)
    return F.expr(f"CAST(array({items}) AS ARRAY<INT>)")


def text_array(values: Iterable[str]) -> Column:
    """Build a string array literal, parsed in a single call regardless of length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")


def evaluate_once(value: Column) -> Column:
    """Evaluate ``value`` only once per row; use as a top-level column of a ``select``.

    Catalyst inlines a regular column's expression into the filters and lambdas that use it, where
    an expensive array would be rebuilt for every element. Generators are never inlined.
    """
    return F.explode(F.array(value))


def array_sum(values: ColumnOrName, data_type: str = "bigint") -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return F.aggregate(
        values, F.lit(0).cast(data_type), lambda acc, x: F.coalesce(acc + x, acc)
    )


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of the non-null elements, or null if there are none."""
    return F.try_divide(array_sum(values, "double"), F.size(F.array_compact(values)))


def first_sale_day(daily_sales: ColumnOrName) -> Column:
    """Return the 1-based index of the first positive element, or null if there is none."""
    return F.array_min(
        F.transform(daily_sales, lambda x, index: F.when(x > 0, index + 1))
    )


def collect_in_order(order_by: ColumnOrName, value: ColumnOrName) -> Column:
    """Collect a group's values, including nulls, into an array sorted by ``order_by``.

    Intended for groups of days or weeks.
    """
    pairs = F.struct(
        as_column(order_by).alias("position"), as_column(value).alias("value")
    )
    return F.sort_array(F.collect_list(pairs))["value"]
