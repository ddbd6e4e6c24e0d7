"""Helpers for null handling, sums and column names."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def as_column(value: ColumnOrName) -> Column:
    """Convert an exact column name to a Column, or return an existing Column unchanged."""
    return F.col(quoted(value)) if isinstance(value, str) else value


def nan_to_null(value: ColumnOrName) -> Column:
    """Replace NaN with null, since Spark treats NaN as larger than every number."""
    value = as_column(value)
    return F.when(~F.isnan(value), value)


def total(value: ColumnOrName) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def relative_change(value: ColumnOrName, previous: ColumnOrName) -> Column:
    """Return the change relative to ``previous``; null if either is null or ``previous`` is 0."""
    return F.try_divide(value, previous) - 1


def first_failure_reason(failure_conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first failure condition a row matches, or null if none match."""
    return F.coalesce(
        *(F.when(failed, reason) for reason, failed in failure_conditions.items())
    )
