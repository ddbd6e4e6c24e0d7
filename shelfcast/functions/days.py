"""Helpers for day labels such as ``d_17`` and for dates independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName, as_column

DAY_PREFIX = "d_"
SECONDS_PER_DAY = 86_400


def day_name(number: int) -> str:
    """Return a day's label, which is also its column name in a wide table."""
    return f"{DAY_PREFIX}{number}"


def day_label(number: ColumnOrName) -> Column:
    """Format a column of day numbers as day labels."""
    return F.concat(F.lit(DAY_PREFIX), as_column(number).cast("string"))


def day_number(label: ColumnOrName) -> Column:
    """Parse day labels into numbers, raising on malformed labels such as ``d_x`` or ``d_07``."""
    label = as_column(label)
    number = F.substr(label, F.lit(len(DAY_PREFIX) + 1)).try_cast("int")
    error_message = F.concat(
        F.lit("malformed day label: "), F.coalesce(label, F.lit("null"))
    )
    is_valid = (number >= 0) & (day_label(number) == label)
    return F.when(is_valid, number).otherwise(F.raise_error(error_message))


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
