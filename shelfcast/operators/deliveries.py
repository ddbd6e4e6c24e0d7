"""Parse and validate delivered CSV files, held as rows of ``file_name``, ``line_no`` and ``line``.

Each file has its own header, so fields are resolved by name for every line. Validation adds a
rejection ``reason``, which is null for valid lines. Valid lines are deduplicated by keeping the
last line of the last file.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.functions.csv_fields import split_fields
from shelfcast.functions.values import first_failure_reason
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.series import spread
from shelfcast.operators.versions import get_latest_records
from shelfcast.schema import PRICE_KEYS, PRICE_TYPES, SERIES_KEYS, STORE_ITEM_KEYS

LINE_KEYS = ("file_name", "line_no")
HEADER_LINE = 1

WHOLE_NUMBER_PATTERN = r"\A[0-9]{1,9}\z"
OPTIONAL_INTEGER_PATTERN = r"\A[0-9]{0,9}\z"
OPTIONAL_PRICE_PATTERN = r"\A([0-9]+(\.[0-9]+)?)?\z"


def validate_sales_lines(lines: DataFrame) -> DataFrame:
    """Validate the lines of wide sales files, adding ``header``, ``fields`` and ``reason``."""
    header = F.col("header")
    records = _parse_records(
        lines, SERIES_KEYS, F.size(F.array_distinct(header)) < F.size(header)
    )
    bad_cells = F.zip_with(
        header,
        "fields",
        lambda name, text: ~text.rlike(OPTIONAL_INTEGER_PATTERN)
        & ~name.isin(*SERIES_KEYS),
    )
    checks = {
        "empty key": _any_empty(SERIES_KEYS),
        "bad cell": F.array_contains(bad_cells, True),
    }
    return records.withColumn(
        "reason", F.coalesce("reason", first_failure_reason(checks))
    )


def validate_price_lines(lines: DataFrame) -> DataFrame:
    """Validate the lines of price files, adding ``header``, ``fields`` and ``reason``."""
    price_cols = F.filter("header", lambda name: name.isin(*PRICE_TYPES))
    records = _parse_records(
        lines, list(PRICE_TYPES), F.size(price_cols) > len(PRICE_TYPES)
    )
    checks = {
        "empty key": _any_empty(STORE_ITEM_KEYS),
        "bad week": ~_get_field("wm_yr_wk").rlike(WHOLE_NUMBER_PATTERN),
        "bad price": ~_get_field("sell_price").rlike(OPTIONAL_PRICE_PATTERN),
    }
    return records.withColumn(
        "reason", F.coalesce("reason", first_failure_reason(checks))
    )


def get_rejected_lines(checked: DataFrame) -> DataFrame:
    """Return the raw rejected lines with their rejection reason."""
    return checked.filter(F.col("reason").isNotNull()).select(
        *LINE_KEYS, "reason", "line"
    )


def delivered_sales(checked: DataFrame) -> DataFrame:
    """Return the latest valid sales value for each series and day.

    Lines with the same header cover the same days, so they are first deduplicated by series and
    header. Repartitioning by series before unpivoting avoids shuffling the daily rows.
    """
    keys = [_get_field(name).alias(name) for name in SERIES_KEYS]
    valid_df = checked.filter(F.col("reason").isNull()).select(
        *keys, *LINE_KEYS, "header", "fields"
    )
    latest_df = get_latest_records(valid_df, ["id", "header"], LINE_KEYS).repartition(
        "id"
    )
    cells = latest_df.select(
        "*", F.inline(F.arrays_zip("header", "fields")).alias("d", "text")
    )
    daily_sales = cells.filter(~F.col("d").isin(*SERIES_KEYS)).select(
        *SERIES_KEYS, "d", F.col("text").try_cast("int").alias("sales"), *LINE_KEYS
    )
    return get_latest_records(daily_sales, ["id", "d"], LINE_KEYS)


def delivered_prices(checked: DataFrame) -> DataFrame:
    """Return the latest valid price for each store, item and week."""
    values = [
        _get_field(name).try_cast(dtype).alias(name)
        for name, dtype in PRICE_TYPES.items()
    ]
    return get_latest_records(
        checked.filter(F.col("reason").isNull()).select(*values, *LINE_KEYS),
        PRICE_KEYS,
        LINE_KEYS,
    )


def _parse_records(
    lines: DataFrame, required: Sequence[str], has_duplicates: Column
) -> DataFrame:
    """Split lines into fields, validate headers and field counts, and drop valid header lines."""
    is_header = F.col("line_no") == HEADER_LINE
    fields = evaluate_once(split_fields(F.col("line")))
    header_checks = {
        "header lacks a column": F.size(F.array_except(F.lit(list(required)), "header"))
        > 0,
        "header repeats a column": has_duplicates,
    }
    headers = lines.filter(is_header).select("file_name", fields.alias("header"))
    headers = headers.withColumn("reason", first_failure_reason(header_checks))
    line_checks = {
        "no header": F.col("header").isNull(),
        "wrong number of fields": F.size("fields") != F.size("header"),
    }
    return (
        join_lookup(spread(lines, LINE_KEYS), headers, ["file_name"], "left")
        .filter(~is_header | F.col("reason").isNotNull())
        .select("*", fields.alias("fields"))
        .withColumn("reason", F.coalesce("reason", first_failure_reason(line_checks)))
    )


def _get_field(name: str) -> Column:
    return F.get("fields", F.array_position("header", name).cast("int") - 1)


def _any_empty(names: Sequence[str]) -> Column:
    return reduce(or_, (_get_field(name) == "" for name in names))
