"""Align forecasts with the preceding sales history."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import ColumnOrName
from shelfcast.operators.joins import join_series
from shelfcast.operators.series import cell, last_day, pack_series, spread
from shelfcast.schema import HORIZON, STORE_ITEM_KEYS

SECTION_KEYS = ("store_id", "dept_id")
# Rows processed per slice; small enough for their arrays to fit in the CPU cache.
SLICE_ROWS = 512


def get_forecast_day_range(forecasts: DataFrame) -> tuple[int, int]:
    """Return the first and last forecast day, or (1, 1) if there are no forecasts."""
    first, last = forecasts.agg(F.min("d_num"), F.max("d_num")).first()
    return (1, 1) if first is None else (first, last)


def add_lagged_sales(
    forecasts: DataFrame, wide: DataFrame, lag: int = HORIZON
) -> DataFrame:
    """Add ``earlier_sales``: the series' sales ``lag`` days earlier, or null if unavailable."""
    first, last = get_forecast_day_range(forecasts)
    start = max(first - lag, 1)
    series = pack_series(wide, start, min(last - lag, last_day(wide)), ["id"])
    joined = join_series(forecasts, series, ["id"])
    return joined.withColumn("earlier_sales", cell(lag + start - 1)).drop("cells")


def get_history_before(
    forecasts: DataFrame, wide: DataFrame, start: int, n_days: int
) -> DataFrame:
    """Return each forecast series' sales for the ``n_days`` before ``start`` as ``cells``.

    A series with no history gets an array of nulls.
    """
    history = pack_series(wide, start - n_days, start - 1, STORE_ITEM_KEYS)
    series = join_series(
        forecasts.select(*STORE_ITEM_KEYS).distinct(), history, STORE_ITEM_KEYS
    )
    filled = series.withColumn(
        "cells", F.coalesce("cells", F.array_repeat(F.lit(None), n_days))
    )
    return spread(filled, STORE_ITEM_KEYS)


def pack_by_store_department(
    forecasts: DataFrame, series: DataFrame, *value_cols: ColumnOrName
) -> DataFrame:
    """Attach each series' forecasts as ``days``: structs of ``d_num`` and ``value_cols``.

    This avoids copying a series' arrays for every day. Range partitioning co-locates the series of
    each store and department, across as many tasks as needed, so each task emits few partial sums.
    """
    days = F.collect_list(F.struct("d_num", *value_cols)).alias("days")
    packed = forecasts.groupBy(*SECTION_KEYS, "item_id").agg(days)
    joined = join_series(packed, series, STORE_ITEM_KEYS, "inner")
    return joined.repartitionByRange(*SECTION_KEYS, "item_id").sortWithinPartitions(
        *SECTION_KEYS
    )


def iter_forecast_day_slices(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield slices of a packed batch's flattened ``days`` with their parent row indices.

    Rows are sorted by store, department and day.
    """
    parent_indices = batch["days"].value_parent_indices()
    days = pa.RecordBatch.from_struct_array(batch["days"].flatten()).append_column(
        "owner", parent_indices
    )
    for name in SECTION_KEYS:
        days = days.append_column(name, batch[name].take(parent_indices))
    days = days.sort_by([(name, "ascending") for name in (*SECTION_KEYS, "d_num")])
    for start in range(0, len(days), SLICE_ROWS):
        chunk = days.slice(start, SLICE_ROWS)
        yield chunk.drop_columns("owner"), chunk["owner"].to_numpy()
