"""Shared test helpers."""

import io
import os
import re
import tracemalloc
from collections.abc import Callable
from contextlib import redirect_stdout
from datetime import date, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfcast.schema import SERIES_KEYS
from shelfcast.sources.csv import RawInputs

# Dataset name for tests.odd_tables, accepted wherever a scale factor such as "sf0.01" is.
EDGE_CASES = "odd"
KEY_SCHEMA = ", ".join(f"{name} string" for name in SERIES_KEYS)
PRICE_SCHEMA = "store_id string, item_id string, wm_yr_wk int, sell_price double"


class Stopped(Exception):
    """Raised to simulate a killed job."""


def data_folder(name: str) -> str:
    """Return the path of the named test dataset."""
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def run_sql(folder: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run DuckDB SQL over a folder's Parquet tables and any additional Arrow tables."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Compare column names, types, nulls and values in any row order; floats may differ by 1e-9."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert len(actual) == len(expected)
    sort_fields = sorted(
        actual.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field, actual_col, expected_col in zip(
        actual.schema, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"nulls differ in {field.name}"
        if pa.types.is_floating(field.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-9, err_msg=field.name
            )
        else:
            assert actual_col.equals(expected_col), f"values differ in {field.name}"


def rows_of(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a small DataFrame as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a small JVM-backed DataFrame, so that reading it needs no Python worker."""
    spark_schema = spark.createDataFrame([], schema).schema
    columns = {
        name: [row[k] for row in rows] for k, name in enumerate(spark_schema.names)
    }
    return spark.createDataFrame(pa.table(columns), spark_schema)


def make_series_keys(store: str, item: str, department: str = "D1") -> tuple[str, ...]:
    """Return the six series keys for an item in a California store."""
    return f"{item}_{store}", item, department, "C", store, "CA"


def make_wide_sales_df(spark: SparkSession, sales: dict[tuple, list]) -> DataFrame:
    """Build a wide sales DataFrame from a mapping of series keys to daily sales."""
    n_days = len(next(iter(sales.values())))
    day_schema = ", ".join(f"d_{day} int" for day in range(1, n_days + 1))
    rows = [(*keys, *units) for keys, units in sales.items()]
    return make_df(spark, rows, f"{KEY_SCHEMA}, {day_schema}")


def make_raw_inputs(
    spark: SparkSession, sales: dict[tuple, list], prices: dict[tuple, list]
) -> RawInputs:
    """Build raw inputs from each series' daily sales and weekly prices, numbering weeks from 0."""
    calendar_rows = [
        (f"d_{n + 1}", date(2024, 1, 1) + timedelta(n), n // 7) for n in range(364)
    ]
    price_rows = [
        (keys[4], keys[1], *pair)
        for keys, weekly in prices.items()
        for pair in enumerate(weekly)
    ]
    calendar = make_df(spark, calendar_rows, "d string, date date, wm_yr_wk int")
    return RawInputs(
        make_wide_sales_df(spark, sales),
        calendar,
        make_df(spark, price_rows, PRICE_SCHEMA),
    )


def make_forecast_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build item forecasts from rows of six series keys, day, actual sales and three quantiles."""
    measure_schema = "sales int, pred_q5 double, pred_q50 double, pred_q95 double"
    return make_df(spark, rows, f"{KEY_SCHEMA}, d_num int, {measure_schema}")


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as text."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_operators(df: DataFrame, operator: str) -> int:
    """Count occurrences of an operator in the physical plan."""
    return len(
        re.findall(rf"^\(\d+\) {operator}\b", get_physical_plan(df), re.MULTILINE)
    )


def list_checkpoint_folders(spark: SparkSession) -> set[Path]:
    """Return the session's RDD checkpoint directories on disk."""
    return set(Path(spark.conf.get("spark.checkpoint.dir")).glob("*/rdd-*"))


def measure_peak_bytes(func: Callable[[], object]) -> int:
    """Return the peak bytes allocated by Python and NumPy while running `func`."""
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def stop(*_args, **_keywords):
    """Raise `Stopped` to simulate the job being killed at a patched step."""
    raise Stopped
