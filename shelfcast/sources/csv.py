"""Read and write CSV files with headers, the format of raw inputs and forecast exports."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfcast.functions.values import quoted
from shelfcast.schema import CALENDAR_TYPES, PRICE_TYPES, SERIES_KEYS
from shelfcast.sources.parquet import nans_to_nulls

# Raw input names, relative to the input folder. Each is a single file or a folder of part files.
SALES_FILE = "sales_train_validation.csv"
CALENDAR_FILE = "calendar.csv"
PRICES_FILE = "sell_prices.csv"

# RFC 4180: quotes inside a field are escaped by doubling, and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class RawInputs(NamedTuple):
    """The pipeline's three source tables: wide sales, calendar and prices."""

    wide: DataFrame
    calendar: DataFrame
    prices: DataFrame


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read CSV, inferring types only if no schema is given.

    Empty fields are read as null. A malformed record or a header that does not match the schema
    fails the job. ``multiline`` allows line breaks in quoted fields, but prevents files from being
    split across tasks.
    """
    reader = spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema=False)
    return nans_to_nulls(
        reader.csv(path, schema, inferSchema=schema is None, multiLine=multiline)
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with CSV part files, writing nulls as empty fields."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_raw_inputs(
    spark: SparkSession, folder: str, multiline: bool = False
) -> RawInputs:
    """Read the wide sales, calendar and price files, accepting any column order."""

    def read_input(
        file_name: str, get_column_type: Callable[[str], str | None]
    ) -> DataFrame:
        path = f"{folder}/{file_name}"
        return read_csv(
            spark,
            path,
            _resolve_schema(spark, path, get_column_type, multiline),
            multiline,
        )

    return RawInputs(
        read_input(SALES_FILE, lambda name: "string" if name in SERIES_KEYS else "int"),
        read_input(CALENDAR_FILE, CALENDAR_TYPES.get),
        read_input(PRICES_FILE, PRICE_TYPES.get),
    )


def fingerprint_raw_inputs(spark: SparkSession, folder: str) -> int | None:
    """Hash the raw files' paths, sizes and modification times without reading their contents."""
    paths = [f"{folder}/{name}" for name in (SALES_FILE, CALENDAR_FILE, PRICES_FILE)]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
    )
    return files.agg(
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def _resolve_schema(
    spark: SparkSession,
    path: str,
    get_column_type: Callable[[str], str | None],
    multiline: bool,
) -> str:
    """Build a DDL schema in header order, scanning the data only to infer undeclared types."""
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    types = {name: get_column_type(name.lower()) for name in header}
    if None in types.values():
        inferred_types = read_csv(spark, path, multiline=multiline).dtypes
        types = {name: types[name] or dtype for name, dtype in inferred_types}
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in types.items())
