"""Downcast numeric columns to the narrowest type that holds their values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import text_array
from shelfcast.functions.values import nan_to_null, quoted

# Candidate types, narrowest first, with exclusive lower and upper bounds.
INTEGER_LIMITS = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
}
FLOAT_LIMITS = {"float": (-3.4028234663852886e38, 3.4028234663852886e38)}

INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")
FLOAT_TYPES = ("float", "double")
NUMERIC_TYPES = (*INTEGER_TYPES, *FLOAT_TYPES)


def column_ranges(df: DataFrame, types: Sequence[str] = NUMERIC_TYPES) -> DataFrame:
    """Return one row per column of the given types, with its type, missing count, min and max.

    Values are unpivoted first, so the query plan stays small even with thousands of columns.
    """
    columns = {name: dtype for name, dtype in df.dtypes if dtype in types}
    values = F.expr(f"CAST(array({', '.join(map(quoted, columns))}) AS ARRAY<DOUBLE>)")
    value = nan_to_null("value")
    ranges = (
        df.select(F.posexplode(values).alias("position", "value"))
        .groupBy("position")
        .agg(
            F.count_if(value.isNull()).alias("n_missing"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    position = F.col("id").cast("int")
    metadata = df.sparkSession.range(len(columns), numPartitions=1).select(
        position.alias("position"),
        text_array(columns)[position].alias("column_name"),
        text_array(columns.values())[position].alias("column_type"),
    )
    return (
        metadata.join(ranges, "position", "left")
        .drop("position")
        .fillna({"n_missing": 0})
    )


def build_type_plan(df: DataFrame, types: Sequence[str] = NUMERIC_TYPES) -> DataFrame:
    """Add ``narrow_type`` to :func:`column_ranges`, keeping the current type if no other fits."""
    current_type = F.col("column_type")
    min_value = F.col("min_value")
    max_value = F.col("max_value")
    candidates = [
        F.when(
            current_type.isin(*family) & (min_value > lower) & (max_value < upper),
            dtype,
        )
        for family, limits in (
            (INTEGER_TYPES, INTEGER_LIMITS),
            (FLOAT_TYPES, FLOAT_LIMITS),
        )
        for dtype, (lower, upper) in limits.items()
    ]
    return column_ranges(df, types).withColumn(
        "narrow_type", F.coalesce(*candidates, current_type)
    )


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the columns in ``types`` that exist in ``df``, leaving other columns unchanged."""
    return df.selectExpr(
        *(
            (
                f"CAST({quoted(name)} AS {types[name]}) AS {quoted(name)}"
                if name in types
                else quoted(name)
            )
            for name in df.columns
        )
    )


def apply_type_plan(df: DataFrame, plan: DataFrame) -> DataFrame:
    """Cast ``df`` using a plan from :func:`build_type_plan`, which has one row per column."""
    return cast_columns(df, dict(plan.select("column_name", "narrow_type").collect()))


def narrow_types(df: DataFrame, types: Sequence[str] = NUMERIC_TYPES) -> DataFrame:
    """Downcast columns of the given types. Requires one scan; floats may lose precision."""
    return apply_type_plan(df, build_type_plan(df, types))


def widen_integers(df: DataFrame) -> DataFrame:
    """Upcast ``tinyint`` and ``smallint`` columns to ``int`` to avoid arithmetic overflow."""
    return cast_columns(
        df, {name: "int" for name, dtype in df.dtypes if dtype in INTEGER_TYPES[:2]}
    )
