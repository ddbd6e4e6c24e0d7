"""Ordinal and target encoding of categorical columns."""

from collections.abc import Sequence
from itertools import chain, repeat, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import text_array
from shelfcast.functions.values import as_column, total
from shelfcast.operators.dictionaries import apply_dictionary
from shelfcast.operators.holdout import get_feature_names
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.schema import CALENDAR_TYPES, LABEL, SERIES_KEYS
from shelfcast.sources.scratch import materialize


def text_columns(df: DataFrame, candidates: Sequence[str] | None = None) -> list[str]:
    """Return the string columns in ``candidates``, which defaults to the feature columns."""
    candidates = get_feature_names(df) if candidates is None else candidates
    return [
        name for name, dtype in df.dtypes if dtype == "string" and name in candidates
    ]


def stack_categories(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` into ``column_name`` and ``category``, retaining the ``keep`` columns."""
    pairs = (
        F.struct(F.lit(name).alias("column_name"), as_column(name).alias("category"))
        for name in columns
    )
    pair_array = F.array(*pairs).cast(
        "array<struct<column_name: string, category: string>>"
    )
    return df.select(*keep, F.inline(pair_array))


def category_sums(
    df: DataFrame, columns: Sequence[str], label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count rows (``n_rows``) and sum the label (``units``) per ``column_name`` and ``category``.

    Combinations of series keys are bounded by the number of series, and those of calendar columns
    by the number of days. Rows are therefore pre-aggregated once per group of related columns, and
    only the aggregates are unpivoted.
    """
    groups = _group_related_columns(columns)
    slot_names = [f"_category_{k}" for k in range(max(map(len, groups)))]

    def build_struct(group_id: int, group: list[str]) -> Column:
        values = chain(map(as_column, group), repeat(F.lit(None).cast("string")))
        fields = (
            value.alias(slot_name) for slot_name, value in zip(slot_names, values)
        )
        return F.struct(F.lit(group_id).alias("_family"), *fields)

    combinations = (
        df.select(
            *by, label, F.inline(F.array(*starmap(build_struct, enumerate(groups))))
        )
        .groupBy(*by, "_family", *slot_names)
        .agg(F.count("*").alias("n_rows"), F.sum(label).alias("units"))
    )
    names = F.array(*map(text_array, groups))[F.col("_family")]
    category = F.array(*slot_names).cast("array<string>")[F.col("_place")]
    return (
        combinations.select("*", F.posexplode(names).alias("_place", "column_name"))
        .groupBy(*by, "column_name", category.alias("category"))
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("units").alias("units"))
    )


def build_code_dictionary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Assign each column's non-null categories a zero-based ``code`` in code point order."""
    return _add_codes(stack_categories(df, columns, keep=()).dropna().distinct())


def category_codes(df: DataFrame) -> DataFrame:
    """Build the code dictionary with total and training row counts. Requires ``is_holdout``."""
    unpivoted = stack_categories(df, text_columns(df), keep=["is_holdout"])
    counts = (
        unpivoted.dropna(subset="category")
        .groupBy("column_name", "category")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(~F.col("is_holdout")).alias("n_train_rows"),
        )
    )
    return _add_codes(counts).select(
        "column_name", "category", "code", "n_rows", "n_train_rows"
    )


def encode_categoricals(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Ordinal-encode ``cols``, which defaults to the string features. Nulls are preserved."""
    cols = text_columns(df) if cols is None else cols
    encoded_df = apply_dictionary(
        df, materialize(build_code_dictionary(df, cols)), cols, "code"
    )
    return encoded_df.select(
        *(
            as_column(f"{name}_code" if name in cols else name).alias(name)
            for name in df.columns
        )
    )


def feature_matrix(df: DataFrame) -> DataFrame:
    """Return each row's key, ``is_holdout`` flag, label and numerically encoded features."""
    label = F.col(LABEL).alias("label")
    feature_cols = get_feature_names(df)
    return encode_categoricals(df).select(
        "id", "d_num", "is_holdout", label, *feature_cols
    )


def target_encoding(
    df: DataFrame, columns: Sequence[str] = ("item_id", "dept_id", "store_id")
) -> DataFrame:
    """Compute each category's mean sales over the training rows, where ``is_holdout`` is false.

    Categories without training rows fall back to the global training mean.
    """
    masked_df = df.withColumn("known", F.when(~F.col("is_holdout"), F.col(LABEL)))
    sums = materialize(
        stack_categories(masked_df, columns, keep=["known"])
        .groupBy("column_name", "category")
        .agg(F.count("known").alias("n_train_rows"), total("known").alias("units"))
    )
    global_means = sums.groupBy("column_name").agg(
        F.try_divide(F.sum("units"), F.sum("n_train_rows")).alias("overall")
    )
    encoding = F.coalesce(F.try_divide("units", "n_train_rows"), "overall")
    # Safe to broadcast: one row per encoded column, regardless of data size.
    return sums.join(F.broadcast(global_means), "column_name").select(
        "column_name", "category", "n_train_rows", encoding.alias("encoding")
    )


def _add_codes(categories: DataFrame) -> DataFrame:
    numbered = add_row_numbers(categories, by=["column_name"], order=["category"])
    return numbered.select(
        *categories.columns, (F.col("row_no") - 1).cast("int").alias("code")
    )


def _group_related_columns(columns: Sequence[str]) -> list[list[str]]:
    """Return one group for series keys, one for calendar columns, and one per remaining column."""
    series_cols = [name for name in columns if name in SERIES_KEYS]
    calendar_cols = [name for name in columns if name in CALENDAR_TYPES]
    other_groups = [
        [name] for name in columns if name not in series_cols + calendar_cols
    ]
    return [
        group for group in (series_cols, calendar_cols, *other_groups) if group
    ] or [[]]
