"""Look up categories in a dictionary table of ``column_name``, ``category`` and a value column.

Item and store cardinality grows with the data, so their entries are joined, never collected. A
long chain of joins compiles to very slow code, though, so columns measured to have low cardinality
use a literal map instead.
"""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import int_array
from shelfcast.functions.sizes import estimate_row_bytes
from shelfcast.functions.values import as_column, quoted
from shelfcast.operators.joins import Lookup, join_lookup

LOW_CARDINALITY_THRESHOLD = 32


def apply_dictionary(
    df: DataFrame,
    dictionary: DataFrame,
    columns: Sequence[str],
    value: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Add each column's dictionary value as ``<column>_<value>``, or null if there is no match.

    Category matching is null-safe. With ``by``, each group has its own entries. The dictionary
    should be materialized, because it is read several times.
    """
    n_categories = F.count_distinct("category") if by else F.count("category")
    lookup_bytes = F.sum(estimate_row_bytes(dictionary.select(*by, "category", value)))
    stats = dictionary.groupBy("column_name").agg(n_categories, lookup_bytes)
    join_sizes = {
        name: size for name, n, size in stats.collect() if n > LOW_CARDINALITY_THRESHOLD
    }
    low_cardinality_cols = [name for name in columns if name not in join_sizes]

    entries = dictionary.filter(F.col("column_name").isin(low_cardinality_cols))
    if by and low_cardinality_cols:
        result = _add_mapped_columns_by_group(
            df, entries, low_cardinality_cols, value, by
        )
    else:
        result = _add_mapped_columns(df, entries, low_cardinality_cols, value)
    for name in (name for name in columns if name in join_sizes):
        # Wrap the join key in an array to make the comparison null-safe.
        entries = dictionary.filter(F.col("column_name") == name).select(
            *by,
            F.array("category").alias("_category"),
            F.col(value).alias(f"{name}_{value}"),
        )
        keyed_df = result.withColumn("_category", F.array(as_column(name)))
        result = Lookup(entries, join_sizes[name]).join_to(
            keyed_df, [*by, "_category"], "left"
        )
    return result.selectExpr(
        *map(quoted, [*df.columns, *(f"{name}_{value}" for name in columns)])
    )


def _add_mapped_columns(
    df: DataFrame, entries: DataFrame, columns: Sequence[str], value: str
) -> DataFrame:
    maps = {name: {} for name in columns}
    dtype = dict(entries.dtypes)[value]
    for row in entries.collect():
        maps[row.column_name][row.category] = row[value]
    return df.withColumns(
        {f"{name}_{value}": _look_up(name, maps[name], dtype) for name in maps}
    )


def _add_mapped_columns_by_group(
    df: DataFrame,
    entries: DataFrame,
    columns: Sequence[str],
    value: str,
    by: Sequence[str],
) -> DataFrame:
    """Assign each category an array slot, then join each group's entries as a single array."""
    categories = entries.select("column_name", "category").distinct().collect()
    slots = {name: {} for name in columns}
    for slot, (name, category) in enumerate(categories):
        slots[name][category] = slot
    entry_slot = F.coalesce(
        *(
            F.when(F.col("column_name") == name, _look_up("category", slots[name]))
            for name in slots
        )
    )
    slot_map = F.map_from_entries(F.collect_list(F.struct(entry_slot, value))).alias(
        "filled"
    )
    slot_array = F.transform(
        int_array(range(len(categories))), lambda slot: F.col("filled")[slot]
    )
    lookup_df = (
        entries.groupBy(*by).agg(slot_map).select(*by, slot_array.alias("_entries"))
    )
    return join_lookup(df, lookup_df, by, "left").withColumns(
        {
            f"{name}_{value}": F.get("_entries", _look_up(name, slots[name]))
            for name in slots
        }
    )


def _look_up(
    name: str, entries: Mapping[str | None, float], dtype: str = "int"
) -> Column:
    map_json = json.dumps(
        {key: entry for key, entry in entries.items() if key is not None}
    )
    mapping = F.from_json(F.lit(map_json), f"map<string, {dtype}>")
    category = as_column(name)
    return F.nvl2(category, mapping[category], F.lit(entries.get(None)).cast(dtype))
