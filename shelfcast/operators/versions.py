"""Deduplication of versioned records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record per key according to ``order_by``, treating nulls as oldest.

    Uses an aggregate rather than a window so that skewed keys are reduced before the shuffle.
    """
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest_records = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *value_columns)).alias("newest")
    )
    return latest_records.select(
        *(name if name in keys else f"newest.{name}" for name in df.columns)
    )
