"""Exact row numbers for groups too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import Lookup
from shelfcast.sources.scratch import materialize


def add_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``row_no`` (1-based, ascending by ``order``) and ``group_size`` within each ``by`` group.

    A window would sort each group in a single task. Instead, the table is range-partitioned, so a
    large group spans many partitions, each numbered independently. A window over the row counts
    (one row per group and partition) then computes the offsets. The sorted rows are checkpointed
    because the counts and row numbers must use the same partition boundaries.
    """
    keys = [*by, *order]
    sorted_df = materialize(
        df.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns(
            {
                "_group": F.struct(*by) if by else F.lit(0),
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted_df.groupBy("_group", "_range").agg(
        F.count("*").alias("rows"), F.max("_position").alias("last_position")
    )
    window = Window.partitionBy("_group")
    offsets = partition_stats.select(
        "_group",
        "_range",
        (F.sum("rows").over(window.orderBy("_range")) - F.col("last_position")).alias(
            "_offset"
        ),
        F.sum("rows").over(window).alias("group_size"),
    )
    row_no = F.col("_position") + F.col("_offset")
    return sorted_df.join(Lookup.of(offsets).hinted(), ["_group", "_range"]).select(
        *df.columns, row_no.alias("row_no"), "group_size"
    )
