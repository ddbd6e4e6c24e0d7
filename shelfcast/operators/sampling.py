"""Deterministic stratified sampling of series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.operators.ranking import add_row_numbers
from shelfcast.schema import SEED

STRATIFICATION_KEYS = ("store_id", "dept_id")


def sample_series(wide: DataFrame, one_in: int = 10, seed: int = SEED) -> DataFrame:
    """Sample ``1 / one_in`` of the series, rounded up, from each store and department.

    Series are ranked by a seeded hash of their id, so the sample is independent of input order
    and partitioning. ``weight`` scales the sample back up to the full population.
    """
    hashed_df = wide.select(
        *STRATIFICATION_KEYS, "id", F.xxhash64(F.lit(seed), "id").alias("ticket")
    )
    stratum_size = F.col("group_size")
    sample_size = F.ceil(stratum_size / one_in)
    return (
        add_row_numbers(hashed_df, by=STRATIFICATION_KEYS, order=["ticket", "id"])
        .filter(F.col("row_no") <= sample_size)
        .select(
            *STRATIFICATION_KEYS,
            F.col("row_no").cast("int").alias("draw_no"),
            "id",
            stratum_size.alias("stratum_size"),
            (stratum_size / sample_size).alias("weight"),
        )
    )
