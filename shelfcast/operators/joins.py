"""Choose join strategies based on measured table sizes.

Spark's own estimates come from compressed file sizes and count an array as one element, so they
can be far too low for packed series. These joins therefore use explicit hints.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelfcast.functions.sizes import fits_broadcast, estimate_row_bytes
from shelfcast.functions.values import quoted, total
from shelfcast.schema import PRICE_KEYS
from shelfcast.sources.scratch import materialize

MAX_BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the row count is within the limit. Assumes narrow rows."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def join_calendar(df: DataFrame, calendar: DataFrame, on: str = "d") -> DataFrame:
    """Left join all calendar columns; days missing from the calendar get nulls."""
    return _left_join_lookup(df, broadcast_if_small(calendar), [on])


def join_prices(
    df: DataFrame, prices: DataFrame, on: Sequence[str] = PRICE_KEYS
) -> DataFrame:
    """Left join weekly prices to daily rows; weeks without a price get null."""
    return _left_join_lookup(df, prices.hint("merge"), list(on))


def join_series(
    df: DataFrame, series: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Sort-merge join a table of one row per series. It grows with the data, so is not broadcast."""
    return df.join(series.hint("merge"), list(on), how)


class Lookup(NamedTuple):
    """A materialized lookup table with one row per key, and its measured size."""

    rows: DataFrame
    n_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` and measure its size in the same pass."""
        observation = Observation()
        materialized = materialize(
            df.observe(observation, total(estimate_row_bytes(df)).alias("bytes"))
        )
        return cls(materialized, observation.get["bytes"])

    def hinted(self) -> DataFrame:
        """Return the rows with a broadcast or sort-merge hint, for joins without key skew."""
        return self.rows.hint("broadcast" if fits_broadcast(self.n_bytes) else "merge")

    def join_to(
        self, df: DataFrame, on: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Run an ``inner`` or ``left`` join: broadcast if the lookup is small, otherwise salted."""
        if fits_broadcast(self.n_bytes):
            return df.join(F.broadcast(self.rows), list(on), how)
        return salted_join(df, self.rows, on, how)


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a lookup with one row per key to ``df``, which may be skewed, e.g. by a large store."""
    return Lookup.of(lookup).join_to(df, on, how)


def salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a shuffle join, salting keys with more rows in ``df`` than an average partition holds.

    The lookup row is replicated for each salt value. A row's salt is a hash of its values, so it
    is deterministic across task retries.
    """
    on, n_partitions = list(on), int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    key_counts = materialize(df.groupBy(*on).agg(F.count("*").alias("_rows")))
    rows_per_partition = max(
        1, math.ceil(key_counts.agg(total("_rows")).first()[0] / n_partitions)
    )
    salt_counts = key_counts.select(
        *on, F.ceil(F.col("_rows") / rows_per_partition).alias("_shards")
    )
    # Safe to broadcast: there are always fewer skewed keys than partitions.
    skewed_keys = F.broadcast(salt_counts.filter("_shards > 1"))
    n_salts = F.coalesce("_shards", F.lit(1))

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        return (
            side_df.join(skewed_keys, on, "left")
            .withColumn("_shard", salt)
            .drop("_shards")
        )

    hashable_cols = [quoted(name) for name, dtype in df.dtypes if "map<" not in dtype]
    salted_df = add_salt(df, F.pmod(F.xxhash64(*hashable_cols), n_salts))
    replicated_lookup = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted_df.join(replicated_lookup.hint("merge"), [*on, "_shard"], how).drop(
        "_shard"
    )


def _left_join_lookup(df: DataFrame, lookup: DataFrame, on: list[str]) -> DataFrame:
    lookup_cols = [name for name in lookup.columns if name not in on]
    return df.join(lookup, on, "left").select(*df.columns, *lookup_cols)
