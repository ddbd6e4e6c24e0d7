"""A reproducible shuffle into equal shards, in built-in functions only.

Rows are numbered in the order of their keys, and a keyed permutation of those numbers gives each
its position in the shuffle. Shard and slot follow from the position by division, so where a row
went, or which row lies in a slot, can be computed without looking at any other row.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.schema import SEED
from shelfcast.sources.scratch import Checkpoints, materialize

FEISTEL_STEPS = 8
# A walk can only be longer where under 1 value in 32 is spare, so with a chance below 32^-32.
MAX_CYCLE_WALK_STEPS = 32
ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class FeistelPermutation:
    """A one-to-one mapping of the numbers from 0 to ``size - 1`` that depends on the seed.

    The network permutes the smallest nearly square rectangle that holds them all. A result among
    its few spare values is permuted again until it is in range, which is cycle walking (Black and
    Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
    """

    size: int
    seed: int = SEED

    def forward(self, number: Column) -> Column:
        """The position to which a number goes."""
        height, width = self._sides()

        def step(value: Column, turn: Column) -> Column:
            left = _integer_divide(value, width)
            right = value % width
            return right * height + (left + self._noise(turn, right, height)) % height

        return self._walk(number, F.sequence(F.lit(1), F.lit(FEISTEL_STEPS)), step)

    def backward(self, position: Column) -> Column:
        """The number that goes to a position."""
        height, width = self._sides()

        def step(value: Column, turn: Column) -> Column:
            right = _integer_divide(value, height)
            return (
                F.pmod(value - self._noise(turn, right, height), F.lit(height)) * width
                + right
            )

        return self._walk(position, F.sequence(F.lit(FEISTEL_STEPS), F.lit(1)), step)

    def _sides(self) -> tuple[int, int]:
        height = math.isqrt(max(self.size, 1) - 1) + 1
        return height, max(-(-self.size // height), 1)

    def _noise(self, turn: Column, half: Column, modulus: int) -> Column:
        return F.pmod(
            F.xxhash64(F.lit(self.seed).cast("long"), turn, half), F.lit(modulus)
        )

    def _walk(self, start: Column, turns: Column, step: Callable) -> Column:
        def walk_on(value: Column, _) -> Column:
            return F.when(value < self.size, value).otherwise(
                F.aggregate(turns, value, step)
            )

        def arrived(value: Column) -> Column:
            lost = F.raise_error(
                F.lit("the cycle walk did not end; choose another seed")
            )
            return F.when(value >= self.size, lost).otherwise(value)

        first = F.aggregate(turns, start.cast("long"), step)
        return F.aggregate(
            F.array_repeat(F.lit(0), MAX_CYCLE_WALK_STEPS), first, walk_on, arrived
        )


def assign_shards(
    df: DataFrame, n_shards: int, seed: int = SEED, *, key: str = "doc_id"
) -> DataFrame:
    """Append ``row_no`` (from 0, in key order), ``shard``, and ``slot`` (gapless from 0).

    Shards differ by at most one row, and the result does not depend on the order or partitioning of
    the input. Null keys come first. Rows that share a key are ordered by a hash of their values, so
    even a very common key spreads over many tasks, and repeated rows get a slot each. Contents play
    no other part, be they null, empty or long. New columns replace any of the same names, and an
    empty table stays empty.

    Only keys and hashes are sorted and stored; whole rows move once, to meet their numbers. The
    input is read twice, so it must give the same rows each time.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    hashable = [as_column(name) for name, kind in df.dtypes if "map<" not in kind]
    identity = F.struct(
        as_column(key).alias("key"), F.xxhash64(*hashable).alias("digest")
    )
    rows = df.select(identity.alias("identity"), F.struct("*").alias("row"))
    with Checkpoints() as checkpoints:
        seen = Observation()
        firsts = materialize(
            add_row_numbers(
                materialize(rows.select("identity")), by=[], order=["identity"]
            )
            .groupBy("identity")
            .agg(
                (F.min("row_no") - 1).alias("first"),
                F.max("group_size").alias("n_rows"),
            )
            .observe(seen, F.max("n_rows").alias("n_rows"))
        )
        checkpoints.retain_only(firsts)

    earlier_copies = (
        F.row_number().over(Window.partitionBy("identity").orderBy("identity")) - 1
    )
    numbered = rows.join(firsts.hint("merge"), "identity").select(
        F.col("row").withField("row_no", F.col("first") + earlier_copies).alias("row")
    )
    position = FeistelPermutation(seen.get["n_rows"] or 0, seed).forward(
        F.col("row_no")
    )
    return (
        numbered.select("row.*")
        .withColumn("shard", position)
        .withColumn("slot", _integer_divide(F.col("shard"), n_shards))
        .withColumn("shard", (F.col("shard") % n_shards).cast("int"))
    )


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = SEED
) -> Column:
    """The ``row_no`` of the row that :func:`assign_shards` puts in a slot of a shard."""
    return FeistelPermutation(n_rows, seed).backward(
        slot.cast("long") * n_shards + shard
    )


def write_shards(
    assigned: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE
) -> None:
    """Write a new table with a folder for each ``shard`` and ``shard_part``, in slot order.

    A part is a run of ``rows_per_file`` slots, so a shard of any size is written by many tasks.
    """
    parts = assigned.withColumn(
        "shard_part", _integer_divide(F.col("slot"), rows_per_file)
    )
    (
        parts.repartition("shard", "shard_part")
        .sortWithinPartitions("shard", "shard_part", "slot")
        .write.partitionBy("shard", "shard_part")
        .parquet(path)
    )


def _integer_divide(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))
