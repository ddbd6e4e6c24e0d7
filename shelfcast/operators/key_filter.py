"""Pre-filter joins to avoid shuffling most of a large table when keys are too many to broadcast."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size in 64-bit words, regardless of the number of keys.
MAX_WORDS = 2**19
BITS_PER_KEY = 3
PLACE_BITS = 6


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into definite non-matches and possible matches using a Bloom filter.

    The false positive rate increases with the number of ``keys``.
    """
    dtypes = dict(rows.dtypes)
    key_hash = F.xxhash64(
        *(F.col(name).try_cast(dtypes[name]) for name in keys.columns)
    )
    word_index = F.pmod(
        F.shiftright(key_hash, BITS_PER_KEY * PLACE_BITS), F.lit(MAX_WORDS)
    )
    bit_offsets = (
        F.shiftright(key_hash, k * PLACE_BITS).bitwiseAND(63)
        for k in range(BITS_PER_KEY)
    )
    one = F.lit(1).cast("bigint")
    bit_masks = (
        F.call_function("shiftleft", one, offset.cast("int")) for offset in bit_offsets
    )
    key_mask = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)

    bloom_filter = keys.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    joined = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    may_match = F.coalesce("_bits", F.lit(0)).bitwiseAND(key_mask) == key_mask

    def filter_rows(condition: Column) -> DataFrame:
        return joined.filter(condition).drop("_word", "_bits")

    return filter_rows(~may_match), filter_rows(may_match)


def filter_keys_by_range(keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Keep keys where every column is null or within that column's min/max range in ``rows``."""
    ranges = rows.agg(
        *(F.array(F.min(name), F.max(name)) for name in keys.columns)
    ).first()
    for name, bounds in zip(keys.columns, ranges):
        keys = keys.filter(F.col(name).between(*bounds) | F.col(name).isNull())
    return keys
