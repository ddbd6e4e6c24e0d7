"""Detect possible stockouts from zero-sales spells and impute the censored demand."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.functions.arrays import (
    array_mean,
    array_sum,
    collect_in_order,
    first_sale_day,
    evaluate_once,
)
from shelfcast.operators.joins import join_lookup, join_series
from shelfcast.operators.series import (
    cell,
    last_day,
    pack_series,
    pack_launched_series,
    unpack_days,
)

MIN_SPELL_DAYS = 7
PRIOR_DAYS = 28
# For Poisson demand with this mean, the probability of zero sales is below 0.001.
MIN_MISSED_UNITS = 6.91
MAX_EXPECTED_RUNS = 0.001
# Number of longest spells per series treated as possible stockouts; the rest count as normal.
SUSPECT_SPELLS = 3


def stockout_spells(wide: DataFrame, min_days: int = MIN_SPELL_DAYS) -> DataFrame:
    """Find long zero-sales spells after each series' first sale and estimate the lost units."""
    return _find_zero_sales_spells(wide, min_days).drop("store_id")


def hidden_demand(
    wide: DataFrame, min_missed_units: float = MIN_MISSED_UNITS
) -> DataFrame:
    """Impute ``demand`` for each day of a likely stockout, to replace zero sales in training.

    A spell is a likely stockout if sales resumed afterwards and its length is improbable given both
    the prior sales rate and the lengths of the series' other spells. Demand is the series' prior
    mean times ``store_index``: the ratio of the store's mean sales on that day to its mean over the
    same lookback window, or 1 if the ratio is undefined.
    """
    end_day = last_day(wide)
    spell_start = F.col("first_day")
    closed_spells = _find_zero_sales_spells(wide, MIN_SPELL_DAYS).filter(
        F.col("ended_by") == "sale"
    )
    likely_stockouts = _add_expected_run_count(closed_spells, wide).filter(
        (F.col("chance") < MAX_EXPECTED_RUNS)
        & (F.col("missed_units") >= min_missed_units)
    )
    store_means = (
        unpack_days(pack_series(wide), 1, end_day)
        .groupBy("store_id", "d_num")
        .agg(F.avg("sales").alias("mean"))
        .groupBy("store_id")
        .agg(collect_in_order("d_num", "mean").alias("store_means"))
    )
    stockout_days = (
        join_lookup(likely_stockouts, store_means, ["store_id"])
        .withColumn("store_prior", _prior_mean("store_means", spell_start))
        .select("*", F.explode(F.sequence(spell_start, "last_day")).alias("d_num"))
    )
    daily_store_mean = F.get("store_means", F.col("d_num") - 1)
    store_index = F.coalesce(F.try_divide(daily_store_mean, "store_prior"), F.lit(1.0))
    return stockout_days.select(
        "id",
        "d_num",
        store_index.alias("store_index"),
        (F.col("prior_mean") * store_index).alias("demand"),
    )


def _add_expected_run_count(spells: DataFrame, wide: DataFrame) -> DataFrame:
    """Add ``chance``: the expected number of zero runs this long in the absence of stockouts.

    Uses the zero-to-zero transition probability between the series' first and last sale, so long
    runs are expected for bursty demand. The longest ``SUSPECT_SPELLS`` spells are capped at the
    length of the next longest for this estimate.
    """
    first_sale = F.col("first_sale_day")
    last_sale = F.size("cells") + 1 - first_sale_day(F.reverse("cells"))
    zero_flags = F.transform(
        F.slice("cells", first_sale, last_sale - first_sale + 1),
        lambda x: (x == 0).cast("int"),
    )
    zero_pair_flags = F.transform(
        "zeros", lambda is_zero, index: is_zero * F.get("zeros", index - 1)
    )
    zero_stats = pack_launched_series(wide).select(
        "id", evaluate_once(zero_flags).alias("zeros")
    )
    zero_stats = zero_stats.select(
        "id",
        F.size(F.array_compact("zeros")).alias("n_active"),
        array_sum("zeros").alias("n_zeros"),
        array_sum(zero_pair_flags).alias("n_stays"),
    )
    spell_lengths = F.sort_array(
        F.collect_list("n_days").over(Window.partitionBy("id")), asc=False
    )
    spells_with_stats = join_series(spells, zero_stats, ["id"], "inner").withColumn(
        "lengths", spell_lengths
    )

    suspect_lengths = F.slice("lengths", 1, SUSPECT_SPELLS)
    length_cap = F.coalesce(F.get("lengths", SUSPECT_SPELLS) - 1, F.lit(0))
    excess_days = array_sum(suspect_lengths) - F.size(suspect_lengths) * length_cap
    n_zeros = F.col("n_zeros")
    n_zero_pairs = F.col("n_stays")
    adjusted_zeros = n_zeros - excess_days
    adjusted_pairs = n_zero_pairs - excess_days + F.size(suspect_lengths)
    zero_rate = (adjusted_zeros + 1) / (F.col("n_active") - excess_days + 2)
    transition_prob = F.greatest(
        (adjusted_pairs + 2 * zero_rate) / (adjusted_zeros + 2), zero_rate
    )
    return spells_with_stats.withColumn(
        "chance", (n_zeros - n_zero_pairs) * transition_prob ** (F.col("n_days") - 1)
    )


def _find_zero_sales_spells(wide: DataFrame, min_days: int) -> DataFrame:
    end_day = last_day(wide)
    daily_sales = unpack_days(
        pack_launched_series(wide), F.col("first_sale_day") + 1, end_day
    )
    is_spell_start = ~F.equal_null(cell(1), F.lit(0))
    for offset in range(min_days):
        is_spell_start &= cell(-offset) == 0
    day = F.col("d_num")
    remaining_cells = F.slice("cells", "d_num", end_day)
    break_offsets = F.transform(
        remaining_cells, lambda value, index: F.when(~value.eqNullSafe(0), index)
    )
    spells = daily_sales.filter(is_spell_start).select(
        "id",
        "store_id",
        "cells",
        day.alias("first_day"),
        evaluate_once(
            F.coalesce(F.array_min(break_offsets), F.size(remaining_cells))
        ).alias("n_days"),
        _prior_mean("cells", day).alias("prior_mean"),
    )
    spell_end = F.col("first_day") + F.col("n_days") - 1
    ended_by = F.when(spell_end == end_day, "end").when(
        F.get("cells", spell_end).isNull(), "missing"
    )
    return spells.select(
        "id",
        "store_id",
        "first_day",
        spell_end.alias("last_day"),
        "n_days",
        "prior_mean",
        (F.col("prior_mean") * F.col("n_days")).alias("missed_units"),
        ended_by.otherwise("sale").alias("ended_by"),
    )


def _prior_mean(array_col: str, day: Column) -> Column:
    window_start = F.greatest(day - PRIOR_DAYS, F.lit(1))
    return array_mean(F.slice(array_col, window_start, day - window_start))
