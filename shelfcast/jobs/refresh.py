"""Incrementally refresh the feature table as new days and corrections arrive."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.arrays import evaluate_once
from shelfcast.operators import feeds
from shelfcast.operators.joins import join_series
from shelfcast.operators.series import last_day, pack_series
from shelfcast.operators.series_features import (
    feature_table,
    build_post_launch_features,
)
from shelfcast.schema import LABEL, SALES_FEATURES
from shelfcast.sources.csv import RawInputs
from shelfcast.sources.merged import DELETED, VERSION, Layout, MergedTables, StagedBatch
from shelfcast.sources.scratch import Checkpoints, materialize

KEYS = list(feeds.SERIES_DAY)
COMPARED_COLUMNS = (LABEL, *SALES_FEATURES)
TOLERANCE = 1e-9


def refresh_features(raw: RawInputs, reports: DataFrame, table_path: str) -> DataFrame:
    """Merge changes from sales reports into the chain-wide feature table and return the changes.

    ``reports`` must contain all reports since the end of the history. The table is built from the
    history if it does not exist yet. Each change is the new feature row with its ``change_kind``:
    ``insert``, ``update``, or ``delete`` (with null values).

    Features never depend on later days, so only new days are recomputed and compared, plus, for a
    series with corrected history, the days from its first correction on. Only changes are written.
    """
    tables = MergedTables(reports.sparkSession, table_path)
    initial = feature_table(*raw)
    tables.declare("features", Layout.versioned(initial, KEYS), initial)
    with Checkpoints() as checkpoints:
        changes = materialize(_compute_feature_changes(raw, reports, tables))
        checkpoints.retain_only(changes)
    with_delete_flag = changes.withColumn(DELETED, F.col("change_kind") == "delete")
    tables.commit(features=with_delete_flag.drop("change_kind"))
    return changes


def _compute_feature_changes(
    raw: RawInputs, reports: DataFrame, tables: MergedTables
) -> DataFrame:
    history_end = last_day(raw.wide)
    day = F.col("d_num")
    valid = feeds.usable(feeds.ReportChecker(raw.wide, raw.calendar)(reports))
    updates = materialize(
        feeds.winning_reports(valid.select(*KEYS, *feeds.REPORT_ORDER, LABEL))
    )
    end_day = max(history_end, updates.agg(F.max(day)).first()[0] or 0)

    corrections = updates.filter(day <= history_end).groupBy("id")
    stale_series = StagedBatch(
        corrections.agg(F.min(day).alias("corrected_from")), ["id"]
    )
    series = _upsert_series(raw.wide, updates, end_day).join(
        stale_series.hinted(), "id", "left"
    )
    stale_from = F.coalesce("corrected_from", F.lit(history_end + 1))
    recomputed = build_post_launch_features(
        series, raw.calendar, raw.prices, stale_from, end_day
    )

    def select_stale_rows(stored: DataFrame) -> DataFrame:
        joined = stale_series.among(stored).join(stale_series.hinted(), "id")
        stale_rows = joined.filter(day.between(stale_from, history_end))
        return stale_rows.select(*KEYS, *COMPARED_COLUMNS, VERSION, DELETED)

    old_days = tables.read_part("features", select_stale_rows)
    new_days = (
        tables.read("features").filter(day > history_end).select(*old_days.columns)
    )
    return _diff_features(old_days.unionByName(new_days), recomputed)


def _upsert_series(wide: DataFrame, updates: DataFrame, end_day: int) -> DataFrame:
    """Pack the history into arrays, zero-pad them through ``end_day`` and upsert ``updates``."""
    entries = F.map_from_entries(F.collect_list(F.struct("d_num", LABEL)))
    reported = updates.groupBy("id").agg(entries.alias("reported"))
    padded = F.concat("cells", F.array_repeat(F.lit(0), end_day - last_day(wide)))
    merged = F.transform(
        padded,
        lambda value, index: F.coalesce(F.try_element_at("reported", index + 1), value),
    )
    return join_series(pack_series(wide), reported, ["id"]).withColumn(
        "cells", evaluate_once(merged)
    )


def _diff_features(before: DataFrame, after: DataFrame) -> DataFrame:
    old = before.select(*KEYS, F.struct(*COMPARED_COLUMNS).alias("old"))
    change_kind = (
        F.when(F.col("old").isNull(), "insert")
        .when(F.col(LABEL).isNull(), "delete")
        .when(reduce(or_, map(_has_changed, COMPARED_COLUMNS)), "update")
    )
    joined = after.join(old, KEYS, "full").withColumn("change_kind", change_kind)
    return joined.filter(F.col("change_kind").isNotNull()).drop("old")


def _has_changed(name: str) -> Column:
    new, old = F.col(name), F.col(f"old.{name}")
    return F.coalesce(F.abs(new - old) > TOLERANCE, ~new.eqNullSafe(old))
