"""Tests for batch lookups when the keys exceed the broadcast threshold."""

from shelfcast.functions import sizes
from shelfcast.sources.merged import StagedBatch
from tests.support import count_plan_operators, rows_of


def test_stored_rows_are_filtered_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    matched_df = StagedBatch(spark.range(0, 3000, 20), ["id"]).among(spark.range(3000))
    assert [
        count_plan_operators(matched_df, operator)
        for operator in ("BroadcastHashJoin", "SortMergeJoin")
    ] == [1, 1]
    assert rows_of(matched_df) == [(key,) for key in range(0, 3000, 20)]
