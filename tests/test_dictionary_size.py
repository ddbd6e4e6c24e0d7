"""Tests that a dictionary's broadcast size estimate counts only the data used in the join."""

from shelfcast.functions import sizes
from shelfcast.operators.dictionaries import apply_dictionary
from tests.support import count_plan_operators


def test_column_name_overhead_does_not_force_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 4000)
    items = spark.range(100).selectExpr("string(id) AS item_id", "id")
    entries = items.selectExpr(
        "'item_id' AS column_name", "item_id AS category", "id AS code"
    )
    encoded_df = apply_dictionary(items, entries, ["item_id"], "code")
    assert count_plan_operators(encoded_df, "Exchange") == 0
    assert encoded_df.filter("item_id_code = id").count() == 100
