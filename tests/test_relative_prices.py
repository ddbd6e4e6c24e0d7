"""Tests that relative prices are sorted in partitions of bounded size."""

from shelfcast.operators import pricing
from tests.support import assert_same_rows, make_raw_inputs, make_series_keys


def test_partition_count_scales_with_price_rows(spark, monkeypatch):
    n_series = 2 * spark.sparkContext.defaultParallelism
    prices = {
        make_series_keys(f"s{n % 2}", f"i{n // 2}"): [1.0 + n, 2.0, 2.0]
        for n in range(n_series)
    }
    raw = make_raw_inputs(spark, dict.fromkeys(prices, [1]), prices)
    expected_df = pricing.relative_price_features(raw.wide, raw.prices)
    monkeypatch.setattr(pricing, "TASK_ROWS", 3)
    actual_df = pricing.relative_price_features(raw.wide, raw.prices)
    assert actual_df.rdd.getNumPartitions() == n_series
    assert_same_rows(actual_df, expected_df)
