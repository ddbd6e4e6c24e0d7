"""Tests for packing forecast days by series, which avoids duplicating series arrays per day."""

from shelfcast.operators import forecast_history
from tests.support import make_forecast_df, make_series_keys, make_df


def test_packs_one_row_per_series_and_unpacks_by_department_and_day(spark, monkeypatch):
    monkeypatch.setattr(forecast_history, "SLICE_ROWS", 2)
    forecast_keys = [
        ("a", "D2", 1),
        ("b", "D1", 2),
        ("b", "D1", 1),
        ("c", "D1", 1),
        ("c", "D1", 3),
    ]
    rows = [
        (*make_series_keys("s", item, dept), day, 0, 0.0, 1.0, 2.0)
        for item, dept, day in forecast_keys
    ]
    series_df = make_df(
        spark, [("s", item) for item in "abc"], "store_id string, item_id string"
    )
    packed_df = forecast_history.pack_by_store_department(
        make_forecast_df(spark, rows), series_df, "pred_q50"
    )
    (batch,) = packed_df.toArrow().combine_chunks().to_batches()
    actual = [
        (batch["item_id"][series_index].as_py(), day["dept_id"], day["d_num"])
        for day_slice, series_indices in forecast_history.iter_forecast_day_slices(
            batch
        )
        for day, series_index in zip(day_slice.to_pylist(), series_indices)
    ]
    assert len(batch) == 3 and actual == sorted(forecast_keys, key=lambda key: key[1:])
