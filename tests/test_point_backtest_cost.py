"""Tests that the point backtest writes its validation curve without rescanning training data."""

from shelfcast.jobs import training
from shelfcast.models.encoding import Encoder
from tests.support import rows_of


def test_train_and_holdout_are_each_packed_once(spark, tmp_path, monkeypatch):
    input_dfs = []
    original_training_rows = Encoder.training_rows
    monkeypatch.setattr(
        Encoder,
        "training_rows",
        lambda *args: input_dfs.append(args[1]) or original_training_rows(*args),
    )
    columns = (
        "string(id div 100) AS id",
        "int(id % 100) AS d_num",
        "id % 7 AS x",
        "id % 7 sales",
    )
    spark.range(500).selectExpr(*columns).write.parquet(f"{tmp_path}/features")
    training.point_backtest(
        spark, f"{tmp_path}/features", f"{tmp_path}/models", n_trees=2
    )
    assert [df.count() for df in input_dfs] == [360, 140]
    curve_df = spark.read.parquet(
        f"{tmp_path}/models/{training.VALIDATION_CURVE_TABLE}"
    )
    assert rows_of(curve_df, "train_rows", "holdout_rows") == [(360, 140)] * 2
