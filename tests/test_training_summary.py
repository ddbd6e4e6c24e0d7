"""Tests that training errors are computed during fitting, without re-encoding the data."""

import numpy as np

from shelfcast.models.boosted import fit_point_model
from tests.support import get_physical_plan, rows_of


def test_training_errors_do_not_reencode_training_data(spark):
    train_df = spark.range(600).selectExpr(
        "id % 40 AS x", "nullif(id % 40 div 8, 2) AS sales"
    )
    model = fit_point_model(train_df, summarise=True, n_trees=3)
    precomputed_df = model.staged_errors(train_df)
    recomputed_df = model.staged_errors(train_df.select("*"))
    assert "MapInArrow" in get_physical_plan(
        recomputed_df
    ) and "MapInArrow" not in get_physical_plan(precomputed_df)
    curves = (
        rows_of(df, "n_trees", "n_rows", "rmse")
        for df in (precomputed_df, recomputed_df)
    )
    np.testing.assert_allclose(*curves, rtol=1e-12)
    assert model.staged_errors(train_df, "x").first().n_rows == 600
