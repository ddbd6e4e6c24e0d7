"""Tests for boosted trees, on synthetic data with known means and quantiles."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfcast.models import blocks
from shelfcast.models.binning import MAX_BINS, MISSING_BIN, ValueCounts, to_bins
from shelfcast.models.boosted import (
    BoostedTrees,
    fit_point_model,
    load_model,
    point_output,
    quantile_outputs,
    save_model,
)
from shelfcast.models.encoding import Encoder
from shelfcast.models.growing import fit_boosters
from shelfcast.schema import QUANTILE_COLUMNS, QUANTILES
from tests.support import Stopped, assert_same_rows, rows_of, stop

FEATURES = ["x", "colour", "gappy", "constant"]
SMALL_MODEL_OUTPUTS = {
    **point_output(n_trees=14),
    **quantile_outputs([0.9], n_trees=14),
}


@pytest.fixture(scope="module")
def rows(spark):
    rng, n = np.random.default_rng(1), 20_000
    x, u = rng.random((2, n))
    columns = {
        "row": np.arange(n),
        "x": x,
        "colour": rng.choice(np.array(["red", "green", None]), n),
        "gappy": np.where(rng.random(n) < 0.2, np.nan, rng.random(n)),
        "constant": 1,
        "sales": np.where(u < 0.6, 0, np.exp(1 + 2 * x)),
        "smooth": 10 * x + (1 + 4 * x) * u,
    }
    return spark.createDataFrame(pd.DataFrame(columns)).checkpoint()


@pytest.fixture(scope="module")
def train(rows):
    return rows.where("row < 15000")


@pytest.fixture(scope="module")
def fresh(rows):
    colour_with_unseen = F.when(F.col("row") % 4 == 0, "blue").otherwise(
        F.col("colour")
    )
    return rows.where("row >= 15000").withColumn("colour", colour_with_unseen)


@pytest.fixture(scope="module")
def point_model(train):
    return fit_point_model(train, FEATURES)


@pytest.fixture(scope="module")
def short_model(train):
    return BoostedTrees(SMALL_MODEL_OUTPUTS, FEATURES).fit(train)


def test_point_model_recovers_true_mean(point_model, fresh):
    scored = point_model.transform(fresh).toPandas()
    ratio = scored.prediction / (0.4 * np.exp(1 + 2 * scored.x))
    assert len(scored) == 5000 and ratio.min() > 0
    assert ratio.mean() == pytest.approx(1, abs=0.04)
    assert (ratio - 1).abs().mean() < 0.12


def test_quantile_models_are_calibrated(train, fresh):
    model = BoostedTrees(quantile_outputs(), FEATURES, "smooth").fit(train)
    scored = model.transform(fresh).toPandas()
    for name, alpha in zip(QUANTILE_COLUMNS, QUANTILES):
        assert (scored.smooth <= scored[name]).mean() == pytest.approx(alpha, abs=0.03)
        assert (
            scored[name] - 10 * scored.x - (1 + 4 * scored.x) * alpha
        ).abs().mean() < 0.8


def test_default_hyperparameters():
    (point,), quantiles = point_output().values(), quantile_outputs().values()
    assert (point.n_trees, point.loss.power) == (150, 1.5)
    assert {(s.learning_rate, s.seed) for s in (point, *quantiles)} == {(0.05, 42)}
    assert [(s.n_trees, s.loss.alpha) for s in quantiles] == [
        (100, 0.05),
        (100, 0.5),
        (100, 0.95),
    ]


def test_staged_errors_decrease_to_final_model_rmse(point_model, train):
    curve = [
        error
        for _, error in rows_of(point_model.staged_errors(train), "n_trees", "rmse")
    ]
    scored = point_model.transform(train).toPandas()
    assert len(curve) == 150 and curve[0] > curve[10] > curve[-1]
    assert curve[-1] == pytest.approx(
        np.sqrt(np.square(scored.sales - scored.prediction).mean())
    )


def test_informative_feature_has_highest_importance(point_model):
    importance = point_model.feature_importance().toPandas().set_index("feature")
    assert importance.gain_share.idxmax() == "x"
    assert importance.loc["constant"].tolist() == [0, 0]
    assert importance.n_splits.sum() == point_model.splits().count()


def test_model_ignores_row_order_and_partitioning(short_model, train, monkeypatch):
    monkeypatch.setattr(blocks, "MAX_PARTITION_ROWS", 2000)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    shuffled_model = BoostedTrees(SMALL_MODEL_OUTPUTS, FEATURES).fit(
        train.orderBy("gappy")
    )
    assert shuffled_model.ensemble == short_model.ensemble


def test_training_recovers_from_cache_eviction(spark, short_model, train, monkeypatch):
    class CacheEvictingBlocks(blocks.ClusterBlocks):
        def total(self, map_fn, reduce_fn, finalize_fn):
            totals = super().total(map_fn, reduce_fn, finalize_fn)
            for cached_rdd in self._held:
                cached_rdd.unpersist(blocking=True)
            return totals

    monkeypatch.setattr(blocks, "UPDATES_PER_CHECKPOINT", 1)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    with CacheEvictingBlocks(
        short_model.encoder.training_rows(train, "sales"), 15_000
    ) as cluster_blocks:
        assert list(fit_boosters(cluster_blocks, SMALL_MODEL_OUTPUTS).values()) == [
            short_model.ensemble
        ]
        assert len(set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before) == 1
    assert set(checkpoint_dir.glob("*/rdd-*")) <= checkpoints_before


def test_save_and_load_preserves_predictions(spark, short_model, fresh, tmp_path):
    save_model(short_model, str(tmp_path))
    loaded = load_model(spark, str(tmp_path))
    assert_same_rows(loaded.transform(fresh), short_model.transform(fresh))


def test_partially_saved_model_cannot_be_loaded(
    spark, short_model, tmp_path, monkeypatch
):
    save_model(short_model, str(tmp_path))
    monkeypatch.setattr(Encoder, "save", stop)
    with pytest.raises(Stopped):
        save_model(short_model, str(tmp_path))
    with pytest.raises(ValueError, match="not saved completely"):
        load_model(spark, str(tmp_path))


def test_prediction_is_independent_of_other_rows(short_model, fresh):
    scored_df = short_model.transform(fresh).checkpoint()
    assert_same_rows(
        short_model.transform(fresh.where("x < 0.1")), scored_df.where("x < 0.1")
    )


def test_rejects_invalid_labels(train):
    with pytest.raises(ValueError, match="no labelled rows"):
        fit_point_model(train.withColumn("sales", F.lit(None).cast("double")), FEATURES)
    with pytest.raises(ValueError, match="0 or more"):
        fit_point_model(train.withColumn("sales", -F.col("x")), FEATURES)


@pytest.mark.parametrize("settings", [{"power": 2}, {"depth": 0}, {"n_trees": 0}])
def test_rejects_invalid_hyperparameters(settings):
    with pytest.raises(ValueError):
        point_output(**settings)


def test_binning_preserves_order_and_separates_missing_values():
    values = np.sort(np.random.default_rng(2).lognormal(size=5000))
    merged_counts = ValueCounts.of(values[::2]).merge(ValueCounts.of(values[1::2]))
    assert merged_counts.edges() == ValueCounts.of(values).edges()
    nan_bin, *bins = to_bins(np.array([[np.nan, *values]]), [merged_counts.edges()])[0]
    assert (
        nan_bin == MISSING_BIN < bins[0]
        and bins == sorted(bins)
        and bins[-1] == MAX_BINS
    )
