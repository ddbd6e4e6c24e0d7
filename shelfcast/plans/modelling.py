"""Queries for full-scale model training, evaluation and inference."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs import rolling, training
from shelfcast.models import backtests, recursive
from shelfcast.models.boosted import (
    PREDICTION,
    BoostedTrees,
    fit_point_model,
    fit_quantile_models,
    point_output,
    quantile_outputs,
)
from shelfcast.models.linear import fit_linear_model
from shelfcast.operators.holdout import holdout_split
from shelfcast.plans.inputs import (
    ALL_STATES,
    get_features_and_last_day,
    store_features,
    load_holdout_split,
)
from shelfcast.schema import LABEL, QUANTILE_COLUMNS
from shelfcast.sources.parquet import read_table
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load_raw


def point_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save California's Tweedie model, and predict the 28-day holdout."""
    model_dir = create_scratch_folder(spark, "models")
    return training.point_backtest(spark, store_features(spark, folder), model_dir)


def quantile_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save California's 5%, 50% and 95% quantile models; predict the 28-day holdout."""
    model_dir = create_scratch_folder(spark, "models")
    output_path = create_scratch_folder(spark, "predictions")
    df = training.quantile_backtest(
        spark, store_features(spark, folder), model_dir, output_path
    )
    return df.select(
        "id", "item_id", "dept_id", "store_id", "d_num", LABEL, *QUANTILE_COLUMNS
    )


def validation_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Compute training and holdout error per boosting iteration for California's point model."""
    train, holdout = load_holdout_split(spark, folder)
    return backtests.validation_curve(
        fit_point_model(train, summarise=True), train, holdout
    )


def feature_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feature importances of California's point model."""
    train, _ = load_holdout_split(spark, folder)
    return fit_point_model(train).feature_importance()


def score_saved_models(spark: SparkSession, folder: str) -> DataFrame:
    """Save California's four models, then reload them and score the last 28 days for all states."""
    train, _ = load_holdout_split(spark, folder)
    model_dir = create_scratch_folder(spark, "models")
    training.save_models(
        BoostedTrees({**point_output(), **quantile_outputs()}).fit(train), model_dir
    )
    features_path = store_features(spark, folder, ALL_STATES)
    return training.score_saved_models(
        spark, features_path, model_dir, create_scratch_folder(spark, "scores")
    )


def forecast_next_28_days(spark: SparkSession, folder: str) -> DataFrame:
    """Train quantile models on the full history of all states, and forecast the next 28 days."""
    features_path = store_features(spark, folder, ALL_STATES)
    model_dir = create_scratch_folder(spark, "models")
    output_path = create_scratch_folder(spark, "forecasts")
    return training.forecast_ahead(
        load_raw(spark, folder), features_path, model_dir, output_path
    )


def refresh_forecasts(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save quantile models, then ingest both feeds and roll the forecast forward."""
    features_df = read_table(spark, store_features(spark, folder, ALL_STATES))
    model_dir = create_scratch_folder(spark, "models")
    training.save_models(fit_quantile_models(features_df), model_dir)
    return rolling.roll_forward_files(
        spark, folder, model_dir, create_scratch_folder(spark, "rolling")
    )


def rolling_origin_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Retrain and evaluate California's point model at three rolling forecast origins."""
    return backtests.rolling_origin_backtest(_store_and_read_features(spark, folder))


def tune_point_model(spark: SparkSession, folder: str) -> DataFrame:
    """Tune the point model's Tweedie power, learning rate and size without using the holdout."""
    return backtests.tune_point_model(_store_and_read_features(spark, folder))


def recursive_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast California's holdout recursively, deriving short lags from earlier predictions."""
    features_path = store_features(spark, folder, **recursive.last_week())
    return recursive.recursive_backtest(read_table(spark, features_path))


def per_store_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save one point model per store in all states, and predict the 28-day holdout."""
    features_path = store_features(spark, folder, ALL_STATES)
    return training.per_store_backtest(
        spark, features_path, create_scratch_folder(spark, "store-models")
    )


def tweedie_linear_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the 28-day holdout for all states with the log-linear benchmark model."""
    features_df, last_day = get_features_and_last_day(spark, folder, ALL_STATES)
    train, holdout = holdout_split(features_df, last_day=last_day)
    return (
        fit_linear_model(train)
        .transform(holdout)
        .select("id", "d_num", LABEL, PREDICTION)
    )


def _store_and_read_features(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, store_features(spark, folder))
