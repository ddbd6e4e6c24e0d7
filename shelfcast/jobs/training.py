"""Train and save models from the stored feature table, and run batch scoring.

``settings`` accepts the keyword arguments of :func:`shelfcast.models.boosted.point_output` and
:func:`shelfcast.models.boosted.quantile_outputs`.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import as_column
from shelfcast.jobs.parallel import for_each
from shelfcast.models.backtests import validation_curve, with_fallback
from shelfcast.models.boosted import (
    PREDICTION,
    ForecastModel,
    fit_point_model,
    fit_quantile_models,
    load_model,
    point_output,
    predict_point,
    predict_quantiles,
    save_model,
)
from shelfcast.models.grouped import GroupedBoostedTrees
from shelfcast.operators.holdout import holdout_split
from shelfcast.operators.scoring import rmse
from shelfcast.operators.series import last_day
from shelfcast.operators.series_features import future_features
from shelfcast.operators.series_prices import get_extra_price_columns
from shelfcast.schema import HORIZON, LABEL, QUANTILE_COLUMNS
from shelfcast.sources.csv import RawInputs, read_raw_inputs
from shelfcast.sources.parquet import read_table, write_table
from shelfcast.sources.scratch import Checkpoints, materialize

log = logging.getLogger(__name__)

VALIDATION_CURVE_TABLE = "validation_curve"


def point_backtest(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    horizon: int = HORIZON,
    **settings,
) -> DataFrame:
    """Train the point model, save it with its validation curve, and predict the holdout."""
    train, holdout = holdout_split(read_table(spark, features_path), horizon)
    with Checkpoints() as checkpoints:
        model = fit_point_model(train, summarise=True, **settings)
        save_models(model, model_folder)
        write_table(
            validation_curve(model, train, holdout),
            f"{model_folder}/{VALIDATION_CURVE_TABLE}",
        )
        scored = materialize(
            predict_point(model, holdout).select("id", "d_num", LABEL, PREDICTION)
        )
        checkpoints.retain_only(scored)
    holdout_rmse = rmse(scored, LABEL, PREDICTION).first().rmse
    log.info("RMSE %.4f over %d holdout rows", holdout_rmse, scored.count())
    return scored.withColumn("holdout_rmse", F.lit(holdout_rmse))


def quantile_backtest(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    output_path: str,
    horizon: int = HORIZON,
    **settings,
) -> DataFrame:
    """Train and save one model per quantile, and write the holdout rows with their predictions."""
    train, holdout = holdout_split(read_table(spark, features_path), horizon)
    with Checkpoints():
        model = fit_quantile_models(train, **settings)
        save_models(model, model_folder)
        return write_table(predict_quantiles([model], holdout), output_path)


def per_store_backtest(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    horizon: int = HORIZON,
    **settings,
) -> DataFrame:
    """Train and save one point model per store, and return their holdout predictions."""
    train, holdout = holdout_split(read_table(spark, features_path), horizon)
    models = GroupedBoostedTrees("store_id", point_output(**settings)).fit(train)
    models.save(model_folder)
    return with_fallback(models.transform(holdout)).select(
        "id",
        "d_num",
        "store_id",
        LABEL,
        F.col("train_rows").alias("store_train_rows"),
        PREDICTION,
    )


def score_saved_models(
    spark: SparkSession,
    features_path: str,
    model_folder: str,
    output_path: str,
    outputs: Sequence[str] = (PREDICTION, *QUANTILE_COLUMNS),
    horizon: int = HORIZON,
) -> DataFrame:
    """Score a feature table's latest days using only saved models, and write the result."""
    _, latest = holdout_split(read_table(spark, features_path), horizon)
    with Checkpoints():
        scored = apply_saved_models(latest, model_folder, outputs)
        return write_table(
            scored.select("id", "d_num", "state_id", LABEL, *outputs), output_path
        )


def forecast_ahead(
    raw: RawInputs,
    features_path: str,
    model_folder: str,
    output_folder: str,
    horizon: int = HORIZON,
    **settings,
) -> DataFrame:
    """Train the quantile models on the full feature table and forecast the next ``horizon`` days.

    Forecasts are written to the ``origin_day`` partition for the last day of history, preserving
    other partitions. Extra price table columns are also used as features and written to the output.
    """
    features = read_table(raw.wide.sparkSession, features_path)
    training_series = raw.wide.join(features.select("id").distinct(), "id", "left_semi")
    future = future_features(training_series, raw.calendar, raw.prices, horizon)
    with Checkpoints():
        model = fit_quantile_models(features, **settings)
        save_models(model, model_folder)
        output_columns = (
            "id",
            "d_num",
            "store_id",
            "dept_id",
            *get_extra_price_columns(raw.prices),
        )
        forecasts = model.transform(future).select(
            *map(as_column, output_columns), *model.outputs
        )
        return write_table(
            forecasts, f"{output_folder}/origin_day={last_day(raw.wide)}"
        )


def forecast_from_files(
    spark: SparkSession,
    input_folder: str,
    features_path: str,
    model_folder: str,
    output_folder: str,
    multiline: bool = False,
    **options,
) -> DataFrame:
    """Train on the full feature table and forecast the days after the history in the CSV inputs."""
    raw = read_raw_inputs(spark, input_folder, multiline)
    return forecast_ahead(raw, features_path, model_folder, output_folder, **options)


def save_models(model: ForecastModel, folder: str) -> None:
    """Save each output as a separate model, in a folder named after the output."""
    save_args = ((model.only(output), f"{folder}/{output}") for output in model.outputs)
    for_each(model.encoder.dictionary.sparkSession, save_model, save_args)


def apply_saved_models(df: DataFrame, folder: str, outputs: Sequence[str]) -> DataFrame:
    """Append the ``outputs`` prediction columns using models saved by :func:`save_models`.

    Consecutive models fitted on the same training data share a single encoding of ``df``.
    """
    models: list[ForecastModel] = []
    for output in outputs:
        model = load_model(df.sparkSession, f"{folder}/{output}")
        if models and (combined := models[-1].joined(model)):
            models[-1] = combined
        else:
            models.append(model)
    for model in models:
        df = model.transform(df)
    return df
