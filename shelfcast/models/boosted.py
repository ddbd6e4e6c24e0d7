"""Spark ML estimator for a global gradient-boosted tree model trained on all series.

Spark's built-in ``GBTRegressor`` supports neither Tweedie nor quantile loss.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.matrices import from_matrix, to_matrix
from shelfcast.functions.metrics import quantile_names
from shelfcast.models.binning import CodedColumn
from shelfcast.models.blocks import ClusterBlocks, to_blocks
from shelfcast.models.bundles import Bundle
from shelfcast.models.curves import squared_errors
from shelfcast.models.encoding import Encoder, filter_labelled
from shelfcast.models.growing import fit_boosters
from shelfcast.models.losses import Pinball, Tweedie
from shelfcast.models.trees import Ensemble, Settings
from shelfcast.operators.holdout import get_feature_names
from shelfcast.schema import LABEL, QUANTILES
from shelfcast.sources import storage
from shelfcast.sources.scratch import ship_package

log = logging.getLogger(__name__)

PREDICTION = "prediction"
POINT_TREES = 150
QUANTILE_TREES = 100
SPLIT_SCHEMA = "output string, tree_no int, depth int, node int, feature string, threshold double, gain double"
ERROR_SUMS_SCHEMA = "output string, n bigint, sse array<double>"

Outputs = Mapping[str, Settings]


class TrainingSummary(NamedTuple):
    """A model's training data and the sum of squared errors per output after each tree."""

    rows: DataFrame
    label: str
    n_rows: int
    squared_errors: dict[str, list[float]]


def point_output(n_trees: int = POINT_TREES, power: float = 1.5, **settings) -> Outputs:
    """Configure the ``prediction`` output (expected sales). Kwargs go to :class:`Settings`."""
    return {PREDICTION: Settings(Tweedie(power), n_trees, **settings)}


def quantile_outputs(
    quantiles: Sequence[float] = QUANTILES, n_trees: int = QUANTILE_TREES, **settings
) -> Outputs:
    """Configure the outputs ``pred_q5``, ``pred_q50``, etc. Kwargs go to :class:`Settings`."""
    names = quantile_names(quantiles)
    return {
        name: Settings(Pinball(alpha), n_trees, **settings)
        for name, alpha in names.items()
    }


class ForecastModel(Model):
    """Fitted boosters with their encoder; ``transform`` appends one column per booster."""

    def __init__(
        self,
        encoder: Encoder,
        ensemble: Ensemble,
        summary: TrainingSummary | None = None,
    ) -> None:
        super().__init__()
        self.encoder = encoder
        self.ensemble = ensemble
        self.summary = summary

    @property
    def outputs(self) -> list[str]:
        """The names of the prediction columns."""
        return list(self.ensemble.boosters)

    def only(self, output: str) -> "ForecastModel":
        """Return a model that predicts only the given output."""
        ensemble = Ensemble(
            self.ensemble.edges, {output: self.ensemble.boosters[output]}
        )
        return ForecastModel(self.encoder, ensemble, self.summary)

    def joined(self, other: "ForecastModel") -> "ForecastModel | None":
        """Merge both models' outputs, or return ``None`` if their encoders or bin edges differ."""
        if self.ensemble.edges != other.ensemble.edges or not self.encoder.same_as(
            other.encoder
        ):
            return None
        boosters = self.ensemble.boosters | other.ensemble.boosters
        return ForecastModel(self.encoder, Ensemble(self.ensemble.edges, boosters))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_package(dataset.sparkSession)
        ensemble = self.ensemble

        @F.arrow_udf("array<double>")
        def predict(inputs: pa.Array) -> pa.Array:
            return from_matrix(ensemble.predict(to_matrix(inputs)))

        columns = {name: predict("inputs")[i] for i, name in enumerate(self.outputs)}
        return self.encoder.add_inputs(dataset).withColumns(columns).drop("inputs")

    def staged_errors(self, df: DataFrame, label: str = LABEL) -> DataFrame:
        """Compute ``rmse`` over the ``n_rows`` labelled rows for each output and ``n_trees``."""
        return (
            self._error_sums(df, label)
            .select("output", "n", F.posexplode("sse").alias("position", "sse"))
            .groupBy("output", (F.col("position") + 1).alias("n_trees"))
            .agg(
                F.sum("n").alias("n_rows"),
                F.sqrt(F.sum("sse") / F.sum("n")).alias("rmse"),
            )
        )

    def _error_sums(self, df: DataFrame, label: str) -> DataFrame:
        ensemble, summary = self.ensemble, self.summary
        if summary and summary.rows is df and summary.label == label:
            cached = [
                (name, summary.n_rows, summary.squared_errors[name])
                for name in self.outputs
            ]
            return df.sparkSession.createDataFrame(cached, ERROR_SUMS_SCHEMA)

        def compute_error_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in to_blocks(batches):
                bins = map(CodedColumn.bins, block.columns, ensemble.edges)
                binned = block._replace(
                    columns=[Bundle.of(*column) for column in enumerate(bins)]
                )
                for name, errors in squared_errors(ensemble, binned).items():
                    sums = {"output": [name], "n": [len(block.label)], "sse": [errors]}
                    yield pa.record_batch(sums)

        ship_package(df.sparkSession)
        encoded = self.encoder.training_rows(filter_labelled(df, label), label)
        return encoded.mapInArrow(compute_error_sums, ERROR_SUMS_SCHEMA)

    def splits(self) -> DataFrame:
        """Return one row per split of every tree.

        Rows go right if their encoded value exceeds ``threshold``. Missing values go left, and a
        null threshold sends all other rows right.
        """
        names = self.encoder.features
        bounds = [[None, *edges] for edges in self.ensemble.edges]
        rows = [
            (
                output,
                tree_no,
                depth,
                node,
                names[feature],
                bounds[feature][split_bin],
                gain,
            )
            for output, booster in self.ensemble.boosters.items()
            for tree_no, tree in enumerate(booster.trees, start=1)
            for depth, level in enumerate(tree.levels)
            for node, feature, split_bin, gain in level
        ]
        return self.encoder.dictionary.sparkSession.createDataFrame(rows, SPLIT_SCHEMA)

    def feature_importance(self, output: str = PREDICTION) -> DataFrame:
        """Return each feature's split count and share of the total gain."""
        names = self.encoder.features
        trees = self.ensemble.boosters[output].trees
        splits = [split for tree in trees for level in tree.levels for split in level]
        split_features = np.array([split.feature for split in splits], int)
        counts = np.bincount(split_features, minlength=len(names))
        gains = np.bincount(
            split_features, [split.gain for split in splits], len(names)
        )
        rows = zip(names, counts.tolist(), (gains / (gains.sum() or 1.0)).tolist())
        spark = self.encoder.dictionary.sparkSession
        return spark.createDataFrame(
            rows, "feature string, n_splits bigint, gain_share double"
        )


class BoostedTrees(Estimator):
    """Fits one independent booster per output, sharing the passes over the training data.

    With ``summarise``, an extra pass computes the training errors while the data is still cached,
    so that :meth:`ForecastModel.staged_errors` does not have to read and encode it again.
    """

    def __init__(
        self,
        outputs: Outputs,
        features: Sequence[str] | None = None,
        label: str = LABEL,
        summarise: bool = False,
    ) -> None:
        super().__init__()
        self.outputs = outputs
        self.features = features
        self.label = label
        self.summarise = summarise

    def _fit(self, dataset: DataFrame) -> ForecastModel:
        train = filter_labelled(dataset, self.label)
        n_rows = train.count()
        if not n_rows:
            raise ValueError("there are no labelled rows to train on")
        encoder = Encoder.fit(
            train, self.features or get_feature_names(train, self.label), self.label
        )
        log.info("Training on %d rows with %d features", n_rows, len(encoder.features))
        with ClusterBlocks(encoder.training_rows(train, self.label), n_rows) as blocks:
            (ensemble,) = fit_boosters(blocks, self.outputs).values()
            if not self.summarise:
                return ForecastModel(encoder, ensemble)
            compute_errors = partial(squared_errors, ensemble)
            errors = blocks.total(
                compute_errors, np.add, lambda _output, sums: sums.tolist()
            )
        summary = TrainingSummary(dataset, self.label, n_rows, errors)
        return ForecastModel(encoder, ensemble, summary)


def fit_point_model(
    train: DataFrame,
    features: Sequence[str] | None = None,
    summarise: bool = False,
    **settings,
) -> ForecastModel:
    """Fit a model of expected sales. Kwargs go to :func:`point_output`."""
    return BoostedTrees(point_output(**settings), features, summarise=summarise).fit(
        train
    )


def fit_quantile_models(
    train: DataFrame, features: Sequence[str] | None = None, **settings
) -> ForecastModel:
    """Fit quantiles independently, so they may cross. Kwargs go to :func:`quantile_outputs`."""
    return BoostedTrees(quantile_outputs(**settings), features).fit(train)


def predict_point(model: ForecastModel, df: DataFrame) -> DataFrame:
    """Append the ``prediction`` column."""
    return model.only(PREDICTION).transform(df)


def predict_quantiles(models: Sequence[ForecastModel], df: DataFrame) -> DataFrame:
    """Append the models' quantile predictions without sorting or clipping them."""
    for model in models:
        df = model.transform(df)
    return df


def save_model(model: ForecastModel, path: str) -> None:
    """Save a model and its encoder, overwriting any existing model at ``path``.

    The trees file is truncated first and written last, so an interrupted save cannot be loaded.
    """
    spark = model.encoder.dictionary.sparkSession
    storage.write_bytes(spark, f"{path}/trees.json")
    model.encoder.save(path)
    storage.write_bytes(spark, f"{path}/trees.json", model.ensemble.to_json().encode())


def load_model(spark: SparkSession, path: str) -> ForecastModel:
    """Load a model written by :func:`save_model`."""
    trees_json = storage.read_bytes(spark, f"{path}/trees.json")
    if not trees_json:
        raise ValueError(f"the model at {path} was not saved completely")
    return ForecastModel(Encoder.load(spark, path), Ensemble.from_json(trees_json))
