"""Encode feature columns as numeric inputs for the tree models."""

import json
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.values import nan_to_null, quoted
from shelfcast.operators.categories import category_sums, text_columns
from shelfcast.operators.dictionaries import apply_dictionary
from shelfcast.operators.joins import join_lookup
from shelfcast.sources import storage
from shelfcast.sources.parquet import write_table
from shelfcast.sources.scratch import materialize

# Smoothing: shrink each category mean as if it had this many extra rows at the global mean.
PRIOR_ROWS = 10


def filter_labelled(df: DataFrame, label: str) -> DataFrame:
    """Drop rows whose label is null or NaN."""
    return df.filter(nan_to_null(label).isNotNull())


@dataclass(frozen=True)
class Encoder:
    """Target encoder that maps each category to its smoothed mean label minus the global mean.

    This orders categories of any cardinality so that a threshold separates low from high sales.
    Null is its own category, and unseen categories are encoded as 0 (the global mean). With ``by``,
    each group is encoded using only its own rows.
    """

    features: list[str]
    text_features: list[str]
    by: list[str]
    dictionary: DataFrame

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        features: Sequence[str],
        label: str,
        by: Sequence[str] = (),
    ) -> "Encoder":
        """Fit the encoding dictionary on the training data."""
        text_features = text_columns(train, features)
        sums = materialize(category_sums(train, text_features, label, by))
        keys = [*by, "column_name"]
        global_means = sums.groupBy(*keys).agg(
            (F.sum("units") / F.sum("n_rows")).alias("mean")
        )
        residual_sum = F.col("units") - F.col("n_rows") * F.col("mean")
        dictionary = join_lookup(sums, global_means, keys).select(
            *keys,
            "category",
            (residual_sum / (F.col("n_rows") + PRIOR_ROWS)).alias("lift"),
        )
        return cls(list(features), text_features, list(by), materialize(dictionary))

    def add_inputs(self, df: DataFrame) -> DataFrame:
        """Assemble all features into the float array column ``inputs``, preserving nulls."""
        feature_exprs = (
            (
                f"coalesce({quoted(name + '_lift')}, 0)"
                if name in self.text_features
                else quoted(name)
            )
            for name in self.features
        )
        inputs = F.expr(
            f"array({', '.join(f'float({expr})' for expr in feature_exprs)})"
        )
        encoded = apply_dictionary(
            df, self.dictionary, self.text_features, "lift", self.by
        )
        lift_columns = (f"{name}_lift" for name in self.text_features)
        return encoded.withColumn("inputs", inputs).drop(*lift_columns)

    def training_rows(self, train: DataFrame, label: str) -> DataFrame:
        """Return the ``group``, ``inputs`` and ``label`` columns used to build training blocks."""
        group = F.col(*self.by) if self.by else F.lit(0)
        return self.add_inputs(train).select(
            group.alias("group"), "inputs", F.col(label).cast("float").alias("label")
        )

    def same_as(self, other: "Encoder") -> bool:
        """Return whether both encoders have the same features, grouping and dictionary."""
        if replace(self, dictionary=None) != replace(other, dictionary=None):
            return False
        left, right = self.dictionary, other.dictionary
        return left.exceptAll(right).union(right.exceptAll(left)).isEmpty()

    def save(self, path: str) -> None:
        """Write the dictionary as Parquet and the feature metadata as JSON."""
        write_table(self.dictionary, f"{path}/dictionary")
        metadata = {
            "features": self.features,
            "text_features": self.text_features,
            "by": self.by,
        }
        spark = self.dictionary.sparkSession
        storage.write_bytes(
            spark, f"{path}/features.json", json.dumps(metadata).encode()
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Encoder":
        """Load an encoder written by :meth:`save`."""
        metadata = json.loads(storage.read_bytes(spark, f"{path}/features.json"))
        return cls(**metadata, dictionary=spark.read.parquet(f"{path}/dictionary"))
