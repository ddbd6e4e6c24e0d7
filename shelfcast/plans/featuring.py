"""Feature engineering and profiling queries."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    categories,
    drift,
    groups,
    holdout,
    pricing,
    series_features,
)
from shelfcast.plans import inputs
from shelfcast.sources.tables import load_raw


def category_codes(spark: SparkSession, folder: str) -> DataFrame:
    """List the code and training row count of each category in California's features."""
    return categories.category_codes(inputs.features_with_holdout_flag(spark, folder))


def feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Build a numeric feature matrix from California's training and holdout rows."""
    return categories.feature_matrix(inputs.features_with_holdout_flag(spark, folder))


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Report California's holdout cutoff and the sizes of the training and holdout sets."""
    features, last_day = inputs.get_features_and_last_day(spark, folder)
    return holdout.split_sizes(features, last_day=last_day)


def target_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Target-encode items, departments and stores in all states using mean training sales."""
    return categories.target_encoding(
        inputs.features_with_holdout_flag(spark, folder, inputs.ALL_STATES)
    )


def future_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build features for the 28-day forecast horizon from historical sales and planned prices."""
    return series_features.future_features(*load_raw(spark, folder))


def hierarchy_lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Build lagged item, department and store sales features to supplement sparse series."""
    return groups.hierarchy_lag_features(inputs.wide_sales(spark, folder))


def relative_price_features(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each weekly price with its history, its department and the item across stores."""
    wide = inputs.wide_sales(spark, folder)
    prices = inputs.prices(spark, folder)
    return pricing.relative_price_features(wide, prices)


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure feature drift between the training and holdout sets for each store."""
    return drift.feature_drift(
        inputs.features_with_holdout_flag(spark, folder, inputs.ALL_STATES)
    )
