"""Cluster series by their day-of-week sales distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.functions.values import total
from shelfcast.operators.series import last_day, pack_series, unpack_days
from shelfcast.schema import DAYS_PER_WEEK, SEED
from shelfcast.sources.scratch import materialize

SHARE_COLUMNS = [f"share_{k}" for k in range(DAYS_PER_WEEK)]


def weekly_profiles(wide_df: DataFrame) -> DataFrame:
    """Return total ``units`` and weekday shares (day number mod 7) for each series with sales."""
    sales = F.col("sales")
    weekday = F.col("d_num") % DAYS_PER_WEEK
    shares = (
        (total(F.when(weekday == k, sales)) / F.sum(sales)).alias(name)
        for k, name in enumerate(SHARE_COLUMNS)
    )
    positive_sales = unpack_days(pack_series(wide_df), 1, last_day(wide_df)).filter(
        sales > 0
    )
    return positive_sales.groupBy("id").agg(F.sum(sales).alias("units"), *shares)


def cluster_series(
    wide_df: DataFrame, k: int = 4, n_init: int = 3, seed: int = SEED
) -> DataFrame:
    """Run k-means on the weekly profiles, weighted by units, keeping the best of ``n_init`` seeds.

    Return each series' cluster and its distance to the centroid (the members' weighted mean).
    """
    profiles = materialize(weekly_profiles(wide_df))
    points = profiles.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    if profiles.isEmpty():
        assignments = points.withColumn("cluster_no", F.lit(0))
    else:
        kmeans = KMeans(
            k=k, weightCol="units", predictionCol="cluster_no", tol=1e-5, maxIter=100
        )
        models = (kmeans.setSeed(seed + run).fit(points) for run in range(n_init))
        assignments = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(points)
    means = (
        F.sum(F.col(name) * F.col("units")) / F.sum("units") for name in SHARE_COLUMNS
    )
    centroids = assignments.groupBy("cluster_no").agg(F.array(*means).alias("centre"))
    distance = F.sqrt(
        sum(
            (F.col(name) - F.get("centre", i)) ** 2
            for i, name in enumerate(SHARE_COLUMNS)
        )
    )
    # Safe to broadcast: there are at most k centroids.
    return assignments.join(F.broadcast(centroids), "cluster_no").select(
        "id", "units", "cluster_no", distance.alias("distance")
    )
