"""Clustering of sellers by their hourly click distribution."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktally.actions import run_concurrently
from clicktally.functions.columns import coalesce_zero
from clicktally.functions.times import utc_hour
from clicktally.sources.workspace import materialize


def build_hourly_profiles(clicks: DataFrame) -> DataFrame:
    """Return each seller's click ``count``, ``profile`` of 24 shares by UTC hour, and earliest ``peak_hour``."""
    by_hour = clicks.groupBy("seller_id", utc_hour("event_ms").alias("hour")).agg(
        F.sum("copies").alias("clicks")
    )
    seller_stats = by_hour.groupBy("seller_id").agg(
        F.sum("clicks").alias("count"),
        F.map_from_entries(F.collect_list(F.struct("hour", "clicks"))).alias("by_hour"),
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(23)),
        lambda hour: coalesce_zero(F.col("by_hour")[hour]) / F.col("count"),
    )
    peak_hour = (F.array_position("profile", F.array_max("profile")) - 1).cast("int")
    return seller_stats.select(
        "seller_id", "count", shares.alias("profile")
    ).withColumn("peak_hour", peak_hour)


def cluster_hourly_profiles(
    clicks: DataFrame, num_clusters: int = 4, min_clicks: int = 20, num_runs: int = 3
) -> DataFrame:
    """Assign a ``cluster`` to each seller with at least ``min_clicks``, using k-means on hourly profiles.

    Sellers are weighted equally regardless of click volume. A single initialization can waste a centroid
    on an outlier, so the lowest-cost model from ``num_runs`` runs is used.
    """
    profiles = materialize(
        build_hourly_profiles(clicks).filter(F.col("count") >= min_clicks)
    )
    if profiles.select("profile").distinct().limit(2).count() < 2:
        return profiles.select(
            "seller_id", "count", "peak_hour", F.lit(0).alias("cluster")
        )
    features = profiles.withColumn("features", array_to_vector("profile"))
    estimators = [
        KMeans(
            k=num_clusters,
            predictionCol="cluster",
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=5e-4,
        )
        for seed in range(num_runs)
    ]
    models = run_concurrently(
        clicks.sparkSession,
        *[partial(estimator.fit, features) for estimator in estimators]
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).select(
        "seller_id", "count", "peak_hour", "cluster"
    )
