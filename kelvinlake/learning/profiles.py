"""Cluster sensors by the shape of their daily temperature profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import utc_hour
from kelvinlake.functions.temperature import is_finite
from kelvinlake.operators.medians import compute_medians
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import filter_valid_readings


def build_daily_profiles(readings: DataFrame) -> DataFrame:
    """Return each device's 24 standardised hour-of-day median temperatures as ``profile``.

    ``daily_swing`` is the range of the medians in degrees. Devices with a missing hour or constant
    medians are dropped.
    """
    valid_df = filter_valid_readings(readings).withColumn(
        "hour", utc_hour("event_time")
    )
    medians_df = (
        compute_medians(valid_df, ["device_id", "hour"], "temperature", "median")
        .groupBy("device_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("hour", "median")))["median"].alias(
                "medians"
            ),
            F.min("median").alias("least"),
            (F.max("median") - F.min("median")).alias("daily_swing"),
        )
        .filter(
            (F.size("medians") == 24)
            & (F.col("daily_swing") > 0)
            & is_finite("daily_swing")
        )
    )
    # Min-max scale to [0, 1] first so that squaring cannot overflow.
    scaled = F.transform(
        "medians", lambda median: (median - F.col("least")) / F.col("daily_swing")
    )
    profile = F.transform("shape", lambda x: (x - F.col("mean")) / F.col("sigma"))
    return (
        medians_df.withColumn("shape", scaled)
        .withColumn("mean", _array_sum("shape") / 24)
        .withColumn("sigma", F.sqrt(_sum_of_squares("shape") / 24 - F.col("mean") ** 2))
        .select("device_id", "daily_swing", profile.alias("profile"))
    )


def cluster_profiles(
    profiles: DataFrame, n_clusters: int = 4, n_init: int = 2
) -> DataFrame:
    """Return each device's k-means ``cluster_id`` and its distance to the cluster centroid.

    K-means runs with ``n_init`` different seeds, and the model with the lowest cost is used.
    """
    features_df = materialize(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    if features_df.isEmpty():
        clustered_df = features_df.withColumn("cluster_id", F.lit(0))
    else:
        k_means = KMeans(
            k=n_clusters, initSteps=3, maxIter=200, tol=1e-6, predictionCol="cluster_id"
        )
        models = (k_means.setSeed(seed).fit(features_df) for seed in range(n_init))
        clustered_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(features_df)
    centroids_df = clustered_df.groupBy("cluster_id").agg(
        vector_to_array(Summarizer.mean(F.col("features"))).alias("centre")
    )
    differences = F.zip_with("profile", "centre", lambda x, y: x - y)
    distance = F.sqrt(_sum_of_squares(differences))
    # Safe to broadcast: there is one centroid per cluster, regardless of the number of devices.
    return clustered_df.join(F.broadcast(centroids_df), "cluster_id").select(
        "device_id", "daily_swing", "cluster_id", distance.alias("centre_distance")
    )


def _array_sum(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _sum_of_squares(values: Column | str) -> Column:
    return _array_sum(F.transform(values, lambda x: x * x))


def device_profile_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group sensors into four clusters by the daily profile of their historical readings."""
    return cluster_profiles(build_daily_profiles(read_table(spark, folder, "readings")))
