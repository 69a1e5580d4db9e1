"""Correlation between each sensor and the other sensors at its location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.functions.statistics import clip, robust_sigma
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import compute_hourly_medians


def compute_site_correlation(
    hourly_df: DataFrame, devices_df: DataFrame, min_hours: int = 24
) -> DataFrame:
    """Correlate each device's robust z-score with the mean of the other devices at its location.

    A value near 0 suggests that the registered location is wrong, and a value near 1 that the
    sensor is redundant. The correlation is null if either series is constant. Standardizing by
    each device's median and robust sigma makes freezers and ovens comparable. The leave-one-out
    mean subtracts the device's value from the location total, which avoids a pairwise self-join.
    """
    device_window = Window.partitionBy("device_id")
    offset = F.col("offset")
    z_scores_df = materialize(
        hourly_df.join(devices_df.select("device_id", "l_id").dropna(), "device_id")
        .withColumn(
            "offset", F.col("temperature") - F.median("temperature").over(device_window)
        )
        .withColumn(
            "own", offset / robust_sigma(F.median(F.abs(offset)).over(device_window))
        )
        .select("l_id", "hour_start", "device_id", clip(F.col("own"), 4.0).alias("own"))
    )
    join_keys = ["l_id", "hour_start"]
    totals_df = z_scores_df.groupBy(join_keys).agg(
        F.sum("own").alias("total"), (F.count("*") - 1).alias("neighbours")
    )
    # Round off the subtraction's floating-point error so that constant peers have zero variance.
    peer_mean = F.round((F.col("total") - F.col("own")) / F.col("neighbours"), 9)
    stddev_product = F.stddev_pop("own") * F.stddev_pop("others")
    return (
        lookup_join(
            z_scores_df,
            materialize(totals_df.filter(F.col("neighbours") > 0)),
            join_keys,
        )
        .withColumn("others", peer_mean)
        .groupBy("l_id", "device_id")
        .agg(
            F.max("neighbours").alias("n_neighbours"),
            F.count("*").alias("n_hours"),
            clip(F.try_divide(F.covar_pop("own", "others"), stddev_product), 1.0).alias(
                "correlation"
            ),
        )
        .filter(F.col("n_hours") >= min_hours)
    )


def site_sensor_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute site correlations on historical readings to spot misplaced or redundant sensors."""
    hourly_df = compute_hourly_medians(read_table(spark, folder, "readings"))
    return compute_site_correlation(hourly_df, read_table(spark, folder, "devices"))
