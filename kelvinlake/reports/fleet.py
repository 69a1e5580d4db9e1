"""Fleet reports: hot sensors, active device counts and high-volume devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import DAY, HOUR, period_start
from kelvinlake.functions.temperature import is_finite
from kelvinlake.operators.medians import compute_medians
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table


def find_hot_sensors(
    readings: DataFrame, devices: DataFrame, threshold: float = 10.0
) -> DataFrame:
    """Compare each device's mean temperature with the median device mean for its sensor type.

    Devices more than ``threshold`` degrees above that median are flagged as hot.
    """
    device_means = materialize(
        readings.filter(is_finite())
        .groupBy("device_id")
        .agg(F.count("*").alias("n_readings"), F.avg("temperature").alias("mean_temp"))
        .join(devices.select("device_id", "s_st_id").dropna(), "device_id")
    )
    peer_medians = materialize(
        compute_medians(device_means, ["s_st_id"], "mean_temp", "peer_median")
    )
    return lookup_join(device_means, peer_medians, ["s_st_id"]).select(
        "device_id",
        "s_st_id",
        "n_readings",
        "mean_temp",
        "peer_median",
        (F.col("mean_temp") - F.col("peer_median") > threshold).alias("is_hot"),
    )


def active_devices(readings: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Count readings and estimate distinct devices at the ``hour``, ``day`` and ``all`` grains.

    Hourly theta sketches are merged for the coarser grains. They are exact up to
    ``2 ** lg_nom_entries`` devices. Above that, the standard error is 0.8% at the default size.
    """
    hourly_sketches = (
        readings.dropna(subset=["device_id", "event_time"])
        .groupBy(period_start("event_time", HOUR).alias("hour"))
        .agg(
            F.count("*").alias("n"),
            F.theta_sketch_agg("device_id", lg_nom_entries).alias("sketch"),
        )
        .withColumn("day", period_start("hour", DAY))
    )
    grain = (
        F.when(F.isnotnull("hour"), "hour")
        .when(F.isnotnull("day"), "day")
        .otherwise("all")
    )
    return (
        hourly_sketches.rollup("day", "hour")
        .agg(
            F.sum("n").alias("n_readings"),
            F.theta_union_agg("sketch", lg_nom_entries).alias("sketch"),
        )
        .select(
            grain.alias("grain"),
            F.coalesce("hour", "day").alias("period_start"),
            "n_readings",
            F.theta_sketch_estimate("sketch").alias("active_devices"),
        )
    )


def find_high_volume_devices(readings: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the devices that account for at least ``min_share`` of all readings.

    A frequent-items sketch yields at most ``2 / min_share`` candidates. A second pass counts each
    candidate and puts all other devices in one group, so shuffle size does not grow with the fleet.
    """
    device_ids = readings.select("device_id").dropna()
    candidates = device_ids.freqItems(["device_id"], min_share / 2).first()[0]
    candidate_id = F.when(
        F.col("device_id").isin(candidates), F.col("device_id")
    ).alias("device_id")
    return (
        device_ids.groupBy(candidate_id)
        .agg(F.count("*").alias("estimated_readings"))
        .agg(
            F.collect_list(F.struct("device_id", "estimated_readings")).alias(
                "counted"
            ),
            F.sum("estimated_readings").alias("total_readings"),
        )
        .select(F.inline("counted"), "total_readings")
        .filter(F.isnotnull("device_id"))
        .filter(F.col("estimated_readings") / F.col("total_readings") >= min_share)
    )


def hot_sensor_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Flag sensors whose historical mean is over ten degrees above the median for their type."""
    return find_hot_sensors(
        read_table(spark, folder, "readings"), read_table(spark, folder, "devices")
    )


def approx_active_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate hourly, daily and overall active device counts from historical readings."""
    return active_devices(read_table(spark, folder, "readings"))


def approx_chatty_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the devices that sent at least 1% of historical readings."""
    return find_high_volume_devices(read_table(spark, folder, "readings"))
