"""Prepare the cleaned time series used by the analyses in this package."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.functions.clock import HOUR, period_start
from kelvinlake.functions.temperature import is_finite
from kelvinlake.operators.medians import compute_medians
from kelvinlake.operators.series import deduplicate_by_max, with_previous, with_slices
from kelvinlake.schemas import READINGS


def filter_valid_readings(readings_df: DataFrame) -> DataFrame:
    """Keep readings with a device ID, an event time and a finite temperature."""
    return readings_df.select(*READINGS.names).filter(
        F.isnotnull("device_id") & F.isnotnull("event_time") & is_finite()
    )


def to_points(readings_df: DataFrame) -> DataFrame:
    """Deduplicate to the max temperature per device and time, sliced for the series operators."""
    sliced_df = with_slices(
        filter_valid_readings(readings_df), ["device_id"], "event_time"
    )
    return deduplicate_by_max(
        sliced_df, ["device_id"], "temperature", readings_df.count()
    )


def to_lagged_points(readings_df: DataFrame) -> DataFrame:
    """Return points with ``previous_time`` and ``previous_temp``, null on a device's first row."""
    return with_previous(
        to_points(readings_df), ["device_id"], "event_time", ["temperature"]
    ).select(
        "device_id",
        "event_time",
        "temperature",
        F.col("previous_event_time").alias("previous_time"),
        F.col("previous_temperature").alias("previous_temp"),
    )


def compute_hourly_medians(readings_df: DataFrame) -> DataFrame:
    """Compute each device's median ``temperature`` per ``hour_start``, for robustness to spikes."""
    with_hour_df = filter_valid_readings(readings_df).withColumn(
        "hour_start", period_start("event_time", HOUR)
    )
    medians_df = compute_medians(
        with_hour_df, ["device_id", "hour_start"], "temperature", "temperature"
    )
    return medians_df.drop("n_values")
