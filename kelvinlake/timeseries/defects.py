"""Detect sensor defects that threshold alerts miss: sudden jumps, stuck values and slow drift."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    elapsed,
    to_micros,
    micros_between,
    period_number,
)
from kelvinlake.operators.medians import compute_medians
from kelvinlake.operators.series import find_runs
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import (
    compute_hourly_medians,
    to_points,
    to_lagged_points,
)


def find_jumps(
    readings_df: DataFrame,
    threshold_degrees: float = 5.0,
    max_gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Find changes above ``threshold_degrees`` between consecutive points within ``max_gap``."""
    return (
        to_lagged_points(readings_df)
        .withColumn("jump", F.col("temperature") - F.col("previous_temp"))
        .filter(micros_between("previous_time", "event_time") <= to_micros(max_gap))
        .filter(F.abs("jump") > threshold_degrees)
        .withColumn(
            "degrees_per_minute",
            F.col("jump") / elapsed("previous_time", "event_time", MINUTE),
        )
        .drop("previous_temp")
    )


def find_stuck_runs(
    readings_df: DataFrame, min_points: int = 6, min_duration: timedelta = HOUR
) -> DataFrame:
    """Find runs of identical temperatures that reach both ``min_points`` and ``min_duration``."""
    meets_min_duration = micros_between("start_time", "end_time") >= to_micros(
        min_duration
    )
    is_stuck = meets_min_duration & (F.col("length") >= min_points)
    stuck_df = find_runs(
        to_points(readings_df),
        ["device_id"],
        ["event_time"],
        "temperature",
        wanted=is_stuck,
    )
    return stuck_df.select(
        "device_id",
        "start_time",
        "end_time",
        F.col("length").alias("n_points"),
        "temperature",
    )


def compute_peer_deviations(
    hourly_df: DataFrame, devices_df: DataFrame, min_peers: int = 3
) -> DataFrame:
    """Compute each hourly value's ``deviation`` from the median for its sensor type and hour."""
    enriched_df = materialize(
        hourly_df.join(devices_df.select("device_id", "s_st_id").dropna(), "device_id")
    )
    join_keys = ["s_st_id", "hour_start"]
    peer_medians_df = compute_medians(
        enriched_df, join_keys, "temperature", "peer_temp"
    )
    peer_medians_df = materialize(
        peer_medians_df.filter(F.col("n_values") >= min_peers)
    )
    return lookup_join(enriched_df, peer_medians_df, join_keys).select(
        "device_id",
        *join_keys,
        (F.col("temperature") - F.col("peer_temp")).alias("deviation")
    )


def find_drifting_sensors(
    readings_df: DataFrame,
    devices_df: DataFrame,
    max_drift_per_day: float = 0.5,
    min_hours: int = 24,
) -> DataFrame:
    """Find devices whose peer deviation has a least-squares slope beyond ``max_drift_per_day``."""
    slope = F.regr_slope("deviation", period_number("hour_start", HOUR)) * (DAY / HOUR)
    return (
        compute_peer_deviations(compute_hourly_medians(readings_df), devices_df)
        .groupBy("device_id", "s_st_id")
        .agg(F.count("*").alias("n_hours"), slope.alias("drift_per_day"))
        .filter(
            (F.col("n_hours") >= min_hours)
            & (F.abs("drift_per_day") > max_drift_per_day)
        )
    )


def temperature_jumps(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical rises and drops of more than five degrees within 30 minutes."""
    return find_jumps(read_table(spark, folder, "readings"))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical runs of six or more identical values spanning at least an hour."""
    return find_stuck_runs(read_table(spark, folder, "readings"))


def sensor_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find sensors that drift by more than half a degree per day and need calibration."""
    devices_df = read_table(spark, folder, "devices")
    return find_drifting_sensors(read_table(spark, folder, "readings"), devices_df)
