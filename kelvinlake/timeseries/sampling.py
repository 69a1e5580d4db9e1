"""Detect outages in irregular time series and resample without interpolating across them."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import (
    HOUR,
    SECOND,
    elapsed,
    floor_to,
    to_micros,
    micros_between,
    period_number,
)
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import to_lagged_points


def find_gaps(
    df: DataFrame, key_col: str, time_col: str, gap_threshold: timedelta
) -> DataFrame:
    """Find gaps strictly longer than ``gap_threshold`` between consecutive timestamps per key.

    No such gap fits inside a time bucket of that length, so each bucket is pre-aggregated to its
    min and max timestamp. The sort therefore scales with the time range rather than the row count.
    """
    buckets_df = (
        df.dropna(subset=[key_col, time_col])
        .groupBy(key_col, period_number(time_col, gap_threshold))
        .agg(F.min(time_col).alias("gap_end"), F.max(time_col).alias("last_time"))
    )
    previous_time = F.lag("last_time").over(
        Window.partitionBy(key_col).orderBy("gap_end")
    )
    return (
        buckets_df.select(key_col, previous_time.alias("gap_start"), "gap_end")
        .filter(micros_between("gap_start", "gap_end") > to_micros(gap_threshold))
        .withColumn("gap_seconds", elapsed("gap_start", "gap_end", SECOND))
    )


def resample(
    readings_df: DataFrame,
    interval: timedelta = timedelta(minutes=15),
    max_gap: timedelta = HOUR,
) -> DataFrame:
    """Resample to a regular grid, linearly interpolating across gaps of at most ``max_gap``."""
    step_micros = to_micros(interval)
    event_micros = F.unix_micros("event_time")
    previous_micros = F.unix_micros("previous_time")
    exclusive_start = F.when(
        event_micros - previous_micros <= to_micros(max_gap), previous_micros
    ).otherwise(event_micros - 1)
    grid_start = floor_to(exclusive_start, step_micros) + step_micros
    is_interpolated = F.col("grid") != event_micros
    temp_delta = F.col("temperature") - F.col("previous_temp")
    interpolated_temp = F.col("previous_temp") + temp_delta * (
        (F.col("grid") - previous_micros) / (event_micros - previous_micros)
    )
    return (
        to_lagged_points(readings_df)
        .filter(grid_start <= event_micros)
        .withColumn(
            "grid", F.explode(F.sequence(grid_start, event_micros, F.lit(step_micros)))
        )
        .select(
            "device_id",
            F.timestamp_micros("grid").alias("grid_time"),
            F.when(is_interpolated, interpolated_temp)
            .otherwise(F.col("temperature"))
            .alias("temperature"),
            is_interpolated.alias("interpolated"),
        )
    )


def reporting_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical outages of more than 90 minutes between a device's consecutive readings."""
    readings_df = read_table(spark, folder, "readings")
    return find_gaps(readings_df, "device_id", "event_time", timedelta(minutes=90))


def resample_regular_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Resample historical readings to a UTC-aligned 15-minute grid."""
    return resample(read_table(spark, folder, "readings"))
