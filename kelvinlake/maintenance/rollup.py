"""Downsampling bronze to an hourly table for long-range charts."""

from collections.abc import Collection
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import DAY, HOUR, period_start, utc_date
from kelvinlake.schemas import DOUBLE, LONG, TIMESTAMP, schema
from kelvinlake.sources.dataset import read_table
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.timeseries.points import filter_valid_readings

HOURLY_SUMMARY = schema(
    device_id=LONG,
    hour_start=TIMESTAMP,
    n_readings=LONG,
    min_temp=DOUBLE,
    max_temp=DOUBLE,
    mean_temp=DOUBLE,
    first_temp=DOUBLE,
    last_temp=DOUBLE,
)


def summarize_hourly(readings_df: DataFrame) -> DataFrame:
    """Aggregate by device and hour. Ties for first or last reading use the highest temperature."""
    first_reading = F.max(F.struct(-F.unix_micros("event_time"), "temperature"))
    last_reading = F.max(F.struct("event_time", "temperature"))
    return (
        filter_valid_readings(readings_df)
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.min("temperature").alias("min_temp"),
            F.max("temperature").alias("max_temp"),
            F.avg("temperature").alias("mean_temp"),
            first_reading["temperature"].alias("first_temp"),
            last_reading["temperature"].alias("last_temp"),
        )
    )


def roll_up(
    workspace: Workspace, readings_df: DataFrame, dates: Collection[date] | None = None
) -> Table:
    """Overwrite the whole hourly table, or only the given UTC date partitions."""
    hourly_table = workspace.table("hourly", HOURLY_SUMMARY, "hour_start")
    if dates is None:
        hourly_table.replace(summarize_hourly(readings_df))
    elif dates:
        first_day, last_day = (
            datetime.combine(day, time(), UTC) for day in (min(dates), max(dates))
        )
        filtered_df = readings_df.filter(
            F.col("event_time").between(first_day, last_day + DAY)
            & utc_date("event_time").isin(*dates)
        )
        hourly_table.rewrite(
            [day.isoformat() for day in dates], lambda _: summarize_hourly(filtered_df)
        )
    return hourly_table


def hourly_temperature_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the hourly rollup of the historical readings."""
    return roll_up(
        ScratchWorkspace(spark), read_table(spark, folder, "readings")
    ).read()
