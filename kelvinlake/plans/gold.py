"""Gold layer: alarm counts per device and five-minute window, and the dashboard view."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import (
    EPOCH,
    to_interval_string,
    period_start,
    add_duration,
)
from kelvinlake.plans.bronze import filter_accepted, read_decoded_messages
from kelvinlake.plans.silver import flag_alerts, filter_timestamped_alarms
from kelvinlake.schemas import GOLD, READINGS
from kelvinlake.sources.registry import Registry

ALARM_WINDOW = timedelta(minutes=5)
ALLOWED_LATENESS = timedelta(minutes=30)


def alarm_window() -> Column:
    """Return the start of the alarm window containing ``event_time``, as ``interval_beginning``."""
    return period_start("event_time", ALARM_WINDOW).alias("interval_beginning")


def alarm_counts(
    silver_df: DataFrame, allowed_lateness: timedelta | None = None
) -> DataFrame:
    """Count alarms per device and window in a batch or stream of silver rows.

    With ``allowed_lateness``, a stream evicts state for windows that ended that long before its
    latest alarm. Readings within their limits do not advance the watermark. The watermark starts at
    the epoch, so windows from a clock reset to a pre-epoch time close with the epoch's first window.
    """
    alarms = filter_timestamped_alarms(silver_df)
    keys = ["device_id", alarm_window()]
    if allowed_lateness is not None:
        alarms = alarms.withColumn("clock", F.greatest("event_time", F.lit(EPOCH)))
        alarms = alarms.withWatermark("clock", to_interval_string(allowed_lateness))
        keys.append(F.window("clock", to_interval_string(ALARM_WINDOW)))
    return (
        alarms.groupBy(keys)
        .agg(F.count("*").alias("no_of_alarms"))
        .withColumn("interval_end", add_duration("interval_beginning", ALARM_WINDOW))
        .select(*GOLD.names)
    )


def build_dashboard(gold_df: DataFrame) -> DataFrame:
    """Format gold rows for the dashboard, oldest window first."""
    return gold_df.withColumnRenamed("device_id", "sensor_no").orderBy(
        "interval_beginning", "sensor_no"
    )


def alarm_report(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dashboard from the retained messages in one plan, with no intermediate tables."""
    readings = filter_accepted(read_decoded_messages(spark, folder)).select(
        *READINGS.names
    )
    return build_dashboard(
        alarm_counts(flag_alerts(readings, Registry.load(spark, folder).limits()))
    )
