"""Message arrival delay metrics and estimates of late data dropped by watermarks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import (
    MINUTE,
    SECOND,
    elapsed,
    to_micros,
    micros_between,
)
from kelvinlake.operators.medians import compute_medians
from kelvinlake.operators.series import with_running_max, with_slices
from kelvinlake.plans.bronze import (
    filter_accepted,
    read_decoded_messages,
    deduplicate_messages,
)
from kelvinlake.plans.gold import ALARM_WINDOW, ALLOWED_LATENESS, alarm_window
from kelvinlake.plans.silver import flag_alerts, filter_timestamped_alarms
from kelvinlake.schemas import READINGS
from kelvinlake.session import materialize
from kelvinlake.sources.registry import Registry

CANDIDATE_DELAYS = (1, 5, 15, 30, 60, 240)


def compute_arrival_delays(decoded: DataFrame) -> DataFrame:
    """Compute per-device statistics of the delay from event time to enqueue time, in seconds.

    A negative delay means that the device's clock is ahead.
    """
    with_delay = decoded.withColumn(
        "delay", elapsed("event_time", "enqueued_time", SECOND)
    )
    delays = materialize(
        deduplicate_messages(with_delay, "device_id", "delay")
        .select("device_id", "delay")
        .dropna()
    )
    delay_stats = delays.groupBy("device_id").agg(
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
        F.count_if(F.col("delay") > ALLOWED_LATENESS / SECOND).alias(
            "n_over_30_minutes"
        ),
    )
    return (
        compute_medians(delays, ["device_id"], "delay", "median_delay")
        .join(delay_stats, "device_id")
        .select(
            "device_id",
            F.col("n_values").alias("n_messages"),
            "min_delay",
            "median_delay",
            "max_delay",
            "n_over_30_minutes",
        )
    )


def estimate_watermark_losses(
    silver: DataFrame, delays: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """Estimate the dropped alarms and affected windows for each watermark delay, in minutes.

    Assumes the worst case, where the watermark advances after every message: an alarm is late if
    its window ended at least the delay before the maximum event time of previously enqueued
    alarms. ``silver`` must include ``enqueued_time``.
    """
    alarms = materialize(
        filter_timestamped_alarms(silver)
        .groupBy("device_id", "event_time", "enqueued_time")
        .count()
    )
    max_event_times = alarms.groupBy("enqueued_time").agg(
        F.max("event_time").alias("newest")
    )
    sliced = with_slices(max_event_times, [], "enqueued_time")
    prior_max_times = with_running_max(
        sliced, [], ["enqueued_time"], "newest", include_own=False
    )
    lateness_micros = micros_between(alarm_window(), "newest") - to_micros(ALARM_WINDOW)

    def late_alarm_count(delay: int) -> Column:
        return F.when(lateness_micros >= to_micros(delay * MINUTE), F.col("count"))

    window_counts = (
        alarms.join(prior_max_times, "enqueued_time")
        .groupBy("device_id", alarm_window())
        .agg(
            F.sum("count").alias("alarms"),
            *(
                F.sum(late_alarm_count(delay)).alias(f"late_{delay}")
                for delay in delays
            ),
        )
    )
    loss_metrics = (
        F.struct(
            F.lit(delay).alias("delay_minutes"),
            F.coalesce(F.sum("alarms"), F.lit(0)).alias("n_alarms"),
            F.coalesce(F.sum(f"late_{delay}"), F.lit(0)).alias("n_late"),
            F.count_if(F.col(f"late_{delay}") > 0).alias("n_short_windows"),
        )
        for delay in delays
    )
    return window_counts.agg(F.array(*loss_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


def device_arrival_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Report arrival delays of retained messages to detect device buffering and clock skew."""
    return compute_arrival_delays(read_decoded_messages(spark, folder))


def watermark_loss_by_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate alarm loss on the retained messages for the six candidate watermark delays."""
    readings = filter_accepted(read_decoded_messages(spark, folder)).select(
        "enqueued_time", *READINGS.names
    )
    return estimate_watermark_losses(
        flag_alerts(readings, Registry.load(spark, folder).limits())
    )
