"""Alarm correlation to distinguish site-wide incidents from individual sensor faults."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import add_duration
from kelvinlake.operators.components import connected_components
from kelvinlake.operators.overlap import find_spanning_edges
from kelvinlake.operators.skew import lookup_join
from kelvinlake.plans.gold import ALARM_WINDOW, alarm_window
from kelvinlake.plans.silver import read_flagged_history, filter_timestamped_alarms
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table


def find_incidents(silver: DataFrame, min_devices: int = 3) -> DataFrame:
    """Find runs of consecutive windows with at least ``min_devices`` alarming at one location.

    Runs are detected on per-location window aggregates, which have at most 288 rows per day
    regardless of the number of devices.
    """
    site_window_keys = ["l_id", "interval_beginning"]
    alarms = materialize(
        filter_timestamped_alarms(silver)
        .groupBy("l_id", alarm_window(), "device_id")
        .count()
    )
    incident_windows = (
        alarms.groupBy(*site_window_keys)
        .agg(F.count("*").alias("devices"), F.sum("count").alias("alarms"))
        .filter(F.col("devices") >= min_devices)
    )
    window_spec = Window.partitionBy("l_id").orderBy("interval_beginning")
    start = F.col("interval_beginning")
    is_consecutive = add_duration(
        F.lag(start).over(window_spec), ALARM_WINDOW
    ).eqNullSafe(start)
    labelled = incident_windows.withColumn(
        "opening", F.when(~is_consecutive, start)
    ).withColumn("incident_start", F.max("opening").over(window_spec))
    return (
        lookup_join(alarms, materialize(labelled), site_window_keys)
        .groupBy("l_id", "incident_start")
        .agg(
            add_duration(F.max(start), ALARM_WINDOW).alias("incident_end"),
            F.count_distinct("device_id").alias("n_devices"),
            F.max("devices").alias("peak_devices"),
            F.sum("count").alias("n_alarms"),
        )
    )


def find_common_cause_groups(
    silver: DataFrame, devices: DataFrame, min_windows: int = 3
) -> DataFrame:
    """Group devices with co-occurring alarms into connected components.

    Two devices are connected if they share a location and at least ``min_windows`` alarm windows.
    The group ID is the smallest device ID in the component.
    """
    device_windows = (
        filter_timestamped_alarms(silver)
        .select("device_id", "l_id", alarm_window())
        .distinct()
    )
    edges = find_spanning_edges(
        device_windows, "device_id", ["l_id", "interval_beginning"], min_windows
    )
    components = connected_components(edges, "leader", "member").toDF(
        "device_id", "group_id"
    )
    group_sizes = components.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        lookup_join(components, group_sizes, ["group_id"])
        .join(devices, "device_id")
        .select("device_id", "l_id", "group_id", "group_size")
    )


def site_wide_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Report historical periods when at least three devices at one location alarmed together."""
    return find_incidents(read_flagged_history(spark, folder))


def co_alarm_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Report sensor groups whose historical alarms often co-occur, suggesting a common cause."""
    devices = read_table(spark, folder, "devices")
    return find_common_cause_groups(read_flagged_history(spark, folder), devices)
