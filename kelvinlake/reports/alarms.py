"""Alarm reports for operators: the plant map, the daily rollup and the maintenance list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import utc_date
from kelvinlake.plans.gold import alarm_counts
from kelvinlake.plans.silver import read_flagged_history, is_alarm
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry


def build_map_markers(silver: DataFrame, registry: Registry) -> DataFrame:
    """Return every location with its raw coordinates and its device, reading and alarm counts."""
    device_counts = registry.devices.groupBy("l_id").agg(
        F.count("*").alias("n_devices")
    )
    reading_counts = silver.groupBy("l_id").agg(
        F.count("*").alias("n_readings"), F.count_if(is_alarm()).alias("n_alarms")
    )
    return (
        registry.locations.select("l_id", "site_name", "latitude", "longitude")
        .join(device_counts, "l_id", "left")
        .join(reading_counts, "l_id", "left")
        .fillna(0, ["n_devices", "n_readings", "n_alarms"])
    )


def build_daily_rollup(silver: DataFrame, locations: DataFrame) -> DataFrame:
    """Aggregate daily reading and alarm counts at the ``site``, ``city`` and ``fleet`` grains.

    Readings are pre-aggregated per device, so only those totals are expanded into the three
    grouping sets.
    """
    count_cols = ("n_readings", "n_high", "n_low", "n_alarms")
    per_device = (
        silver.filter(F.isnotnull("event_time"))
        .groupBy(utc_date("event_time").alias("event_date"), "l_id", "device_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if("temp_high_alert").alias("n_high"),
            F.count_if("temp_low_alert").alias("n_low"),
            F.count_if(is_alarm()).alias("n_alarms"),
        )
        .join(locations.select("l_id", "city"), "l_id")
    )
    site_keys = ("event_date", "city", "l_id")
    grain = F.when(F.grouping("city") == 1, "fleet").when(
        F.grouping("l_id") == 1, "city"
    )
    alarming_device_id = F.when(F.col("n_alarms") > 0, F.col("device_id"))
    return (
        per_device.groupingSets([site_keys, site_keys[:2], site_keys[:1]], *site_keys)
        .agg(
            grain.otherwise("site").alias("grain"),
            *(F.sum(name).alias(name) for name in count_cols),
            F.count_distinct(alarming_device_id).alias("n_alarming_devices"),
        )
        .select(
            "event_date", "grain", "city", "l_id", *count_cols, "n_alarming_devices"
        )
    )


def rank_devices_by_alarms(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` devices per date, ranked by number of alarm windows.

    Ties are broken by highest alarm count, then lowest device ID. Spark applies the ``top_n``
    limit within each task before shuffling by date.
    """
    rank_window = Window.partitionBy("event_date").orderBy(
        F.desc("n_windows"), F.desc("n_alarms"), "device_id"
    )
    return (
        gold.groupBy(utc_date("interval_beginning").alias("event_date"), "device_id")
        .agg(F.count("*").alias("n_windows"), F.sum("no_of_alarms").alias("n_alarms"))
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("event_date", "place", "device_id", "n_windows", "n_alarms")
    )


def plant_map_status(spark: SparkSession, folder: str) -> DataFrame:
    """Build the plant map markers from historical readings."""
    return build_map_markers(
        read_flagged_history(spark, folder), Registry.load(spark, folder)
    )


def alarm_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Report historical daily alarm counts per location, per city and for the whole fleet."""
    return build_daily_rollup(
        read_flagged_history(spark, folder), read_table(spark, folder, "locations")
    )


def top_alarming_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Report the top ten alarming devices for each historical date, to prioritize maintenance."""
    return rank_devices_by_alarms(alarm_counts(read_flagged_history(spark, folder)))
