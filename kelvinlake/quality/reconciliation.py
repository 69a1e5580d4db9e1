"""Row count reconciliation across the bronze, silver and gold layers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import HOUR, period_start
from kelvinlake.operators.skew import lookup_join
from kelvinlake.plans.bronze import read_decoded_messages
from kelvinlake.plans.silver import is_alarm, with_alerts
from kelvinlake.quality.dimensions import check_device_references
from kelvinlake.schemas import READINGS
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry


def reconcile(decoded: DataFrame, limits: DataFrame) -> DataFrame:
    """Count the messages that reach or are dropped before each layer, per enqueue hour."""
    in_bronze = F.isnotnull("temperature")
    is_monitored = F.isnotnull("l_id")
    messages = decoded.select("enqueued_time", *READINGS.names)
    return (
        with_alerts(lookup_join(messages, limits, ["device_id"], "left"))
        .groupBy(period_start("enqueued_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~in_bronze).alias("n_errors"),
            F.count_if(in_bronze).alias("n_bronze"),
            F.count_if(in_bronze & ~is_monitored).alias("n_unmatched"),
            F.count_if(in_bronze & is_monitored).alias("n_silver"),
            F.count_if(is_alarm()).alias("n_alarms"),
            F.count_if(is_alarm() & F.isnotnull("event_time")).alias("n_gold"),
        )
    )


def find_unmatched_devices(readings: DataFrame, registry: Registry) -> DataFrame:
    """Return devices whose readings are dropped from silver, with the first failed check."""
    reason = (
        F.when(F.isnull("device_id"), "no_device_id")
        .when(F.isnull("type_known"), "unregistered")
        .when(~F.col("type_known"), "no_type")
        .when(~F.col("site_known"), "no_location")
    )
    return (
        readings.groupBy("device_id")
        .agg(
            F.count("*").alias("n_readings"),
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
        )
        .join(check_device_references(registry), "device_id", "left")
        .select(
            "device_id", reason.alias("reason"), "n_readings", "first_time", "last_time"
        )
        .filter(F.isnotnull("reason"))
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile hourly row counts across layers for the retained messages."""
    return reconcile(
        read_decoded_messages(spark, folder), Registry.load(spark, folder).limits()
    )


def unmatched_device_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report devices whose historical readings are dropped between bronze and silver."""
    return find_unmatched_devices(
        read_table(spark, folder, "readings"), Registry.load(spark, folder)
    )
