"""Message rejection reasons and fault metrics by gateway, device and manufacturer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.payload import rejection_reason
from kelvinlake.operators.series import find_runs, with_slices
from kelvinlake.plans.bronze import (
    BUS_POSITION,
    read_decoded_messages,
    lacks_temperature,
    rejected,
    deduplicate_messages,
)
from kelvinlake.session import materialize
from kelvinlake.sources.registry import Registry


def summarize_errors(errors: DataFrame) -> DataFrame:
    """Count error queue rows by gateway and rejection reason."""
    return errors.groupBy(
        "publisher", rejection_reason(F.col("payload")).alias("reason")
    ).agg(
        F.count("*").alias("n_messages"),
        F.min("enqueued_time").alias("first_enqueued"),
        F.max("enqueued_time").alias("last_enqueued"),
    )


def compute_fault_rates(decoded_df: DataFrame) -> DataFrame:
    """Compute each device's fault rate and longest run of consecutive faults, in arrival order."""
    messages = materialize(_get_device_messages(decoded_df, "enqueued_time"))
    sliced_df = with_slices(messages, ["device_id"], "enqueued_time")
    fault_run_length = F.when(F.col("is_fault"), F.col("length")).otherwise(0)
    return (
        find_runs(
            sliced_df, ["device_id"], ["enqueued_time", *BUS_POSITION], "is_fault"
        )
        .groupBy("device_id")
        .agg(
            F.sum("length").alias("n_messages"),
            F.sum(fault_run_length).alias("n_faults"),
            (F.sum(fault_run_length) / F.sum("length")).alias("fault_rate"),
            F.max(fault_run_length).alias("longest_streak"),
        )
    )


def build_manufacturer_scorecard(
    decoded_df: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Aggregate faults per manufacturer. The mean rate weights devices equally, not by volume."""
    device_counts = (
        _get_device_messages(decoded_df)
        .groupBy("device_id")
        .agg(F.count("*").alias("messages"), F.count_if("is_fault").alias("faults"))
    )
    return (
        sensors.join(device_counts, "device_id", "left")
        .groupBy(F.lower(F.trim("manufacturer")).alias("maker"))
        .agg(
            F.count("*").alias("n_devices"),
            F.count("messages").alias("n_reporting"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("n_messages"),
            F.coalesce(F.sum("faults"), F.lit(0)).alias("n_faults"),
            F.avg(F.col("faults") / F.col("messages")).alias("mean_fault_rate"),
        )
    )


def _get_device_messages(decoded_df: DataFrame, *columns: str) -> DataFrame:
    device_messages = decoded_df.filter(F.isnotnull("device_id")).withColumn(
        "is_fault", lacks_temperature()
    )
    return deduplicate_messages(device_messages, "device_id", "is_fault", *columns)


def error_queue_triage(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the retained messages that were rejected, by gateway and reason."""
    return summarize_errors(rejected(read_decoded_messages(spark, folder)))


def device_fault_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Report how often each device sent a fault instead of a temperature."""
    return compute_fault_rates(read_decoded_messages(spark, folder))


def manufacturer_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Report sensor reliability per manufacturer, grouping by trimmed, lowercased name."""
    return build_manufacturer_scorecard(
        read_decoded_messages(spark, folder), Registry.load(spark, folder).sensors()
    )
