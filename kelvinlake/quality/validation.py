"""Stricter validation than ingestion: requires a device ID, event time and valid temperature."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.temperature import ABSOLUTE_ZERO, is_finite
from kelvinlake.schemas import READINGS, STRING, schema
from kelvinlake.sources.dataset import read_table
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace

QUARANTINE = schema(READINGS, reason=STRING)


def rejection_reason() -> Column:
    """Return the first validation rule that a reading fails, or null if it is valid."""
    return (
        F.when(F.isnull("device_id"), "no_device_id")
        .when(F.isnull("event_time"), "no_time")
        .when(~is_finite(), "not_finite")
        .when(F.col("temperature") < ABSOLUTE_ZERO, "below_absolute_zero")
    )


def validate(workspace: Workspace, readings: DataFrame) -> tuple[Table, Table]:
    """Split readings into clean and quarantine tables, overwriting and returning both."""
    clean_table = workspace.table("clean_readings", READINGS, "event_time")
    quarantine_table = workspace.table("quarantine", QUARANTINE)
    checked = readings.withColumn("reason", rejection_reason())
    with clean_table.replacing(checked.filter(F.isnull("reason"))):
        quarantine_table.replace(checked.filter(F.isnotnull("reason")))
    return clean_table, quarantine_table


def bronze_strict_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate historical readings and return the quarantined rows with their rejection reasons."""
    _, quarantine_table = validate(
        ScratchWorkspace(spark), read_table(spark, folder, "readings")
    )
    return quarantine_table.read()
