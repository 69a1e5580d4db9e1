"""Data retention: deleting expired rows from a table."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import EPOCH, latest_time
from kelvinlake.plans.bronze import read_bronze_history
from kelvinlake.session import materialize
from kelvinlake.storage.table import NULL_PARTITION, Table
from kelvinlake.storage.workspace import ScratchWorkspace


def purge(table: Table, cutoff: datetime, time_col: str = "event_time") -> None:
    """Delete rows whose ``time_col`` is strictly before ``cutoff``, keeping null timestamps.

    In a date-partitioned table, earlier partitions are dropped without being read and only the
    partition containing the cutoff is rewritten.
    """
    cutoff_date = (
        cutoff.astimezone(UTC).date().isoformat() if table.dated_by else NULL_PARTITION
    )
    dates = table.dates()
    is_retained = F.isnull(time_col) | (F.col(time_col) >= cutoff)
    table.rewrite(
        [date for date in dates if date < cutoff_date], lambda df: df.limit(0)
    )
    table.rewrite(
        [date for date in dates if date == cutoff_date],
        lambda df: df.filter(is_retained),
    )


def bronze_retention_purge(
    spark: SparkSession, folder: str, retention: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Write the history, apply ``retention``, and count removed and retained rows per device."""
    bronze = ScratchWorkspace(spark).bronze
    bronze.append(read_bronze_history(spark, folder))
    max_event_time = F.max("event_time").alias("newest")
    pre_purge_df = materialize(
        bronze.read()
        .groupBy("device_id")
        .agg(F.count("*").alias("had"), max_event_time)
    )
    purge(bronze, (latest_time(pre_purge_df, "newest") or EPOCH) - retention)
    retained_count = F.count_if(F.isnull("had"))
    return (
        pre_purge_df.unionByName(bronze.read().select("device_id", "event_time"), True)
        .groupBy("device_id")
        .agg(
            (F.sum("had") - retained_count).alias("rows_removed"),
            retained_count.alias("rows_kept"),
            F.min("event_time").alias("oldest_kept"),
        )
    )
