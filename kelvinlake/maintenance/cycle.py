"""Routine bronze table maintenance, verified with each reader type after every stage."""

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import EPOCH, latest_time
from kelvinlake.functions.temperature import is_finite
from kelvinlake.maintenance.backfill import merge_replay
from kelvinlake.maintenance.retention import purge
from kelvinlake.plans.bronze import read_bronze_history, read_decoded_messages
from kelvinlake.schemas import BRONZE
from kelvinlake.session import materialize
from kelvinlake.storage.compaction import compact
from kelvinlake.storage.table import NULL_PARTITION, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish


def summarize_bronze_by_reader(workspace: Workspace, stage: str) -> DataFrame:
    """Summarize bronze once per ``reader``: by path, by catalog name and as a new stream.

    All three use plain Spark reads, so matching rows show that any Spark user sees the same data.
    """
    spark = workspace.spark
    path = workspace.bronze.path
    path_df = spark.read.schema(BRONZE).parquet(path)
    batch_aggregates = [_aggregate_by_device(path_df.limit(0))]
    stream_df = spark.readStream.schema(path_df.schema).parquet(path)

    def aggregate_batch(batch_df: DataFrame, _label) -> None:
        batch_aggregates.append(materialize(_aggregate_by_device(batch_df)))

    finish(workspace.start_batches(f"bronze_after_{stage}", stream_df, aggregate_batch))
    stats_by_reader = {
        "path": _aggregate_by_device(path_df),
        "catalog": _aggregate_by_device(workspace.view("bronze")),
        "stream": reduce(DataFrame.union, batch_aggregates),
    }
    return materialize(
        reduce(
            DataFrame.union,
            map(_summarize_reader, stats_by_reader, stats_by_reader.values()),
        )
    )


def _aggregate_by_device(readings_df: DataFrame) -> DataFrame:
    finite_temp = F.when(is_finite(), F.col("temperature"))
    return readings_df.groupBy("device_id").agg(
        F.count("*").alias("n_rows"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.sum(finite_temp).alias("temp_sum"),
        F.count(finite_temp).alias("n_finite"),
    )


def _summarize_reader(reader: str, device_stats_df: DataFrame) -> DataFrame:
    return device_stats_df.agg(
        F.lit(reader).alias("reader"),
        F.zeroifnull(F.sum("n_rows")).alias("n_rows"),
        F.count_distinct("device_id").alias("n_devices"),
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.try_divide(F.sum("temp_sum"), F.sum("n_finite")).alias("mean_temp"),
    )


def _get_max_event_time(bronze: Table) -> datetime | None:
    """Return the maximum event time, reading only the latest non-empty date partition."""
    # A year beyond 9999 is written with a plus sign, which would sort before the digits.
    dates = sorted(
        set(bronze.dates()) - {NULL_PARTITION},
        key=lambda date: (date.startswith("+"), date),
    )
    for date in reversed(dates):
        if max_event_time := latest_time(bronze.read([date]), "event_time"):
            return max_event_time
    return None


def bronze_maintenance_cycle(
    spark: SparkSession, folder: str, retention: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Load, backfill, purge and compact a bronze table; return a summary per stage and reader."""
    workspace = ScratchWorkspace(spark)
    bronze = workspace.bronze
    quarantine = workspace.table("keyless_readings", BRONZE)
    workspace.publish(bronze)
    reports = []

    def add_report(stage: str) -> None:
        reports.append(
            summarize_bronze_by_reader(workspace, stage).select(
                F.lit(stage).alias("stage"), "*"
            )
        )

    # Skip rebalancing on load because the backfill rewrites every date partition.
    bronze.append(read_bronze_history(spark, folder), rebalance=False)
    add_report("load")
    merge_replay(
        bronze, quarantine, read_decoded_messages(spark, folder), whole_table=True
    )
    add_report("backfill")
    purge(bronze, (_get_max_event_time(bronze) or EPOCH) - retention)
    add_report("purge")
    compact(bronze)
    add_report("compact")
    return reduce(DataFrame.union, reports)
