"""Compaction of the small files that streaming writes to a bronze table."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import utc_date
from kelvinlake.plans.bronze import read_bronze_history
from kelvinlake.storage.compaction import TARGET_FILE_BYTES, compact
from kelvinlake.storage.workspace import ScratchWorkspace

# Simulate streaming output with a minimum file count and a maximum number of rows per file.
_STREAMED_FILES = 32
_STREAMED_FILE_ROWS = 250_000


def compact_bronze_table(
    spark: SparkSession, folder: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Write the history as many small files, compact them, and return a summary per date.

    The table is not partitioned by date, so its total size determines the file count and dates
    with little data share a file.
    """
    bronze = ScratchWorkspace(spark, dated=False).bronze
    history_df = read_bronze_history(spark, folder)
    rows_per_file = min(
        math.ceil(history_df.count() / _STREAMED_FILES), _STREAMED_FILE_ROWS
    )
    bronze.append(history_df, rows_per_file=rows_per_file)
    files_before = bronze.data_files().count()
    compact(bronze, target_bytes)
    return (
        bronze.read()
        .groupBy(utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("device_id").alias("n_devices"),
            F.lit(files_before).cast("bigint").alias("files_before"),
            F.lit(bronze.data_files().count()).cast("bigint").alias("files_after"),
        )
    )
