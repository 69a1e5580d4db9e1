"""Replay of stored rows as a time-ordered stream at a caller-controlled rate.

A file stream processes files in write order, which is unrelated to the timestamps they contain.
Jobs whose results depend on arrival order use a replay instead.
"""

import math
import posixpath
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinlake.functions.clock import HOUR, to_micros, period_number
from kelvinlake.storage.files import Files


def split_into_time_batches(
    df: DataFrame, time_col: str, deliveries: int
) -> Iterator[tuple[DataFrame, Column]]:
    """Yield hour-aligned batches of ``df`` by ``time_col``, each with its exclusive end time.

    Rows with a null timestamp go in the first batch.
    """
    is_pending = F.lit(True)
    for end_time in _compute_batch_boundaries(df, time_col, deliveries):
        yield df.filter(
            is_pending & (F.isnull(time_col) | (F.col(time_col) < end_time))
        ), end_time
        is_pending = F.col(time_col) >= end_time


def write_in_batches(df: DataFrame, folder: str, deliveries: int) -> Iterator[int]:
    """Hash-partition ``df`` into batches of similar size and publish one per iteration.

    Each iteration moves a staged batch into a subfolder of ``folder`` and yields its index.
    """
    files = Files(df.sparkSession, folder)
    staging_dir = files.fresh(posixpath.dirname(folder), "waiting-")
    batched = df.withColumn("delivery", F.pmod(F.xxhash64(*df.columns), deliveries))
    batched.write.partitionBy("delivery").parquet(staging_dir)
    for batch_index, partition_dir in enumerate(files.names(staging_dir, "delivery=*")):
        files.rename(f"{staging_dir}/{partition_dir}", f"{folder}/{batch_index}")
        yield batch_index


def _compute_batch_boundaries(
    df: DataFrame, time_col: str, n_batches: int
) -> list[Column]:
    """Return hour-aligned end times that give batches roughly equal row counts.

    Equal-duration batches would be skewed by a single device with an incorrect clock.
    """
    hourly_counts = df.groupBy(period_number(time_col, HOUR).alias("hour")).count()
    quantiles = [n / n_batches for n in range(1, n_batches + 1)]
    last_hours = hourly_counts.agg(
        F.percentile("hour", quantiles, F.col("count"))
    ).first()[0] or [0]
    end_micros = sorted(
        {(math.floor(hour) + 1) * to_micros(HOUR) for hour in last_hours}
    )
    return [F.timestamp_micros(F.lit(end)) for end in end_micros]
