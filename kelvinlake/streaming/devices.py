"""Per-device state derived from the bus: the latest reading and the last heartbeat.

Each micro-batch is reduced to one row per device before the upsert, so a high-volume device costs
no more to merge than any other.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import (
    MINUTE,
    latest_time,
    to_micros,
    micros_between,
    integer_divide,
)
from kelvinlake.operators.skew import spread
from kelvinlake.plans.bronze import BUS_POSITION, filter_accepted, decode
from kelvinlake.schemas import DOUBLE, INT, LONG, TIMESTAMP, schema
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.dataset import read_table
from kelvinlake.storage.merge import upsert_max, upsert_latest
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish

DEVICE_STATE = schema(
    device_id=INT,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    enqueued_time=TIMESTAMP,
    partition_id=LONG,
    sequence_number=LONG,
)
HEARTBEATS = schema(device_id=LONG, last_seen=TIMESTAMP)


def get_device_state_table(workspace: Workspace) -> Table:
    """Return the table of each device's latest reading and its source message metadata."""
    return workspace.table("device_state", DEVICE_STATE)


def start_device_state(workspace: Workspace, source: BusSource) -> StreamingQuery:
    """Upsert each device's latest reading by event time, using the last enqueued on ties."""
    table = get_device_state_table(workspace)

    def upsert_batch(batch_df: DataFrame, _batch: Batch) -> None:
        readings = filter_accepted(decode(spread(batch_df))).dropna(
            subset=["device_id", "event_time"]
        )
        upsert_latest(
            table,
            readings,
            ["device_id"],
            ["event_time", "enqueued_time", *BUS_POSITION],
        )

    messages = source.stream(workspace.spark, paced=True)
    return workspace.start_batches("device_state", messages, upsert_batch)


def get_heartbeats_table(workspace: Workspace) -> Table:
    """Return the table of last-seen times per device. Messages with no device ID share one row."""
    return workspace.table("heartbeats", HEARTBEATS)


def start_heartbeats(workspace: Workspace, source: BusSource) -> StreamingQuery:
    """Upsert each device's last-seen time from all messages, even those without a reading."""
    table = get_heartbeats_table(workspace)
    messages = source.stream(workspace.spark, paced=True).select(
        "body", "enqueued_time"
    )

    def upsert_batch(batch_df: DataFrame, _batch: Batch) -> None:
        by_device = decode(spread(batch_df)).groupBy("device_id")
        heartbeats = by_device.agg(F.max("enqueued_time").alias("last_seen"))
        upsert_max(table, heartbeats, "last_seen")

    return workspace.start_batches("heartbeats", messages, upsert_batch)


def find_inactive_devices(
    devices: DataFrame, heartbeats: DataFrame, timeout: timedelta = timedelta(hours=2)
) -> DataFrame:
    """Return registered devices that were never seen or are inactive for over ``timeout``.

    Inactivity is measured against the latest message time rather than the wall clock, so a stalled
    consumer does not make every device appear inactive.
    """
    reference_time = F.lit(latest_time(heartbeats, "last_seen")).cast("timestamp")
    inactive_micros = micros_between("last_seen", reference_time)
    return (
        devices.select("device_id", "l_id")
        .join(heartbeats, "device_id", "left")
        .filter(F.col("last_seen").isNull() | (inactive_micros > to_micros(timeout)))
        .withColumn(
            "silent_minutes", integer_divide(inactive_micros, to_micros(MINUTE))
        )
    )


def stream_device_state(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest reading for each device in the retained messages."""
    workspace = ScratchWorkspace(spark)
    finish(start_device_state(workspace, BusSource.retained(folder)))
    return get_device_state_table(workspace).read().drop(*BUS_POSITION)


def stream_silent_devices(spark: SparkSession, folder: str) -> DataFrame:
    """Return devices never seen or inactive for over two hours as of the latest message."""
    workspace = ScratchWorkspace(spark)
    finish(start_heartbeats(workspace, BusSource.retained(folder)))
    return find_inactive_devices(
        read_table(spark, folder, "devices"), get_heartbeats_table(workspace).read()
    )
