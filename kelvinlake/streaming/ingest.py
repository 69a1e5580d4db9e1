"""Bus ingestion: readings go to bronze, and all other messages go intact to the error queue."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import MICROSECOND, latest_time
from kelvinlake.operators.skew import lookup_join
from kelvinlake.plans.bronze import (
    FROM_BUS,
    filter_accepted,
    to_bronze,
    decode_for_routing,
    lacks_temperature,
    rejected,
    with_wire_device_id,
)
from kelvinlake.schemas import LONG, READINGS, TIMESTAMP, schema
from kelvinlake.sources.bus import BusSource, StartPosition
from kelvinlake.storage.merge import cached
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish


def start_ingest(
    workspace: Workspace,
    source: BusSource,
    start: StartPosition = "earliest",
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Start the query that writes bronze and the error queue from a single read of the bus.

    ``start`` skips messages enqueued before a timestamp, or the whole backlog if it is ``latest``.
    It applies only to the first run; afterwards the query resumes from its checkpoint.
    A micro-batch replayed after a crash completes whichever of its two appends is missing.
    """

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode_for_routing(batch_df, lacks_temperature())) as decoded:
            workspace.bronze.append(
                to_bronze(filter_accepted(decoded), FROM_BUS), batch
            )
            workspace.error_queue.append(rejected(decoded), batch)
        after_batch()

    messages = _skip_rebuilt_messages(
        workspace, _read_messages_from(workspace, source, start)
    )
    return workspace.start_batches("bronze", messages, route_batch)


def get_rebuild_offsets_table(workspace: Workspace) -> Table:
    """Return the table of last rebuilt offsets per bus partition, after which ingestion resumes."""
    return workspace.table(
        "rebuilt_positions", schema(partition_id=LONG, rebuilt_through=LONG)
    )


def _skip_rebuilt_messages(workspace: Workspace, messages: DataFrame) -> DataFrame:
    offsets_table = get_rebuild_offsets_table(workspace)
    if not offsets_table.exists():
        return messages
    with_offsets = lookup_join(messages, offsets_table.read(), ["partition_id"], "left")
    is_new = F.isnull("rebuilt_through") | (
        F.col("sequence_number") > F.col("rebuilt_through")
    )
    return with_offsets.filter(is_new).drop("rebuilt_through")


def _read_messages_from(
    workspace: Workspace, source: BusSource, start: StartPosition
) -> DataFrame:
    """Stream from ``start``, seeking if the connector can and filtering the scan otherwise."""
    if positioned_source := source.seek(start):
        return positioned_source.stream(workspace.spark, paced=True)
    messages = source.stream(workspace.spark, paced=True)
    start_time = _resolve_start_time(workspace, source, start)
    return (
        messages.filter(F.col("enqueued_time") >= start_time)
        if start_time
        else messages
    )


def _resolve_start_time(
    workspace: Workspace, source: BusSource, start: StartPosition
) -> datetime | None:
    """Resolve the start position to a timestamp, persisted to keep it stable across restarts."""
    position_table = workspace.table("start_position", schema(enqueued_time=TIMESTAMP))
    if position_table.exists():
        return latest_time(position_table.read(), "enqueued_time")
    if start == "earliest" or workspace.files.exists(
        workspace.checkpoint_path("bronze")
    ):
        return None
    if start == "latest":
        max_enqueued_time = latest_time(source.read(workspace.spark), "enqueued_time")
        start = max_enqueued_time + MICROSECOND if max_enqueued_time else None
    position = F.lit(start).cast("timestamp").alias("enqueued_time")
    position_table.replace(
        workspace.spark.range(0, 1, numPartitions=1).select(position)
    )
    return start


def read_ingested_messages(workspace: Workspace, *columns: str) -> DataFrame:
    """Union ``columns`` from bronze and the error queue, adding an ``in_bronze`` flag."""
    bronze = workspace.bronze.read().select(*columns, F.lit(True).alias("in_bronze"))
    errors = workspace.error_queue.read().select(
        *columns, F.lit(False).alias("in_bronze")
    )
    return bronze.unionByName(errors)


def ingest_retained(
    spark: SparkSession, folder: str, start: StartPosition = "earliest"
) -> Workspace:
    """Ingest the retained messages in ``folder`` into a new workspace and return it."""
    workspace = ScratchWorkspace(spark)
    finish(start_ingest(workspace, BusSource.retained(folder), start))
    return workspace


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one bronze reading per ingested message with a temperature, including duplicates."""
    bronze = ingest_retained(spark, folder).bronze.read()
    return with_wire_device_id(bronze.select(*READINGS.names))


def stream_error_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Return the error queue after ingestion, with each raw payload and any decodable fields."""
    return ingest_retained(spark, folder).error_queue.read().drop("body", "temperature")


def stream_ingest_from_position(
    spark: SparkSession, folder: str, backlog: timedelta = timedelta(hours=6)
) -> DataFrame:
    """Ingest the last ``backlog`` of messages and return offsets and row counts per partition."""
    max_enqueued_time = latest_time(
        BusSource.retained(folder).read(spark), "enqueued_time"
    )
    workspace = ingest_retained(
        spark, folder, max_enqueued_time - backlog if max_enqueued_time else "earliest"
    )
    return (
        read_ingested_messages(workspace, "partition_id", "sequence_number")
        .groupBy("partition_id")
        .agg(
            F.min("sequence_number").alias("first_sequence"),
            F.max("sequence_number").alias("last_sequence"),
            F.count_if("in_bronze").alias("bronze_rows"),
            F.count_if(~F.col("in_bronze")).alias("error_rows"),
        )
    )
