"""Streaming ingestion that deduplicates redelivered and resent readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.operators.skew import find_distinct_matches, deduplicate_by_keys
from kelvinlake.plans.bronze import (
    FROM_BUS,
    to_bronze,
    decode_for_routing,
    with_wire_device_id,
)
from kelvinlake.schemas import READINGS
from kelvinlake.sources.bus import BusSource
from kelvinlake.storage.merge import cached
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish


def start_dedup_ingest(workspace: Workspace, source: BusSource) -> StreamingQuery:
    """Append readings to bronze, deduplicated on device ID, event time and temperature.

    Messages missing any of these keys go to the error queue. Duplicates are detected against
    bronze itself: a state store would have to retain every key indefinitely, or evict keys and
    miss late duplicates. Each micro-batch scans only the hours that it covers.
    """
    is_valid = (
        F.isnotnull("event_time")
        & F.isnotnull("device_id")
        & F.isnotnull("temperature")
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode_for_routing(batch_df, ~is_valid)) as decoded:
            new_readings = _filter_new_readings(
                decoded.filter(is_valid).drop("body", "payload"), workspace.bronze
            )
            workspace.bronze.append(to_bronze(new_readings, FROM_BUS), batch)
            workspace.error_queue.append(decoded.filter(~is_valid), batch)

    return workspace.start_batches(
        "bronze", source.stream(workspace.spark, paced=True), write_batch
    )


def _filter_new_readings(readings: DataFrame, bronze: Table) -> DataFrame:
    """Return distinct readings not yet in bronze. Bronze is not shuffled if the batch is small."""
    keys = READINGS.names
    deduplicated = deduplicate_by_keys(readings, keys, ["device_id", "event_time"])
    if not bronze.exists():
        return deduplicated
    existing = bronze.read_around(readings, "event_time").select(*keys)
    return deduplicated.join(
        find_distinct_matches(existing, deduplicated.select(*keys)), keys, "anti"
    )


def stream_dedup_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the retained messages with deduplication and return the bronze readings."""
    workspace = ScratchWorkspace(spark)
    finish(start_dedup_ingest(workspace, BusSource.retained(folder)))
    return with_wire_device_id(
        workspace.bronze.read().select("device_id", "event_time", "temperature")
    )
