"""Streaming enrichment from bronze to silver, using a static or changing device registry."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.maintenance.restate import enrich_as_of
from kelvinlake.operators.skew import fits_broadcast
from kelvinlake.plans.bronze import read_bronze_history
from kelvinlake.plans.silver import enrich
from kelvinlake.schemas import DEVICE_CHANGES, READINGS, SILVER
from kelvinlake.sources.dataset import read_table, stream_table
from kelvinlake.sources.registry import Registry
from kelvinlake.sources.replay import split_into_time_batches
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import catch_up, finish


def new_readings(workspace: Workspace) -> DataFrame:
    """Return a stream of the bronze rows that the silver query has not processed yet."""
    return workspace.follow(workspace.bronze, "silver", paced=True)


def start_enrich(
    workspace: Workspace,
    readings: DataFrame,
    load_fleet: Callable[[], DataFrame],
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    """Join each micro-batch to the current result of ``load_fleet`` and append it to silver.

    Both sides of the join are measured per batch, so neither fleet growth nor a new hot key
    requires a restart. Readings are shuffled once, before the fleet's string columns are added:
    by date if the fleet is broadcast, and otherwise by the join.
    """

    def to_silver(batch_df: DataFrame) -> DataFrame:
        fleet = load_fleet()
        can_broadcast = fits_broadcast(fleet)
        return enrich(
            workspace.silver.by_date(batch_df) if can_broadcast else batch_df,
            fleet,
            can_broadcast,
        )

    return _start_silver(workspace, readings, to_silver, after_batch)


def start_enrich_as_of(
    workspace: Workspace, readings: DataFrame, registry: Registry, changes: Table
) -> StreamingQuery:
    """Enrich readings like ``start_enrich``, using each device's state as of the event time.

    Each micro-batch sees only the ``changes`` written so far. If every change is written before
    the readings that follow it arrive, the result is independent of batch boundaries.
    """
    by_date = workspace.silver.by_date
    return _start_silver(
        workspace,
        readings,
        lambda df: enrich_as_of(df, registry, changes.read(), by_date),
    )


def _start_silver(
    workspace: Workspace,
    readings: DataFrame,
    to_silver: Callable[[DataFrame], DataFrame],
    after_batch: Callable[[], None] = lambda: None,
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        workspace.silver.append(to_silver(batch_df), batch, rebalance=False)
        after_batch()

    workspace.publish(workspace.silver)
    return workspace.start_batches(
        "silver", readings.select(*READINGS.names), write_batch
    )


def enrich_history(spark: SparkSession, folder: str) -> Workspace:
    """Return a new workspace after streaming the readings in ``folder`` into its silver table."""
    workspace = ScratchWorkspace(spark)
    readings = stream_table(spark, folder, "readings", paced=True)
    finish(start_enrich(workspace, readings, Registry.load(spark, folder).fleet))
    return workspace


def stream_silver_enrich(spark: SparkSession, folder: str) -> DataFrame:
    """Enrich the historical readings and return the silver table, read through the catalog."""
    return enrich_history(spark, folder).view("silver").select(SILVER.names)


def stream_silver_live_registry(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Return the silver table written by one uninterrupted query while the registry changes.

    Readings and changes are replayed in time order, with each interval's changes written before
    its readings. The number of replay batches, ``deliveries``, does not affect the result.
    """
    registry = Registry.load(spark, folder)
    history = read_bronze_history(spark, folder)
    pending_changes = read_table(spark, folder, "device_changes")
    with ScratchWorkspace(spark, every=timedelta(milliseconds=50)) as workspace:
        changes = workspace.table("device_changes", DEVICE_CHANGES)
        query = start_enrich_as_of(
            workspace, new_readings(workspace), registry, changes
        )
        for readings, end_time in split_into_time_batches(
            history, "event_time", deliveries
        ):
            changes.append(pending_changes.filter(F.col("changed_at") < end_time))
            pending_changes = pending_changes.filter(F.col("changed_at") >= end_time)
            workspace.bronze.append(readings)
            catch_up(query)
    return workspace.silver.read()
