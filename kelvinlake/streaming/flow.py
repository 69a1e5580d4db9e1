"""Entry point for the end-to-end pipeline from the message bus to the dashboard."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.maintenance.dimensions import set_up_dimensions, stored_fleet
from kelvinlake.maintenance.inventory import summarize_layers
from kelvinlake.plans.bronze import with_wire_device_id
from kelvinlake.session import materialize
from kelvinlake.sources.bus import BusSource, StartPosition
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.alarms import (
    read_current_report,
    new_silver,
    start_alarm_report,
)
from kelvinlake.streaming.control import (
    STALL_TIMEOUT,
    await_first_batch,
    catch_up,
    finish,
    supervise,
)
from kelvinlake.streaming.enrich import new_readings, start_enrich
from kelvinlake.streaming.ingest import start_ingest


@dataclass(frozen=True)
class LiveConfig:
    """Settings to run queries concurrently for ``duration``; ``every`` is the trigger interval."""

    every: timedelta
    duration: timedelta


def run_flow(
    spark: SparkSession,
    source: BusSource,
    registry: Registry,
    folder: str,
    database: str,
    start: StartPosition = "earliest",
    live: LiveConfig | None = None,
    stall_timeout: timedelta = STALL_TIMEOUT,
) -> DataFrame:
    """Update all layers in ``folder``, stop the queries and return the dashboard report.

    Without ``live``, the queries process their backlogs sequentially, which suits a scheduled run.
    A query fails if it makes no progress within ``stall_timeout``. ``registry`` seeds the dimension
    tables on the first run; use ``refresh_dimensions`` to update them afterwards.
    """
    with Workspace(spark, folder, database, live.every if live else None) as workspace:
        queries = start_flow(workspace, source, registry, start, stall_timeout)
        if live:
            supervise(queries, live.duration)
    return read_current_report(workspace)


def start_flow(
    workspace: Workspace,
    source: BusSource,
    registry: Registry,
    start: StartPosition = "earliest",
    stall_timeout: timedelta = STALL_TIMEOUT,
) -> list[StreamingQuery]:
    """Set up the database and start the chained ingestion, enrichment and alarm report queries."""

    def await_query(query: StreamingQuery) -> StreamingQuery:
        (await_first_batch if workspace.every else finish)(query, stall_timeout)
        return query

    set_up_dimensions(workspace, registry)
    workspace.publish(workspace.bronze, workspace.error_queue)
    return [
        await_query(start_ingest(workspace, source, start)),
        await_query(
            start_enrich(
                workspace, new_readings(workspace), partial(stored_fleet, workspace)
            )
        ),
        await_query(start_alarm_report(workspace, new_silver(workspace))),
    ]


def bus_to_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    """Run the retained messages through every layer and return the dashboard report."""
    scratch = ScratchWorkspace(spark)
    source = BusSource.retained(folder)
    registry = Registry.load(spark, folder)
    report = run_flow(spark, source, registry, scratch.folder, scratch.database)
    return with_wire_device_id(report, "sensor_no")


def teardown_workspace(spark: SparkSession, folder: str) -> DataFrame:
    """Run the pipeline in a scratch workspace, tear it down and summarize the cleanup."""
    with ScratchWorkspace(spark, every=timedelta(milliseconds=100)) as workspace:
        source = BusSource.retained(folder)
        registry = Registry.load(spark, folder)
        for query in start_flow(workspace, source, registry):
            catch_up(query)
        active_count = len(workspace.active_streams())
        layer_summary = materialize(summarize_layers(workspace.layers))
        workspace.teardown()
    return layer_summary.withColumns(
        {
            "streams_stopped": F.lit(active_count - len(workspace.active_streams())),
            "database_left": F.lit(spark.catalog.databaseExists(workspace.database)),
            "folder_left": F.lit(workspace.files.exists(workspace.folder)),
        }
    )
