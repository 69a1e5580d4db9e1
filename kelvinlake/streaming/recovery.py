"""A recovery drill: crash the bronze and silver streams at the worst moment and resume them."""

from collections.abc import Callable
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.plans.bronze import with_wire_device_id
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish
from kelvinlake.streaming.enrich import new_readings, start_enrich
from kelvinlake.streaming.ingest import start_ingest, read_ingested_messages


class PlannedCrash(Exception):
    """Ends a stream on purpose."""


def crash_and_resume(start: Callable[..., StreamingQuery]) -> None:
    """Fail a stream once it has written a batch but not recorded it as done, then restart it.

    ``start`` starts the stream and takes an ``after_batch`` callback. The restart finds the batch
    open in its checkpoint and runs it again.
    """

    def crash() -> None:
        raise PlannedCrash

    try:
        finish(start(after_batch=crash))
    except StreamingQueryException as failure:
        if PlannedCrash.__name__ not in str(failure):
            raise
    finish(start())


def count_stored_rows_by_device(workspace: Workspace) -> DataFrame:
    """How many rows each device has in bronze, in the error queue and in silver."""
    rows = read_ingested_messages(workspace, "device_id").unionByName(
        workspace.silver.read().select("device_id"), allowMissingColumns=True
    )
    return rows.groupBy("device_id").agg(
        F.count_if("in_bronze").alias("bronze_rows"),
        F.count_if(~F.col("in_bronze")).alias("error_rows"),
        F.count_if(F.col("in_bronze").isNull()).alias("silver_rows"),
    )


def restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    """The stored row counts after the drill, which equal those of an undisturbed run."""
    workspace = ScratchWorkspace(spark)
    fleet = Registry.load(spark, folder).fleet
    crash_and_resume(partial(start_ingest, workspace, BusSource.retained(folder)))
    crash_and_resume(partial(start_enrich, workspace, new_readings(workspace), fleet))
    return with_wire_device_id(count_stored_rows_by_device(workspace))
