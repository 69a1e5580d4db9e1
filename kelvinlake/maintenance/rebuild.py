"""Full rebuild of every layer from the retained messages, e.g. after alert limits change."""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.maintenance.dimensions import get_dimension_tables
from kelvinlake.plans.bronze import (
    BUS_POSITION,
    FROM_BUS,
    filter_accepted,
    to_bronze,
    decode_for_routing,
    lacks_temperature,
    rejected,
    with_wire_device_id,
)
from kelvinlake.plans.gold import alarm_counts
from kelvinlake.plans.silver import enrich
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.compaction import RowMismatchError
from kelvinlake.storage.merge import cached
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.alarms import new_silver
from kelvinlake.streaming.enrich import new_readings
from kelvinlake.streaming.ingest import get_rebuild_offsets_table


def rebuild(workspace: Workspace, messages_df: DataFrame, registry: Registry) -> None:
    """Replace bronze, the error queue, silver, gold and the dimension tables.

    All tables are staged and validated before any is swapped in. Streams must be stopped but may
    be lagging: they resume after the last offsets in ``messages_df``, using the new registry.
    """
    if active_streams := workspace.active_streams():
        raise RuntimeError(
            f"stop these streams before a rebuild: {', '.join(active_streams)}"
        )
    # Also register streams that have never run, or they would reprocess the rebuilt rows.
    for register_consumer in (new_readings, new_silver):
        register_consumer(workspace)
    with ExitStack() as stack:

        def stage_table(table: Table, df: DataFrame) -> DataFrame:
            return stack.enter_context(table.replacing(df))

        with cached(decode_for_routing(messages_df, lacks_temperature())) as decoded_df:
            bronze_df = stage_table(
                workspace.bronze, to_bronze(filter_accepted(decoded_df), FROM_BUS)
            )
            errors_df = stage_table(workspace.error_queue, rejected(decoded_df))
        if missing_count := messages_df.count() - bronze_df.count() - errors_df.count():
            raise RowMismatchError(
                f"bronze and the error queue miss {missing_count} messages"
            )
        silver_df = stage_table(workspace.silver, enrich(bronze_df, registry.fleet()))
        stage_table(workspace.gold, alarm_counts(silver_df))
        for table, df in get_dimension_tables(workspace, registry):
            stage_table(table, df)
        offsets_df = bronze_df.select(*BUS_POSITION).union(
            errors_df.select(*BUS_POSITION)
        )
        max_offset = F.max("sequence_number").alias("rebuilt_through")
        stage_table(
            get_rebuild_offsets_table(workspace),
            offsets_df.groupBy("partition_id").agg(max_offset),
        )


def rebuild_layers_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild all layers from the retained messages in one batch and return the gold table."""
    workspace = ScratchWorkspace(spark)
    messages_df = read_table(spark, folder, "bus_messages")
    rebuild(workspace, messages_df, Registry.load(spark, folder))
    return with_wire_device_id(workspace.gold.read())
