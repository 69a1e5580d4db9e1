"""Exploratory SQL over streams, such as raw messages before validation or ingestion."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.plans.bronze import decode
from kelvinlake.sources.bus import BusSource
from kelvinlake.storage.table import Batch
from kelvinlake.storage.workspace import MESSAGES_VIEW, ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish


def create_messages_view(workspace: Workspace, source: BusSource) -> str:
    """Register the decoded stream as a temporary view and return the view's name."""
    view_name = workspace.session_name(MESSAGES_VIEW)
    decode(source.stream(workspace.spark)).createOrReplaceTempView(view_name)
    return view_name


def start_live_view(
    workspace: Workspace,
    name: str,
    stream_df: DataFrame,
    output_mode: Literal["append", "complete"],
) -> StreamingQuery:
    """Start a streaming query and expose its current result as ``workspace.view(name)``.

    Unlike Spark's memory sink, this stores the result in a table, so it may be of any size and
    survives a restart.
    """
    table = workspace.table(name, stream_df.schema.toNullable())

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        if output_mode == "append":
            table.append(batch_df, batch)
        else:
            table.replace(batch_df)

    workspace.publish(table)
    return workspace.start_batches(name, stream_df, write_batch, output_mode)


def start_first_look(workspace: Workspace, source: BusSource) -> StreamingQuery:
    """Maintain sorted temperature statistics in complete mode. The state is one row per device."""
    statistics = workspace.spark.sql(f"""
        SELECT device_id,
               min(temperature) AS min_temp,
               max(temperature) AS max_temp,
               avg(temperature) AS mean_temp
        FROM {create_messages_view(workspace, source)}
        GROUP BY device_id
        ORDER BY device_id
        """)
    return start_live_view(workspace, "first_look", statistics, "complete")


def read_temperature_summary(workspace: Workspace) -> DataFrame:
    """Return the running minimum, maximum and mean temperature for each device."""
    return workspace.view("first_look").orderBy("device_id")


def stream_first_look_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return temperature statistics per device. Messages with no device ID share one row."""
    workspace = ScratchWorkspace(spark)
    finish(start_first_look(workspace, BusSource.retained(folder)))
    return read_temperature_summary(workspace)
