"""Three strategies for maintaining gold alarm counts from the silver stream.

========================  ==============  ==============  =====================
job                       late alarms     latest windows  state
========================  ==============  ==============  =====================
``start_alarm_report``    all counted     emitted         the gold table itself
``start_alarm_upsert``    may be dropped  emitted         open windows
``start_closed_windows``  may be dropped  delayed         open windows
========================  ==============  ==============  =====================

Each job appends only the changes from the current batch, regardless of table size.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.plans.bronze import filter_accepted, decode, with_wire_device_id
from kelvinlake.plans.gold import ALLOWED_LATENESS, alarm_counts, build_dashboard
from kelvinlake.plans.silver import (
    flag_alerts,
    read_flagged_stream,
    filter_timestamped_alarms,
)
from kelvinlake.schemas import BUS_MESSAGES, GOLD, READINGS
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry
from kelvinlake.sources.replay import split_into_time_batches
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish
from kelvinlake.streaming.enrich import enrich_history


def new_silver(workspace: Workspace) -> DataFrame:
    """Stream the silver rows that the alarm report has not processed yet."""
    return workspace.follow(workspace.silver, "gold", paced=True)


def start_alarm_report(workspace: Workspace, silver: DataFrame) -> StreamingQuery:
    """Append each batch's alarm counts to the gold table; the view ``alarm_counts`` sums them.

    This gives the same result as a complete-mode aggregation, without keeping every window in
    state and rewriting them all after each batch.
    """

    def append_counts(batch_df: DataFrame, batch: Batch) -> None:
        workspace.gold.append(alarm_counts(batch_df), batch)

    workspace.publish(workspace.gold)
    workspace.define_view(
        "alarm_counts",
        "SELECT device_id, interval_beginning, interval_end, sum(no_of_alarms) AS no_of_alarms "
        f"FROM {workspace.catalog_name('gold')} GROUP BY ALL",
    )
    alert_flags_df = silver.select(
        "device_id", "event_time", "temp_high_alert", "temp_low_alert"
    )
    return workspace.start_batches(
        "gold", filter_timestamped_alarms(alert_flags_df), append_counts
    )


def read_current_report(workspace: Workspace) -> DataFrame:
    """Build the dashboard from the view maintained by ``start_alarm_report``."""
    return build_dashboard(workspace.view("alarm_counts"))


def start_alarm_upsert(
    workspace: Workspace,
    silver: DataFrame,
    watermark_delay: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Upsert the totals of the windows updated by each batch. Replays are idempotent.

    New totals are appended and supersede earlier, smaller ones; see ``read_upserted_counts``.
    """
    totals_df = alarm_counts(silver, watermark_delay)
    table = _get_window_totals_table(workspace)
    return workspace.start_batches("gold_upsert", totals_df, table.append, "update")


def read_upserted_counts(workspace: Workspace) -> DataFrame:
    """Read the latest count for each window written by ``start_alarm_upsert``."""
    *keys, count_col = GOLD.names
    return (
        _get_window_totals_table(workspace)
        .read()
        .groupBy(keys)
        .agg(F.max(count_col).alias(count_col))
    )


def _get_window_totals_table(workspace: Workspace) -> Table:
    return workspace.table("window_totals", GOLD, "interval_beginning")


def start_closed_windows(
    workspace: Workspace,
    silver: DataFrame,
    watermark_delay: timedelta = ALLOWED_LATENESS,
) -> StreamingQuery:
    """Append each window's count to a file sink once, when the watermark passes the window end."""
    writer = (
        alarm_counts(silver, watermark_delay)
        .writeStream.format("parquet")
        .outputMode("append")
    )
    path = workspace.table_path("closed_windows")
    workspace.files.claim(path)
    return workspace.start("closed_windows", writer.option("path", path))


def read_closed_windows(workspace: Workspace) -> DataFrame:
    """Read the final counts written by ``start_closed_windows``."""
    return workspace.spark.read.schema(GOLD).parquet(
        workspace.table_path("closed_windows")
    )


def stream_gold_alarm_report(spark: SparkSession, folder: str) -> DataFrame:
    """Stream historical data from the stored silver table and return the alarm dashboard."""
    workspace = enrich_history(spark, folder)
    finish(start_alarm_report(workspace, new_silver(workspace)))
    return read_current_report(workspace)


def stream_gold_closed_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Return counts for historical windows ending at least 30 minutes before the latest alarm."""
    workspace = ScratchWorkspace(spark)
    finish(start_closed_windows(workspace, read_flagged_stream(spark, folder)))
    return read_closed_windows(workspace)


def stream_gold_upsert(
    spark: SparkSession, folder: str, deliveries: int = 3
) -> DataFrame:
    """Replay bus messages in arrival order with a watermark and return the gold alarm counts."""
    limits = Registry.load(spark, folder).limits()
    messages_df = read_table(spark, folder, "bus_messages")
    workspace = ScratchWorkspace(spark)
    inbox = workspace.table("inbox", BUS_MESSAGES)
    readings_df = filter_accepted(
        decode(workspace.follow(inbox, "gold_upsert"))
    ).select(*READINGS.names)
    silver = flag_alerts(readings_df, limits, backlog=decode(messages_df))
    for batch_df, _ in split_into_time_batches(
        messages_df, "enqueued_time", deliveries
    ):
        inbox.append(batch_df)
        finish(start_alarm_upsert(workspace, silver))
    return with_wire_device_id(read_upserted_counts(workspace))
