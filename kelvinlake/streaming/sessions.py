"""Alarm sessionization: a device's session ends after a gap with no alarms.

Spark's session window sorts all of a device's alarms in one task, and either withholds open
sessions or retains closed ones indefinitely. Instead, each micro-batch appends one span per device
and gap-sized time bucket. Spans are merged on read, first by bucket (leaving at most 48 per device
per day with the default gap) and then into sessions.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import to_micros, micros_between, period_number
from kelvinlake.plans.silver import read_flagged_stream, filter_timestamped_alarms
from kelvinlake.schemas import LONG, TIMESTAMP, schema
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish

SESSION_GAP = timedelta(minutes=30)
SESSIONS = schema(
    device_id=LONG,
    first_alarm=TIMESTAMP,
    last_alarm=TIMESTAMP,
    n_alarms=LONG,
    n_high=LONG,
)


def _get_spans_table(workspace: Workspace) -> Table:
    return workspace.table("alarm_spans", SESSIONS, "first_alarm")


def start_sessions(
    workspace: Workspace, silver: DataFrame, quiet: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Append spans that start, extend or merge sessions, regardless of alarm arrival order."""
    table = _get_spans_table(workspace)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        table.append(_merge_spans_by_period(batch_df, quiet), batch)

    event_time = F.col("event_time")
    high_flag = F.col("temp_high_alert").eqNullSafe(True).cast("long")
    alarms = filter_timestamped_alarms(silver).select(
        "device_id", event_time, event_time, F.lit(1), high_flag
    )
    return workspace.start_batches(
        "sessions", alarms.toDF(*SESSIONS.names), write_batch
    )


def read_alarm_sessions(
    workspace: Workspace, quiet: timedelta = SESSION_GAP
) -> DataFrame:
    """Return all sessions, including open ones, by merging spans at most ``quiet`` apart."""
    window = Window.partitionBy("device_id").orderBy("first_alarm")
    is_new_session = micros_between(
        F.lag("last_alarm").over(window), "first_alarm"
    ) > to_micros(quiet)
    spans = _merge_spans_by_period(
        _get_spans_table(workspace).read(), quiet
    ).withColumn("opens", is_new_session)
    return _merge_spans(
        spans.withColumn("session", F.count_if("opens").over(window)), "session"
    )


def _merge_spans_by_period(spans: DataFrame, quiet: timedelta) -> DataFrame:
    """Merge spans per device and ``quiet``-sized bucket, whose alarms always share a session."""
    return _merge_spans(spans, period_number("first_alarm", quiet))


def _merge_spans(spans: DataFrame, group_key: Column | str) -> DataFrame:
    return (
        spans.groupBy("device_id", group_key)
        .agg(
            F.min("first_alarm").alias("first_alarm"),
            F.max("last_alarm").alias("last_alarm"),
            F.sum("n_alarms").alias("n_alarms"),
            F.sum("n_high").alias("n_high"),
        )
        .select(*SESSIONS.names)
    )


def stream_alarm_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the alarm sessions in the historical readings, using a 30-minute session gap."""
    workspace = ScratchWorkspace(spark)
    finish(start_sessions(workspace, read_flagged_stream(spark, folder, paced=True)))
    return read_alarm_sessions(workspace)
