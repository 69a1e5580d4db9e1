"""Detection of sensor faults that occur shortly after an alarm.

A stream-stream interval join would pair each fault with every recent alarm of the same device,
and would drop events that arrive behind the watermark. Instead, faults and alarms are appended to
an event log, and each micro-batch as-of joins the faults near it in time to their latest alarm.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import (
    to_micros,
    micros_between,
    period_start,
    add_duration,
)
from kelvinlake.operators.series import as_of_join
from kelvinlake.operators.skew import lookup_join, spread
from kelvinlake.plans.bronze import BUS_POSITION, decode
from kelvinlake.plans.silver import flag_alerts, is_alarm
from kelvinlake.schemas import BOOLEAN, INT, LONG, READINGS, TIMESTAMP, schema
from kelvinlake.session import materialize
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.merge import cached
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish

EVENTS = schema(
    partition_id=LONG,
    sequence_number=LONG,
    device_id=INT,
    event_time=TIMESTAMP,
    is_fault=BOOLEAN,
)
FAULTS_AFTER_ALARM = schema(
    partition_id=LONG,
    sequence_number=LONG,
    device_id=INT,
    fault_time=TIMESTAMP,
    last_alarm_time=TIMESTAMP,
)


def read_faults_after_alarm(workspace: Workspace) -> DataFrame:
    """Return each fault message that followed an alarm, with the latest matching alarm time."""
    *fault_keys, alarm_col = FAULTS_AFTER_ALARM.names
    return (
        _get_matches_table(workspace)
        .read()
        .groupBy(fault_keys)
        .agg(F.max(alarm_col).alias(alarm_col))
    )


def _get_matches_table(workspace: Workspace) -> Table:
    """Return the matches table, where a fault gets a new row whenever it matches a later alarm."""
    return workspace.table("faults_after_alarm", FAULTS_AFTER_ALARM, "fault_time")


def start_fault_matching(
    workspace: Workspace,
    source: BusSource,
    limits: DataFrame,
    lookback: timedelta = timedelta(minutes=10),
) -> StreamingQuery:
    """Match faults (messages without a temperature) to alarms up to ``lookback`` earlier."""
    event_log = workspace.table("faults_and_alarms", EVENTS, "event_time")
    matches_table = _get_matches_table(workspace)

    def match_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(_extract_events(batch_df, limits)) as new_events:
            if event_log.exists():
                nearby_events = materialize(
                    _read_nearby_events(event_log, new_events, lookback)
                )
                new_matches = _match_faults_to_alarms(
                    new_events.unionByName(nearby_events), lookback
                ).subtract(_match_faults_to_alarms(nearby_events, lookback))
            else:
                new_matches = _match_faults_to_alarms(new_events, lookback)
            matches_table.append(new_matches, batch)
            event_log.append(new_events, batch)

    messages = source.stream(workspace.spark, paced=True).select(*BUS_POSITION, "body")
    return workspace.start_batches("faults_after_alarm", messages, match_batch)


def _extract_events(messages: DataFrame, limits: DataFrame) -> DataFrame:
    decoded = decode(spread(messages)).select(*BUS_POSITION, *READINGS.names)
    return (
        flag_alerts(decoded.filter(F.col("event_time").isNotNull()), limits)
        .withColumn("is_fault", F.col("temperature").isNull())
        .filter(F.col("is_fault") | is_alarm())
        .select(*EVENTS.names)
    )


def _read_nearby_events(
    event_log: Table, new_events: DataFrame, lookback: timedelta
) -> DataFrame:
    """Read logged events in the same or an adjacent time bucket as a new event of that device."""
    bucket = period_start("event_time", lookback)
    nearby_buckets = F.array(
        add_duration(bucket, -lookback), bucket, add_duration(bucket, lookback)
    )
    device_buckets = new_events.select(
        "device_id", F.explode(nearby_buckets).alias("period")
    ).distinct()
    logged_events = event_log.read_around(new_events, "event_time", lookback)
    join_keys = ["device_id", "period"]
    return lookup_join(
        logged_events.withColumn("period", bucket), device_buckets, join_keys, "semi"
    ).drop("period")


def _match_faults_to_alarms(events: DataFrame, lookback: timedelta) -> DataFrame:
    faults = events.filter("is_fault").select(
        *BUS_POSITION, "device_id", F.col("event_time").alias("fault_time")
    )
    alarms = events.filter(~F.col("is_fault")).select("device_id", "event_time")
    return (
        as_of_join(
            faults.distinct(),
            alarms.distinct(),
            ["device_id"],
            "fault_time",
            "event_time",
        )
        .select(*faults.columns, F.col("latest.event_time").alias("last_alarm_time"))
        .filter(micros_between("last_alarm_time", "fault_time") <= to_micros(lookback))
    )


def stream_fault_after_alarm(spark: SparkSession, folder: str) -> DataFrame:
    """Return retained fault messages that follow an alarm on the same device within ten minutes."""
    workspace = ScratchWorkspace(spark)
    limits = Registry.load(spark, folder).limits()
    finish(start_fault_matching(workspace, BusSource.retained(folder), limits))
    return read_faults_after_alarm(workspace)
