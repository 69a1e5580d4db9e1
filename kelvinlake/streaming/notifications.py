"""Rate-limited alarm notifications for operators."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import add_duration
from kelvinlake.operators.skew import lookup_join
from kelvinlake.operators.throttle import throttle
from kelvinlake.plans.silver import read_flagged_stream, filter_timestamped_alarms
from kelvinlake.schemas import DOUBLE, LONG, TIMESTAMP, schema
from kelvinlake.storage.merge import cached
from kelvinlake.storage.table import Batch, Table, date_partition
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish

NOTIFICATIONS = schema(
    device_id=LONG, notified_at=TIMESTAMP, l_id=LONG, temperature=DOUBLE
)


def get_notifications_table(workspace: Workspace) -> Table:
    """Return the notification outbox table, which senders consume with ``Workspace.follow``."""
    return workspace.table("notifications", NOTIFICATIONS, "notified_at")


def start_notifications(
    workspace: Workspace, silver: DataFrame, pause: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Notify on a device's first alarm, then on its first alarm after each cooldown of ``pause``.

    Each micro-batch is evaluated in event-time order. The outbox is the only state, so a restart
    cannot duplicate a notification or reset a cooldown. A late alarm that predates the device's
    latest notification is suppressed.
    """
    outbox = get_notifications_table(workspace)

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        deduplicated = batch_df.groupBy("device_id", "notified_at").agg(
            F.max_by("l_id", "temperature").alias("l_id"),
            F.max("temperature").alias("temperature"),
        )
        with cached(deduplicated):
            eligible_alarms = _drop_suppressed_alarms(deduplicated, outbox, pause)
            outbox.append(
                throttle(eligible_alarms, ["device_id"], "notified_at", pause), batch
            )

    alarms = filter_timestamped_alarms(silver).withColumnRenamed(
        "event_time", "notified_at"
    )
    return workspace.start_batches(
        "notifications", alarms.select(*NOTIFICATIONS.names), write_batch
    )


def _drop_suppressed_alarms(
    alarms: DataFrame, outbox: Table, pause: timedelta
) -> DataFrame:
    """Drop alarms suppressed by earlier batches' notifications, reading only recent partitions."""
    if not outbox.exists():
        return alarms
    cutoff = add_duration(F.min("notified_at"), -pause)
    cutoff_micros, cutoff_date = alarms.agg(
        F.unix_micros(cutoff), date_partition(cutoff)
    ).first()
    recent = outbox.read([date for date in outbox.dates() if date >= cutoff_date])
    recent = recent.filter(
        F.col("notified_at") >= F.timestamp_micros(F.lit(cutoff_micros).cast("long"))
    )
    cooldown_end = add_duration(F.max("notified_at"), pause).alias("quiet_until")
    cooldowns = recent.groupBy("device_id").agg(cooldown_end)
    return (
        lookup_join(alarms, cooldowns, ["device_id"], "left")
        .filter(
            F.col("quiet_until").isNull()
            | (F.col("notified_at") >= F.col("quiet_until"))
        )
        .drop("quiet_until")
    )


def stream_alarm_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Return notifications for the historical readings, at most one per device every 30 minutes."""
    workspace = ScratchWorkspace(spark)
    finish(start_notifications(workspace, read_flagged_stream(spark, folder)))
    return get_notifications_table(workspace).read()
