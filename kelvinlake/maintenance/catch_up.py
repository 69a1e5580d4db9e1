"""Incrementally update alarm counts with messages that arrived after the history was aggregated."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.operators.skew import find_distinct_matches
from kelvinlake.plans.bronze import BUS_POSITION, filter_accepted, read_decoded_messages
from kelvinlake.plans.gold import alarm_counts, alarm_window
from kelvinlake.plans.silver import flag_alerts, filter_timestamped_alarms
from kelvinlake.schemas import LONG, READINGS, TIMESTAMP, schema
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.merge import upsert_max
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace

CAUGHT_UP_GOLD = schema(
    device_id=LONG,
    interval_beginning=TIMESTAMP,
    alarms_before=LONG,
    alarms_added=LONG,
    no_of_alarms=LONG,
)
ADDED_ALARMS = schema(
    partition_id=LONG,
    sequence_number=LONG,
    device_id=LONG,
    event_time=TIMESTAMP,
    copies=LONG,
)
_READING_KEY = ["device_id", "event_time"]


def get_or_create_history_gold(
    workspace: Workspace, history: DataFrame, limits: DataFrame
) -> Table:
    """Return the ``catch_up`` target table, seeded with historical alarm counts on first use."""
    gold = workspace.table("caught_up_gold", CAUGHT_UP_GOLD, "interval_beginning")
    if not gold.exists():
        counts = alarm_counts(flag_alerts(history, limits))
        gold.replace(
            counts.withColumns(
                {"alarms_before": F.col("no_of_alarms"), "alarms_added": F.lit(0)}
            )
        )
    return gold


def catch_up(
    workspace: Workspace, history: DataFrame, decoded: DataFrame, limits: DataFrame
) -> Table:
    """Update gold with alarms from decoded messages whose (device, time) is not in the history.

    Added alarms are upserted into a ledger by bus position, and the affected dates are recomputed
    from it. This is idempotent: messages from an earlier full or partial run are not counted twice.
    """
    gold = get_or_create_history_gold(workspace, history, limits)
    ledger = workspace.table("added_alarms", ADDED_ALARMS, "event_time")
    readings = filter_accepted(decoded).select(*BUS_POSITION, *READINGS.names)
    alarms = materialize(
        filter_timestamped_alarms(flag_alerts(readings, limits))
        .groupBy(*BUS_POSITION, *_READING_KEY)
        .agg(F.count("*").alias("copies"))
    )
    matched_keys = find_distinct_matches(
        history.select(_READING_KEY), alarms.select(_READING_KEY).distinct()
    )
    upsert_max(ledger, alarms.join(matched_keys, _READING_KEY, "anti"), "copies")
    dates = ledger.dates_of(alarms)
    gold.rewrite(
        dates, lambda stored: _recompute_alarm_counts(stored, ledger.read(dates))
    )
    return gold


def _recompute_alarm_counts(stored: DataFrame, added_alarms: DataFrame) -> DataFrame:
    n_before, n_added = (
        F.coalesce(F.sum(name), F.lit(0)) for name in ("alarms_before", "copies")
    )
    return (
        stored.unionByName(
            added_alarms.select("device_id", alarm_window(), "copies"), True
        )
        .groupBy("device_id", "interval_beginning")
        .agg(
            n_before.alias("alarms_before"),
            n_added.alias("alarms_added"),
            (n_before + n_added).alias("no_of_alarms"),
        )
    )


def gold_incremental_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Return historical alarm counts updated with the retained messages, regardless of lateness."""
    history = read_table(spark, folder, "readings")
    limits = Registry.load(spark, folder).limits()
    gold = catch_up(
        ScratchWorkspace(spark), history, read_decoded_messages(spark, folder), limits
    )
    return gold.read()
