"""Backfill bronze from a message bus replay, deduplicating by device and event time."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import MINUTE, period_start, add_duration
from kelvinlake.operators.skew import (
    find_skewed_groups,
    find_distinct_matches,
    lookup_join,
)
from kelvinlake.plans.bronze import (
    BUS_POSITION,
    FROM_BOTH,
    FROM_BUS,
    FROM_HISTORY,
    filter_accepted,
    to_bronze,
    read_bronze_history,
    read_decoded_messages,
)
from kelvinlake.schemas import BRONZE, READINGS
from kelvinlake.session import materialize, estimate_partition_count, get_rows_per_task
from kelvinlake.storage.merge import get_latest_rows
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace

_DEDUP_KEYS = ["device_id", "event_time"]


def merge_replay(
    bronze: Table, quarantine: Table, decoded: DataFrame, whole_table: bool = False
) -> None:
    """Upsert the readings from decoded messages into ``bronze``.

    The latest message takes precedence over earlier ones and stored rows; the highest temperature
    breaks ties. Only the replay's date partitions are rewritten, unless ``whole_table`` is set to
    deduplicate all of them. Rows with a null device or time move to ``quarantine``, which is
    written first and skips rows it already has, so the job is safe to retry after any failure.
    New readings are appended, so downstream streams receive them exactly once.
    """
    has_key = F.isnotnull("device_id") & F.isnotnull("event_time")
    replay = materialize(
        filter_accepted(decoded).select(*READINGS.names, *BUS_POSITION, "enqueued_time")
    )
    latest = get_latest_rows(
        replay.filter(has_key), _DEDUP_KEYS, ["enqueued_time", "temperature"]
    )
    latest = materialize(to_bronze(latest, FROM_BUS))
    stored_keys = bronze.read_around(replay, "event_time").select(_DEDUP_KEYS)
    matched_keys = materialize(
        find_distinct_matches(stored_keys, latest.select(_DEDUP_KEYS))
    )

    def merge_updates(stored: DataFrame) -> DataFrame:
        updates = materialize(
            latest.join(matched_keys, _DEDUP_KEYS, "semi")
        ).withColumn("sent", F.lit(True))
        rows = stored.unionByName(updates, allowMissingColumns=True)
        null_key_rows, minute_counts = _profile_keys(rows, has_key)
        null_key_rows = null_key_rows.unionByName(
            to_bronze(replay, FROM_BUS).filter(~has_key)
        )
        quarantine.append(null_key_rows.exceptAll(quarantine.read()))
        return _deduplicate_by_time_range(rows.filter(has_key), minute_counts, bronze)

    dates = {*bronze.dates_of(replay), *(bronze.dates() if whole_table else [])}
    bronze.rewrite(dates, merge_updates, rebalance=False)
    bronze.append(latest.join(matched_keys, _DEDUP_KEYS, "anti"))


def _profile_keys(df: DataFrame, has_key: Column) -> tuple[DataFrame, DataFrame]:
    """Return the null-key rows and the ``count`` of other rows per ``minute``, in a single scan."""
    minute = F.when(has_key, period_start("event_time", MINUTE)).alias("minute")
    null_key_fields = (
        F.when(~has_key, F.col(name)).alias(name) for name in BRONZE.names
    )
    counts = materialize(df.groupBy(minute, *null_key_fields).count())
    copy_index = F.explode(F.sequence(F.lit(1), "count"))
    null_key_rows = (
        counts.filter(F.isnull("minute"))
        .withColumn("copy", copy_index)
        .select(BRONZE.names)
    )
    return null_key_rows, counts.filter(F.isnotnull("minute")).select("minute", "count")


def _deduplicate_by_time_range(
    df: DataFrame, minute_counts: DataFrame, bronze: Table
) -> DataFrame:
    """Deduplicate with one range shuffle on time, which co-locates rows by both key and date.

    A hot key that would overload a task skews both its minute and its device. Devices are therefore
    counted only from the first to the last skewed minute in ``minute_counts``, and only devices
    that are skewed in that range are pre-aggregated before the shuffle.
    """
    skewed_minute = F.when(
        F.col("count") > get_rows_per_task(bronze.spark), F.col("minute")
    )
    n_rows, *bounds = minute_counts.agg(
        F.zeroifnull(F.sum("count")),
        F.unix_micros(F.min(skewed_minute)),
        F.unix_micros(add_duration(F.max(skewed_minute), MINUTE)),
    ).first()
    start, end = (F.timestamp_micros(F.lit(bound)) for bound in bounds)

    def repartition_and_deduplicate(rows: DataFrame) -> DataFrame:
        n_partitions = estimate_partition_count(bronze.spark, n_rows) or 1
        return _deduplicate_by_key(
            rows.repartitionByRange(n_partitions, "event_time", "device_id")
        )

    # If no minute is skewed, both bounds are null and this count scans no data.
    skewed_devices = find_skewed_groups(
        df.filter(F.col("event_time").between(start, end)), ["device_id"]
    )
    if skewed_devices is None:
        return repartition_and_deduplicate(df)
    skewed, non_skewed = (
        lookup_join(df, skewed_devices, ["device_id"], how) for how in ("semi", "anti")
    )
    return repartition_and_deduplicate(non_skewed).unionByName(
        bronze.by_date(_deduplicate_by_key(skewed))
    )


def _deduplicate_by_key(df: DataFrame) -> DataFrame:
    """Keep one row per key, preferring replayed values, then the highest temperature.

    The replay was ranked separately, which avoids sorting the much larger stored table.
    """
    preferred_values = (
        F.coalesce(F.max_by(name, "sent"), F.max_by(name, "temperature")).alias(name)
        for name in ("temperature", *BUS_POSITION)
    )
    on_bus = F.bool_or(F.col("origin").isin(FROM_BUS, FROM_BOTH))
    in_history = F.bool_or(F.col("origin") != FROM_BUS)
    origin = (
        F.when(on_bus & in_history, FROM_BOTH)
        .when(on_bus, FROM_BUS)
        .otherwise(FROM_HISTORY)
    )
    return df.groupBy(_DEDUP_KEYS).agg(*preferred_values, origin.alias("origin"))


def bronze_backfill_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the history with the retained messages and return each reading with its source."""
    workspace = ScratchWorkspace(spark)
    # Skip rebalancing on load, since the merge rewrites every date partition.
    workspace.bronze.append(read_bronze_history(spark, folder), rebalance=False)
    quarantine = workspace.table("keyless_readings", BRONZE)
    merge_replay(
        workspace.bronze,
        quarantine,
        read_decoded_messages(spark, folder),
        whole_table=True,
    )
    return workspace.bronze.read().select(
        "device_id", "event_time", "temperature", F.col("origin").alias("found_in")
    )
