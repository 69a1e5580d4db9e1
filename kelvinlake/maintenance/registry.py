"""Change data capture (CDC) for the device registry: installations, moves, refits and removals.

For each device, the change with the latest ``changed_at`` applies, with ties broken by the highest
``change_id``. The result is independent of delivery order.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.operators.series import SLICE_COLUMN, find_runs, with_slices
from kelvinlake.schemas import DEVICE_CHANGES, DEVICES, LONG, TIMESTAMP, schema
from kelvinlake.sources.dataset import read_table
from kelvinlake.storage.merge import upsert_latest, get_latest_rows
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace

VALIDITY_PERIODS = schema(
    device_id=LONG, valid_from=TIMESTAMP, valid_to=TIMESTAMP, s_st_id=LONG, l_id=LONG
)


def to_initial_changes(devices_df: DataFrame) -> DataFrame:
    """Convert the initial snapshot to changes with null timestamps, which sort before real ones."""
    defaults = {
        "change_id": F.lit(None),
        "changed_at": F.lit(None),
        "is_removal": F.lit(False),
    }
    return devices_df.withColumns(defaults).select(
        *(F.col(field.name).cast(field.dataType) for field in DEVICE_CHANGES)
    )


def get_or_create_registry_table(workspace: Workspace, devices_df: DataFrame) -> Table:
    """Return the table of each device's latest change, seeded from ``devices_df`` on first use.

    Removals are kept as tombstones so that an older, late-arriving change cannot restore a device.
    """
    table = workspace.table("registry", DEVICE_CHANGES)
    if not table.exists():
        table.replace(to_initial_changes(devices_df))
    return table


def apply_changes(registry: Table, changes_df: DataFrame) -> None:
    """Insert, update and remove devices with an idempotent upsert."""
    upsert_latest(registry, changes_df, ["device_id"], ["changed_at", "change_id"])


def get_current_devices(registry: Table) -> DataFrame:
    """Return the devices in service, with the time of their last change, if any."""
    active_df = registry.read().filter(~F.col("is_removal"))
    return active_df.select(
        *DEVICES.names, F.col("changed_at").alias("last_changed_at")
    )


def build_validity_periods(devices_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: a row per continuous service period with one type and location.

    ``valid_from`` is inclusive and null for the initial state. ``valid_to`` is exclusive and null
    for the current period.
    """
    sentinel_time = F.timestamp_seconds(F.lit(-(10**11)))
    events_df = (
        to_initial_changes(devices_df)
        .unionByName(changes_df)
        .select(
            "device_id",
            "change_id",
            F.coalesce("changed_at", sentinel_time).alias("changed_at"),
            F.when(~F.col("is_removal"), F.struct("s_st_id", "l_id")).alias("state"),
        )
    )
    sliced_df = with_slices(events_df, ["device_id"], "changed_at")
    deduplicated_df = get_latest_rows(
        sliced_df, ["device_id", SLICE_COLUMN, "changed_at"], ["change_id"]
    )
    return (
        find_runs(deduplicated_df, ["device_id"], ["changed_at"], "state")
        .filter(F.col("state").isNotNull())
        .select(
            "device_id",
            F.nullif("start_time", sentinel_time).alias("valid_from"),
            F.col("next_time").alias("valid_to"),
            "state.*",
        )
    )


def registry_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the full change feed to the registry table and return the current devices."""
    registry = get_or_create_registry_table(
        ScratchWorkspace(spark), read_table(spark, folder, "devices")
    )
    apply_changes(registry, read_table(spark, folder, "device_changes"))
    return get_current_devices(registry)


def registry_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the history of each device's location and sensor type."""
    devices_df = read_table(spark, folder, "devices")
    history_table = ScratchWorkspace(spark).table("registry_history", VALIDITY_PERIODS)
    history_table.replace(
        build_validity_periods(devices_df, read_table(spark, folder, "device_changes"))
    )
    return history_table.read()
