"""Point-in-time restatement of silver, using each device's location and limits as of event time."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.maintenance.registry import to_initial_changes
from kelvinlake.operators.series import as_of_join
from kelvinlake.operators.skew import lookup_join
from kelvinlake.plans.silver import with_alerts
from kelvinlake.schemas import (
    BOOLEAN,
    DOUBLE,
    LONG,
    READINGS,
    SILVER,
    TIMESTAMP,
    schema,
)
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import LIMIT_COLUMNS, Registry
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace

RESTATED_SILVER = schema(
    device_id=LONG,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    st_id=LONG,
    l_id=LONG,
    temp_high_alert=BOOLEAN,
    temp_low_alert=BOOLEAN,
)

# Up to this many states per device, comparing a reading with each one is cheaper than sorting.
_MAX_LOOKUP_STATES = 32
_DIMENSION_KEYS = ["st_id", "l_id"]


def restate(
    readings_df: DataFrame, registry: Registry, changes_df: DataFrame
) -> DataFrame:
    """Compute each reading's alerts from its device's state as of the event time.

    A reading is dropped if, at that time, the device was out of service or had an unknown type or
    location.
    """
    with_limits_df = _join_device_state(
        readings_df, registry, changes_df, [*_DIMENSION_KEYS, *LIMIT_COLUMNS]
    )
    return with_alerts(with_limits_df).select(*RESTATED_SILVER.names)


def enrich_as_of(
    readings_df: DataFrame,
    registry: Registry,
    changes_df: DataFrame,
    repartition_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Restate readings with the full silver schema, using the initial state for null event times.

    States carry only dimension keys, so type and location strings are broadcast once rather than
    with every device state. ``repartition_fn`` may shuffle the rows before those are joined.
    """
    null_time_df = readings_df.select(*READINGS.names).filter(F.isnull("event_time"))
    null_time_df = lookup_join(
        null_time_df,
        registry.fleet().select("device_id", *_DIMENSION_KEYS),
        ["device_id"],
    )
    keyed_df = repartition_fn(
        _join_device_state(
            readings_df, registry, changes_df, _DIMENSION_KEYS
        ).unionByName(null_time_df)
    )
    with_location_df = lookup_join(keyed_df, registry.locations, ["l_id"])
    return with_alerts(
        lookup_join(with_location_df, registry.sensor_types, ["st_id"])
    ).select(*SILVER.names)


def _join_device_state(
    readings_df: DataFrame,
    registry: Registry,
    changes_df: DataFrame,
    columns: list[str],
) -> DataFrame:
    valid_df = readings_df.select(*READINGS.names).dropna(
        subset=["device_id", "event_time"]
    )
    states_df = materialize(_build_device_states(registry, changes_df, columns))
    high_churn_df = materialize(
        states_df.groupBy("device_id")
        .count()
        .filter(F.col("count") > _MAX_LOOKUP_STATES)
    )
    joined_df = _join_state_by_lookup(
        valid_df, states_df.join(high_churn_df, "device_id", "anti")
    )
    if not high_churn_df.isEmpty():
        high_churn_readings_df = lookup_join(
            valid_df, high_churn_df, ["device_id"], "semi"
        )
        high_churn_states_df = states_df.join(high_churn_df, "device_id", "semi")
        joined_df = joined_df.unionByName(
            _join_state_by_sort(high_churn_readings_df, high_churn_states_df)
        )
    return joined_df.filter("monitored").select(*READINGS.names, *columns)


def _join_state_by_lookup(readings_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join readings to their effective state without sorting them, for devices with few states."""
    device_window = Window.partitionBy("device_id").orderBy("changed_at", "change_id")
    periods_df = states_df.withColumn("until", F.lead("changed_at").over(device_window))
    return (
        lookup_join(readings_df, periods_df, ["device_id"])
        .filter(F.isnull("changed_at") | (F.col("changed_at") <= F.col("event_time")))
        .filter(F.isnull("until") | (F.col("event_time") < F.col("until")))
        .drop("until")
    )


def _join_state_by_sort(readings_df: DataFrame, states_df: DataFrame) -> DataFrame:
    """Join readings to their effective state with an as-of join, for any number of states.

    Lookup keys are salted with the input partition ID and deduplicated, so many readings with the
    same timestamp are not all sorted or joined in a single task.
    """
    join_keys = ["device_id", "event_time", "asker"]
    salted_df = materialize(readings_df.withColumn("asker", F.spark_partition_id()))
    lookup_keys_df = salted_df.select(*join_keys).distinct()
    effective_states_df = as_of_join(
        lookup_keys_df, states_df, ["device_id"], "event_time", "changed_at"
    )
    return salted_df.join(
        effective_states_df.select(*join_keys, "latest.*"), join_keys
    ).drop("asker")


def _build_device_states(
    registry: Registry, changes_df: DataFrame, columns: list[str]
) -> DataFrame:
    """Return every device state with the requested sensor type and location ``columns``."""
    locations_df = registry.locations.withColumn("site_known", F.lit(True))
    is_monitored = (
        ~F.col("is_removal") & F.isnotnull("st_id") & F.isnotnull("site_known")
    )
    dimension_cols = registry.sensor_types.columns + registry.locations.columns
    return (
        to_initial_changes(registry.devices)
        .unionByName(changes_df.distinct())
        .join(registry.sensor_types, F.col("s_st_id") == F.col("st_id"), "left")
        .join(locations_df, "l_id", "left")
        .select(
            "device_id",
            "changed_at",
            "change_id",
            is_monitored.alias("monitored"),
            *(name for name in dimension_cols if name in columns),
        )
    )


def restate_silver(
    workspace: Workspace,
    readings_df: DataFrame,
    registry: Registry,
    changes_df: DataFrame,
) -> Table:
    """Write the restated silver table, overwriting any previous output."""
    restated_table = workspace.table("restated_silver", RESTATED_SILVER)
    restated_table.replace(restate(readings_df, registry, changes_df))
    return restated_table


def silver_point_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the restated silver table for the historical readings."""
    readings_df = read_table(spark, folder, "readings")
    changes_df = read_table(spark, folder, "device_changes")
    registry = Registry.load(spark, folder)
    return restate_silver(
        ScratchWorkspace(spark), readings_df, registry, changes_df
    ).read()
