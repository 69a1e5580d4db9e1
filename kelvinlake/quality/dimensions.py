"""Dimension integrity checks for problems that silently drop readings or raise false alarms."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.temperature import is_finite
from kelvinlake.sources.registry import Registry


def check_device_references(registry: Registry) -> DataFrame:
    """Check each device's foreign keys, returning ``type_known`` and ``site_known`` flags."""
    type_ids = registry.sensor_types.select("st_id")
    location_ids = registry.locations.select(F.col("l_id").alias("site"))
    return (
        registry.devices.join(type_ids, F.col("s_st_id") == F.col("st_id"), "left")
        .join(location_ids, F.col("l_id") == F.col("site"), "left")
        .select(
            "device_id",
            F.isnotnull("st_id").alias("type_known"),
            F.isnotnull("site").alias("site_known"),
        )
    )


def audit(registry: Registry) -> DataFrame:
    """Return one row per dimension row and failed check."""
    has_limits = is_finite("min_accept_temp") & is_finite("max_accept_temp")
    has_valid_coordinates = F.col("latitude").between(-90, 90) & F.col(
        "longitude"
    ).between(-180, 180)
    locations_with_devices = registry.devices.select(
        "l_id", F.lit(True).alias("occupied")
    ).distinct()
    device_violations = _collect_violations(
        check_device_references(registry),
        "devices",
        "device_id",
        no_type=~F.col("type_known"),
        no_location=~F.col("site_known"),
    )
    type_violations = _collect_violations(
        registry.sensor_types,
        "sensor_types",
        "st_id",
        missing_limit=~has_limits.eqNullSafe(True),
        swapped_limits=has_limits
        & (F.col("min_accept_temp") > F.col("max_accept_temp")),
    )
    location_violations = _collect_violations(
        registry.locations.join(locations_with_devices, "l_id", "left"),
        "locations",
        "l_id",
        bad_coordinates=~has_valid_coordinates.eqNullSafe(True),
        no_devices=F.isnull("occupied"),
    )
    return device_violations.unionByName(type_violations).unionByName(
        location_violations
    )


def _collect_violations(
    df: DataFrame, table_name: str, key_col: str, **checks: Column
) -> DataFrame:
    violations = F.array_compact(
        F.array(*(F.when(condition, problem) for problem, condition in checks.items()))
    )
    return df.select(
        F.lit(table_name).alias("table_name"),
        F.col(key_col).alias("row_id"),
        F.explode(violations).alias("problem"),
    )


def dimension_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report integrity violations in an input folder's device, sensor type and location tables."""
    return audit(Registry.load(spark, folder))
