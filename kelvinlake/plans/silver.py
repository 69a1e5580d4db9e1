"""Silver layer: readings enriched with sensor and location data and two alert flags.

Readings are dropped if their device is unregistered or has an unknown type or location.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.temperature import is_above_max_temp, is_below_min_temp
from kelvinlake.operators.skew import lookup_join
from kelvinlake.schemas import READINGS, SILVER
from kelvinlake.sources.dataset import read_table, stream_table
from kelvinlake.sources.registry import Registry


def with_alerts(df: DataFrame) -> DataFrame:
    """Add ``temp_high_alert`` and ``temp_low_alert`` to readings already joined to their limits."""
    return df.withColumns(
        {"temp_high_alert": is_above_max_temp(), "temp_low_alert": is_below_min_temp()}
    )


def is_alarm() -> Column:
    """Check whether either alert flag is set."""
    return F.col("temp_high_alert") | F.col("temp_low_alert")


def flag_alerts(
    readings: DataFrame,
    devices: DataFrame,
    backlog: DataFrame | None = None,
    small: bool | None = None,
) -> DataFrame:
    """Join a batch or stream of readings to device data with limits, and add the alert flags.

    For a stream, a ``backlog`` of stored readings is used to detect hot keys. ``small`` indicates
    whether ``devices`` can be broadcast; if it is ``None``, the size is measured.
    """
    return with_alerts(
        lookup_join(readings, devices, ["device_id"], small=small, backlog=backlog)
    )


def enrich(
    readings: DataFrame, fleet: DataFrame, small: bool | None = None
) -> DataFrame:
    """Enrich a batch or stream of readings to the full silver schema."""
    return flag_alerts(readings.select(*READINGS.names), fleet, small=small).select(
        *SILVER.names
    )


def filter_timestamped_alarms(silver_df: DataFrame) -> DataFrame:
    """Return the alarms with a non-null ``event_time``."""
    return silver_df.filter(is_alarm() & F.col("event_time").isNotNull())


def read_flagged_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read an input folder's readings with IDs, limits and flags, but no descriptive columns."""
    return flag_alerts(
        read_table(spark, folder, "readings"), Registry.load(spark, folder).limits()
    )


def read_flagged_stream(
    spark: SparkSession, folder: str, paced: bool = False
) -> DataFrame:
    """Return the streaming equivalent of ``read_flagged_history``."""
    readings = stream_table(spark, folder, "readings", paced)
    backlog = read_table(spark, folder, "readings")
    return flag_alerts(readings, Registry.load(spark, folder).limits(), backlog)


def silver_enriched(spark: SparkSession, folder: str) -> DataFrame:
    """Compute silver rows for the full history on the fly, for ad hoc analysis."""
    return enrich(
        read_table(spark, folder, "readings"), Registry.load(spark, folder).fleet()
    )
