"""Hourly per-device aggregates used as input to the anomaly and fault models."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.functions.clock import HOUR, period_start
from kelvinlake.functions.temperature import ABSOLUTE_ZERO, is_finite
from kelvinlake.timeseries.points import compute_hourly_medians


def aggregate_device_hours(readings: DataFrame) -> DataFrame:
    """Aggregate readings to one row per ``device_id`` and ``hour_start``.

    ``n_invalid`` counts how many of the ``n_readings`` are physically impossible. Valid readings
    give the median ``temperature`` and, if they span multiple timestamps, the ``spread`` (max minus
    min). ``n_frozen`` counts repeated values in hours with zero spread.
    """
    is_valid = is_finite() & (F.col("temperature") >= ABSOLUTE_ZERO)
    valid_temp, valid_time = (
        F.when(is_valid, F.col(name)) for name in ("temperature", "event_time")
    )
    spread = F.when(
        F.min(valid_time) < F.max(valid_time), F.max(valid_temp) - F.min(valid_temp)
    )
    return (
        readings.dropna(subset=["device_id", "event_time"])
        .groupBy("device_id", period_start("event_time", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("n_readings"),
            F.count_if(~is_valid).alias("n_invalid"),
            F.when(spread == 0, F.count(valid_temp) - 1).otherwise(0).alias("n_frozen"),
            spread.alias("spread"),
        )
        .join(
            compute_hourly_medians(readings.filter(is_valid)),
            ["device_id", "hour_start"],
            "left",
        )
    )
