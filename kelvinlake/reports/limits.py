"""Fitting accepted ranges to observed temperatures and backtesting alternative ranges."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.temperature import (
    is_finite,
    normal_limits,
    is_above_max_temp,
    is_below_min_temp,
)
from kelvinlake.operators.skew import lookup_join
from kelvinlake.plans.gold import alarm_window
from kelvinlake.plans.silver import read_flagged_history
from kelvinlake.sources.dataset import read_table

# Defaults for sensor types with too few readings to fit, in degrees Celsius.
DEFAULT_MEAN = 15.0
DEFAULT_SIGMA = 5.0

CANDIDATE_MARGINS = (-1, 0, 1, 2, 5)


def get_temperatures_by_type(readings: DataFrame, devices: DataFrame) -> DataFrame:
    """Return finite temperatures with their device's ``s_st_id``, dropping devices without one."""
    device_types = devices.select("device_id", "s_st_id").dropna()
    finite_readings = readings.select("device_id", "temperature").filter(is_finite())
    return lookup_join(finite_readings, device_types, ["device_id"]).drop("device_id")


def read_temperatures_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Apply ``get_temperatures_by_type`` to the readings and devices in an input folder."""
    readings = read_table(spark, folder, "readings")
    return get_temperatures_by_type(readings, read_table(spark, folder, "devices"))


def fit_normal_limits(
    temperatures: DataFrame, sensor_types: DataFrame, tail_prob: float = 0.01
) -> DataFrame:
    """Fit a normal distribution per sensor type and set limits with ``tail_prob`` in each tail."""
    type_stats = temperatures.groupBy(F.col("s_st_id").alias("st_id")).agg(
        F.count("*").alias("n"),
        F.avg("temperature").alias("mean"),
        F.stddev_samp("temperature").alias("sigma"),
    )
    has_min_samples = F.col("n") >= 2
    return (
        sensor_types.join(type_stats, "st_id", "left")
        .select(
            "st_id",
            F.coalesce("n", F.lit(0)).alias("n_readings"),
            F.when(has_min_samples, F.col("mean"))
            .otherwise(DEFAULT_MEAN)
            .alias("temp_mu"),
            F.when(has_min_samples, F.col("sigma"))
            .otherwise(DEFAULT_SIGMA)
            .alias("temp_sigma"),
        )
        .withColumns(normal_limits("temp_mu", "temp_sigma", tail_prob))
    )


def estimate_quantiles(temperatures: DataFrame, accuracy: int = 2_500) -> DataFrame:
    """Estimate p01, p50 and p99 per sensor type, with relative rank error <= ``1 / accuracy``."""
    quantiles = F.percentile_approx("temperature", [0.01, 0.5, 0.99], accuracy)
    return temperatures.groupBy("s_st_id").agg(
        F.count("*").alias("n_readings"),
        quantiles[0].alias("p01"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p99"),
    )


def backtest_margins(
    silver: DataFrame, margins: Sequence[int] = CANDIDATE_MARGINS
) -> DataFrame:
    """Count alarms per sensor type with the accepted range widened by each margin, in one pass.

    Readings that do not alarm under the narrowest range need no window, so most rows aggregate
    to one per device before the shuffle. ``silver`` must include ``st_id``.
    """
    alarm_conditions = {
        f"alarms_{i}": is_above_max_temp(m) | is_below_min_temp(m)
        for i, m in enumerate(sorted(margins))
    }
    per_window = (
        silver.filter(F.isnotnull("event_time"))
        .groupBy(
            "st_id", "device_id", F.when(alarm_conditions["alarms_0"], alarm_window())
        )
        .agg(
            F.count("*").alias("readings"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in alarm_conditions.items()
            ),
        )
    )
    per_device = per_window.groupBy("st_id", "device_id").agg(
        F.sum("readings").alias("readings"),
        F.array(
            *(
                F.struct(
                    F.lit(margin).alias("margin"),
                    F.sum(name).alias("alarms"),
                    F.count_if(F.col(name) > 0).alias("windows"),
                )
                for margin, name in zip(sorted(margins), alarm_conditions)
            )
        ).alias("outcomes"),
    )
    return (
        per_device.select("st_id", "readings", F.inline("outcomes"))
        .groupBy("st_id", "margin")
        .agg(
            F.sum("readings").alias("n_readings"),
            F.sum("alarms").alias("n_alarms"),
            F.count_if(F.col("alarms") > 0).alias("n_devices"),
            F.sum("windows").alias("n_windows"),
        )
    )


def normal_acceptance_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Return limits per sensor type: the 1% and 99% quantiles of a normal fit to its history."""
    return fit_normal_limits(
        read_temperatures_by_type(spark, folder),
        read_table(spark, folder, "sensor_types"),
    )


def approx_temperature_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate historical quantiles per sensor type for comparison with its accepted range."""
    return estimate_quantiles(read_temperatures_by_type(spark, folder))


def limit_what_if(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the five candidate margins against historical readings."""
    return backtest_margins(read_flagged_history(spark, folder))
