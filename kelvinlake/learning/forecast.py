"""Day-ahead forecasting of each sensor's hourly temperature.

The baseline, daily harmonics, recent offset and trend are estimated per device. Component weights
are fitted across the whole fleet by forecasting the last observed day from the preceding days.
"""

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import DAY, EPOCH, HOUR, elapsed, latest_time, utc_hour
from kelvinlake.functions.statistics import clip, robust_sigma
from kelvinlake.functions.temperature import is_finite
from kelvinlake.learning.linear import fit_ridge
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import compute_hourly_medians

# Frequencies of the Fourier terms, in cycles per day.
HARMONICS = (1, 2, 3)
_FEATURES = (*(f"wave_{cycles}" for cycles in HARMONICS), "recent", "trend")
_MAX_SIGMAS = 3.0


def forecast(
    hourly_df: DataFrame, target_hours: DataFrame, origin: datetime
) -> DataFrame:
    """Add ``forecast_temp`` to ``target_hours``, using the ``hourly_df`` values before ``origin``.

    Also adds the median (``baseline_temp``) and count (``n_hours``) of those values. Devices with
    no history are dropped.
    """
    history = hourly_df.filter(F.col("hour_start") < origin)
    last_day = history.filter(F.col("hour_start") >= origin - DAY)
    train_df = (
        _with_features(last_day, history, origin - DAY)
        .filter(F.col("n_hours") >= DAY // HOUR)
        .select(
            *_FEATURES, (_clipped_z_score() - _daily_seasonality()).alias("surprise")
        )
    )
    predicted_z_score = _daily_seasonality() + fit_ridge(
        materialize(train_df), _FEATURES, "surprise"
    )
    predicted_temp = F.round(
        F.col("baseline_temp") + F.col("sigma") * predicted_z_score, 4
    )
    return (
        _with_features(target_hours, history, origin)
        .select(
            *target_hours.columns,
            "n_hours",
            "baseline_temp",
            predicted_temp.alias("forecast_temp"),
        )
        .withColumn(
            "forecast_temp",
            F.coalesce(
                F.when(is_finite("forecast_temp"), F.col("forecast_temp")),
                "baseline_temp",
            ),
        )
    )


def backtest(hourly_df: DataFrame, min_hours: int = 48) -> DataFrame:
    """Hold out and forecast the last 24 hours for devices with ``min_hours`` of prior data."""
    origin = (latest_time(hourly_df, "hour_start") or EPOCH) - DAY + HOUR
    actuals = hourly_df.filter(F.col("hour_start") >= origin).select(
        "device_id", "hour_start", F.col("temperature").alias("actual_temp")
    )
    return (
        forecast(hourly_df, actuals, origin)
        .filter(F.col("n_hours") >= min_hours)
        .drop("n_hours")
    )


def _with_features(
    target_hours: DataFrame, hourly_df: DataFrame, origin: datetime
) -> DataFrame:
    """Add features, in units of ``sigma``, from device models fitted on data before ``origin``."""
    seasonal_terms = {
        f"wave_{cycles}": sum(
            F.col(name) * term for name, term in _fourier_terms(cycles).items()
        )
        for cycles in HARMONICS
    }
    trend = F.col("slope") * (_days_since(origin) - F.col("middle"))
    features = {**seasonal_terms, "recent": F.col("recent"), "trend": trend}
    return target_hours.join(
        _fit_device_models(hourly_df, origin), "device_id"
    ).withColumns(
        {
            name: F.zeroifnull(clip(value, _MAX_SIGMAS))
            for name, value in features.items()
        }
    )


def _fit_device_models(hourly_df: DataFrame, origin: datetime) -> DataFrame:
    """Fit per-device models. Fourier terms are orthogonal over full days, so each is fit alone."""
    device_window = Window.partitionBy("device_id")
    days = _days_since(origin)
    abs_deviation = F.abs(F.col("temperature") - F.col("baseline_temp"))
    fourier_terms = (
        item for cycles in HARMONICS for item in _fourier_terms(cycles).items()
    )
    return (
        hourly_df.filter(F.col("hour_start") < origin)
        .withColumn("baseline_temp", F.median("temperature").over(device_window))
        .withColumn("sigma", robust_sigma(F.median(abs_deviation).over(device_window)))
        .withColumn("movement", _clipped_z_score())
        .groupBy("device_id", "baseline_temp", "sigma")
        .agg(
            F.count("*").alias("n_hours"),
            F.avg(F.when(days >= -1, F.col("movement"))).alias("recent"),
            F.regr_slope("movement", F.floor(days)).alias("slope"),
            F.avg(days).alias("middle"),
            *(
                (2 * F.covar_pop("movement", term)).alias(name)
                for name, term in fourier_terms
            ),
        )
    )


def _clipped_z_score() -> Column:
    """Return the z-score against the device baseline, clipped to limit the effect of incidents."""
    return clip(
        (F.col("temperature") - F.col("baseline_temp")) / F.col("sigma"), _MAX_SIGMAS
    )


def _daily_seasonality() -> Column:
    return sum(F.col(f"wave_{cycles}") for cycles in HARMONICS)


def _fourier_terms(cycles: int) -> dict[str, Column]:
    angle = utc_hour("hour_start") * (cycles * math.tau / 24)
    return {f"cos_{cycles}": F.cos(angle), f"sin_{cycles}": F.sin(angle)}


def _days_since(origin: datetime) -> Column:
    return elapsed(F.lit(origin), "hour_start", DAY)


def temperature_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest the last day of readings, returning forecasts, actuals and a constant baseline."""
    return backtest(
        materialize(compute_hourly_medians(read_table(spark, folder, "readings")))
    )
