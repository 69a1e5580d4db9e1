"""Detect outliers against each sensor's rolling baseline, even within its accepted range."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.operators.trailing import compute_trailing_stats
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import filter_valid_readings


def find_outliers(
    readings_df: DataFrame,
    lookback: timedelta = timedelta(hours=6),
    z_threshold: float = 4.0,
    min_points: int = 10,
) -> DataFrame:
    """Find points more than ``z_threshold`` standard deviations from their device's trailing mean.

    Points with a zero-variance baseline are skipped; ``find_stuck_runs`` covers constant values.
    """
    return (
        compute_trailing_stats(
            filter_valid_readings(readings_df),
            ["device_id"],
            "event_time",
            "temperature",
            lookback,
        )
        .filter((F.col("n_before") >= min_points) & (F.col("sigma_before") > 0))
        .filter(
            F.abs(F.col("temperature") - F.col("mean_before"))
            > z_threshold * F.col("sigma_before")
        )
        .withColumnsRenamed(
            {
                "n_before": "n_baseline",
                "mean_before": "baseline_mean",
                "sigma_before": "baseline_sigma",
            }
        )
    )


def rolling_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical points over four standard deviations from their six-hour trailing mean."""
    return find_outliers(read_table(spark, folder, "readings"))
