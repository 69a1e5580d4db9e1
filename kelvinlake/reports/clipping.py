"""Recalibration of accepted ranges using iterative sigma clipping."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.temperature import normal_limits
from kelvinlake.operators.skew import fits_broadcast, lookup_join
from kelvinlake.reports.limits import read_temperatures_by_type
from kelvinlake.session import materialize


def fit_sigma_clipped_limits(
    temperatures: DataFrame, n_sigma: float = 3, max_iter: int = 20
) -> DataFrame:
    """Fit normal limits per sensor type, iteratively removing outliers.

    Values more than ``n_sigma`` standard deviations from the mean are removed until convergence
    or for at most ``max_iter`` iterations. The readings are scanned once and aggregated into
    counts per type and temperature. An iteration can only narrow the bounds, so the state between
    iterations is one row per type.
    """
    counts = materialize(temperatures.groupBy("s_st_id", "temperature").count())
    initial_state = materialize(_init_clipping_bounds(counts))
    can_broadcast = fits_broadcast(initial_state)
    fit_aggs = _weighted_fit_aggregates()

    def is_outlier(col_name: str) -> Column:
        return F.abs(F.col(col_name) - F.col("temp_mu")) > n_sigma * F.col("temp_sigma")

    has_outliers = (F.col("temp_sigma") > 0) & (
        is_outlier("coldest") | is_outlier("hottest")
    )
    in_bounds = F.col("temperature").between(F.col("coldest"), F.col("hottest"))
    is_inlier = in_bounds & ~is_outlier("temperature")

    def clip_and_refit(type_stats: DataFrame) -> DataFrame:
        inliers = lookup_join(
            counts, type_stats, ["s_st_id"], small=can_broadcast
        ).filter(is_inlier)
        return inliers.groupBy("s_st_id", "n_readings", "n_rounds", "anchor").agg(
            *fit_aggs
        )

    state = materialize(clip_and_refit(initial_state))
    for _ in range(max_iter):
        unconverged = state.filter(has_outliers).withColumn(
            "n_rounds", F.col("n_rounds") + 1
        )
        if unconverged.isEmpty():
            break
        state = materialize(
            state.filter(~has_outliers).unionByName(clip_and_refit(unconverged))
        )
    return state.select(
        "s_st_id", "n_readings", "n_rounds", "n_kept", "temp_mu", "temp_sigma"
    ).withColumns(normal_limits("temp_mu", "temp_sigma"))


def _init_clipping_bounds(counts: DataFrame) -> DataFrame:
    """Build the initial state, with an infinite sigma so that no value is an outlier."""
    return counts.groupBy("s_st_id").agg(
        F.sum("count").alias("n_readings"),
        F.lit(0).alias("n_rounds"),
        F.percentile_approx("temperature", 0.5, 100).alias("anchor"),
        F.lit(0.0).alias("temp_mu"),
        F.lit(math.inf).alias("temp_sigma"),
        F.min("temperature").alias("coldest"),
        F.max("temperature").alias("hottest"),
    )


def _weighted_fit_aggregates() -> list[Column]:
    """Return the count-weighted aggregate expressions for one iteration.

    For numerical stability, sums are centered on ``anchor``, the approximate median. The previous
    mean is unsuitable: one extreme outlier can shift it so far that the differences between the
    other values are lost to floating-point rounding.
    """
    count = F.col("count")
    offset = F.col("temperature") - F.col("anchor")
    min_temp = F.min("temperature")
    max_temp = F.max("temperature")
    mean_offset = F.sum(count * offset) / F.sum(count)
    variance = F.greatest(
        F.sum(count * offset * offset) / F.sum(count) - mean_offset * mean_offset,
        F.lit(0.0),
    )
    return [
        F.sum(count).alias("n_kept"),
        (F.col("anchor") + mean_offset).alias("temp_mu"),
        F.when(min_temp < max_temp, F.sqrt(variance))
        .otherwise(0.0)
        .alias("temp_sigma"),
        min_temp.alias("coldest"),
        max_temp.alias("hottest"),
    ]


def sigma_clipped_limits(spark: SparkSession, folder: str) -> DataFrame:
    """Fit limits per sensor type to historical readings, excluding spikes and probe faults."""
    return fit_sigma_clipped_limits(read_temperatures_by_type(spark, folder))
