"""Change point detection: segment each sensor's series at sustained level shifts.

All steps are window functions over a device's hourly medians. They share one shuffle, and each
device has at most 24 rows per day regardless of its message volume.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from kelvinlake.functions.clock import HOUR, period_number, add_duration, utc_hour
from kelvinlake.functions.statistics import median_of_sorted, robust_sigma
from kelvinlake.operators.skew import partitioned
from kelvinlake.sources.dataset import read_table
from kelvinlake.timeseries.points import compute_hourly_medians


def find_level_segments(
    hourly_df: DataFrame,
    window_hours: int = 12,
    incident_hours: int = 8,
    min_shift: float = 2.0,
    noise_multiplier: float = 3.0,
    outage_hours: int = 12,
    n_rows: int | None = None,
) -> DataFrame:
    """Return one row per device and constant-level segment, with its ``shift`` from the prior one.

    Daily seasonality is removed, and a rolling median smooths out incidents of up to
    ``incident_hours``. A candidate change point is a local peak in the difference between the means
    of the ``window_hours`` before and after it. That difference must be at least ``min_shift``
    degrees and ``noise_multiplier`` times the hourly noise, and the trend on both sides must
    explain less than half of it. A candidate is confirmed if the medians of its two adjacent
    segments also differ by at least ``min_shift``.

    A gap longer than ``outage_hours``, e.g. after a clock reset, always ends a segment. Levels are
    not compared across such a gap, so the next segment has a null ``shift``.

    The task count is derived from ``n_rows``. Pass an upper bound to avoid counting the input.
    """
    hourly_df = partitioned(
        hourly_df, ["device_id"], hourly_df.count() if n_rows is None else n_rows
    )
    smoothed_df = _with_rolling_median(
        _remove_daily_seasonality(_sessionize_by_outage(hourly_df, outage_hours)),
        incident_hours,
    )
    threshold = F.greatest(F.lit(min_shift), noise_multiplier * F.col("noise"))
    candidates_df = _with_change_points(smoothed_df, window_hours, threshold)
    level = F.col("level_temp")
    return (
        _with_confirmed_change_points(candidates_df, min_shift)
        .groupBy("device_id", "spell", "segment_no")
        .agg(
            F.min("hour_start").alias("segment_start"),
            add_duration(F.max("hour_start"), HOUR).alias("segment_end"),
            F.count("*").alias("n_hours"),
            F.median("steady").alias("level_temp"),
        )
        .withColumn(
            "shift",
            level - F.lag(level).over(_device_window("spell").orderBy("segment_no")),
        )
        .drop("spell")
    )


def _sessionize_by_outage(hourly_df: DataFrame, outage_hours: int) -> DataFrame:
    """Add the ``hour`` index and ``spell``, a session ID that increments after each long outage."""
    is_new_session = (
        F.col("hour") - F.lag("hour").over(_device_window().orderBy("hour"))
        > outage_hours + 1
    )
    return (
        hourly_df.withColumn("hour", period_number("hour_start", HOUR))
        .withColumn("resumes", is_new_session)
        .withColumn(
            "spell", F.count_if("resumes").over(_device_window().orderBy("hour"))
        )
    )


def _remove_daily_seasonality(hourly_df: DataFrame) -> DataFrame:
    """Add ``steady``: the temperature minus the seasonal component for that hour of the day.

    The series is detrended with a centered daily median so level shifts don't count as seasonality.
    """
    seasonal_component = F.median("swing").over(_device_window(utc_hour("hour_start")))
    return (
        hourly_df.withColumn("day", _sorted_window_values("temperature", 12))
        .withColumn("swing", F.col("temperature") - median_of_sorted("day"))
        .withColumn("steady", F.col("temperature") - seasonal_component)
    )


def _with_rolling_median(series_df: DataFrame, radius_hours: int) -> DataFrame:
    """Add ``smooth``, the rolling median, and ``noise``, the device's hour-to-hour noise level."""
    abs_diff = F.abs(F.col("steady") - F.lag("steady").over(_ordered_session_window()))
    noise = robust_sigma(F.median("wobble").over(_device_window())) / 2**0.5
    return series_df.withColumns(
        {"nearby": _sorted_window_values("steady", radius_hours), "wobble": abs_diff}
    ).withColumns({"smooth": median_of_sorted("nearby"), "noise": noise})


def _with_change_points(
    series_df: DataFrame, window_hours: int, threshold: Column
) -> DataFrame:
    """Add ``cut``, flagging local peaks in the before/after mean shift that reach ``threshold``."""
    before_window = _ordered_session_window().rangeBetween(-window_hours, -1)
    after_window = _ordered_session_window().rangeBetween(0, window_hours - 1)
    session_window = _device_window("spell")
    hour = F.col("hour")
    windows_in_bounds = hour.between(
        F.min(hour).over(session_window) + window_hours,
        F.max(hour).over(session_window) - window_hours + 1,
    )
    has_enough_values = (
        2 * F.least(F.count("*").over(before_window), F.count("*").over(after_window))
        >= window_hours
    )

    def mean_diff(column: str) -> Column:
        return F.avg(column).over(after_window) - F.avg(column).over(before_window)

    slope = F.regr_slope("smooth", "hour")
    trend = (
        (slope.over(before_window) + slope.over(after_window)) / 2 * mean_diff("hour")
    )
    step = F.when(windows_in_bounds & has_enough_values, mean_diff("smooth")).otherwise(
        0.0
    )
    abs_step = F.abs("step")
    is_peak = (abs_step > F.max(abs_step).over(before_window)) & (
        abs_step >= F.max(abs_step).over(after_window)
    )
    is_sudden = F.try_divide("trend", "step") < 0.5
    steps_df = series_df.withColumns({"step": step, "trend": trend})
    return steps_df.withColumn("cut", is_peak & is_sudden & (abs_step >= threshold))


def _with_confirmed_change_points(series_df: DataFrame, min_shift: float) -> DataFrame:
    """Add ``segment_no``, counting only change points with a shift of at least ``min_shift``."""
    segment_no = (
        F.count_if("cut").over(_device_window().orderBy("hour")) + F.col("spell") + 1
    ).cast("int")
    shift = F.abs(F.col("level") - F.lag("level").over(_ordered_session_window()))
    return (
        series_df.withColumn("segment_no", segment_no)
        .withColumn("level", F.median("steady").over(_device_window("segment_no")))
        .withColumn("cut", F.col("cut") & (shift >= min_shift))
        .withColumn("segment_no", segment_no)
    )


def _device_window(*extra_keys: Column | str) -> WindowSpec:
    return Window.partitionBy("device_id", *extra_keys)


def _ordered_session_window() -> WindowSpec:
    return _device_window("spell").orderBy("hour")


def _sorted_window_values(column: str, radius_hours: int) -> Column:
    return F.sort_array(
        F.collect_list(column).over(
            _ordered_session_window().rangeBetween(-radius_hours, radius_hours)
        )
    )


def temperature_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Split each sensor's historical readings into constant-level segments."""
    readings_df = read_table(spark, folder, "readings")
    return find_level_segments(
        compute_hourly_medians(readings_df), n_rows=readings_df.count()
    )
