"""Temperature compliance: excursions and time in range per sensor."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import DAY, HOUR, SECOND, floor_to, to_micros, utc_date
from kelvinlake.functions.temperature import is_above_max_temp, is_below_min_temp
from kelvinlake.operators.series import deduplicate_by_max, find_runs, with_slices
from kelvinlake.operators.skew import lookup_join
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import LIMIT_COLUMNS, Registry
from kelvinlake.timeseries.points import to_lagged_points, filter_valid_readings

_LOW, _IN_RANGE, _HIGH = -1, 0, 1


def find_excursions(readings_df: DataFrame, sensors_df: DataFrame) -> DataFrame:
    """Find runs of points above or below the accepted range, with their peak and recovery time.

    ``recovered_at`` is null if the excursion is ongoing or jumps straight past the opposite limit.
    """
    side = F.col("side")
    sliced_df = _with_limits(
        with_slices(filter_valid_readings(readings_df), ["device_id"], "event_time"),
        sensors_df,
    )
    classified_df = _with_range_side(
        deduplicate_by_max(sliced_df, ["device_id"], "temperature", readings_df.count())
    )
    classified_df = classified_df.withColumn("peak", side * F.col("temperature"))
    excursions_df = find_runs(
        classified_df,
        ["device_id"],
        ["event_time"],
        "side",
        {"peak": F.max},
        side != _IN_RANGE,
    )
    return excursions_df.select(
        "device_id",
        "start_time",
        "end_time",
        F.when(side == _HIGH, "high").otherwise("low").alias("side"),
        F.col("length").alias("n_points"),
        (side * F.col("peak")).alias("peak_temp"),
        F.when(F.col("next_state") == _IN_RANGE, F.col("next_time")).alias(
            "recovered_at"
        ),
    )


def compute_time_in_range(
    readings_df: DataFrame, sensors_df: DataFrame, fill_limit: timedelta = HOUR
) -> DataFrame:
    """Compute the seconds spent within, above and below the range per device and date.

    Each point's state is forward-filled until the next point, for at most ``fill_limit``.
    """
    start_micros = F.unix_micros("previous_time")
    intervals_df = (
        to_lagged_points(readings_df)
        .filter(F.isnotnull("previous_time"))
        .select(
            "device_id",
            F.col("previous_temp").alias("temperature"),
            start_micros.alias("since"),
            F.least(
                F.unix_micros("event_time"), start_micros + to_micros(fill_limit)
            ).alias("until"),
        )
    )
    day_micros = to_micros(DAY)
    day_starts = F.sequence(
        floor_to(F.col("since"), day_micros), F.col("until") - 1, F.lit(day_micros)
    )
    overlap_micros = F.least("until", F.col("midnight") + day_micros) - F.greatest(
        "since", "midnight"
    )

    def sum_seconds(side: int) -> Column:
        return F.sum(
            F.when(F.col("side") == side, overlap_micros).otherwise(0)
        ) / to_micros(SECOND)

    return (
        _with_range_side(_with_limits(intervals_df, sensors_df))
        .withColumn("midnight", F.explode(day_starts))
        .groupBy(
            "device_id", utc_date(F.timestamp_micros("midnight")).alias("event_date")
        )
        .agg(
            sum_seconds(_IN_RANGE).alias("seconds_in_range"),
            sum_seconds(_HIGH).alias("seconds_high"),
            sum_seconds(_LOW).alias("seconds_low"),
        )
    )


def _with_limits(df: DataFrame, sensors_df: DataFrame) -> DataFrame:
    return lookup_join(
        df, sensors_df.select("device_id", *LIMIT_COLUMNS), ["device_id"]
    )


def _with_range_side(df: DataFrame) -> DataFrame:
    """Add ``side``. High takes precedence if swapped limits make a value violate both."""
    side = (
        F.when(is_above_max_temp(), _HIGH)
        .when(is_below_min_temp(), _LOW)
        .otherwise(_IN_RANGE)
    )
    return df.withColumn("side", side).drop(*LIMIT_COLUMNS)


def temperature_excursions(spark: SparkSession, folder: str) -> DataFrame:
    """Find historical excursions for every device with a known sensor type."""
    sensors_df = Registry.load(spark, folder).sensors()
    return find_excursions(read_table(spark, folder, "readings"), sensors_df)


def daily_time_in_range(spark: SparkSession, folder: str) -> DataFrame:
    """Build the historical daily compliance report for every device with a known sensor type."""
    sensors_df = Registry.load(spark, folder).sensors()
    return compute_time_in_range(read_table(spark, folder, "readings"), sensors_df)
