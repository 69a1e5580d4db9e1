"""Anomaly scoring per device-hour, based on sensor type, location and neighbouring devices.

The model is unsupervised and assumes most of the fleet is healthy most of the time. A device's own
baseline is deliberately not a feature, so a sensor that has always read too high is also flagged.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import utc_hour
from kelvinlake.functions.statistics import clip, robust_sigma
from kelvinlake.learning.hours import aggregate_device_hours
from kelvinlake.learning.linear import fit_ridge
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry

_FEATURES = ("site_rhythm", "neighbours_now")
_MAX_SIGMAS = 3.0


def compute_anomaly_scores(
    readings: DataFrame, fleet: DataFrame, threshold: float = 5.0
) -> DataFrame:
    """Return the median and expected temperature and ``anomaly_score`` per monitored device-hour.

    The score, in standard deviations, comes from the highest-scoring ``symptom``: an unexpected
    ``level``, a wide ``spread``, or ``frozen`` or ``invalid`` readings. Baselines are estimated per
    sensor type. ``is_anomaly`` flags scores above ``threshold``, which always includes hours with
    a physically impossible value.
    """
    device_keys = fleet.select("device_id", "st_id", "l_id")
    device_hours = _with_expected_temp(
        materialize(aggregate_device_hours(readings).join(device_keys, "device_id"))
    )
    abs_error = F.abs(F.col("temperature") - F.col("expected_temp"))
    type_stats = device_hours.groupBy("st_id").agg(
        robust_sigma(F.percentile_approx(abs_error, 0.5)).alias("usual_error"),
        robust_sigma(F.percentile_approx("spread", 0.5)).alias("usual_spread"),
        ((F.sum("n_frozen") + 1) / (F.sum("n_readings") + 2)).alias("repeat_chance"),
    )
    scores = {
        "level": abs_error / F.col("usual_error"),
        "spread": F.col("spread") / F.col("usual_spread"),
        # The z-score at which exp(-z^2 / 2) equals the probability of this many repeated values.
        "frozen": F.sqrt(2 * F.col("n_frozen") * -F.log("repeat_chance")),
        "invalid": F.when(F.col("n_invalid") > 0, threshold + F.sqrt("n_invalid")),
    }
    max_score = F.greatest(*scores.values())
    symptom = F.coalesce(
        *(F.when(score == max_score, name) for name, score in scores.items())
    )
    return lookup_join(device_hours, materialize(type_stats), ["st_id"]).select(
        "device_id",
        "hour_start",
        "st_id",
        "l_id",
        "temperature",
        "expected_temp",
        max_score.alias("anomaly_score"),
        symptom.alias("symptom"),
        (max_score > threshold).alias("is_anomaly"),
    )


def _with_expected_temp(device_hours: DataFrame) -> DataFrame:
    """Add ``expected_temp``: the type's baseline plus an offset predicted from site features."""
    features_df = materialize(_with_site_features(_with_type_baselines(device_hours)))
    predicted_z_score = fit_ridge(
        features_df.dropna(subset="movement"), _FEATURES, "movement"
    )
    expected_temp = F.col("type_level") + F.col("type_sigma") * predicted_z_score
    return features_df.withColumn("expected_temp", expected_temp)


def _with_type_baselines(device_hours: DataFrame) -> DataFrame:
    """Add per-type baselines and the z-score ``movement``, clipped to limit outlier influence."""
    quartiles = F.percentile_approx("temperature", [0.25, 0.5, 0.75])
    type_baselines = device_hours.groupBy("st_id").agg(
        quartiles[1].alias("type_level"),
        robust_sigma((quartiles[2] - quartiles[0]) / 2).alias("type_sigma"),
    )
    z_score = (F.col("temperature") - F.col("type_level")) / F.col("type_sigma")
    return lookup_join(device_hours, materialize(type_baselines), ["st_id"]).withColumn(
        "movement", clip(z_score, _MAX_SIGMAS)
    )


def _with_site_features(device_hours: DataFrame) -> DataFrame:
    """Add the site's mean z-score at this hour on other days, and neighbours' offset from it."""

    def smoothed_mean(total: Column, count: Column) -> Column:
        return total / (count + 1)

    site_hour_keys = ["l_id", "hour_start"]
    hour_of_day_window = Window.partitionBy("l_id", utc_hour("hour_start"))
    z_score = F.zeroifnull("movement")
    total = F.col("total")
    count = F.col("count")
    other_day_sums = (
        F.sum(column).over(hour_of_day_window) - column for column in (total, count)
    )
    site_stats = (
        device_hours.groupBy(site_hour_keys)
        .agg(F.sum(z_score).alias("total"), F.count("movement").alias("count"))
        .withColumn("site_rhythm", smoothed_mean(*other_day_sums))
    )
    n_neighbours = count - F.isnotnull("movement").cast("int")
    neighbour_offset = smoothed_mean(
        total - z_score - n_neighbours * F.col("site_rhythm"), n_neighbours
    )
    joined_df = lookup_join(device_hours, materialize(site_stats), site_hour_keys)
    return joined_df.withColumn("neighbours_now", neighbour_offset)


def learned_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hourly anomaly scores for each monitored device from historical readings."""
    readings = read_table(spark, folder, "readings")
    return compute_anomaly_scores(readings, Registry.load(spark, folder).fleet())
