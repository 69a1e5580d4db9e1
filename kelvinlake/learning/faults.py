"""Faulty sensor classification, using reading patterns as features and inspections as labels."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import DAY, HOUR, period_number
from kelvinlake.functions.statistics import MIN_SIGMA, clip
from kelvinlake.functions.temperature import is_above_max_temp, is_below_min_temp
from kelvinlake.learning.hours import aggregate_device_hours
from kelvinlake.learning.linear import fit_monotonic_logistic
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import LIMIT_COLUMNS, Registry
from kelvinlake.storage.merge import get_latest_rows

# Minimum meaningful difference between two sensors for each symptom metric.
SYMPTOMS = {
    "invalid": 0.002,
    "out_of_range": 0.02,
    "offset": 0.1,
    "drift": 0.02,
    "frozen": 0.01,
    "spiking": 0.01,
    "skipping": 0.01,
}
_FEATURES = (*SYMPTOMS, "worst")


def compute_symptom_metrics(readings: DataFrame, registry: Registry) -> DataFrame:
    """Compute the symptom metrics for every registered device, with nulls where data is missing.

    ``invalid`` and ``frozen`` are fractions of readings; ``out_of_range`` and ``spiking`` are
    fractions of hours. ``skipping`` is the mean fraction of expected readings missing per hour.
    ``offset`` from the type's baseline and daily ``drift`` are scaled by the type's typical spread.
    """
    device_hours = materialize(aggregate_device_hours(readings))
    baselines = _compute_baselines(device_hours, registry)
    scaled_deviation = clip(
        (F.col("temperature") - F.col("level")) / F.col("type_spread"), 4.0
    )
    offset = F.abs(F.col("level") - F.col("type_level")) / F.col("type_spread")
    is_plausible_time = F.abs(_days_since_epoch() - F.col("middle_day")) <= 2 * F.col(
        "day_spread"
    )
    metrics = (
        device_hours.join(baselines, "device_id")
        .groupBy("device_id")
        .agg(
            (F.sum("n_invalid") / F.sum("n_readings")).alias("invalid"),
            _fraction_where(is_above_max_temp() | is_below_min_temp()).alias(
                "out_of_range"
            ),
            F.max(offset).alias("offset"),
            F.abs(
                F.regr_slope(
                    scaled_deviation, F.when(is_plausible_time, _days_since_epoch())
                )
            ).alias("drift"),
            (F.sum("n_frozen") / F.sum("n_readings")).alias("frozen"),
            _fraction_where(F.col("spread") > 3 * F.col("type_spread")).alias(
                "spiking"
            ),
            F.avg(F.greatest(1 - F.col("n_readings") / F.col("pace"), F.lit(0))).alias(
                "skipping"
            ),
        )
    )
    return registry.devices.select("device_id").join(metrics, "device_id", "left")


def _compute_baselines(device_hours: DataFrame, registry: Registry) -> DataFrame:
    """Compute per-device and per-type baselines. A device without a type uses its own spread."""
    temp_quartiles, day_quartiles = (
        F.percentile(column, [0.25, 0.5, 0.75])
        for column in ("temperature", _days_since_epoch())
    )
    device_baselines = materialize(
        device_hours.groupBy("device_id")
        .agg(
            temp_quartiles[1].alias("level"),
            F.greatest(temp_quartiles[2] - temp_quartiles[0], F.lit(MIN_SIGMA)).alias(
                "own_spread"
            ),
            day_quartiles[1].alias("middle_day"),
            (day_quartiles[2] - day_quartiles[0]).alias("day_spread"),
            F.percentile("n_readings", 0.8).alias("pace"),
        )
        .join(
            registry.devices.select("device_id", F.col("s_st_id").alias("st_id")),
            "device_id",
        )
    )
    type_baselines = device_baselines.groupBy("st_id").agg(
        F.percentile_approx("level", 0.5).alias("type_level"),
        F.percentile_approx("own_spread", 0.5).alias("type_spread"),
    )
    type_baselines = materialize(
        type_baselines.join(
            registry.sensor_types.select("st_id", *LIMIT_COLUMNS), "st_id", "left"
        )
    )
    joined_df = lookup_join(device_baselines, type_baselines, ["st_id"], "left")
    return joined_df.withColumn("type_spread", F.coalesce("type_spread", "own_spread"))


def _days_since_epoch() -> Column:
    return period_number("hour_start", HOUR) * (HOUR / DAY)


def _fraction_where(condition: Column) -> Column:
    return F.count_if(condition) / F.count("*")


def get_latest_findings(inspections: DataFrame) -> DataFrame:
    """Return the latest non-null ``found_faulty`` label for each device."""
    labelled_df = inspections.filter(F.isnotnull("found_faulty"))
    latest_df = get_latest_rows(
        labelled_df, ["device_id"], ["inspected_at", "inspection_id"]
    )
    return latest_df.select("device_id", "found_faulty")


def compute_fault_scores(
    metrics: DataFrame, labels: DataFrame, n_folds: int = 4
) -> DataFrame:
    """Return each device's label, if any, and a 0 to 1 ``fault_score`` predicted from ``metrics``.

    Scores are out-of-fold predictions: each fold is scored by a model trained on the other folds.
    A device's own label never leaks into its score, so it can be used for evaluation.
    """
    fold = F.pmod(F.xxhash64("device_id"), n_folds)
    features_df = _with_outlier_features(
        materialize(metrics.join(labels, "device_id", "left"))
    )
    labelled_df = materialize(
        features_df.filter(F.isnotnull("found_faulty")).withColumn("fold", fold)
    )
    class_counts = labelled_df.groupBy("fold", "found_faulty").count().collect()

    def fit_fold(held_out_fold: int) -> Column:
        n_faulty, n_healthy = (
            sum(
                n
                for fold_id, label, n in class_counts
                if fold_id != held_out_fold and label == target_label
            )
            for target_label in (True, False)
        )
        if not n_faulty or not n_healthy:
            return F.col("worst") / (1 + F.col("worst"))
        class_weight = F.when(F.col("found_faulty"), n_healthy / n_faulty).otherwise(
            1.0
        )
        train_df = labelled_df.filter(F.col("fold") != held_out_fold)
        return fit_monotonic_logistic(train_df, _FEATURES, "found_faulty", class_weight)

    with ThreadPoolExecutor(n_folds) as pool:
        fold_scores = pool.map(
            inheritable_thread_target(metrics.sparkSession)(fit_fold), range(n_folds)
        )
    score = F.coalesce(
        *(F.when(fold == fold_id, score) for fold_id, score in enumerate(fold_scores))
    )
    return features_df.select("device_id", "found_faulty", score.alias("fault_score"))


def _with_outlier_features(metrics: DataFrame) -> DataFrame:
    """Replace each symptom metric with its log-scaled excess over the fleet's upper fence, or 0."""
    features = {}
    for (name, min_scale), quartiles in zip(
        SYMPTOMS.items(), metrics.approxQuantile(list(SYMPTOMS), [0.25, 0.75], 0.0001)
    ):
        q1, q3 = quartiles or (0.0, 0.0)
        excess = clip((F.col(name) - q3) / max(q3 - q1, min_scale) - 1, 1000.0)
        features[name] = F.log1p(F.greatest(excess, F.lit(0.0)))
    return metrics.withColumns(features).withColumn("worst", F.greatest(*SYMPTOMS))


def faulty_sensor_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict a fault score for every registered device from past readings and inspections."""
    metrics = compute_symptom_metrics(
        read_table(spark, folder, "readings"), Registry.load(spark, folder)
    )
    return compute_fault_scores(
        metrics, get_latest_findings(read_table(spark, folder, "inspections"))
    )
