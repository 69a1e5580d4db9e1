"""Test ML and statistical models against held-out data, NumPy results and synthetic patterns."""

import math
from datetime import timedelta
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelvinlake.learning.anomalies import compute_anomaly_scores, learned_anomaly_scores
from kelvinlake.learning.faults import (
    SYMPTOMS,
    compute_fault_scores,
    faulty_sensor_classifier,
    get_latest_findings,
)
from kelvinlake.learning.forecast import backtest, temperature_forecast
from kelvinlake.learning.profiles import cluster_profiles, device_profile_clusters
from kelvinlake.learning.warning import (
    get_current_risks,
    start_warnings,
    stream_alarm_early_warning,
    train_warning_model,
)
from kelvinlake.plain_sql import prepend_layer_definitions
from kelvinlake.plans.silver import flag_alerts
from kelvinlake.schemas import DEVICES, INSPECTIONS, READINGS
from kelvinlake.sources.dataset import read_table
from kelvinlake.streaming.control import finish
from kelvinlake.timeseries.agreement import compute_site_correlation
from kelvinlake.timeseries.shifts import find_level_segments, temperature_change_points
from tests.support import (
    NAN,
    assert_same_rows,
    at,
    make_message_body,
    run_duckdb_query,
    frame,
    collect_records,
    collect_sorted_tuples,
)

FINDINGS_SCHEMA = "device_id long, found_faulty boolean"
DEVICE_SCHEMA = "device_id long, st_id long, l_id long"


def rhythm(hour: int) -> float:
    return 3 * math.sin(math.tau * hour / 24)


def make_hourly_series(spark, signals: dict, n_hours: int = 96):
    """Build an hourly series from each device's signal function, with added Gaussian noise."""
    rng = Random(1)
    rows = [
        (device_id, at(hour), rng.gauss(signal(hour), 0.2))
        for device_id, signal in signals.items()
        for hour in range(n_hours)
    ]
    return frame(
        spark, "device_id long, hour_start timestamp, temperature double", rows
    )


def compute_auc(scores_df, score_col: str) -> float:
    """Return the ROC AUC for faulty versus healthy devices, counting ties as half."""
    scored = collect_sorted_tuples(scores_df, "found_faulty", score_col)
    faulty, healthy = (
        np.array([score for is_faulty, score in scored if is_faulty is label])
        for label in (True, False)
    )
    return (np.sign(faulty[:, None] - healthy).mean() + 1) / 2


def test_only_sustained_level_shifts_split_a_series(spark):
    signals = {
        1: rhythm,
        2: lambda hour: rhythm(hour) + 40 * (hour == 30) + 15 * (50 <= hour < 53),
        3: lambda hour: rhythm(hour) + 6 * (hour >= 40),
        4: lambda hour: rhythm(hour) - 8 * (30 <= hour < 66),
    }
    segments_df = find_level_segments(make_hourly_series(spark, signals))
    assert collect_sorted_tuples(
        segments_df, "device_id", "segment_start", "segment_end", "shift"
    ) == [
        (1, at(0), at(96), None),
        (2, at(0), at(96), None),
        (3, at(0), at(40), None),
        (3, at(40), at(96), pytest.approx(6, abs=0.5)),
        (4, at(0), at(30), None),
        (4, at(30), at(66), pytest.approx(-8, abs=0.5)),
        (4, at(66), at(96), pytest.approx(8, abs=0.5)),
    ]


def test_segmentation_ignores_linear_trend_but_detects_step(spark):
    signals = {
        1: lambda hour: 0.2 * hour,
        2: lambda hour: 0.2 * hour + 8 * (hour >= 50),
    }
    segments_df = find_level_segments(make_hourly_series(spark, signals))
    assert collect_sorted_tuples(segments_df, "device_id", "segment_start") == [
        (1, at(0)),
        (2, at(0)),
        (2, at(50)),
    ]


def test_segments_split_at_long_outages_and_clock_resets(spark):
    hourly_df = make_hourly_series(
        spark, {1: lambda hour: 9 * (hour >= 50), 2: rhythm, 3: rhythm}
    )
    hour = F.col("hour_start")
    reset_offset = timedelta(days=-9193)
    outage_end = F.when(F.col("device_id") == 1, at(59)).when(
        F.col("device_id") == 2, at(44)
    )
    reported_hour = F.when(
        (F.col("device_id") == 3) & (hour < at(30)), hour + reset_offset
    ).otherwise(hour)
    hourly_df = hourly_df.filter(~hour.between(at(40), outage_end).eqNullSafe(True))
    hourly_df = hourly_df.withColumn("hour_start", reported_hour)
    assert collect_sorted_tuples(
        find_level_segments(hourly_df),
        "device_id",
        "segment_start",
        "segment_end",
        "shift",
    ) == [
        (1, at(0), at(40), None),
        (1, at(60), at(96), None),
        (2, at(0), at(96), None),
        (3, at(0) + reset_offset, at(30) + reset_offset, None),
        (3, at(30), at(96), None),
    ]


def test_early_warnings_rank_and_are_calibrated_on_unseen_messages(spark, medium_fleet):
    outcomes_sql = """
        WITH hours AS (
            SELECT device_id, time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start,
                   count(*) AS n_readings, count(*) FILTER (is_alarm) > 0 AS alarmed
            FROM bus_silver WHERE event_time IS NOT NULL GROUP BY ALL)
        SELECT a.device_id, a.hour_start, a.n_readings, b.alarmed AS alarm_followed
        FROM hours a LEFT JOIN hours b
          ON a.device_id = b.device_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
        WHERE NOT a.alarmed
    """
    warnings_df = stream_alarm_early_warning(spark, medium_fleet)
    assert_same_rows(
        warnings_df.drop("risk"),
        run_duckdb_query(medium_fleet, prepend_layer_definitions(outcomes_sql)),
    )
    alarm_followed, risks = map(
        np.array,
        zip(*collect_sorted_tuples(warnings_df.dropna(), "alarm_followed", "risk")),
    )
    assert np.mean(risks[alarm_followed, None] > risks[~alarm_followed]) > 0.69
    assert 0.5 < risks.mean() / alarm_followed.mean() < 2


def test_hourly_risk_includes_late_readings_and_ignores_future_hours(
    spark, workspace, bus, registry, replayed
):
    history = [(at(hour), 1, (15.0, 15.0, 19.5, 25.0)[hour % 4]) for hour in range(200)]
    train_warning_model(
        workspace, flag_alerts(frame(spark, READINGS, history), registry.limits())
    )
    bus.send(
        make_message_body(at(1), 2, 15.0),
        make_message_body(at(1), 3, 15.0),
        make_message_body(at(5), 3, 15.0),
    )
    finish(start_warnings(workspace, bus.source, registry.limits()))
    ((baseline_risk,),) = set(
        collect_sorted_tuples(get_current_risks(workspace), "risk")
    )
    bus.send(
        make_message_body(at(1, 9), 2, 19.9),
        make_message_body(at(2), 3, 25.0),
        make_message_body(at(5, 9), 3, NAN),
    )
    replayed(start_warnings, workspace, bus.source, registry.limits())
    near_limit_row, pre_alarm_row = collect_sorted_tuples(get_current_risks(workspace))
    assert (
        near_limit_row[:4] == (2, at(1), 2, None) and near_limit_row[4] > baseline_risk
    )
    assert pre_alarm_row == (3, at(1), 1, True, baseline_risk)


def test_segments_cover_every_hour_of_every_device_once(spark, awkward_fleet):
    segments_df = temperature_change_points(spark, awkward_fleet)
    coverage_df = segments_df.groupBy("device_id").agg(F.sum("n_hours").alias("hours"))
    expected_sql = prepend_layer_definitions(
        "SELECT device_id, count(*) AS hours FROM hourly GROUP BY device_id"
    )
    assert_same_rows(coverage_df, run_duckdb_query(awkward_fleet, expected_sql))


def test_misplaced_sensor_has_low_site_correlation(spark):
    signals = {
        1: rhythm,
        2: lambda hour: 80 + 5 * rhythm(hour),
        3: lambda hour: -18 + rhythm(hour),
        4: lambda hour: rhythm(hour + 6),
        5: rhythm,
    }
    hourly_df = make_hourly_series(spark, signals)
    devices_df = frame(
        spark,
        DEVICES,
        [(device_id, None, 1 if device_id < 5 else 2) for device_id in signals],
    )
    correlations = dict(
        collect_sorted_tuples(
            compute_site_correlation(hourly_df, devices_df), "device_id", "correlation"
        )
    )
    series = np.array([row[2] for row in collect_sorted_tuples(hourly_df)]).reshape(
        5, -1
    )[:4]
    centered = series - np.median(series, axis=1, keepdims=True)
    normalized = centered / np.median(abs(centered), axis=1, keepdims=True)
    expected = [
        np.corrcoef(device_series, normalized.sum(axis=0) - device_series)[0, 1]
        for device_series in normalized
    ]
    assert correlations == pytest.approx(dict(enumerate(expected, start=1)))
    assert abs(correlations[4]) < 0.1 < 0.8 < correlations[1]


def test_forecast_beats_baseline_on_held_out_day(spark, medium_fleet):
    rows = collect_records(temperature_forecast(spark, medium_fleet))
    forecast_mae = np.mean([abs(row.forecast_temp - row.actual_temp) for row in rows])
    assert forecast_mae <= 0.9 * np.mean(
        [abs(row.baseline_temp - row.actual_temp) for row in rows]
    )


def test_held_out_day_does_not_leak_into_forecast(spark):
    def run_backtest(holdout_offset: float) -> list[tuple]:
        signals = dict.fromkeys(
            range(5), lambda hour: rhythm(hour) + holdout_offset * (hour >= 72)
        )
        return collect_sorted_tuples(
            backtest(make_hourly_series(spark, signals)),
            "device_id",
            "hour_start",
            "forecast_temp",
        )

    reference_forecast = run_backtest(0)
    assert run_backtest(50) == reference_forecast
    assert [row[2] for row in reference_forecast] == pytest.approx(
        [*map(rhythm, range(24))] * 5, abs=0.6
    )


def test_devices_with_two_days_of_history_get_a_finite_forecast(spark, awkward_fleet):
    expected_sql = """
        WITH split AS (
            SELECT *, hour_start > max(hour_start) OVER () - INTERVAL 1 DAY AS held_out FROM hourly
        )
        SELECT device_id, hour_start, temperature AS actual_temp, baseline_temp
        FROM split JOIN (SELECT device_id, median(temperature) AS baseline_temp FROM split
                         WHERE NOT held_out GROUP BY ALL HAVING count(*) >= 48) USING (device_id)
        WHERE held_out
    """
    forecast_df = temperature_forecast(spark, awkward_fleet).filter(
        F.abs("forecast_temp") < math.inf
    )
    forecast_df = forecast_df.drop("forecast_temp")
    assert_same_rows(
        forecast_df,
        run_duckdb_query(awkward_fleet, prepend_layer_definitions(expected_sql)),
    )


@pytest.mark.parametrize("fleet", ["medium_fleet", "awkward_fleet"])
def test_devices_are_assigned_to_nearest_centroid(spark, request, fleet):
    medians_sql = """
        SELECT device_id, list(value ORDER BY hour) AS values
        FROM (SELECT device_id, hour(event_time) AS hour, median(temperature) AS value
              FROM usable GROUP BY ALL)
        GROUP BY ALL HAVING count(*) = 24 AND min(value) < max(value)
    """
    input_dir = request.getfixturevalue(fleet)
    expected = (
        run_duckdb_query(input_dir, prepend_layer_definitions(medians_sql))
        .sort_by("device_id")
        .to_pydict()
    )
    medians = np.array(expected["values"])
    profiles = (medians - medians.mean(axis=1, keepdims=True)) / medians.std(
        axis=1, keepdims=True
    )
    assignments = collect_sorted_tuples(device_profile_clusters(spark, input_dir))
    device_ids, daily_ranges, cluster_ids, distances = map(np.array, zip(*assignments))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert list(device_ids) == expected["device_id"]
    assert daily_ranges == pytest.approx(np.ptp(medians, axis=1))
    assert distances == pytest.approx(centroid_distances.min(axis=1), abs=1e-9)
    assert (distances**2).sum() <= 0.75 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_cluster_count_matches_distinct_profile_count(spark, shapes):
    coordinates = [0.0] * 50 + [9.0, 9.001, 9.002][: shapes - 1]
    rows = [
        (device_id, 1.0, [coordinate, 1.0])
        for device_id, coordinate in enumerate(coordinates)
    ]
    profiles_df = frame(
        spark, "device_id long, daily_swing double, profile array<double>", rows
    )
    assert (
        len(set(collect_sorted_tuples(cluster_profiles(profiles_df), "cluster_id")))
        == shapes
    )


def test_fault_classifier_meets_out_of_sample_auc_threshold(spark, medium_fleet):
    assert (
        compute_auc(faulty_sensor_classifier(spark, medium_fleet), "fault_score")
        >= 0.75
    )


def test_every_registered_device_gets_a_fault_score(spark, awkward_fleet):
    scores = collect_sorted_tuples(
        faulty_sensor_classifier(spark, awkward_fleet), "device_id", "fault_score"
    )
    devices = run_duckdb_query(awkward_fleet, "SELECT device_id FROM devices")
    assert [
        (device_id,) for device_id, score in scores if 0 <= score <= 1
    ] == collect_sorted_tuples(devices)


def test_device_label_affects_other_scores_but_not_its_own(spark):
    rng = Random(2)
    schema = ", ".join(["device_id long", *(f"{name} double" for name in SYMPTOMS)])
    rows = [
        (device_id, *(rng.expovariate(1) ** 3 for _ in SYMPTOMS))
        for device_id in range(40)
    ]

    def score_devices(first_is_faulty: bool) -> list[float]:
        findings = [(0, first_is_faulty), *((row[0], row[1] > 1) for row in rows[1:])]
        scores_df = compute_fault_scores(
            frame(spark, schema, rows), frame(spark, FINDINGS_SCHEMA, findings)
        )
        return [score for _, _, score in collect_sorted_tuples(scores_df)]

    scores_if_faulty = score_devices(True)
    scores_if_healthy = score_devices(False)
    assert scores_if_faulty[0] == pytest.approx(scores_if_healthy[0])
    assert scores_if_faulty != pytest.approx(scores_if_healthy)


def test_findings_use_latest_conclusive_inspection(spark):
    rows = [
        (9, 1, at(1), False),
        (2, 1, at(2), False),
        (3, 1, at(2), True),
        (4, 1, at(3), None),
    ]
    inspections_df = frame(spark, INSPECTIONS, [*rows, (5, 2, at(1), None)])
    assert collect_sorted_tuples(get_latest_findings(inspections_df)) == [(1, True)]


def test_flags_only_deviations_unexplained_by_sensor_type_or_site(spark):
    def site_signal(hour: int) -> float:
        return rhythm(hour) + 3 * (60 <= hour < 70)

    signals = dict.fromkeys(range(20), site_signal) | dict.fromkeys(
        range(20, 40), lambda h: -rhythm(h)
    )
    signals[0] = lambda hour: site_signal(hour) + 6 * (hour == 18)
    signals[1] = lambda hour: site_signal(hour) + 20
    device_rows = [(device_id, 1, device_id // 20) for device_id in signals]
    devices_df = frame(spark, DEVICE_SCHEMA, device_rows)
    readings_df = make_hourly_series(spark, signals).withColumnRenamed(
        "hour_start", "event_time"
    )
    anomalies_df = compute_anomaly_scores(readings_df, devices_df).filter("is_anomaly")
    persistent_anomalies = [(1, at(hour)) for hour in range(96)]
    assert collect_sorted_tuples(anomalies_df, "device_id", "hour_start") == [
        (0, at(18)),
        *persistent_anomalies,
    ]


def test_reports_symptoms_for_defects_that_do_not_shift_the_median(spark):
    rng = Random(8)
    hourly_readings = {
        (d, h): [rng.gauss(15, 1) for _ in range(6)]
        for d in range(8)
        for h in range(48)
    }
    hourly_readings[1, 10][0] = 60.0
    hourly_readings[2, 20] = [15.0] * 6
    hourly_readings[3, 30] = [NAN] * 6
    hourly_readings[4, 40][0] = -999.0
    rows = [
        (at(hour, 10 * n), device_id, value)
        for (device_id, hour), values in hourly_readings.items()
        for n, value in enumerate(values)
    ]
    devices_df = frame(
        spark, DEVICE_SCHEMA, [(device_id, 1, 1) for device_id in range(8)]
    )
    anomalies_df = compute_anomaly_scores(
        frame(spark, READINGS, rows), devices_df
    ).filter("is_anomaly")
    assert collect_sorted_tuples(
        anomalies_df, "device_id", "hour_start", "symptom"
    ) == [
        (1, at(10), "spread"),
        (2, at(20), "frozen"),
        (3, at(30), "invalid"),
        (4, at(40), "invalid"),
    ]


def test_unsupervised_anomaly_scores_predict_inspection_findings(spark, medium_fleet):
    scores_df = (
        learned_anomaly_scores(spark, medium_fleet)
        .groupBy("device_id")
        .avg("anomaly_score")
    )
    findings_df = get_latest_findings(read_table(spark, medium_fleet, "inspections"))
    assert (
        compute_auc(scores_df.join(findings_df, "device_id"), "avg(anomaly_score)")
        >= 0.75
    )


def test_every_monitored_hour_gets_a_finite_anomaly_score(spark, awkward_fleet):
    scores_df = learned_anomaly_scores(spark, awkward_fleet).filter(
        F.col("anomaly_score") < math.inf
    )
    expected_sql = prepend_layer_definitions(
        "SELECT DISTINCT device_id, date_trunc('hour', event_time) AS hour_start FROM silver "
        "WHERE event_time IS NOT NULL"
    )
    assert_same_rows(
        scores_df.select("device_id", "hour_start"),
        run_duckdb_query(awkward_fleet, expected_sql),
    )
