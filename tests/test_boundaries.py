"""Hand-computed boundary tests covering both sides of each report's thresholds."""

from datetime import date

import pytest
from pytest import approx

from kelvinlake.jobs import JOBS
from tests.support import (
    INF,
    NAN,
    at,
    make_message_body,
    make_message_row,
    collect_sorted_tuples,
    write_input_tables,
)

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
MICROSECOND = 0.000001
HOT, FINE, COLD = 25.0, 15.0, 5.0
# Devices 1 to 11 are at site 1 and device 12 is at site 2. All have limits of 10 to 20 degrees.
REGISTRY = {
    "devices": [(device, 1, 1 + device // 12) for device in range(1, 13)],
    "sensor_types": [(1, "probe", "Acme", 10.0, 20.0)],
    "locations": [(1, "North", "Leeds", 53.8, -1.5), (2, "South", "Leeds", 51.4, -2.4)],
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns sorted rows. Tables passed to it override ``REGISTRY``."""

    def run_job(job_name: str, **tables) -> list[tuple]:
        return collect_sorted_tuples(
            JOBS[job_name](spark, write_input_tables(tmp_path, **REGISTRY | tables))
        )

    return run_job


def series(*points: tuple[float, float], device: int = 1) -> list[tuple]:
    """Build readings for one device from ``(minute, temperature)`` pairs."""
    return [(at(minutes=minute), device, temperature) for minute, temperature in points]


def sent(*readings: tuple) -> list[tuple]:
    """Build bus messages from ``(event_time, device_id, temperature[, enqueued])`` tuples."""
    return [
        make_message_row(n, make_message_body(*reading[:3]), *reading[3:])
        for n, reading in enumerate(readings)
    ]


def test_alarm_rollup_splits_at_midnight_and_counts_distinct_devices(run):
    readings = [
        (at(1), 1, HOT),
        (at(2), 1, COLD),
        (at(24, 0, -MICROSECOND), 12, NAN),
        (at(24), 1, 20.0),
    ]
    assert run("alarm_rollup", readings=[*readings, (None, 1, HOT)]) == [
        (MONDAY, "city", "Leeds", None, 3, 2, 1, 3, 2),
        (MONDAY, "fleet", None, None, 3, 2, 1, 3, 2),
        (MONDAY, "site", "Leeds", 1, 2, 1, 1, 2, 1),
        (MONDAY, "site", "Leeds", 2, 1, 1, 0, 1, 1),
        (TUESDAY, "city", "Leeds", None, 1, 0, 0, 0, 0),
        (TUESDAY, "fleet", None, None, 1, 0, 0, 0, 0),
        (TUESDAY, "site", "Leeds", 1, 1, 0, 0, 0, 0),
    ]


def test_plant_map_counts_untyped_devices_but_excludes_their_readings(run):
    readings = [(None, 1, HOT), (at(), 1, 10.0), (at(), 2, HOT)]
    assert run(
        "plant_map_status", readings=readings, devices=[(1, 1, 1), (2, None, 1)]
    ) == [
        (1, "North", 53.8, -1.5, 2, 2, 1),
        (2, "South", 51.4, -2.4, 0, 0, 0),
    ]


def test_top_ten_devices_rank_by_window_count_then_alarm_count_then_lowest_id(run):
    readings = [(at(), device, HOT) for device in (*range(1, 13), 11, 11)] + [
        (at(0, 5), 12, HOT)
    ]
    assert run("top_alarming_devices", readings=readings) == [
        (MONDAY, 1, 12, 2, 2),
        (MONDAY, 2, 11, 1, 3),
        *((MONDAY, device + 2, device, 1, 1) for device in range(1, 9)),
    ]


def test_incident_requires_three_devices_per_site_and_merges_adjacent_windows(run):
    devices_by_minute = {
        0: (1, 2, 3, 3),
        5: (2, 3, 4, 5),
        10: (1, 2, 2, 12),
        15: (1, 2, 3),
    }
    readings = [
        (at(0, minute), device, HOT)
        for minute, devices in devices_by_minute.items()
        for device in devices
    ]
    assert run("site_wide_incidents", readings=readings) == [
        (1, at(0, 0), at(0, 10), 5, 4, 8),
        (1, at(0, 15), at(0, 20), 3, 3, 3),
    ]


def test_value_equal_to_adjusted_limit_does_not_alarm(run):
    readings = series((0, 19.0), (1, 20.0), (5, 21.0), (6, 8.0), (10, 25.0))
    assert run("limit_what_if", readings=readings) == [
        (1, -1, 5, 4, 1, 3),
        (1, 0, 5, 3, 1, 2),
        (1, 1, 5, 2, 1, 2),
        (1, 2, 5, 1, 1, 1),
        (1, 5, 5, 0, 0, 0),
    ]


def test_hot_sensor_requires_mean_over_ten_degrees_above_median(run):
    means = {1: 0.0, 2: 9.0, 3: 10.0, 4: 20.0, 5: 20.5}
    readings = [(None, *item) for item in means.items()] + [
        (at(), 1, 0.0),
        (at(), 1, INF),
    ]
    assert run("hot_sensor_detection", readings=readings) == [
        (device, 1, 1 + (device == 1), mean, 10.0, device == 5)
        for device, mean in means.items()
    ]


def test_acceptance_limits_use_defaults_with_fewer_than_two_values(run):
    readings = [(at(), 1, 9.0), (None, 1, 11.0), (at(), 2, 9.0), (at(), 2, NAN)]
    sensor_types = [(type_id, None, None, None, None) for type_id in (1, 2)]
    registry = {"devices": [(1, 1, None), (2, 2, None)], "sensor_types": sensor_types}
    assert run("normal_acceptance_limits", readings=readings, **registry) == [
        approx((1, 2, 10, 1.4142136, 6.7100473, 13.2899527)),
        approx((2, 1, 15, 5, 3.3682606, 26.6317394)),
    ]


def test_reconciliation_counts_every_message_by_arrival_hour(run):
    readings = [
        (at(), 1, "ERROR"),
        (at(), 99, HOT),
        (at(), 1, 20),
        (None, 1, HOT),
        (at(), 1, NAN),
    ]
    messages = sent(
        *((*reading, at(1, 0, -0.001)) for reading in readings), (at(), 1, COLD, at(1))
    )
    assert run("layer_reconciliation", bus_messages=messages) == [
        (at(0), 5, 1, 4, 1, 3, 2, 1),
        (at(1), 1, 0, 1, 0, 1, 1, 1),
    ]


def test_fault_streak_ignores_redeliveries_and_resets_on_nan(run):
    messages = sent(
        *((at(), 1, value) for value in ("ERROR", None, NAN, "ERROR")), (at(), 2, FINE)
    )
    expected = [(1, 4, 3, 0.75, 2), (2, 1, 0, 0.0, 0)]
    assert run("device_fault_rates", bus_messages=[*messages, messages[0]]) == expected


def test_unmatched_device_gets_first_applicable_reason(run):
    readings = [(at(device or 0), device, FINE) for device in (1, 2, 3, 4, None)]
    readings.append((None, 4, FINE))
    devices = [(1, 1, 1), (2, 9, 9), (3, 1, None)]
    assert run("unmatched_device_report", readings=readings, devices=devices) == [
        (2, "no_type", 1, at(2), at(2)),
        (3, "no_location", 1, at(3), at(3)),
        (4, "unregistered", 2, at(4), at(4)),
        (None, "no_device_id", 1, at(0), at(0)),
    ]


def test_dimension_audit_accepts_equal_limits_and_boundary_coordinates(run):
    limits = [(5.0, 5.0), (5.5, 5.0), (INF, 5.0)]
    coordinates = [(90.0, -180.0), (90.5, 0.0), (0.0, NAN)]
    assert run(
        "dimension_integrity_audit",
        devices=[(1, 1, 1), (2, None, 2), (3, 1, 9)],
        sensor_types=[(n, None, None, *bounds) for n, bounds in enumerate(limits, 1)],
        locations=[
            (n, None, None, *lat_lon) for n, lat_lon in enumerate(coordinates, 1)
        ],
    ) == [
        ("devices", 2, "no_type"),
        ("devices", 3, "no_location"),
        ("locations", 2, "bad_coordinates"),
        ("locations", 3, "bad_coordinates"),
        ("locations", 3, "no_devices"),
        ("sensor_types", 2, "swapped_limits"),
        ("sensor_types", 3, "missing_limit"),
    ]


def test_window_ending_exactly_at_watermark_is_late(run):
    messages = sent(
        (at(0, 35), 1, HOT, at(9)), (at(), 2, HOT, at(9)), (at(0, 4), 3, HOT, at(9, 1))
    )
    assert run("watermark_loss_by_delay", bus_messages=messages) == [
        *((delay, 3, 1, 1) for delay in (1, 5, 15, 30)),
        *((delay, 3, 0, 0) for delay in (60, 240)),
    ]


def test_arrival_delay_of_exactly_1800_seconds_is_within_threshold(run):
    messages = sent(
        *((at(), 1, "ERROR", at(seconds=delay)) for delay in (-2, 100, 1800, 1800.001))
    )
    assert run("device_arrival_delay", bus_messages=messages * 2) == [
        (1, 4, -2.0, 950.0, 1800.001, 1)
    ]


def test_manufacturer_scorecard_weights_reporting_devices_equally(run):
    assert run(
        "manufacturer_scorecard",
        bus_messages=sent((at(), 1, "ERROR"), *[(at(), 2, FINE)] * 3),
        devices=[(1, 1, 1), (2, 2, 1), (3, 2, 1), (4, 3, 1)],
        sensor_types=[
            (n, None, name, 0.0, 1.0) for n, name in enumerate([" ÄB", "äb ", None], 1)
        ],
    ) == [("äb", 3, 2, 4, 1, 0.5), (None, 1, 0, 0, 0, None)]


def test_excursion_recovers_at_limit_but_not_beyond_opposite_limit(run):
    readings = series(
        (0, 21), (2000, 15), (2000, 23), (2001, 9), (2002, 10), (2003, 21)
    )
    assert run("temperature_excursions", readings=readings) == [
        (1, at(0, 0), at(0, 2000), "high", 2, 23.0, None),
        (1, at(0, 2001), at(0, 2001), "low", 1, 9.0, at(0, 2002)),
        (1, at(0, 2003), at(0, 2003), "high", 1, 21.0, None),
    ]


def test_time_in_range_caps_state_at_one_hour_and_splits_at_midnight(run):
    readings = series((1400, 20.0), (1410, HOT), (1600, COLD), (1601, HOT))
    expected = [(1, MONDAY, 600.0, 1800.0, 0.0), (1, TUESDAY, 0.0, 1800.0, 60.0)]
    assert run("daily_time_in_range", readings=readings) == expected


def test_interval_of_exactly_90_minutes_is_not_a_reporting_gap(run):
    readings = [
        (event_time, 1, NAN) for event_time in (at(0), at(1, 30), at(3, 0, MICROSECOND))
    ]
    assert run("reporting_gaps", readings=readings) == [
        (1, at(1, 30), at(3, 0, MICROSECOND), 5400.000001)
    ]


def test_resampling_interpolates_gaps_of_at_most_one_hour(run):
    readings = [*series((0, 0.0), (60, 4.0)), (at(2, 0, MICROSECOND), 1, 8.0)]
    assert run("resample_regular_grid", readings=readings) == [
        (1, at(0, 15 * step), float(step), 0 < step < 4) for step in range(5)
    ]


def test_outlier_requires_ten_points_in_six_hours_and_z_score_above_four(run):
    def make_series_with_baseline(
        device: int, first_minute: int, value: float
    ) -> list[tuple]:
        """Build ten baseline points (mean 0, standard deviation 2), then ``value`` at 06:00."""
        baseline = zip(
            (first_minute, *range(1, 10)), (3.0, -3.0, 3.0, -3.0, *[0.0] * 6)
        )
        return series(*baseline, (360, value), device=device)

    readings = (
        make_series_with_baseline(1, 0, 8.001)
        + make_series_with_baseline(2, 0, 7.999)
        + make_series_with_baseline(3, -1, 99.0)
    )
    expected = [(1, at(6), 8.001, 10, approx(0), approx(2))]
    assert run("rolling_outliers", readings=readings) == expected


def test_jump_requires_change_over_five_degrees_within_30_minutes(run):
    readings = [
        *series((0, 10.0), (1, 15.0), (31, 9.0)),
        (at(0, 61, MICROSECOND), 1, 90.0),
    ]
    expected = [(1, at(0, 31), 9.0, at(0, 1), -6.0, -0.2)]
    assert run("temperature_jumps", readings=readings) == expected


def test_stuck_sensor_requires_six_points_spanning_one_hour(run):
    minutes_by_device = {
        1: (0, 1, 2, 3, 4, 60),
        2: (0, 1, 2, 3, 3, 60),
        3: (0, 1, 2, 3, 4, 59.999),
    }
    readings = [
        (at(0, minute), device, 7.0)
        for device, minutes in minutes_by_device.items()
        for minute in minutes
    ]
    assert run("stuck_sensor_runs", readings=readings) == [(1, at(0), at(1), 6, 7.0)]


def test_drift_requires_over_half_a_degree_per_day_and_24_hours_of_data(run):
    slopes = {1: 0, 2: 0, 3: 0, 4: 0, 5: -0.501, 6: 0.499, 7: 9}
    readings = [
        (at(hour), device, slope * hour / 24)
        for device, slope in slopes.items()
        for hour in range(23 if device == 7 else 24)
    ]
    assert run("sensor_drift", readings=readings) == [(5, 1, 24, approx(-0.501))]


def test_schema_drift_distinguishes_types_and_skips_nested_keys_and_malformed_bodies(
    run,
):
    # Synthetic message bodies; the last two are deliberately malformed.
    bodies = [
        b'{"temperature": NaN, "\\u0061": {"b": 1}}',
        b'{"temperature": "1", "a ": null}',
    ]
    messages = [
        make_message_row(n, body, at())
        for n, body in enumerate([*bodies, b'{"c": 1', b'[{"c": 1}]'])
    ]
    assert [
        row[:5] for row in run("payload_schema_drift", bus_messages=messages * 2)
    ] == [
        ("a", "object", False, 1, 1),
        ("a ", "null", False, 1, 1),
        ("temperature", "number", True, 1, 0),
        ("temperature", "string", True, 1, 1),
    ]


def test_48_hour_retraction_window_has_inclusive_bounds(run):
    event_times = [at(2, 0, -MICROSECOND), at(2), at(50), at(50, 0, MICROSECOND), None]
    inspections = [(1, 1, at(50), True), (2, 1, at(51), None)]
    inspections += [(3, 2, at(50), True), (4, 2, at(50), False)]
    readings = [
        (event_time, device, HOT) for event_time in event_times for device in (1, 2)
    ]
    expected = [(1, 2, 3, 3, 2, 2), (2, 0, 5, 5, 3, 4)]
    assert (
        run("retract_faulty_readings", readings=readings, inspections=inspections)
        == expected
    )
