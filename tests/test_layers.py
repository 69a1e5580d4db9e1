"""Tests for the silver and gold plans: alert thresholds, window boundaries, scans and shuffles."""

import math
import re

import pytest

from kelvinlake.jobs import JOBS
from kelvinlake.plans.gold import alarm_counts, build_dashboard
from kelvinlake.plans.silver import flag_alerts, read_flagged_history, enrich
from kelvinlake.schemas import READINGS, SILVER
from kelvinlake.session import BROADCAST_BYTES_CONF
from kelvinlake.timeseries.defects import temperature_jumps
from tests.support import (
    INF,
    NAN,
    at,
    get_executed_plan,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
    write_input_tables,
)

ALERT_COLUMNS = ("device_id", "temp_high_alert", "temp_low_alert")


def test_alerts_require_temperature_strictly_outside_limits(spark):
    cases = [
        (20.0, (10.0, 20.0), (False, False)),
        (10.0, (10.0, 20.0), (False, False)),
        (math.nextafter(20, INF), (10.0, 20.0), (True, False)),
        (math.nextafter(10, -INF), (10.0, 20.0), (False, True)),
        (NAN, (10.0, INF), (True, False)),
        (15.0, (20.0, 10.0), (True, True)),
        (5.0, (10.0, None), (None, True)),
    ]
    readings_df = frame(
        spark, READINGS, [(at(), n, case[0]) for n, case in enumerate(cases)]
    )
    limits_df = frame(
        spark,
        "device_id long, min_accept_temp double, max_accept_temp double",
        [(n, *case[1]) for n, case in enumerate(cases)],
    )
    expected = [(n, *case[2]) for n, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(flag_alerts(readings_df, limits_df), *ALERT_COLUMNS)
        == expected
    )


def test_silver_keeps_duplicates_and_null_timestamps_but_drops_unknown_devices(
    spark, registry, either_way
):
    rows = [
        (at(), 3, 25.0),
        (at(), 3, 25.0),
        (None, 3, 25.0),
        (at(), 9, 25.0),
        (at(), None, 25.0),
    ]
    silver_df = enrich(frame(spark, READINGS, rows), registry.fleet())
    expected_values = (
        25.0,
        "probe",
        "Acme ",
        10.0,
        20.0,
        "South",
        "Bath",
        51.4,
        -2.4,
        True,
        False,
    )
    assert silver_df.schema == SILVER
    assert collect_sorted_tuples(silver_df) == [
        (2, 3, event_time, *expected_values) for event_time in (at(), at(), None)
    ]


def test_window_end_is_exclusive_and_dashboard_sorts_oldest_first(spark, registry):
    event_times = [at(10, 5), at(10), at(10, 4, 59.999999), None]
    readings_df = frame(
        spark,
        READINGS,
        [(at(10), 2, 15.0), *((event_time, 1, 25.0) for event_time in event_times)],
    )
    report = build_dashboard(
        alarm_counts(flag_alerts(readings_df, registry.limits()))
    ).toArrow()
    assert report.to_pydict() == {
        "sensor_no": [1, 1],
        "interval_beginning": [at(10), at(10, 5)],
        "interval_end": [at(10, 5), at(10, 10)],
        "no_of_alarms": [2, 1],
    }


def test_alarm_counts_shuffle_once_and_prune_string_columns(spark, small_fleet):
    plan = get_physical_plan(alarm_counts(read_flagged_history(spark, small_fleet)))
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert "partial_count" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(event_time\)", plan)
    assert not re.search(r"ReadSchema: .*string", plan)


def test_fleet_above_size_threshold_is_not_broadcast(spark, small_fleet, strained):
    plan = get_physical_plan(alarm_counts(read_flagged_history(spark, small_fleet)))
    broadcast_inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan)
    assert {re.sub(r"#\w+", "", columns) for columns in broadcast_inputs} == {
        "[device_id, _rows]"
    }


@pytest.mark.parametrize(
    ("job", "shuffles"), [("rolling_outliers", 3), ("temperature_excursions", 6)]
)
def test_skewed_key_does_not_cause_extra_scan(
    spark, strained, configure, tmp_path, job, shuffles
):
    configure(
        BROADCAST_BYTES_CONF, 200
    )  # Broadcast the few skewed periods, but not the fleet.
    input_dir = write_input_tables(
        tmp_path,
        readings=[
            (at(0, minute), 1, minute % 7 + 99.0 * (minute == 90))
            for minute in range(600)
        ],
        devices=[(device_id, 1, 1) for device_id in range(50)],
        sensor_types=[(1, "probe", "Acme", 1.0, 5.0)],
    )
    plan = get_executed_plan(JOBS[job](spark, input_dir))
    assert plan.count("FileScan parquet [event_time") == 1
    assert len(re.findall(r"- Exchange hashpartitioning", plan)) <= shuffles


def test_combining_time_slices_reuses_readings_exchange(spark, small_fleet):
    jumps_df = temperature_jumps(spark, small_fleet)
    jumps_df.collect()
    assert "ReusedExchange" in get_physical_plan(jumps_df)
