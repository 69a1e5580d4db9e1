"""Test stateful streams with multiple micro-batches, out-of-order data and crash recovery."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from kelvinlake.maintenance.registry import (
    apply_changes,
    get_current_devices,
    get_or_create_registry_table,
)
from kelvinlake.plain_sql import prepend_layer_definitions
from kelvinlake.plans.gold import ALLOWED_LATENESS, alarm_counts
from kelvinlake.plans.silver import flag_alerts, read_flagged_stream
from kelvinlake.schemas import DEVICE_CHANGES, READINGS
from kelvinlake.session import BATCH_BYTES_CONF
from kelvinlake.storage.compaction import AutoCompaction
from kelvinlake.storage.workspace import ScratchWorkspace
from kelvinlake.streaming.alarms import (
    read_closed_windows,
    read_current_report,
    start_alarm_report,
    start_alarm_upsert,
    start_closed_windows,
    stream_gold_upsert,
    read_upserted_counts,
)
from kelvinlake.streaming.control import catch_up, finish
from kelvinlake.streaming.devices import (
    get_device_state_table,
    get_heartbeats_table,
    find_inactive_devices,
    start_device_state,
    start_heartbeats,
)
from kelvinlake.streaming.enrich import start_enrich, stream_silver_live_registry
from kelvinlake.streaming.faults import read_faults_after_alarm, start_fault_matching
from kelvinlake.streaming.first_look import (
    read_temperature_summary,
    start_first_look,
    start_live_view,
)
from kelvinlake.streaming.notifications import (
    get_notifications_table,
    start_notifications,
)
from kelvinlake.streaming.sessions import read_alarm_sessions, start_sessions
from kelvinlake.streaming.sites import compute_site_stats, start_site_stats
from tests.support import (
    NAN,
    ParquetStreamSource,
    at,
    make_message_body,
    run_duckdb_query,
    frame,
    to_local_path,
    collect_records,
    collect_sorted_tuples,
    write_input_tables,
)

HOT, FINE, COLD = 25.0, 15.0, 5.0
ALARM_COUNT_COLUMNS = ("interval_beginning", "no_of_alarms")


@pytest.fixture
def silver(readings, registry):
    return flag_alerts(readings.stream(), registry.limits())


def make_alarm_readings(*event_times) -> list[tuple]:
    return [(event_time, 1, HOT) for event_time in event_times]


@pytest.fixture
def with_late_alarms(workspace, readings, silver, replayed):
    """Advance the watermark to 11:30, then send alarms with event times before and after it."""

    def run(start_query):
        readings.add(*make_alarm_readings(at(10), at(12)), (at(20), 1, FINE))
        query = start_query(workspace, silver)
        finish(query)
        readings.add(
            *make_alarm_readings(
                at(10, 1), at(11, 29), at(11, 30), at(12, 1), at(12, 35)
            )
        )
        replayed(start_query, workspace, silver)
        return query

    return run


def test_report_counts_alarms_regardless_of_lateness(workspace, with_late_alarms):
    with_late_alarms(start_alarm_report)
    expected = [
        (at(10), 2),
        (at(11, 25), 1),
        (at(11, 30), 1),
        (at(12), 2),
        (at(12, 35), 1),
    ]
    assert (
        collect_sorted_tuples(read_current_report(workspace), *ALARM_COUNT_COLUMNS)
        == expected
    )


def test_upsert_evicts_window_state_behind_the_alarm_watermark(
    workspace, with_late_alarms
):
    first_query = with_late_alarms(start_alarm_upsert)
    expected = [(at(10), 1), (at(11, 30), 1), (at(12), 2), (at(12, 35), 1)]
    assert (
        collect_sorted_tuples(read_upserted_counts(workspace), *ALARM_COUNT_COLUMNS)
        == expected
    )
    assert first_query.lastProgress.stateOperators[0].numRowsTotal == 1


@pytest.mark.parametrize(
    ("mode", "expected"),
    [
        (
            "complete",
            [
                (at(10), 2),
                (at(11, 25), 1),
                (at(11, 30), 1),
                (at(12), 2),
                (at(12, 35), 1),
            ],
        ),
        ("append", [(at(10), 1), (at(11, 30), 1), (at(12), 2)]),
    ],
)
def test_live_view_shows_current_results(workspace, with_late_alarms, mode, expected):
    def start_query(workspace, silver):
        return start_live_view(
            workspace, "counts", alarm_counts(silver, ALLOWED_LATENESS), mode
        )

    with_late_alarms(start_query)
    assert (
        collect_sorted_tuples(workspace.view("counts"), *ALARM_COUNT_COLUMNS)
        == expected
    )


def test_open_window_survives_restart_and_is_written_once(workspace, readings, silver):
    readings.add(*make_alarm_readings(at(10), at(12)), (at(20), 1, FINE))
    finish(start_closed_windows(workspace, silver))
    assert collect_sorted_tuples(
        read_closed_windows(workspace), *ALARM_COUNT_COLUMNS
    ) == [(at(10), 1)]
    readings.add(*make_alarm_readings(at(10, 1), at(12, 1), at(12, 35)))
    finish(start_closed_windows(workspace, silver))
    assert collect_sorted_tuples(
        read_closed_windows(workspace), *ALARM_COUNT_COLUMNS
    ) == [(at(10), 1), (at(12), 2)]


def test_batch_size_limit_drops_no_alarms_from_out_of_order_files(
    spark, workspace, tmp_path, configure
):
    input_dir = write_input_tables(
        tmp_path,
        devices=[(1, 1, 1)],
        sensor_types=[(1, "probe", "Acme", 10.0, 20.0)],
        locations=[(1, None, None, None, None)],
    )
    (tmp_path / "readings.parquet").unlink()
    source = ParquetStreamSource(spark, tmp_path / "readings.parquet", READINGS)
    for hour in (9, 7, 5, 3):
        source.add(*make_alarm_readings(at(hour)))
    configure(BATCH_BYTES_CONF, 1)
    for start_query in (start_notifications, start_closed_windows, start_alarm_upsert):
        finish(start_query(workspace, read_flagged_stream(spark, input_dir)))
    results = (
        get_notifications_table(workspace).read(),
        read_closed_windows(workspace),
        read_upserted_counts(workspace),
    )
    assert [df.count() for df in results] == [4, 3, 4]


def list_parquet_files(workspace) -> set:
    return set(to_local_path(workspace.folder).glob("tables/**/*.parquet"))


@pytest.mark.parametrize(
    "start", [start_alarm_report, start_alarm_upsert, start_site_stats, start_sessions]
)
def test_new_alarm_writes_one_row_without_rewriting_existing_files(
    workspace, readings, silver, start
):
    readings.add(
        *make_alarm_readings(*(at(minutes=minute) for minute in range(0, 1400, 35)))
    )
    finish(start(workspace, silver))
    files_before = list_parquet_files(workspace)
    readings.add(*make_alarm_readings(at(23, 59)))
    finish(start(workspace, silver))
    (new_file,) = list_parquet_files(workspace) ^ files_before
    assert pq.read_metadata(new_file).num_rows == 1


def test_auto_compaction_bounds_file_count_across_batches(spark, readings, silver):
    policy = AutoCompaction(max_small_files=2)
    file_counts = []
    with ScratchWorkspace(
        spark, timedelta(milliseconds=50), compaction=policy
    ) as workspace:
        query = start_alarm_report(workspace, silver)
        for _ in range(6):
            readings.add(*make_alarm_readings(at(1)))
            catch_up(query)
            file_counts.append(len(list(to_local_path(workspace.gold.path).rglob("*"))))
    assert file_counts[:2] * 3 == file_counts
    assert collect_sorted_tuples(
        read_current_report(workspace), *ALARM_COUNT_COLUMNS
    ) == [(at(1), 6)]


def test_read_around_prunes_data_outside_batch_time_ranges(spark, workspace):
    table = workspace.table("log", READINGS, "event_time")
    table.append(
        frame(
            spark,
            READINGS,
            make_alarm_readings(*(at(minutes=10 * n) for n in range(400))),
        )
    )
    batch_df = frame(spark, READINGS, make_alarm_readings(at(5), at(24), None))
    nearby_df = table.read_around(batch_df, "event_time", timedelta(minutes=10))
    expected = [(at(hour, minutes),) for hour in (5, 24) for minutes in (-10, 0, 10)]
    assert (
        collect_sorted_tuples(nearby_df, "event_time"),
        len(nearby_df.inputFiles()),
    ) == (expected, 2)


def test_bus_replay_counts_all_alarms_within_allowed_lateness(
    spark, awkward_fleet, configure
):
    bounds_sql = """
        SELECT device_id, interval_beginning, count(*) AS sent,
               count(*) FILTER (interval_beginning + INTERVAL 35 MINUTES > newest) AS in_time
        FROM (SELECT *, max(event_time) OVER (ORDER BY enqueued_time) AS newest FROM bus_alarms)
        GROUP BY ALL
    """
    configure(BATCH_BYTES_CONF, 1)
    gold_rows = collect_sorted_tuples(
        stream_gold_upsert(spark, awkward_fleet), "device_id", *ALARM_COUNT_COLUMNS
    )
    alarm_counts = {
        (device_id, window_start): count for device_id, window_start, count in gold_rows
    }
    assert len(alarm_counts) == len(gold_rows)
    for window in collect_records(
        run_duckdb_query(awkward_fleet, prepend_layer_definitions(bounds_sql))
    ):
        count = alarm_counts.pop((window.device_id, window.interval_beginning), 0)
        assert window.in_time <= count <= window.sent
    assert not alarm_counts


def test_late_alarm_merges_two_sessions_across_midnight(
    workspace, readings, silver, replayed
):
    readings.add(*make_alarm_readings(at(23, 20), at(24, 20), at(24, 50, 0.000001)))
    finish(start_sessions(workspace, silver))
    assert read_alarm_sessions(workspace).count() == 3
    readings.add((at(23, 50), 1, COLD), (at(24, 30), 1, FINE), (None, 1, HOT))
    replayed(start_sessions, workspace, silver)
    assert collect_sorted_tuples(read_alarm_sessions(workspace)) == [
        (1, at(23, 20), at(24, 20), 3, 2),
        (1, at(24, 50, 0.000001), at(24, 50, 0.000001), 1, 1),
    ]


def test_restart_preserves_cooldown_without_duplicate_notifications(
    workspace, readings, silver, replayed
):
    readings.add(*make_alarm_readings(at(23, 50), at(23, 55)), (at(23, 50), 1, 30.0))
    finish(start_notifications(workspace, silver))
    readings.add(
        *make_alarm_readings(at(24, 19), at(24, 20), at(24, 49)), (at(24, 1), 3, COLD)
    )
    replayed(start_notifications, workspace, silver)
    assert collect_sorted_tuples(get_notifications_table(workspace).read()) == [
        (1, at(23, 50), 1, 30.0),
        (1, at(24, 20), 1, HOT),
        (3, at(24, 1), 2, COLD),
    ]


def test_sliding_windows_count_late_readings_exactly_once(
    workspace, readings, silver, replayed
):
    readings.add((at(24, 20), 1, 12.0), (None, 1, HOT))
    finish(start_site_stats(workspace, silver))
    readings.add((at(24, 14), 2, 22.0), (at(24, 14), 2, NAN))
    replayed(start_site_stats, workspace, silver)
    columns = ("window_start", "n_readings", "n_alarms", "mean_temp", "max_temp")
    assert collect_sorted_tuples(compute_site_stats(workspace), *columns) == [
        (at(23, 15), 2, 2, 22.0, 22.0),
        *((at(23, minutes), 3, 2, 17.0, 22.0) for minutes in (30, 45, 60)),
        (at(24, 15), 1, 0, 12.0, 12.0),
    ]


def test_temperature_summary_covers_all_batches_and_invalid_messages(
    workspace, bus, replayed
):
    bus.send(make_message_body(at(), 1, 10.0), make_message_body(at(), 2, "ERROR"))
    finish(start_first_look(workspace, bus.source))
    bus.send(
        make_message_body(None, 1, 20.0),
        make_message_body(at(), 1, 30.0),
        make_message_body(at(), None, 4.0),
        b"",
    )
    replayed(start_first_look, workspace, bus.source)
    expected = [(1, 10.0, 30.0, 20.0), (2, None, None, None), (None, 4.0, 4.0, 4.0)]
    assert collect_sorted_tuples(read_temperature_summary(workspace)) == expected


def test_late_message_does_not_overwrite_newer_device_state(workspace, bus, replayed):
    bus.send(
        make_message_body(at(9), 1, 1.0),
        make_message_body(at(9), 2, 2.0),
        enqueued=at(10),
    )
    finish(start_device_state(workspace, bus.source))
    bus.send(
        make_message_body(at(8), 1, 3.0),
        make_message_body(at(9), 2, -4.0),
        make_message_body(at(11), 1, "ERROR"),
        enqueued=at(11),
    )
    replayed(start_device_state, workspace, bus.source)
    columns = ("device_id", "temperature", "enqueued_time")
    assert collect_sorted_tuples(
        get_device_state_table(workspace).read(), *columns
    ) == [(1, 1.0, at(10)), (2, -4.0, at(11))]


def test_inactivity_is_measured_against_latest_message(
    workspace, bus, registry, replayed
):
    bus.send(
        make_message_body(at(), 1, FINE),
        make_message_body(at(), 2, FINE),
        enqueued=at(1),
    )
    finish(start_heartbeats(workspace, bus.source))
    bus.send(make_message_body(None, 2, "ERROR"), enqueued=at(2, 0, 59))
    bus.send(b"", enqueued=at(4, 0, 59))
    replayed(start_heartbeats, workspace, bus.source)
    inactive_df = find_inactive_devices(
        registry.devices, get_heartbeats_table(workspace).read()
    )
    assert collect_sorted_tuples(inactive_df) == [
        (1, 1, at(1), 180),
        (3, 2, None, None),
    ]


def test_faults_match_alarms_regardless_of_arrival_order(
    workspace, bus, registry, replayed
):
    bus.send(
        make_message_body(at(24, 5), 1, "ERROR"),
        make_message_body(at(24, 6), 1, "ERROR"),
        make_message_body(at(3), 2, HOT),
    )
    bus.send(make_message_body(at(5), 3, HOT), make_message_body(at(5, 9), 3, "ERROR"))
    finish(start_fault_matching(workspace, bus.source, registry.limits()))
    bus.send(
        make_message_body(at(3), 2, "ERROR"), make_message_body(at(2, 59), 2, "ERROR")
    )
    bus.send(
        make_message_body(at(23, 55), 1, HOT),
        make_message_body(at(5, 8), 3, COLD),
        make_message_body(at(5, 9), 3, FINE),
    )
    replayed(start_fault_matching, workspace, bus.source, registry.limits())
    matched = collect_sorted_tuples(
        read_faults_after_alarm(workspace), "sequence_number", "last_alarm_time"
    )
    assert matched == [(0, at(23, 55)), (4, at(5, 8)), (5, at(3))]


def test_running_stream_picks_up_registry_changes(spark, readings, registry):
    moved = (1, 1, at(), False, 1, 2)
    removed = (2, 2, at(), True, None, None)
    installed = (3, 4, at(), False, 1, 1)
    with ScratchWorkspace(spark, every=timedelta(milliseconds=50)) as workspace:
        registry_table = get_or_create_registry_table(workspace, registry.devices)
        query = start_enrich(
            workspace,
            readings.stream(),
            lambda: replace(
                registry, devices=get_current_devices(registry_table)
            ).fleet(),
        )
        readings.add(*((at(1), device_id, FINE) for device_id in (1, 2, 4)))
        catch_up(query)
        apply_changes(
            registry_table, frame(spark, DEVICE_CHANGES, [moved, removed, installed])
        )
        readings.add(*((at(2), device_id, FINE) for device_id in (1, 2, 4)))
        catch_up(query)
    expected = [(at(1), 1, 1), (at(1), 2, 1), (at(2), 1, 2), (at(2), 4, 1)]
    assert (
        collect_sorted_tuples(
            workspace.silver.read(), "event_time", "device_id", "l_id"
        )
        == expected
    )


@pytest.mark.parametrize("deliveries", [2, 3, 7])
def test_replay_applies_registry_changes_from_their_effective_time(
    spark, tmp_path, deliveries
):
    clock_reset_time = at(days=-9000)
    input_dir = write_input_tables(
        tmp_path,
        readings=[
            (event_time, 1, FINE)
            for event_time in (None, clock_reset_time, *map(at, (0, 4, 5, 8, 9)))
        ],
        devices=[(1, 1, 1)],
        sensor_types=[(1, "probe", "Acme", 10.0, 20.0)],
        locations=[(site_id, None, None, None, None) for site_id in (1, 2)],
        device_changes=[
            (1, 1, at(1), False, 1, 2),
            (2, 1, at(5, 30), True, None, None),
        ],
    )
    silver_df = stream_silver_live_registry(spark, input_dir, deliveries)
    expected = [(clock_reset_time, 1), (at(0), 1), (at(4), 2), (at(5), 2), (None, 1)]
    assert collect_sorted_tuples(silver_df, "event_time", "l_id") == expected
