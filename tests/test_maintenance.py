"""Tests for table maintenance jobs: scope of changes, failure recovery and idempotency."""

from dataclasses import replace
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from kelvinlake.functions.clock import latest_time
from kelvinlake.maintenance.backfill import merge_replay
from kelvinlake.maintenance.catch_up import catch_up
from kelvinlake.maintenance.compaction import compact_bronze_table
from kelvinlake.maintenance.cycle import bronze_maintenance_cycle
from kelvinlake.maintenance.dimensions import set_up_dimensions, stored_fleet
from kelvinlake.maintenance.inventory import (
    describe_silver_table,
    list_data_files,
    layer_file_inventory,
)
from kelvinlake.maintenance.rebuild import rebuild
from kelvinlake.maintenance.registry import (
    apply_changes,
    get_current_devices,
    get_or_create_registry_table,
)
from kelvinlake.maintenance.repair import replay_errors
from kelvinlake.maintenance.restate import restate_silver
from kelvinlake.maintenance.retention import purge
from kelvinlake.maintenance.retraction import retract, get_retracted_readings_table
from kelvinlake.maintenance.rollup import roll_up
from kelvinlake.plans.bronze import FROM_HISTORY, to_bronze, decode, rejected
from kelvinlake.quality.validation import validate
from kelvinlake.schemas import DEVICE_CHANGES, INSPECTIONS, READINGS, SILVER
from kelvinlake.session import ROWS_PER_PARTITION_CONF, ROWS_PER_TASK_CONF
from kelvinlake.storage.compaction import RowMismatchError, compact, require_same_rows
from kelvinlake.storage.files import Files
from kelvinlake.storage.table import Table
from tests.support import (
    NAN,
    at,
    make_message_body,
    run_duckdb_query,
    frame,
    make_message_row,
    make_messages_df,
    collect_sorted_tuples,
    write_input_tables,
)


def append_to_bronze(workspace, *rows) -> None:
    readings_df = frame(workspace.spark, READINGS, rows).coalesce(1)
    workspace.bronze.append(to_bronze(readings_df, FROM_HISTORY))


def bronze_rows(workspace) -> list[tuple]:
    return collect_sorted_tuples(workspace.bronze.read(), *READINGS.names)


@pytest.fixture
def broken_off(monkeypatch):
    """Return a helper that runs a job and fails it just before it commits to the given table."""
    original_rename = Files.rename

    def run_with_commit_failure(table, job, *args):
        def rename_or_fail(files, source, target):
            if target.startswith(table.path):
                raise OSError("power cut")
            original_rename(files, source, target)

        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(Files, "rename", rename_or_fail)
            job(*args)

    return run_with_commit_failure


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read by the library's table scans."""
    row_counter = spark.sparkContext.accumulator(0)
    original_scan = Table._scan

    def count_row() -> bool:
        row_counter.add(1)
        return True

    count_row_udf = F.udf(count_row, "boolean").asNondeterministic()
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, paths: original_scan(table, paths).filter(count_row_udf()),
    )
    return row_counter


def test_existing_dimension_tables_are_not_overwritten(workspace, registry):
    set_up_dimensions(workspace, registry)
    rows_before = collect_sorted_tuples(stored_fleet(workspace))
    set_up_dimensions(workspace, replace(registry, devices=registry.devices.limit(1)))
    assert collect_sorted_tuples(stored_fleet(workspace)) == rows_before
    assert len(rows_before) == 3


def test_describe_silver_returns_same_schema_with_and_without_rows(
    spark, small_fleet, empty_fleet
):
    expected = [
        (n, field.name, field.dataType.simpleString())
        for n, field in enumerate(SILVER, 1)
    ]
    assert collect_sorted_tuples(describe_silver_table(spark, small_fleet)) == expected
    assert collect_sorted_tuples(describe_silver_table(spark, empty_fleet)) == expected


def test_list_data_files_reports_size_and_row_count(workspace):
    append_to_bronze(workspace, (at(1), 1, 1.0), (at(2), 1, 1.0), (None, 1, 1.0))
    listed_files = collect_sorted_tuples(list_data_files(workspace.bronze))
    parquet_paths = sorted(
        Path(urlparse(workspace.bronze.path).path).rglob("*.parquet")
    )
    assert [
        (Path(urlparse(path).path), size_bytes, row_count)
        for path, size_bytes, row_count in listed_files
    ] == [
        (path, path.stat().st_size, row_count)
        for path, row_count in zip(parquet_paths, (2, 1), strict=True)
    ]


def test_inventory_includes_empty_layers(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path,
        bus_messages=[make_message_row(0, make_message_body(at(), 1, NAN))] * 2,
    )
    (_, file_count, size_bytes, row_count), error_queue_stats = collect_sorted_tuples(
        layer_file_inventory(spark, input_dir)
    )
    assert (file_count > 0, size_bytes > 0, row_count) == (True, True, 2)
    assert error_queue_stats == ("error_queue", 0, 0, 0)


def test_compaction_rewrites_only_partitions_with_too_many_files(workspace, broken_off):
    for _ in range(3):
        append_to_bronze(workspace, (at(1), 1, 1.0), (None, None, 2.0))
    append_to_bronze(workspace, (at(25), 1, 3.0))
    bronze_table = workspace.bronze
    rows_before = bronze_rows(workspace)
    assert compact(bronze_table, target_bytes=1) == []
    broken_off(bronze_table, compact, bronze_table)
    assert (bronze_table.data_files().count(), bronze_rows(workspace)) == (
        7,
        rows_before,
    )
    assert "2025-03-04" not in compact(bronze_table)
    assert (bronze_table.data_files().count(), bronze_rows(workspace)) == (
        3,
        rows_before,
    )
    assert compact(bronze_table) == []


def test_compaction_writes_evenly_sized_files_in_separate_tasks(workspace):
    for _ in range(6):
        append_to_bronze(workspace, *[(at(1), 1, 1.0), (at(25), 1, 1.0)] * 100)
    (max_file_bytes,) = max(
        collect_sorted_tuples(workspace.bronze.data_files(), "n_bytes")
    )
    compact(workspace.bronze, target_bytes=3 * max_file_bytes)
    files = collect_sorted_tuples(list_data_files(workspace.bronze), "path", "n_rows")
    assert [row_count for _, row_count in files] == pytest.approx([300] * 4, rel=0.25)
    assert len({Path(path).name.split("-")[1] for path, _ in files}) == 4


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_fleet):
    daily_counts_sql = "SELECT event_time::DATE, count(*), count(DISTINCT device_id) FROM readings GROUP BY 1"
    actual = collect_sorted_tuples(compact_bronze_table(spark, awkward_fleet))
    assert [row[:3] for row in actual] == collect_sorted_tuples(
        run_duckdb_query(awkward_fleet, daily_counts_sql)
    )
    ((files_before, files_after),) = {row[3:] for row in actual}
    assert 1 == files_after < files_before


def test_low_volume_dates_share_one_compacted_file(spark, tmp_path):
    input_dir = write_input_tables(
        tmp_path, readings=[(at(hour), 1, 1.0) for hour in range(40 * 24)]
    )
    actual = collect_sorted_tuples(
        compact_bronze_table(spark, input_dir), "n_rows", "files_before", "files_after"
    )
    assert actual == [(24, 32, 1)] * 40


@pytest.mark.parametrize(
    "changed", [[(1, None)], [(1, None), (None, 1)], [(1, None), (2, None)]]
)
def test_require_same_rows_detects_missing_duplicate_or_changed_value(spark, changed):
    original_df = frame(spark, "a long, b long", [(1, None), (1, None)])
    with pytest.raises(RowMismatchError):
        require_same_rows(original_df, frame(spark, "a long, b long", changed))


def test_purge_is_idempotent_and_keeps_cutoff_and_null_timestamp_rows(workspace):
    expired_rows = [(at(1), 1, 1.0), (at(30, seconds=-0.000001), 1, 1.0)]
    retained_rows = [(at(30), 1, 1.0), (at(50), 1, 1.0), (None, 1, 1.0)]
    append_to_bronze(workspace, *expired_rows, *retained_rows)
    for _ in range(2):
        purge(workspace.bronze, at(30))
        assert bronze_rows(workspace) == retained_rows


def test_merge_is_idempotent_after_failure_or_rerun(spark, workspace, broken_off):
    append_to_bronze(
        workspace,
        (at(1), 1, 9.0),
        (at(2), 1, 1.0),
        (at(2), 1, 2.0),
        *[(None, 1, 3.0)] * 2,
    )
    bus_readings = [
        (at(1), 1, 5.0),
        (at(1), 1, 4.0),
        (at(3), 1, 6.0),
        (at(3), None, 7.0),
    ]
    replay_df = decode(
        make_messages_df(
            spark, *(make_message_body(*reading) for reading in bus_readings)
        )
    )
    quarantine_table = workspace.table("keyless", workspace.bronze.schema)
    broken_off(
        workspace.bronze,
        merge_replay,
        workspace.bronze,
        quarantine_table,
        replay_df,
        True,
    )
    for _ in range(2):
        merge_replay(workspace.bronze, quarantine_table, replay_df, whole_table=True)
        assert collect_sorted_tuples(
            workspace.bronze.read(), "event_time", "temperature", "origin"
        ) == [
            (at(1), 4.0, "both"),
            (at(2), 2.0, "history"),
            (at(3), 6.0, "bus"),
        ]
        assert collect_sorted_tuples(quarantine_table.read(), "temperature") == [
            (3.0,),
            (3.0,),
            (7.0,),
        ]


def test_merge_scans_hot_device_only_to_count_sample_and_rewrite(
    spark, workspace, configure, rows_read
):
    configure(ROWS_PER_TASK_CONF, 100)
    configure(ROWS_PER_PARTITION_CONF, 100)
    history_rows = [(at(0, minute), 1, 9.0) for minute in range(300)]
    append_to_bronze(workspace, *history_rows)
    # Synthetic test message.
    replay_df = decode(make_messages_df(spark, make_message_body(at(30), 1, 5.0)))
    quarantine_table = workspace.table("keyless", workspace.bronze.schema)
    merge_replay(workspace.bronze, quarantine_table, replay_df, whole_table=True)
    assert len(history_rows) <= rows_read.value <= 3 * len(history_rows)
    assert bronze_rows(workspace) == [*history_rows, (at(30), 1, 5.0)]


def test_merge_quarantines_null_key_rows_including_duplicates(
    spark, workspace, either_way
):
    null_key_rows = (
        [(at(1), None, 1.0)] * 50 + [(None, 1, 2.0)] * 2 + [(None, None, None)]
    )
    append_to_bronze(
        workspace,
        *null_key_rows,
        *((at(1), 1, float(n)) for n in range(50)),
        (at(1), 2, 3.0),
    )
    # Synthetic test messages.
    replay_df = decode(
        make_messages_df(
            spark, make_message_body(None, 2, 4.0), make_message_body(at(1), 2, 0.5)
        )
    )
    quarantine_table = workspace.table("keyless", workspace.bronze.schema)
    merge_replay(
        workspace.bronze, quarantine_table, replay_df.union(replay_df), whole_table=True
    )
    assert bronze_rows(workspace) == [(at(1), 1, 49.0), (at(1), 2, 0.5)]
    assert collect_sorted_tuples(
        quarantine_table.read(), "origin", *READINGS.names, "sequence_number"
    ) == [
        *[("bus", None, 2, 4.0, 0)] * 2,
        *(("history", *row, None) for row in null_key_rows),
    ]


def test_maintenance_derives_cutoff_from_latest_non_empty_partition(
    spark, tmp_path, monkeypatch
):
    scanned_rows = []

    def spy_latest_time(df, column):
        scanned_rows.extend(collect_sorted_tuples(df, *READINGS.names))
        return latest_time(df, column)

    monkeypatch.setattr("kelvinlake.maintenance.cycle.latest_time", spy_latest_time)
    latest_reading = (at(1, days=3), 2, 3.0)
    # The backfill quarantines these rows, leaving their partition directories empty.
    null_key_rows = [(at(days=9), None, 4.0), (None, 1, 5.0)]
    readings = [
        (at(0, 59), 1, 9.0),
        (at(1), 1, 1.0),
        latest_reading,
        latest_reading,
        *null_key_rows,
    ]
    report_df = bronze_maintenance_cycle(
        spark, write_input_tables(tmp_path, readings=readings)
    )
    purge_report_df = report_df.filter("stage = 'purge'").drop("stage", "reader")
    assert (
        collect_sorted_tuples(purge_report_df)
        == [(2, 2, at(1), at(1, days=3), 2.0)] * 3
    )
    assert scanned_rows == [latest_reading]


def test_interrupted_error_replay_completes_on_retry(spark, workspace, broken_off):
    errors_df = rejected(
        decode(
            make_messages_df(
                spark,
                make_message_body(at(1), 1, " 4,5"),
                make_message_body(at(2), 1, "ERROR"),
            )
        )
    )
    workspace.error_queue.append(errors_df.union(errors_df))
    broken_off(workspace.error_queue, replay_errors, workspace)
    for _ in range(2):
        assert replay_errors(workspace).isEmpty()
        assert bronze_rows(workspace) == [(at(1), 1, 4.5)]
        assert collect_sorted_tuples(
            workspace.error_queue.read(), "sequence_number"
        ) == [(1,), (1,)]


def test_rebuild_replaces_all_layers_or_none(spark, workspace, registry):
    def get_layer_row_counts() -> list[int]:
        return [table.read().count() for table in workspace.layers.values()]

    append_to_bronze(workspace, *[(at(99), 2, 1.0)] * 5)
    messages_df = make_messages_df(
        spark, make_message_body(at(1), 1, 25.0), make_message_body(at(1), 9, 25.0), b""
    )
    failing_column = F.when(F.col("l_id") == 1, F.raise_error("no registry")).cast(
        "double"
    )
    failing_registry = replace(
        registry, locations=registry.locations.withColumn("latitude", failing_column)
    )
    with pytest.raises(Exception, match="no registry"):
        rebuild(workspace, messages_df, failing_registry)
    assert get_layer_row_counts() == [5, 0, 0, 0]
    for _ in range(2):
        rebuild(workspace, messages_df, registry)
        assert get_layer_row_counts() == [2, 1, 1, 1]


@pytest.mark.parametrize("failing", ["silver", "gold", "bronze"])
def test_interrupted_retraction_completes_on_retry(
    spark, workspace, registry, broken_off, failing
):
    readings = [(at(1), 1, 25.0), (at(1), 1, 25.0), (at(1), 2, 25.0)]
    rebuild(
        workspace,
        make_messages_df(spark, *(make_message_body(*reading) for reading in readings)),
        registry,
    )
    inspections_df = frame(spark, INSPECTIONS, [(1, 1, at(30), True)])
    broken_off(workspace.layers[failing], retract, workspace, inspections_df)
    for _ in range(2):
        retract(workspace, inspections_df)
    assert (
        collect_sorted_tuples(
            get_retracted_readings_table(workspace).read(), *READINGS.names
        )
        == readings[:2]
    )
    for layer in (workspace.bronze, workspace.silver, workspace.gold):
        assert collect_sorted_tuples(layer.read(), "device_id") == [(2,)]


def test_overlapping_catch_up_runs_count_each_message_once(spark, workspace, registry):
    history_df = frame(spark, READINGS, [(at(1), 1, 25.0), (at(2), 1, 15.0)])
    event_times = [at(1), at(2), at(1, 1), at(30)]
    decoded_df = decode(
        make_messages_df(
            spark,
            *(make_message_body(event_time, 1, 25.0) for event_time in event_times),
        )
    )
    catch_up(
        workspace,
        history_df,
        decoded_df.filter("sequence_number <= 2"),
        registry.limits(),
    )
    gold_table = catch_up(workspace, history_df, decoded_df, registry.limits())
    assert collect_sorted_tuples(gold_table.read()) == [
        (1, at(1), 1, 1, 2),
        (1, at(30), 0, 1, 1),
    ]


def test_late_stale_change_does_not_restore_deleted_device(spark, workspace, registry):
    devices_table = get_or_create_registry_table(workspace, registry.devices)
    delete_event = (7, 1, at(5), True, None, None)
    update_event = (8, 2, at(5), False, None, 2)
    for changes in (
        [delete_event, update_event],
        [(9, 1, at(4), False, 1, 2)],
        [update_event, delete_event],
    ):
        apply_changes(devices_table, frame(spark, DEVICE_CHANGES, changes))
        assert collect_sorted_tuples(get_current_devices(devices_table)) == [
            (2, None, 2, at(5)),
            (3, 1, 2, None),
        ]


def test_restate_rerun_overwrites_previous_output(spark, workspace, registry):
    readings_df = frame(spark, READINGS, [(at(1), 1, 15.0), (at(2), 1, 15.0)])
    changes_df = frame(spark, DEVICE_CHANGES, [(1, 1, at(2), False, 1, 2)])
    restate_silver(workspace, readings_df, registry, changes_df.limit(0))
    restated_table = restate_silver(workspace, readings_df, registry, changes_df)
    assert collect_sorted_tuples(restated_table.read(), "event_time", "l_id") == [
        (at(1), 1),
        (at(2), 2),
    ]


def test_rollup_rerun_overwrites_only_requested_date(spark, workspace):
    def make_readings_df(temperature):
        return frame(
            spark, READINGS, [(at(hour), 1, temperature) for hour in (23, 24, 48)]
        )

    roll_up(workspace, make_readings_df(1.0))
    hourly_table = roll_up(workspace, make_readings_df(2.0), [date(2025, 3, 4)])
    expected = [(at(23), 1.0), (at(24), 2.0), (at(48), 1.0)]
    assert (
        collect_sorted_tuples(hourly_table.read(), "hour_start", "mean_temp")
        == expected
    )


def test_every_reading_is_either_clean_or_quarantined(spark, workspace, awkward_fleet):
    readings_df = spark.read.parquet(f"{awkward_fleet}/readings.parquet")
    clean_table, quarantine_table = validate(workspace, readings_df)
    require_same_rows(
        readings_df, clean_table.read().union(quarantine_table.read().drop("reason"))
    )
