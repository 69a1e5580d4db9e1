"""End-to-end tests for the pipeline, streaming query lifecycle and CLI."""

import time
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kelvinlake.cli import main
from kelvinlake.jobs import JOBS
from kelvinlake.maintenance.backfill import merge_replay
from kelvinlake.maintenance.dimensions import refresh_dimensions
from kelvinlake.maintenance.rebuild import rebuild
from kelvinlake.plain_sql import prepend_layer_definitions
from kelvinlake.plans.bronze import decode
from kelvinlake.schemas import BRONZE, DEVICES
from kelvinlake.storage.compaction import AutoCompaction
from kelvinlake.storage.workspace import LAYERS, ScratchWorkspace, Workspace
from kelvinlake.streaming.alarms import read_current_report
from kelvinlake.streaming.control import await_first_batch, catch_up, finish, supervise
from kelvinlake.streaming.enrich import new_readings, start_enrich
from kelvinlake.streaming.flow import run_flow, start_flow, teardown_workspace
from kelvinlake.streaming.ingest import start_ingest
from kelvinlake.streaming.tidy import stream_auto_compaction
from tests.support import (
    at,
    make_message_body,
    run_duckdb_query,
    frame,
    make_messages_df,
    collect_records,
    collect_sorted_tuples,
)

SHORT_INTERVAL = timedelta(milliseconds=100)
REPORT_COLUMNS = ("sensor_no", "interval_beginning", "no_of_alarms")


def count_layer_rows(spark, database: str) -> list[int]:
    table_names = ("bronze", "error_queue", "silver", "alarm_counts")
    return [spark.table(f"{database}.{name}").count() for name in table_names]


def make_updated_registry(spark, registry):
    """Return a copy of the registry with device 4 added and the upper limit set to 30 degrees."""
    devices_df = registry.devices.union(frame(spark, DEVICES, [(4, 1, 1)]))
    sensor_types_df = registry.sensor_types.withColumn("max_accept_temp", F.lit(30.0))
    return replace(registry, devices=devices_df, sensor_types=sensor_types_df)


def test_scheduled_runs_start_empty_and_resume(spark, workspace, bus, registry):
    def run_pipeline() -> list[tuple]:
        report_df = run_flow(
            spark, bus.source, registry, workspace.folder, workspace.database
        )
        assert not spark.streams.active
        return collect_sorted_tuples(report_df, *REPORT_COLUMNS)

    assert run_pipeline() == []
    bus.send(make_message_body(at(9), 1, "ERROR"))
    assert run_pipeline() == []
    bus.send(
        make_message_body(at(9), 1, 25.0),
        make_message_body(at(30), 2, 5.0),
        make_message_body(at(9), 9, 25.0),
        make_message_body(None, 3, 25.0),
    )
    assert run_pipeline() == [(1, at(9), 1), (2, at(30), 1)]
    bus.send(make_message_body(at(9, 4), 1, 25.0))
    assert run_pipeline() == run_pipeline() == [(1, at(9), 2), (2, at(30), 1)]
    assert count_layer_rows(spark, workspace.database) == [5, 1, 4, 2]


def test_live_streams_process_messages_until_teardown(spark, bus, registry):
    with ScratchWorkspace(spark, SHORT_INTERVAL) as workspace, ScratchWorkspace(
        spark, SHORT_INTERVAL
    ) as other_workspace:
        unrelated_query = other_workspace.start(
            "idle", bus.stream().writeStream.format("noop")
        )
        queries = start_flow(workspace, bus.source, registry)
        bus.send(make_message_body(at(9), 1, 25.0))
        for query in queries:
            catch_up(query)
        assert collect_sorted_tuples(
            read_current_report(workspace), *REPORT_COLUMNS
        ) == [(1, at(9), 1)]
        workspace.teardown()
        workspace.teardown()
        assert [query.id for query in spark.streams.active] == [unrelated_query.id]
    assert not spark.catalog.databaseExists(workspace.database)
    assert not spark.catalog.listTables(pattern=workspace.session_name("*"))
    assert not workspace.files.exists(workspace.folder)
    assert other_workspace.files.exists(other_workspace.folder)
    assert bus.source.read(spark).count() == 1


def test_teardown_reports_removed_resources(spark, small_fleet):
    report = {
        row.layer: row
        for row in collect_records(teardown_workspace(spark, small_fleet))
    }
    message_count = spark.read.parquet(f"{small_fleet}/bus_messages.parquet").count()
    assert report.keys() == LAYERS.keys()
    assert report["bronze"].n_rows + report["error_queue"].n_rows == message_count
    for row in report.values():
        assert row.n_rows > 0
        assert (row.streams_stopped, row.database_left, row.folder_left) == (
            3,
            False,
            False,
        )


@pytest.mark.parametrize("wait", [finish, catch_up, await_first_batch])
def test_wait_times_out_on_stalled_stream(workspace, bus, wait):
    bus.send(b"")
    query = workspace.start_batches("slow", bus.stream(), lambda *_: time.sleep(1))
    with pytest.raises(TimeoutError, match="slow"):
        wait(query, SHORT_INTERVAL)


@pytest.mark.parametrize("wait", [finish, catch_up])
def test_wait_does_not_time_out_while_stream_makes_progress(
    spark, workspace, bus, wait
):
    def run_spark_jobs(*_):
        deadline = time.monotonic() + 3.5
        while time.monotonic() < deadline:
            spark.range(1).collect()

    bus.send(b"")
    query = workspace.start_batches("busy", bus.stream(), run_spark_jobs)
    wait(query, timedelta(seconds=1.5))
    assert query.exception() is None


def test_registry_refresh_takes_effect_on_next_run(spark, workspace, bus, registry):
    def run_pipeline(hour: int) -> list[tuple]:
        bus.send(
            make_message_body(at(hour), 1, 25.0), make_message_body(at(hour), 4, 35.0)
        )
        report_df = run_flow(
            spark, bus.source, registry, workspace.folder, workspace.database
        )
        return collect_sorted_tuples(report_df, *REPORT_COLUMNS)

    assert run_pipeline(1) == [(1, at(1), 1)]
    refresh_dimensions(workspace, make_updated_registry(spark, registry))
    assert run_pipeline(2) == [(1, at(1), 1), (4, at(2), 1)]


@pytest.mark.parametrize("before", ["never ran", "is behind", "crashed"])
def test_pipeline_writes_no_duplicates_after_rebuild(
    spark, workspace, bus, registry, before
):
    bus.send(make_message_body(at(1), 1, 35.0))
    if before == "is behind":
        start_flow(workspace, bus.source, registry)
    if before == "crashed":
        finish(start_ingest(workspace, bus.source))
        with pytest.raises(StreamingQueryException):
            finish(start_enrich(workspace, new_readings(workspace), lambda: 1 / 0))
    bus.send(make_message_body(at(2), 1, 35.0))
    rebuild(workspace, bus.source.read(spark), make_updated_registry(spark, registry))
    bus.send(make_message_body(at(3), 1, 25.0), make_message_body(at(4), 1, 35.0))
    start_flow(workspace, bus.source, registry)
    assert collect_sorted_tuples(read_current_report(workspace), *REPORT_COLUMNS) == [
        (1, at(hour), 1) for hour in (1, 2, 4)
    ]
    assert count_layer_rows(spark, workspace.database) == [4, 0, 4, 3]


def test_running_pipeline_processes_backfilled_readings_exactly_once(
    spark, bus, registry
):
    with ScratchWorkspace(spark, SHORT_INTERVAL) as workspace:
        bus.send(make_message_body(at(1), 1, 25.0))
        queries = start_flow(workspace, bus.source, registry)
        replay_df = decode(
            make_messages_df(
                spark,
                make_message_body(at(1), 1, 25.0),
                make_message_body(at(2), 1, 25.0),
            )
        )
        for _ in range(2):
            merge_replay(
                workspace.bronze, workspace.table("keyless", BRONZE), replay_df
            )
            for query in queries:
                catch_up(query)
        with pytest.raises(RuntimeError, match="stop these streams"):
            rebuild(workspace, bus.source.read(spark), registry)
    assert collect_sorted_tuples(read_current_report(workspace), *REPORT_COLUMNS) == [
        (1, at(1), 1),
        (1, at(2), 1),
    ]


def test_named_workspace_teardown_preserves_resources_it_does_not_own(
    spark, bus, registry, tmp_path, new_run
):
    def open_workspace() -> Workspace:
        return Workspace(spark, str(tmp_path), "named_plant", SHORT_INTERVAL)

    existing_table = open_workspace().table("earlier", BRONZE)
    existing_table.make_folder()
    new_run()
    bus.send(make_message_body(at(1), 1, 25.0))
    start_flow(open_workspace(), bus.source, registry)
    spark.range(3).write.saveAsTable("named_plant.mine")
    assert (
        open_workspace().teardown()
        == open_workspace().teardown()
        == [existing_table.path]
    )
    assert not spark.streams.active and not list(tmp_path.glob("checkpoints/*"))
    assert not spark.catalog.tableExists("named_plant.bronze")
    assert (
        spark.table("named_plant.mine").count(),
        bus.source.read(spark).count(),
    ) == (3, 1)
    spark.sql("DROP TABLE named_plant.mine")
    open_workspace().teardown()
    assert not spark.catalog.databaseExists("named_plant")


def test_auto_compaction_limits_small_files_and_preserves_rows(spark, awkward_fleet):
    expected_sql = """
        SELECT 'silver', count(*), count(DISTINCT device_id) FROM bus_silver
        UNION ALL
        SELECT if(temperature IS NULL, 'error_queue', 'bronze'), count(*), count(DISTINCT device_id)
        FROM decoded GROUP BY ALL
    """
    actual_df = stream_auto_compaction(
        spark, awkward_fleet, 7, AutoCompaction(max_small_files=3)
    )
    expected_counts = collect_sorted_tuples(
        run_duckdb_query(awkward_fleet, prepend_layer_definitions(expected_sql))
    )
    assert (
        collect_sorted_tuples(actual_df, "layer", "n_rows", "n_devices")
        == expected_counts
    )
    for layer in collect_records(actual_df):
        assert (
            layer.rows_on_disk == layer.n_rows
            and layer.n_files <= layer.peak_small_files == 3
        )


def test_compaction_concurrent_with_downstream_streams_causes_no_loss_or_duplicates(
    spark, bus, registry
):
    message_count = 40
    aggressive_compaction = AutoCompaction(max_small_files=1)
    with ScratchWorkspace(
        spark, SHORT_INTERVAL / 10, compaction=aggressive_compaction
    ) as workspace:
        queries = start_flow(workspace, bus.source, registry)
        for index in range(message_count):
            bus.send(make_message_body(at(days=index % 2), 1, 25.0))
            time.sleep(0.2)
        for query in queries:
            catch_up(query)
    assert count_layer_rows(spark, workspace.database) == [
        message_count,
        0,
        message_count,
        2,
    ]
    assert (
        collect_sorted_tuples(read_current_report(workspace), "no_of_alarms")
        == [(message_count // 2,)] * 2
    )


def test_supervise_propagates_stream_failure(workspace, bus):
    bus.send(b"")
    query = workspace.start_batches("broken", bus.stream(), lambda *_: 1 / 0)
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        supervise([query], timedelta(minutes=1))


def test_cli_lists_and_runs_jobs(spark, two_sites, tmp_path, capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
    main(["run", "plant_map_status", "--tables", two_sites])
    assert "North" in capsys.readouterr().out
    main(
        [
            "run",
            "plant_map_status",
            "--tables",
            two_sites,
            "--output",
            str(tmp_path / "map"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "map")).count() == 2


def test_pipeline_resumes_after_each_maintenance_command(
    spark, workspace, two_sites, bus, capsys
):
    workspace_args = ["--folder", workspace.folder, "--database", workspace.database]
    input_args = ["--tables", two_sites, "--source", str(bus.folder)]

    def run_and_count_rows(*command: str) -> list[int]:
        main([*command, *workspace_args])
        return count_layer_rows(spark, workspace.database)

    bus.send(make_message_body(at(9), 1, 25.0), make_message_body(at(30), 1, "25,5"))
    bus.send(make_message_body(at(10), 1, 25.0))
    assert run_and_count_rows(
        "flow", *input_args, "--option", "maxFilesPerTrigger=1"
    ) == [2, 1, 2, 2]
    assert (
        run_and_count_rows("compact", "bronze")
        == run_and_count_rows("compact", "silver")
        == [2, 1, 2, 2]
    )
    assert run_and_count_rows("replay-errors") == [3, 0, 2, 2]
    assert run_and_count_rows(
        "flow", *input_args, "--every", "0.1", "--duration", "0.1"
    ) == [3, 0, 3, 3]
    assert run_and_count_rows("purge", "silver", "--before", "2025-03-04") == [
        3,
        0,
        1,
        3,
    ]
    assert run_and_count_rows("rebuild", *input_args) == [2, 1, 2, 2]
    bus.send(make_message_body(at(11), 1, 25.0))
    assert run_and_count_rows("flow", *input_args) == [3, 1, 3, 3]
    capsys.readouterr()
    main(["files", "error_queue", *workspace_args])
    assert capsys.readouterr().out.count(".parquet") == 1
    assert run_and_count_rows("refresh", "--tables", two_sites) == [3, 1, 3, 3]
    main(["end", *workspace_args])
    assert not spark.catalog.databaseExists(workspace.database)
