"""Scalability tests: task memory, shuffles and broadcasts stay bounded as tables grow."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from kelvinlake.maintenance.backfill import bronze_backfill_merge
from kelvinlake.maintenance.cycle import bronze_maintenance_cycle
from kelvinlake.maintenance.inventory import layer_file_inventory
from kelvinlake.maintenance.repair import error_queue_replay
from kelvinlake.maintenance.retraction import retract_faulty_readings
from kelvinlake.operators.skew import partitioned
from kelvinlake.schemas import BRONZE, READINGS
from kelvinlake.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_PARTITION_CONF,
    ROWS_PER_TASK_CONF,
    SHUFFLE_PARTITIONS_CONF,
    tuned_writes,
)
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.registry import Registry
from kelvinlake.storage.compaction import AutoCompaction, compact
from kelvinlake.streaming.alarms import stream_gold_alarm_report
from kelvinlake.streaming.dedup import stream_dedup_ingest
from kelvinlake.streaming.enrich import (
    stream_silver_enrich,
    stream_silver_live_registry,
)
from kelvinlake.streaming.flow import bus_to_dashboard, run_flow, teardown_workspace
from kelvinlake.streaming.ingest import stream_bronze_ingest, stream_error_queue
from kelvinlake.streaming.recovery import restart_after_stop
from kelvinlake.timeseries.defects import stuck_sensor_runs, temperature_jumps
from kelvinlake.timeseries.outliers import rolling_outliers
from kelvinlake.timeseries.sampling import resample_regular_grid
from kelvinlake.timeseries.shifts import temperature_change_points
from tests.support import (
    INF,
    NAN,
    at,
    make_message_body,
    frame,
    make_message_row,
    get_physical_plan,
    collect_sorted_tuples,
    write_input_tables,
)

MAX_WRITERS_CONFIG_KEY = "spark.sql.maxConcurrentOutputFileWriters"


@pytest.fixture(scope="module")
def fleet(tmp_path_factory):
    """Write input tables for 40 devices with 10 hourly readings each, plus synthetic messages."""
    bodies = [
        make_message_body(at(1), 1, 25.0),
        make_message_body(at(25), 2, 25.0),
        make_message_body(at(2), 3, "12,5"),
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("fleet"),
        bus_messages=[
            make_message_row(*indexed_body) for indexed_body in enumerate(bodies)
        ],
        readings=[
            (at(hour), device_id, 25.0) for device_id in range(40) for hour in range(10)
        ],
        devices=[(device_id, 1, 1) for device_id in range(40)],
        sensor_types=[(1, "probe", "Acme", 10.0, 20.0)],
        locations=[(1, "North", "Leeds", 53.8, -1.5)],
        inspections=[(1, 1, at(5), True)],
    )


@pytest.fixture
def plain_session(spark, configure):
    """Return the session with the concurrent writer limit unset, as if created externally."""
    configure(MAX_WRITERS_CONFIG_KEY, 0)
    spark.conf.unset(MAX_WRITERS_CONFIG_KEY)
    return spark


@pytest.fixture
def writes(monkeypatch):
    """Record each write's table name, physical plan, and whether Spark sorts it by date."""
    recorded_writes = []
    original_parquet = DataFrameWriter.parquet

    def record_write(writer, path, **options):
        df, table_name = writer._df, path.split("/")[-3]
        requires_sort = df.sparkSession.conf.get(MAX_WRITERS_CONFIG_KEY) == "0"
        recorded_writes.append(
            SimpleNamespace(
                table=table_name, plan=get_physical_plan(df), sorts=requires_sort
            )
        )
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_write)
    return recorded_writes


@pytest.fixture
def compacting(monkeypatch):
    """Force bronze compaction after every micro-batch, as if each had written many files."""

    def force_compaction(_, table, dates):
        if table.name == "bronze":
            table.rewrite_files(table.require_followed(dates), dates, lambda df: df)

    monkeypatch.setattr(AutoCompaction, "tidy", force_compaction)


def test_named_workspace_compacts_without_sorting(
    plain_session, workspace, fleet, writes, compacting
):
    source = BusSource.retained(fleet)
    registry = Registry.load(plain_session, fleet)
    run_flow(plain_session, source, registry, workspace.folder, workspace.database)
    assert [write.sorts for write in writes if write.table == "bronze"] == [
        False,
        False,
    ]
    assert plain_session.conf.get(MAX_WRITERS_CONFIG_KEY, None) is None


def test_overlapping_tuned_writes_restore_config_after_last_exit(plain_session):
    original_conf = plain_session.conf.getAll
    first_context = tuned_writes(plain_session)
    first_context.__enter__()
    with tuned_writes(plain_session):
        first_context.__exit__(None, None, None)
        assert plain_session.conf.get(MAX_WRITERS_CONFIG_KEY) != "0"
    assert plain_session.conf.getAll == original_conf


INGESTION_JOBS = [
    bus_to_dashboard,
    layer_file_inventory,
    restart_after_stop,
    stream_bronze_ingest,
    stream_error_queue,
    teardown_workspace,
    error_queue_replay,
    stream_dedup_ingest,
]


@pytest.mark.parametrize("job", INGESTION_JOBS)
def test_ingestion_jobs_write_without_sorting(
    plain_session, fleet, writes, compacting, job
):
    job(plain_session, fleet)
    assert sum(write.table == "bronze" for write in writes) >= 2
    assert not any(write.sorts for write in writes)


def get_exchange_columns(plan: str, exchange_type: str = "Exchange") -> list[set[str]]:
    """Return the input column names of each exchange of the given type in the plan."""
    inputs = re.findall(rf"\) {exchange_type}\nInput \[\d+\]: (.*)", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


SILVER_WRITE_JOBS = [
    stream_silver_enrich,
    stream_gold_alarm_report,
    retract_faulty_readings,
]


@pytest.mark.parametrize("job", SILVER_WRITE_JOBS)
def test_silver_writes_do_not_shuffle_readings_with_string_columns(
    spark, fleet, writes, job
):
    job(spark, fleet)
    plans = [write.plan for write in writes if write.table == "silver"]
    assert plans
    for plan in plans:
        assert not any(
            {"temperature", "site_name"} <= columns
            for columns in get_exchange_columns(plan)
        )


def test_silver_compaction_does_not_shuffle(spark, fleet, writes, configure):
    configure(BROADCAST_BYTES_CONF, 0)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure(SHUFFLE_PARTITIONS_CONF, 20)
    assert stream_gold_alarm_report(spark, fleet).count() == 400
    _, compaction_plan = (write.plan for write in writes if write.table == "silver")
    assert get_exchange_columns(compaction_plan) == []


def test_compaction_splits_writes_that_exceed_file_limit(
    spark, workspace, writes, monkeypatch
):
    monkeypatch.setattr("kelvinlake.storage.compaction._FILES_PER_WRITE", 2)
    table = workspace.table("days", READINGS, "event_time")
    rows = [(at(hour, days=day), 1, 25.0) for day in range(3) for hour in range(2)]
    table.append(frame(spark, READINGS, rows), rows_per_file=1)
    assert compact(table) == table.dates()
    assert (
        len(writes),
        table.data_files().count(),
        collect_sorted_tuples(table.read()),
    ) == (3, 3, rows)


ORDERED_WINDOW_JOBS = [
    stuck_sensor_runs,
    temperature_change_points,
    rolling_outliers,
    resample_regular_grid,
    temperature_jumps,
]


@pytest.mark.parametrize("job", ORDERED_WINDOW_JOBS)
def test_time_series_shuffle_partitions_scale_with_row_count(
    spark, fleet, configure, job
):
    configure(ROWS_PER_PARTITION_CONF, 4)
    shuffle_pattern = r"hashpartitioning\(device_id.*, (\d+)\), REPARTITION_BY_NUM"
    partition_counts = [
        int(n)
        for n in re.findall(shuffle_pattern, get_physical_plan(job(spark, fleet)))
    ]
    assert partition_counts and min(partition_counts) >= 400 / 4


BACKFILL_JOBS = [
    bronze_maintenance_cycle,
    bronze_backfill_merge,
]


@pytest.mark.parametrize("job", BACKFILL_JOBS)
def test_load_and_backfill_shuffle_history_once(spark, fleet, writes, configure, job):
    configure(ROWS_PER_PARTITION_CONF, 200)
    job(spark, fleet)
    load_plan, merge_plan, *_ = (
        write.plan for write in writes if write.table == "bronze"
    )
    assert get_exchange_columns(load_plan) + get_exchange_columns(merge_plan) == [
        {*BRONZE.names, "sent"}
    ]


@pytest.mark.parametrize(("seconds_apart", "thinned_out"), [(0, True), (60, False)])
def test_backfill_pre_deduplicates_hot_device_only_when_skewed_within_a_minute(
    spark, tmp_path, writes, configure, seconds_apart, thinned_out
):
    configure(ROWS_PER_TASK_CONF, 40)
    readings = [(at(seconds=59.5 + n * seconds_apart), 1, 25.0) for n in range(41)]
    merged_df = bronze_backfill_merge(
        spark, write_input_tables(tmp_path, readings=readings)
    )
    assert collect_sorted_tuples(merged_df, *READINGS.names) == sorted(set(readings))
    _, merge_plan, *_ = (write.plan for write in writes if write.table == "bronze")
    assert ("hashpartitioning(device_id" in merge_plan) == thinned_out


def test_live_registry_excludes_string_columns_from_device_exchanges(
    spark, fleet, writes
):
    assert stream_silver_live_registry(spark, fleet, deliveries=1).count() == 400
    (plan,) = (write.plan for write in writes if write.table == "silver")
    exchange_columns = get_exchange_columns(
        plan, "BroadcastExchange"
    ) + get_exchange_columns(plan)
    device_columns = set().union(
        *(columns for columns in exchange_columns if "device_id" in columns)
    )
    assert "l_id" in device_columns and not device_columns & {
        "site_name",
        "manufacturer",
    }


def test_outlier_filters_do_not_recompute_baseline(spark, fleet):
    conditions = re.findall(
        r"Condition : (.*)", get_physical_plan(rolling_outliers(spark, fleet))
    )
    assert any("sigma_before" in condition for condition in conditions)
    assert not any("SQRT" in condition for condition in conditions)


def test_baselines_shuffle_most_readings_once(spark, tmp_path, monkeypatch):
    shuffled_row_counts = []

    def count_and_shuffle(df, *args):
        shuffled_row_counts.append(df.count())
        return partitioned(df, *args)

    monkeypatch.setattr("kelvinlake.operators.series.partitioned", count_and_shuffle)
    normal_rows = [(at(n / 2), 1, 20.0 + n % 2) for n in range(1000)]
    spike = (at(48), 1, 90.0)
    invalid_rows = [
        (None, 1, 90.0),
        (at(47), None, 90.0),
        (at(47), 1, NAN),
        (at(47), 1, INF),
    ]
    input_dir = write_input_tables(
        tmp_path, readings=[*normal_rows, spike, spike, *invalid_rows]
    )
    outliers_df = rolling_outliers(spark, input_dir)
    assert collect_sorted_tuples(
        outliers_df, *READINGS.names, "n_baseline", "baseline_mean"
    ) == [(*spike, 12, 20.5)]
    assert len(normal_rows) < sum(shuffled_row_counts) < 1.1 * len(normal_rows)
