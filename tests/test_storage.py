"""Tests for table storage, catalog registration, and workspaces."""

from collections import Counter
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kelvinlake.maintenance.retention import purge
from kelvinlake.schemas import READINGS
from kelvinlake.session import (
    SHARED_FOLDER_CONF,
    SHUFFLE_PARTITIONS_CONF,
    materialize,
    get_shared_folder,
)
from kelvinlake.storage.compaction import compact
from kelvinlake.storage.files import Files
from kelvinlake.storage.merge import upsert_max
from kelvinlake.storage.staging import ConcurrentWriteError
from kelvinlake.storage.table import NULL_PARTITION, Batch, ConsumerLagError, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish
from tests.support import at, frame, to_local_path, collect_sorted_tuples

MONDAY, TUESDAY = "2025-03-03", "2025-03-04"
ON_MONDAY = (at(23, 59), 1, 1.0)
ON_TUESDAY = (at(24), 1, 2.0)
TIMELESS = (None, 1, 3.0)
LATE_READING = (at(1), 2, 4.0)


@pytest.fixture
def table(spark, tmp_path):
    readings_table = Table(
        spark, str(tmp_path / "o'clock, readings"), READINGS, "event_time"
    )
    readings_table.append(
        frame(spark, READINGS, [ON_MONDAY, ON_TUESDAY, TIMELESS]), Batch("feed", 0)
    )
    return readings_table


def reopen_table(table: Table) -> Table:
    return Table(table.spark, table.path, table.schema, table.dated_by)


def failing(rows):
    return rows.withColumn("temperature", F.raise_error("disk full").cast("double"))


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = Table(spark, str(tmp_path / "new"), READINGS, "event_time")
    assert not table.exists()
    assert (table.read().schema, table.read().count()) == (READINGS, 0)


def test_rows_are_partitioned_by_utc_date_in_any_time_zone(strained, table):
    assert table.dates() == [MONDAY, TUESDAY, NULL_PARTITION]
    assert sorted(table.dates_of(table.read())) == table.dates()
    assert collect_sorted_tuples(table.read([TUESDAY, NULL_PARTITION])) == [
        ON_TUESDAY,
        TIMELESS,
    ]


def test_timestamp_column_has_parquet_statistics(table):
    (file_uri,) = table.read([TUESDAY]).inputFiles()
    column_metadata = (
        pq.read_metadata(unquote(urlparse(file_uri).path)).row_group(0).column(0)
    )
    assert column_metadata.statistics.min == at(24)


def test_batch_append_is_idempotent_after_compaction_and_restart(spark, table, new_run):
    late_df = frame(spark, READINGS, [LATE_READING])
    table.append(late_df, Batch("feed", 1))
    assert compact(table) == [MONDAY]
    new_run()
    for batch_id in (0, 1):
        reopen_table(table).append(late_df, Batch("feed", batch_id))
    assert collect_sorted_tuples(table.read()) == [
        LATE_READING,
        ON_MONDAY,
        ON_TUESDAY,
        TIMELESS,
    ]


@pytest.mark.parametrize(
    "write",
    [
        lambda table: table.append(failing(table.read())),
        lambda table: table.replace(failing(table.read())),
        lambda table: table.rewrite([MONDAY], failing),
    ],
    ids=["append", "replace", "rewrite"],
)
def test_failed_write_leaves_table_unchanged(table, write):
    with pytest.raises(Exception, match="disk full"):
        write(table)
    assert collect_sorted_tuples(reopen_table(table).read()) == [
        ON_MONDAY,
        ON_TUESDAY,
        TIMELESS,
    ]


def test_upsert_rewrites_only_affected_partitions(spark, table):
    unaffected_files = table.read([TUESDAY, NULL_PARTITION]).inputFiles()
    corrected = (at(23, 59), 1, 9.0)
    upsert_max(table, frame(spark, READINGS, [corrected, LATE_READING]), "temperature")
    assert collect_sorted_tuples(table.read()) == [
        LATE_READING,
        corrected,
        ON_TUESDAY,
        TIMELESS,
    ]
    assert table.read([TUESDAY, NULL_PARTITION]).inputFiles() == unaffected_files


@pytest.mark.parametrize("renames", [1, 2, 4])
def test_commit_interrupted_between_renames_rolls_forward(
    table, monkeypatch, new_run, renames
):
    original_rename = Files.rename
    allowed_renames = iter(range(renames))

    def rename_or_fail(*args):
        if next(allowed_renames, None) is None:
            raise OSError("power cut")
        original_rename(*args)

    new_run()
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Files, "rename", rename_or_fail)
        table.rewrite(
            table.dates(), lambda rows: rows.withColumn("device_id", F.lit(7))
        )
    new_run()
    assert collect_sorted_tuples(
        reopen_table(table).read(), "device_id", "temperature"
    ) == [(7, 1), (7, 2), (7, 3)]


def test_rewrite_rejects_rows_outside_target_partitions(spark, table):
    with pytest.raises(ValueError, match="outside its dates"):
        table.rewrite([TUESDAY], lambda _: frame(spark, READINGS, [LATE_READING]))


def test_rewrite_preserves_concurrently_appended_rows(spark, table):
    def truncate_with_concurrent_append(rows):
        reopen_table(table).append(frame(spark, READINGS, [LATE_READING]))
        return rows.limit(0)

    table.rewrite([MONDAY], truncate_with_concurrent_append)
    assert collect_sorted_tuples(table.read()) == [LATE_READING, ON_TUESDAY, TIMELESS]


def test_rewrite_fails_when_concurrent_rewrite_commits_first(table):
    def commit_conflicting_rewrite(*_):
        reopen_table(table).rewrite([MONDAY], lambda existing_df: existing_df.limit(0))

    with pytest.raises(ConcurrentWriteError):
        table.rewrite_files(
            list(table.file_sizes(MONDAY)),
            [MONDAY],
            lambda rows: rows,
            commit_conflicting_rewrite,
        )
    assert collect_sorted_tuples(table.read()) == [ON_TUESDAY, TIMELESS]


def test_replaced_files_are_deleted_only_if_written_by_current_run(table, new_run):
    def count_parquet_files() -> int:
        return len(list(to_local_path(table.path).rglob("*.parquet")))

    table.rewrite([MONDAY], lambda rows: rows)
    assert (count_parquet_files(), table.retired_folder()) == (3, None)
    new_run()
    table.rewrite([MONDAY], lambda rows: rows)
    assert count_parquet_files() == 4
    assert collect_sorted_tuples(
        table.spark.read.parquet(f"{table.retired_folder()}/*")
    ) == [ON_MONDAY]
    assert collect_sorted_tuples(table.read()) == [ON_MONDAY, ON_TUESDAY, TIMELESS]


def test_caller_owned_folder_is_never_deleted(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    files.make_folder(files.fresh(str(tmp_path)))
    files.claim(files.absolute(str(tmp_path)))
    assert not files.remove_if_own(files.absolute(str(tmp_path)))
    assert len(list(tmp_path.iterdir())) == 1


@pytest.mark.parametrize("dated_by", ["event_time", None])
def test_path_catalog_and_new_stream_reads_are_consistent(spark, workspace, dated_by):
    table = workspace.table("readings", READINGS, dated_by)
    workspace.publish(table)

    def assert_all_reads_match(*expected):
        streamed_rows = []
        stream_df = spark.readStream.schema(READINGS).parquet(table.path)
        writer = stream_df.writeStream.foreachBatch(
            lambda rows, _: streamed_rows.extend(collect_sorted_tuples(rows))
        )
        finish(writer.trigger(availableNow=True).start())
        assert [row[:3] for row in streamed_rows] == list(expected)
        for df in (
            spark.read.parquet(table.path),
            workspace.view("readings"),
            table.read(),
        ):
            assert collect_sorted_tuples(df, *READINGS.names) == list(expected)

    table.append(frame(spark, READINGS, [ON_MONDAY, TIMELESS]))
    table.append(frame(spark, READINGS, [LATE_READING]))
    assert_all_reads_match(LATE_READING, ON_MONDAY, TIMELESS)
    assert compact(table)
    assert_all_reads_match(LATE_READING, ON_MONDAY, TIMELESS)
    purge(table, at(2))
    assert_all_reads_match(ON_MONDAY, TIMELESS)
    table.replace(frame(spark, READINGS, [ON_TUESDAY]))
    assert_all_reads_match(ON_TUESDAY)


def test_catalog_query_prunes_date_partitions(spark, workspace):
    table = workspace.table("readings", READINGS, "event_time")
    table.append(frame(spark, READINGS, [ON_MONDAY, ON_TUESDAY]))
    workspace.publish(table)
    to_local_path(*table.file_sizes(MONDAY)).write_text("a made-up broken file")
    tuesday_df = workspace.view("readings").filter(f"utc_date = DATE'{TUESDAY}'")
    assert collect_sorted_tuples(tuesday_df, *READINGS.names) == [ON_TUESDAY]


def test_old_and_new_consumers_read_rows_exactly_once_across_compactions(
    spark, workspace, table
):
    rows_by_consumer = {"old": [], "new": []}

    def run_consumer(name):
        stream_df = workspace.follow(table, name)
        consumed = rows_by_consumer[name]
        finish(
            workspace.start_batches(
                name,
                stream_df,
                lambda df, _: consumed.extend(collect_sorted_tuples(df)),
            )
        )

    run_consumer("old")
    table.append(frame(spark, READINGS, [LATE_READING]))
    assert compact(table) == []
    with pytest.raises(ConsumerLagError):
        table.rewrite([MONDAY], lambda rows: rows)
    run_consumer("old")
    assert compact(table) == [MONDAY]
    run_consumer("old")
    run_consumer("new")
    assert (
        Counter(rows_by_consumer["old"])
        == Counter(rows_by_consumer["new"])
        == Counter(collect_sorted_tuples(table.read()))
    )


def test_local_stream_uses_one_shuffle_partition_per_core_and_preserves_conf(
    spark, bus, configure
):
    configure(SHUFFLE_PARTITIONS_CONF, 1)
    spark.conf.unset(SHUFFLE_PARTITIONS_CONF)
    conf_before = spark.conf.getAll
    bus.send(b"")
    counts_df = bus.stream().groupBy("publisher").count()
    query = ScratchWorkspace(spark).start_batches(
        "n", counts_df, lambda df, _: df.collect(), "update"
    )
    finish(query)
    (state_operator,) = query.lastProgress.stateOperators
    assert state_operator.numShufflePartitions == spark.sparkContext.defaultParallelism
    assert spark.conf.getAll == conf_before


def test_rejects_sql_injection_in_database_name(spark, tmp_path):
    with pytest.raises(ValueError, match="plain database name"):
        Workspace(spark, str(tmp_path), "a`; DROP DATABASE b")


def test_checkpoints_and_scratch_tables_use_shared_folder(spark, workspace):
    shared_folder = spark.conf.get(SHARED_FOLDER_CONF)
    checkpoints_before = set(Path(shared_folder).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(3))
    assert set(Path(shared_folder).glob("*/rdd-*")) - checkpoints_before
    assert materialized_df.count() == 3
    assert to_local_path(workspace.folder).parent == Path(shared_folder)


def test_shared_folder_is_required_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda _conf, _key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONF):
        get_shared_folder(spark)
