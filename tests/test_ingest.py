"""Tests for exactly-once bronze ingestion of messages and files. Malformed bodies are synthetic."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from kelvinlake.schemas import BUS_MESSAGES, READINGS
from kelvinlake.session import BATCH_BYTES_CONF
from kelvinlake.sources.bus import BusSource
from kelvinlake.storage.workspace import Workspace
from kelvinlake.streaming.control import finish
from kelvinlake.streaming.dedup import start_dedup_ingest
from kelvinlake.streaming.ingest import start_ingest, read_ingested_messages
from kelvinlake.streaming.landing import (
    get_bad_lines_table,
    summarize_landing,
    start_landing_ingest,
)
from tests.support import (
    NAN,
    at,
    make_message_body,
    frame,
    make_message_row,
    make_messages_df,
    collect_sorted_tuples,
)

GOOD = make_message_body(at(1), 1, 15.5)
FAULT = make_message_body(at(2), 1, "ERROR")


def stored(workspace) -> list[tuple]:
    return collect_sorted_tuples(read_ingested_messages(workspace, "sequence_number"))


def test_restart_resumes_from_checkpoint_and_replay_is_idempotent(
    spark, workspace, bus, replayed
):
    bus.send(GOOD, FAULT)
    finish(start_ingest(workspace, bus.source))
    bus.send(GOOD, None)
    reopened_workspace = Workspace(spark, workspace.folder, workspace.database)
    replayed(start_ingest, reopened_workspace, bus.source)
    finish(start_ingest(reopened_workspace, bus.source))
    assert stored(reopened_workspace) == [(0, True), (1, False), (2, True), (3, False)]
    assert collect_sorted_tuples(reopened_workspace.error_queue.read()) == [
        (*make_message_row(1, FAULT), FAULT.decode(), at(2), 1, None),
        (*make_message_row(3, None), None, None, None, None),
    ]


def test_recovers_from_crash_between_bronze_and_error_queue_writes(
    workspace, bus, monkeypatch
):
    def fail_append(*_):
        raise OSError("error queue unreachable")

    bus.send(GOOD, FAULT)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(workspace.error_queue, "append", fail_append)
        finish(start_ingest(workspace, bus.source))
    assert stored(workspace) == [(0, True)]
    finish(start_ingest(workspace, bus.source))
    assert stored(workspace) == [(0, True), (1, False)]


def test_backlog_is_read_once_in_bounded_batches(workspace, bus, configure):
    configure(BATCH_BYTES_CONF, 1)
    bus.send(GOOD, FAULT)
    bus.send(FAULT, GOOD)
    query = start_ingest(workspace, bus.source)
    finish(query)
    assert [batch.numInputRows for batch in query.recentProgress] == [2, 2]
    assert stored(workspace) == [(0, True), (1, False), (2, False), (3, True)]


def test_start_time_is_inclusive_and_cannot_change_on_restart(workspace, bus):
    bus.send(GOOD, FAULT, enqueued=at(5, seconds=-0.001))
    bus.send(GOOD, enqueued=at(5))
    finish(start_ingest(workspace, bus.source, at(5)))
    bus.send(FAULT, enqueued=at(6))
    finish(start_ingest(workspace, bus.source, at(9)))
    assert stored(workspace) == [(2, True), (3, False)]


@pytest.mark.parametrize("backlog", [[], [GOOD, FAULT]], ids=["empty bus", "backlog"])
def test_latest_skips_backlog_but_ingests_messages_sent_while_stopped(
    workspace, bus, backlog
):
    bus.send(*backlog)
    finish(start_ingest(workspace, bus.source, "latest"))
    bus.send(GOOD)
    finish(start_ingest(workspace, bus.source, "latest"))
    assert stored(workspace) == [(len(backlog), True)]


def test_source_format_and_options_are_configurable(spark, workspace, tmp_path):
    make_messages_df(spark, GOOD, FAULT).write.json(str(tmp_path / "monday"))
    source = BusSource(str(tmp_path), "json", {"recursiveFileLookup": "true"})
    finish(start_ingest(workspace, source))
    assert stored(workspace) == [(0, True), (1, False)]


def test_connector_columns_are_mapped_to_message_schema(spark):
    columns = (
        "0 AS partition_id",
        "value AS sequence_number",
        "timestamp AS enqueued_time",
    )
    assert (
        BusSource(format="rate", columns=columns).stream(spark).columns
        == BUS_MESSAGES.names
    )
    kafka_schema = (
        "key binary, value binary, partition int, offset long, timestamp timestamp"
    )
    kafka_df = frame(spark, kafka_schema, [(b"gateway", GOOD, 0, 5, at(3))])
    mapped_df = kafka_df.selectExpr(*BusSource.kafka({}).columns).to(BUS_MESSAGES)
    assert collect_sorted_tuples(mapped_df) == [make_message_row(5, GOOD, at(3))]


def test_seek_sets_kafka_start_options():
    source = BusSource.kafka({"subscribe": "plant"})
    assert source.seek("earliest").options == {
        "subscribe": "plant",
        "startingOffsets": "earliest",
    }
    assert source.seek("latest").options["startingOffsets"] == "latest"
    assert source.seek(at(seconds=0.25)).options["startingTimestamp"] == "1740960000250"


def test_deduplicates_regardless_of_lateness_or_formatting(
    workspace, bus, replayed, either_way
):
    old_event_time = datetime(2000, 1, 1, tzinfo=UTC)
    reformatted_body = b'{"temperature": 1.55e1, "deviceId": 1, "timestamp": "2025-03-03T02:00:00+01:00"}'
    bus.send(
        GOOD,
        GOOD,
        make_message_body(at(1), 2, NAN),
        make_message_body(at(1), 3, 0.0),
        make_message_body(at(days=90), 1, 1.0),
    )
    finish(start_dedup_ingest(workspace, bus.source))
    bus.send(
        reformatted_body,
        make_message_body(at(1), 2, NAN),
        make_message_body(at(1), 3, -0.0),
        make_message_body(None, 1, 3.0),
    )
    bus.send(
        make_message_body(at(1), 1, 16.0),
        make_message_body(old_event_time, 1, 2.0),
        FAULT,
    )
    replayed(start_dedup_ingest, workspace, bus.source)
    assert collect_sorted_tuples(workspace.bronze.read(), *READINGS.names) == [
        (old_event_time, 1, 2.0),
        (at(1), 1, 15.5),
        (at(1), 1, 16.0),
        (at(1), 2, pytest.approx(NAN, nan_ok=True)),
        (at(1), 3, 0.0),
        (at(days=90), 1, 1.0),
    ]
    assert collect_sorted_tuples(workspace.error_queue.read(), "body") == [
        (FAULT,),
        (make_message_body(None, 1, 3.0),),
    ]


def test_files_of_any_age_load_once_and_bad_lines_record_source_file(
    workspace, tmp_path, replayed
):
    json_array = b"[" + GOOD + b", " + GOOD + b"]"
    first_file = tmp_path / "first.jsonl"
    second_file = tmp_path / "second.jsonl"
    first_file.write_bytes(b"\n".join([GOOD, GOOD, FAULT]))
    finish(start_landing_ingest(workspace, str(tmp_path)))
    second_file.write_bytes(b"\n".join([json_array, make_message_body(at(3), 1, NAN)]))
    os.utime(second_file, (at().timestamp(),) * 2)
    replayed(start_landing_ingest, workspace, str(tmp_path))
    assert collect_sorted_tuples(summarize_landing(workspace)) == [
        (1, 3, 1, at(3)),
        (None, 0, 1, None),
    ]
    quarantined_rows = collect_sorted_tuples(
        get_bad_lines_table(workspace).read(), "source_file", "payload"
    )
    assert [
        (path.rsplit("/")[-1], payload.encode()) for path, payload in quarantined_rows
    ] == [
        (first_file.name, FAULT),
        (second_file.name, json_array),
    ]
