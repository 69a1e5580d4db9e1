"""Tests for deduplicating batches that are too large for a single task."""

import re

import pytest
from pyspark.sql import functions as F

from kelvinlake.operators.skew import deduplicate_by_keys
from kelvinlake.schemas import READINGS
from kelvinlake.session import ROWS_PER_PARTITION_CONF, ROWS_PER_TASK_CONF
from kelvinlake.streaming.control import finish
from kelvinlake.streaming.dedup import start_dedup_ingest
from tests.support import (
    NAN,
    at,
    make_message_body,
    frame,
    get_physical_plan,
    collect_sorted_tuples,
)


def test_dedup_partition_count_scales_with_batch_size(
    workspace, bus, configure, monkeypatch
):
    """Uses synthetic messages."""
    configure(ROWS_PER_PARTITION_CONF, 2)
    plans = []
    original_append = workspace.bronze.append

    def capture_plan_and_append(df, label):
        plans.append(get_physical_plan(df))
        original_append(df, label)

    monkeypatch.setattr(workspace.bronze, "append", capture_plan_and_append)
    readings = [(at(1), device, 25.0) for device in range(30)]
    for batch in (readings[:20], readings[10:]):
        bus.send(*(make_message_body(*reading) for reading in batch * 2))
        finish(start_dedup_ingest(workspace, bus.source))
        partition_counts = re.findall(
            r"hashpartitioning\(device_id.*, (\d+)\), REPARTITION_BY_NUM", plans[-1]
        )
        assert partition_counts and min(map(int, partition_counts)) >= 40 / 2
    assert collect_sorted_tuples(workspace.bronze.read(), *READINGS.names) == readings


@pytest.mark.parametrize("copies", [1, 500])
def test_removes_duplicates_with_and_without_skew(spark, configure, copies):
    configure(ROWS_PER_PARTITION_CONF, 40)
    configure(ROWS_PER_TASK_CONF, 40)
    distinct_rows = [
        (at(1), device, value) for device in range(10) for value in (0.0, 1.0, NAN)
    ]
    distinct_rows += [(None, 1, 1.0), (at(1), None, 1.0)]
    readings_df = frame(
        spark, READINGS, distinct_rows * 2 + [(at(1), 1, -0.0)] * copies
    )
    deduplicated_df = deduplicate_by_keys(
        readings_df, READINGS.names, ["device_id", "event_time"]
    )
    assert deduplicated_df.columns == READINGS.names
    counts_df = deduplicated_df.groupBy(READINGS.names).agg(
        F.count("*").alias("copies")
    )
    assert collect_sorted_tuples(counts_df, "copies") == [(1,)] * len(distinct_rows)
    deduplicates_before_shuffle = "LeftSemi" in get_physical_plan(deduplicated_df)
    assert deduplicates_before_shuffle == (copies > 40)
