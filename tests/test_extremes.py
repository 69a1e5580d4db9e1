"""Tests that empty tables and a device's extreme values do not fail jobs or corrupt results."""

import statistics
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime

import pytest

from kelvinlake.jobs import JOBS
from kelvinlake.learning.profiles import build_daily_profiles
from kelvinlake.quality.sequence import find_sequence_gaps
from kelvinlake.reports.clipping import fit_sigma_clipped_limits
from kelvinlake.schemas import BUS_MESSAGES, READINGS
from kelvinlake.sources.replay import split_into_time_batches
from tests.support import at, frame, make_message_row, collect_sorted_tuples

LARGEST_FLOAT = 3.4e38
FIT_COLUMNS = ("n_rounds", "n_kept", "temp_mu", "temp_sigma")


def fit_sigma_clipping(spark, values: list[float]) -> tuple:
    temperatures_df = frame(
        spark, "s_st_id long, temperature double", [(1, value) for value in values]
    )
    (fit,) = collect_sorted_tuples(
        fit_sigma_clipped_limits(temperatures_df), *FIT_COLUMNS
    )
    return fit


def test_all_jobs_run_concurrently_on_empty_tables(spark, empty_fleet):
    with ThreadPoolExecutor(4) as pool:
        row_counts = pool.map(
            lambda job: len(job(spark, empty_fleet).collect()), JOBS.values()
        )
    assert {
        name: row_count for name, row_count in zip(JOBS, row_counts) if row_count
    } == {
        "bronze_maintenance_cycle": 12,
        "describe_silver_table": 14,
        "layer_file_inventory": 2,
        "stream_auto_compaction": 3,
        "teardown_workspace": 4,
        "watermark_loss_by_delay": 6,
    }


def test_clipping_extreme_outliers_preserves_precision(spark):
    inliers = [15 + n / 10 for n in range(40)]
    expected = (1, 40, statistics.fmean(inliers), statistics.pstdev(inliers))
    assert fit_sigma_clipping(
        spark, [*inliers, LARGEST_FLOAT, LARGEST_FLOAT]
    ) == pytest.approx(expected)


def test_clipping_stops_after_twenty_iterations(spark):
    assert fit_sigma_clipping(spark, [0.0] * 30 + [10.0**n for n in range(25)])[
        :2
    ] == (20, 35)


def test_profile_standardisation_is_scale_invariant(spark):
    scales = [1.0, 1e300, 1e-300]
    rows = [
        (at(hour), n, scale * (hour % 2))
        for n, scale in enumerate(scales)
        for hour in range(24)
    ]
    profiles = build_daily_profiles(frame(spark, READINGS, rows)).toArrow()["profile"]
    assert profiles.to_pylist() == [[-1.0, 1.0] * 12] * 3


def test_sequence_gaps_support_full_int64_range(spark):
    int64_min, int64_max = -(2**63), 2**63 - 1
    messages_df = frame(
        spark,
        BUS_MESSAGES,
        [make_message_row(n, None, at()) for n in (int64_min, 0, int64_max)],
    )
    gaps = collect_sorted_tuples(
        find_sequence_gaps(messages_df), "first_missing", "n_missing"
    )
    assert gaps == [(int64_min + 1, int64_max), (1, int64_max - 1)]


def test_min_and_max_timestamps_can_be_replayed_and_stored(spark, workspace):
    rows = [
        (timestamp.replace(tzinfo=UTC), 1, 1.0)
        for timestamp in (datetime.min, at(), datetime.max)
    ]
    inbox_table = workspace.table("inbox", READINGS, "event_time")
    for batch_df, _ in split_into_time_batches(
        frame(spark, READINGS, rows), "event_time", deliveries=2
    ):
        inbox_table.append(batch_df)
    assert collect_sorted_tuples(inbox_table.read()) == rows
