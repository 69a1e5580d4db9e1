"""Tests for sketch error bounds, including inputs too large to be represented exactly."""

import math

import numpy as np
from pyspark.sql import functions as F

from kelvinlake.reports.fleet import (
    active_devices,
    approx_active_devices,
    find_high_volume_devices,
)
from kelvinlake.reports.limits import approx_temperature_quantiles, estimate_quantiles
from tests.support import (
    assert_same_rows,
    run_duckdb_query,
    collect_records,
    collect_sorted_tuples,
)


def assert_close_in_rank(row, values) -> None:
    sorted_values, n = sorted(values), len(values)
    assert row.n_readings == n
    for quantile, estimate in ((0.01, row.p01), (0.5, row.p50), (0.99, row.p99)):
        min_rank = max(math.floor((quantile - 0.001) * n), 1)
        max_rank = min(math.ceil((quantile + 0.001) * n), n)
        assert sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]


def test_quantiles_use_finite_temperatures_per_sensor_type(spark, awkward_fleet):
    expected_sql = """
        SELECT s_st_id, list(temperature) AS values FROM readings JOIN devices USING (device_id)
        WHERE isfinite(temperature) AND s_st_id IS NOT NULL GROUP BY s_st_id
    """
    values_by_type = {
        row.s_st_id: row.values
        for row in collect_records(run_duckdb_query(awkward_fleet, expected_sql))
    }
    for row in collect_records(approx_temperature_quantiles(spark, awkward_fleet)):
        assert_close_in_rank(row, values_by_type.pop(row.s_st_id))
    assert not values_by_type


def test_quantiles_from_merged_sketches_stay_within_rank_error(spark):
    temperatures_df = spark.range(600_000, numPartitions=60).select(
        F.lit(1).alias("s_st_id"),
        (F.randn(1) + F.col("id") / 100_000).alias("temperature"),
    )
    (row,) = collect_records(estimate_quantiles(temperatures_df))
    assert_close_in_rank(row, np.asarray(temperatures_df.toArrow()["temperature"]))


def test_active_device_estimate_is_exact_at_low_cardinality(
    spark, awkward_fleet, either_way
):
    expected_sql = """
        SELECT period.grain, period.start AS period_start, count(*) AS n_readings,
               count(DISTINCT device_id) AS active_devices
        FROM (
            SELECT device_id, unnest([
                {'grain': 'hour', 'start': date_trunc('hour', event_time)},
                {'grain': 'day', 'start': date_trunc('day', event_time)},
                {'grain': 'all', 'start': NULL}
            ]) AS period
            FROM readings WHERE device_id IS NOT NULL AND event_time IS NOT NULL
        )
        GROUP BY ALL
    """
    actual_df = approx_active_devices(spark, awkward_fleet)
    assert_same_rows(actual_df, run_duckdb_query(awkward_fleet, expected_sql))


def test_high_cardinality_estimate_is_within_five_percent_and_ignores_duplicates(spark):
    readings_df = spark.range(300_000).select(
        F.col("id").alias("device_id"),
        F.timestamp_seconds(F.col("id") % 7200).alias("event_time"),
    )
    columns = ("grain", "period_start", "active_devices")
    estimates = collect_sorted_tuples(active_devices(readings_df), *columns)
    for grain, _, estimate in estimates:
        assert math.isclose(
            estimate, 150_000 if grain == "hour" else 300_000, rel_tol=0.05
        )
    assert (
        collect_sorted_tuples(
            active_devices(readings_df.union(readings_df).repartition(3)), *columns
        )
        == estimates
    )


def test_high_volume_devices_include_those_exactly_at_threshold(spark):
    row_id = F.col("id")
    device_id = (
        F.when(row_id % 100 == 0, -1)
        .when(row_id % 3 == 0, -2)
        .when(row_id % 250 == 1, -3)
        .otherwise(row_id)
    )
    readings_df = spark.range(300_000, numPartitions=30).select(
        device_id.alias("device_id")
    )
    assert collect_sorted_tuples(find_high_volume_devices(readings_df)) == [
        (-2, 99_000, 300_000),
        (-1, 3_000, 300_000),
    ]
