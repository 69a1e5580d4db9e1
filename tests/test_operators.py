"""Test generic operators against brute-force results on time series with one bursty hot key."""

import statistics
from collections import Counter
from datetime import timedelta
from itertools import combinations, groupby, pairwise
from random import Random
from time import monotonic

import pytest
from pyspark.sql import functions as F

from kelvinlake.functions.clock import EPOCH, HOUR, MICROSECOND, MINUTE
from kelvinlake.operators import overlap
from kelvinlake.operators.components import connected_components
from kelvinlake.operators.medians import compute_medians
from kelvinlake.operators.overlap import find_spanning_edges
from kelvinlake.operators.series import (
    SLICE_COLUMN,
    as_of_join,
    find_runs,
    with_previous,
    with_slices,
)
from kelvinlake.operators.skew import (
    find_skewed_groups,
    find_distinct_matches,
    fits_broadcast,
    lookup_join,
)
from kelvinlake.operators.throttle import throttle
from kelvinlake.operators.trailing import compute_trailing_stats
from kelvinlake.session import (
    BROADCAST_BYTES_CONF,
    ROWS_PER_TASK_CONF,
    SHUFFLE_PARTITIONS_CONF,
    get_rows_per_task,
)
from kelvinlake.streaming.control import finish
from tests.support import at, frame, collect_sorted_tuples

TIME_SERIES_SCHEMA = "key long, time timestamp, value double"
ID_ITEM_SCHEMA = "id long, item long"


@pytest.fixture(scope="module")
def series():
    """Return sorted (time, value) pairs per key. Key 1 is a hot key; key 3 spans the epoch."""
    rng = Random(3)
    dense_times = {at(minutes=rng.randrange(3 * 1440)) for _ in range(900)}
    burst_times = {
        start + n * MICROSECOND
        for start in (at(5), at(5, 30), at(30))
        for n in range(90)
    }
    times_by_key = {
        1: dense_times | burst_times | {at(days=40)},
        2: {at(minutes=15 * rng.randrange(300)) for _ in range(35)},
        3: {EPOCH + 10 * n * MINUTE for n in range(-30, 30)},
        4: {at()},
    }
    return {
        key: [(time, rng.choice([1.0, 1.0, 1.0, 2.5, -4.0])) for time in sorted(times)]
        for key, times in times_by_key.items()
    }


@pytest.fixture
def rows(spark, series):
    records = [(key, *point) for key, points in series.items() for point in points]
    return frame(spark, TIME_SERIES_SCHEMA, Random(4).sample(records, len(records)))


def test_slices_stay_within_rows_per_task_limit(spark, rows, strained):
    sizes = collect_sorted_tuples(
        with_slices(rows, ["key"], "time").groupBy("key", SLICE_COLUMN).count(), "count"
    )
    assert sum(size for (size,) in sizes) == rows.count()
    assert max(sizes)[0] <= get_rows_per_task(spark)


def test_slicing_terminates_on_identical_timestamps(spark, strained):
    duplicates_df = frame(
        spark, TIME_SERIES_SCHEMA, [(1, at(1), 0.0)] * 100 + [(1, at(9), 0.0)]
    )
    sizes_df = with_slices(duplicates_df, ["key"], "time").groupBy(SLICE_COLUMN).count()
    assert collect_sorted_tuples(sizes_df, "count") == [(1,), (100,)]


def test_previous_row_is_found_across_slices(series, rows, either_way):
    result_df = with_previous(
        with_slices(rows, ["key"], "time"), ["key"], "time", ["value"]
    )
    assert collect_sorted_tuples(
        result_df, "key", "time", "previous_time", "previous_value"
    ) == [
        (key, time, *previous)
        for key, points in series.items()
        for previous, (time, _) in pairwise([(None, None), *points])
    ]


def test_runs_span_slice_boundaries(series, rows, either_way):
    expected = []
    for key, points in series.items():
        runs = [list(group) for _, group in groupby(points, key=lambda point: point[1])]
        for run, next_run in pairwise([*runs, [(None, None)]]):
            if len(run) >= 3:
                expected.append((key, *run[0], run[-1][0], len(run), *next_run[0]))
    sliced_df = with_slices(rows, ["key"], "time")
    result_df = find_runs(
        sliced_df, ["key"], ["time"], "value", wanted=F.col("length") >= 3
    )
    columns = (
        "key",
        "start_time",
        "value",
        "end_time",
        "length",
        "next_time",
        "next_state",
    )
    assert collect_sorted_tuples(result_df, *columns) == expected


def test_as_of_join_matches_latest_event_at_or_before_each_probe(
    spark, series, rows, either_way
):
    probes = sorted(
        (key, at(minutes=75 * n)) for key in (1, 2, 5) for n in [*range(-1, 70), 4]
    )
    joined_df = as_of_join(
        frame(spark, "key long, at timestamp", probes), rows, ["key"], "at", "time"
    )
    assert collect_sorted_tuples(joined_df.select("key", "at", "latest.*")) == [
        (
            key,
            time,
            *max(
                (p for p in series.get(key, []) if p[0] <= time), default=(None, None)
            ),
        )
        for key, time in probes
    ]


def test_trailing_stats_include_window_start_and_exclude_current_time(
    series, rows, either_way
):
    result_df = compute_trailing_stats(
        rows.union(rows), ["key"], "time", "value", 6 * HOUR
    )
    expected = []
    for key, points in series.items():
        for window_end, _ in points:
            window_values = [
                value
                for time, value in points
                if window_end - 6 * HOUR <= time < window_end
            ]
            mean = statistics.fmean(window_values) if window_values else None
            sigma = statistics.stdev(window_values) if len(window_values) > 1 else None
            expected.append(
                (
                    key,
                    window_end,
                    len(window_values),
                    pytest.approx(mean),
                    pytest.approx(sigma),
                )
            )
    assert (
        collect_sorted_tuples(
            result_df, "key", "time", "n_before", "mean_before", "sigma_before"
        )
        == expected
    )


@pytest.mark.parametrize("burst", [200, 3000])
def test_trailing_stats_carry_over_between_sparse_and_dense_days(
    spark, configure, burst
):
    configure(ROWS_PER_TASK_CONF, 2500)
    rng = Random(6)
    sparse_times = [at(hour) for hour in range(0, 14 * 24, 3)]
    burst_times = [at(50, seconds=n) for n in range(1, burst)]
    values_by_key = {
        key: {time: rng.choice([1.0, 2.5, -4.0, None]) for time in sorted(times)}
        for key, times in {1: sparse_times + burst_times, None: sparse_times}.items()
    }
    records = [
        (key, *point)
        for key, points in values_by_key.items()
        for point in points.items()
    ]
    lower_value_duplicates = [
        (key, time, value - 1) for key, time, value in records[::9] if value
    ]
    expected = []
    for key, window_end, value in records:
        window_start = window_end - 6 * HOUR
        window_values = [
            prior_value
            for time, prior_value in values_by_key[key].items()
            if prior_value and window_start <= time < window_end
        ]
        mean = statistics.fmean(window_values) if window_values else None
        expected.append(
            (key, window_end, value, len(window_values), pytest.approx(mean))
        )
    result_df = compute_trailing_stats(
        frame(spark, TIME_SERIES_SCHEMA, records + lower_value_duplicates),
        ["key"],
        "time",
        "value",
        6 * HOUR,
    )
    assert (
        collect_sorted_tuples(
            result_df, "key", "time", "value", "n_before", "mean_before"
        )
        == expected
    )


def test_outlier_does_not_affect_stddev_after_leaving_trailing_window(spark):
    points = [(1, at(n), 1e15 if n == 0 else 0.1) for n in range(9)]
    result_df = compute_trailing_stats(
        frame(spark, TIME_SERIES_SCHEMA, points), ["key"], "time", "value", 6 * HOUR
    )
    assert collect_sorted_tuples(result_df, "time", "sigma_before")[-2:] == [
        (at(7), 0.0),
        (at(8), 0.0),
    ]


@pytest.mark.parametrize(
    "pause", [30 * MINUTE, timedelta(minutes=7, microseconds=1)], ids=str
)
def test_throttle_keeps_first_row_after_each_cooldown(series, rows, either_way, pause):
    expected = []
    for key, points in series.items():
        next_allowed_time = points[0][0]
        for time, value in points:
            if time >= next_allowed_time:
                expected.append((key, time, value))
                next_allowed_time = time + pause
    assert collect_sorted_tuples(throttle(rows, ["key"], "time", pause)) == expected


def test_throttle_processes_task_sized_group_within_time_limit(spark):
    time_col = F.timestamp_seconds(F.col("id") * 1000).alias("time")
    df = spark.range(480_000).select(F.lit(1).alias("key"), time_col)
    start_time = monotonic()
    assert throttle(df, ["key"], "time", 30 * MINUTE).count() == 240_000
    assert monotonic() - start_time < 30


def test_medians_are_exact_for_groups_of_any_size(spark, either_way):
    rng = Random(5)
    groups = {
        1: [rng.gauss(0, 1) for _ in range(120_000)],
        2: [rng.gauss(0, 1) for _ in range(301)],
        3: [1.0] * 100 + [4.0] * 100,
        4: [7.0],
        5: [2.0, 3.0],
    }
    records = [(key, value) for key, values in groups.items() for value in values]
    result_df = compute_medians(
        frame(spark, "key long, value double", records), ["key"], "value", "median"
    )
    assert collect_sorted_tuples(result_df, "key", "median", "n_values") == [
        (key, statistics.median(values), len(values)) for key, values in groups.items()
    ]


def test_only_groups_over_rows_per_task_limit_are_skewed(spark, strained):
    limit = get_rows_per_task(spark)
    df = frame(spark, "key long", [(1,)] * limit + [(2,)] * (limit + 1))
    assert collect_sorted_tuples(find_skewed_groups(df, ["key"])) == [(2, limit + 1)]
    assert find_skewed_groups(df.filter("key = 1"), ["key"]) is None


def test_string_bytes_count_toward_broadcast_threshold(spark, configure):
    configure(BROADCAST_BYTES_CONF, 1000)
    assert fits_broadcast(
        frame(spark, "id long, name string", [(1, "short"), (2, None)])
    )
    assert not fits_broadcast(frame(spark, "id long, name string", [(1, "ü" * 500)]))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_join_matches_plain_join(spark, strained, how):
    facts_df = frame(
        spark, "key long", [(1,)] * 50 + [(2,), (3,), (None,)]
    ).repartition(20)
    lookup_df = frame(
        spark, "key long, name string", [(1, "a"), (2, "b"), (2, "c"), (None, "d")]
    )
    assert collect_sorted_tuples(
        lookup_join(facts_df, lookup_df, ["key"], how)
    ) == collect_sorted_tuples(facts_df.join(lookup_df, "key", how))


def test_hot_key_is_salted_in_proportion_to_its_backlog_share(
    spark, strained, configure, tmp_path
):
    key_col = F.when(F.col("id") % 100 > 0, 0).otherwise(F.col("id") + 1).alias("key")
    spark.range(2000, numPartitions=50).select(key_col).write.parquet(
        str(tmp_path / "facts")
    )
    backlog_df = spark.read.parquet(str(tmp_path / "facts"))
    key_partitions = []
    stream_df = spark.readStream.schema(backlog_df.schema).parquet(
        str(tmp_path / "facts")
    )
    joined_df = lookup_join(
        stream_df.repartition(50), backlog_df.distinct(), ["key"], backlog=backlog_df
    )
    key_partitions_df = joined_df.select("key", F.spark_partition_id())
    configure(SHUFFLE_PARTITIONS_CONF, 64)
    configure(
        "spark.sql.adaptive.enabled", False
    )  # Match stateful streams, which run without AQE.
    writer = key_partitions_df.writeStream.foreachBatch(
        lambda batch_df, _: key_partitions.extend(collect_sorted_tuples(batch_df))
    )
    finish(writer.trigger(availableNow=True).start())
    assert (
        len(key_partitions) == 2000
        and len({partition_id for key, partition_id in key_partitions if key == 0}) > 25
    )


def test_find_distinct_matches_deduplicates_rows(spark, either_way):
    records = [(1, "a")] * 50 + [(1, "b"), (2, "c"), (None, "d")]
    facts_df = frame(spark, "key long, name string", records)
    keys_df = frame(spark, "key long", [(1,), (1,), (3,), (None,)])
    assert collect_sorted_tuples(find_distinct_matches(facts_df, keys_df)) == [
        (1, "a"),
        (1, "b"),
    ]


def find_components_brute_force(edges) -> list[tuple]:
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components.update(dict.fromkeys(merged, merged))
    return sorted((node, min(component)) for node, component in components.items())


def test_connected_components_handles_long_chains(spark):
    chain = list(pairwise(Random(6).sample(range(-50, 50), 100)))
    edges = [*chain, (200, 201), (201, 200), *((300 + n, 399) for n in range(30))]
    result_df = connected_components(
        frame(spark, "a long, b long", [*edges, (500, 500)]), "a", "b"
    )
    assert collect_sorted_tuples(result_df) == find_components_brute_force(edges)


@pytest.mark.parametrize(
    "few_items", [0, 4, 6], ids=["all busy", "some busy", "none busy"]
)
def test_spanning_edges_yield_same_components_as_all_pairs(spark, few_items):
    rng = Random(7)
    items_by_member = {
        member: {0, *rng.sample(range(40), rng.randrange(1, 6))} for member in range(70)
    }
    pairs = [
        (a, b)
        for a, b in combinations(items_by_member, 2)
        if len(items_by_member[a] & items_by_member[b]) >= 3
    ]
    records = [
        (member, item) for member, items in items_by_member.items() for item in items
    ]
    edges = collect_sorted_tuples(
        find_spanning_edges(
            frame(spark, ID_ITEM_SCHEMA, records), "id", ["item"], 3, few_items
        )
    )
    assert {tuple(sorted(edge)) for edge in edges} <= set(pairs)
    assert (
        find_components_brute_force(edges) == find_components_brute_force(pairs) != []
    )


def test_comparisons_scale_linearly_for_unlinked_members_with_many_items(
    spark, monkeypatch
):
    original_compare = overlap._compare
    comparison_counts = Counter()

    def count_comparisons(leaders_df, pending_df, *args):
        comparison_counts[n_members] += (
            leaders_df.select("item").join(pending_df, "item").count()
        )
        return original_compare(leaders_df, pending_df, *args)

    monkeypatch.setattr(overlap, "_compare", count_comparisons)
    for n_members in (1000, 2000):
        records = [
            (n, item)
            for n in range(n_members)
            for item in Random(n).sample(range(1152), 15)
        ]
        find_spanning_edges(frame(spark, ID_ITEM_SCHEMA, records), "id", ["item"], 3)
    assert comparison_counts[2000] < 2.2 * comparison_counts[1000] < 2.2 * 15 * 1000


@pytest.mark.parametrize("items", [5, 50])
def test_fully_connected_group_reduces_to_spanning_tree(spark, items):
    records = [(member, item) for member in range(200) for item in range(items)]
    assert (
        find_spanning_edges(
            frame(spark, ID_ITEM_SCHEMA, records), "id", ["item"], 3
        ).count()
        == 199
    )
