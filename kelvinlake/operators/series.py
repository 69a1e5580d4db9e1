"""Order-dependent time series operators that avoid processing a whole series in one task.

A window partitioned by device sorts all rows of the busiest device in one task. These operators
split each series into slices that are processed in parallel, then pass only one or two rows per
slice to a second, small window that merges the results across slices. Results do not depend on
the slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import DAY, floor_to, to_micros
from kelvinlake.operators.skew import find_skewed_groups, lookup_join, partitioned
from kelvinlake.session import materialize, get_rows_per_task

SLICE_COLUMN = "_slice"
SPLIT_FLAG_COLUMN = "_cut"
_HOT_INSTANT_COLUMN = "_flooded"

_MIN_SPLITS = 64


def with_slices(
    df: DataFrame, keys: Sequence[str], time_col: str, period: timedelta = DAY
) -> DataFrame:
    """Add ``SLICE_COLUMN`` (the slice start in epoch microseconds) and ``SPLIT_FLAG_COLUMN``.

    A slice is one period of one key. A skewed period, one with too many rows for a task, is split
    into equal-width intervals. Skewed intervals are split again until each fits in a task or covers
    a single instant. ``SPLIT_FLAG_COLUMN`` is a literal indicating whether any period was split, so
    the optimizer can prune the work that only split periods need.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    time_micros = F.unix_micros(time_col)
    n_tasks = F.count("*") / get_rows_per_task(df.sparkSession)
    n_splits = F.greatest(2 * n_tasks, F.lit(_MIN_SPLITS))
    width = F.ceil((F.max(time_micros) - F.min(time_micros) + 1) / n_splits).alias(
        "_width"
    )
    subslice_start = F.col(SLICE_COLUMN) + F.zeroifnull(
        floor_to(time_micros - F.col(SLICE_COLUMN), F.col("_width"))
    )
    sliced_df = df.withColumn(SLICE_COLUMN, floor_to(time_micros, to_micros(period)))
    skewed_slices = find_skewed_groups(sliced_df, slice_keys, width)
    sliced_df = sliced_df.withColumn(
        SPLIT_FLAG_COLUMN, F.lit(skewed_slices is not None)
    )
    while skewed_slices is not None:
        split_df = lookup_join(
            sliced_df, skewed_slices.drop("group_rows"), slice_keys, "left"
        )
        split_df = split_df.withColumn(SLICE_COLUMN, subslice_start)
        if not skewed_slices.filter(F.col("_width") == 1).isEmpty():
            already_hot = (
                F.col(_HOT_INSTANT_COLUMN)
                if _HOT_INSTANT_COLUMN in split_df.columns
                else F.lit(False)
            )
            split_df = split_df.withColumn(
                _HOT_INSTANT_COLUMN, already_hot | F.col("_width").eqNullSafe(1)
            )
        sliced_df = split_df.drop("_width")
        skewed_slices = find_skewed_groups(
            split_df.filter(F.col("_width") > 1), slice_keys, width
        )
    return sliced_df


def deduplicate_by_max(
    sliced_df: DataFrame, keys: Sequence[str], value_col: str, n_rows: int | None = None
) -> DataFrame:
    """Deduplicate rows that differ only in ``value_col``, keeping the maximum.

    The result is partitioned by key and slice. After slicing, only a single instant can have enough
    duplicates to overload a task, so only hot instants are pre-aggregated. All other rows are
    shuffled once, for both this step and downstream windows. The partition count is based on
    ``n_rows``, which is counted unless the caller provides an upper bound.
    """
    group_cols = [name for name in sliced_df.columns if name != value_col]

    def aggregate_max(df: DataFrame) -> DataFrame:
        return df.groupBy(group_cols).agg(F.max(value_col).alias(value_col))

    n_rows = sliced_df.count() if n_rows is None else n_rows
    if _HOT_INSTANT_COLUMN in sliced_df.columns:
        sliced_df = sliced_df.filter(~F.col(_HOT_INSTANT_COLUMN)).unionByName(
            aggregate_max(sliced_df.filter(_HOT_INSTANT_COLUMN))
        )
    return aggregate_max(partitioned(sliced_df, [*keys, SLICE_COLUMN], n_rows))


def with_previous(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Add a lag column ``previous_NAME`` for ``order_col`` and each of ``columns``, per key.

    The lag columns are null in each key's first row. ``order_col`` must be unique within a key, and
    the source columns must not contain nulls.
    """
    slice_keys = [*keys, SLICE_COLUMN]
    lag_names = {name: f"previous_{name}" for name in (order_col, *columns)}
    slice_window = Window.partitionBy(*slice_keys).orderBy(order_col)
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
    last_row = F.struct(*(F.max_by(name, order_col).alias(name) for name in lag_names))
    boundary_df = sliced_df.groupBy(slice_keys).agg(
        F.lag(last_row).over(key_window).alias("_carried")
    )
    return (
        sliced_df.withColumns(
            {
                lag_name: F.lag(name).over(slice_window)
                for name, lag_name in lag_names.items()
            }
        )
        .join(boundary_df, slice_keys, "left")
        .withColumns(
            {
                lag_name: F.coalesce(lag_name, f"_carried.{name}")
                for name, lag_name in lag_names.items()
            }
        )
        .drop("_carried")
    )


def with_running_max(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_col: str,
    include_own: bool = True,
) -> DataFrame:
    """Replace ``value_col`` with its running maximum per key, ordered by ``order_cols``.

    Each slice is seeded with one extra row holding the maximum of all preceding slices.
    """
    preceding_slices_window = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(F.desc("_carried"), *order_cols)
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_own else -1
        )
    )
    seed_df = (
        sliced_df.groupBy(*keys, SLICE_COLUMN)
        .agg(F.max(value_col).alias(value_col))
        .withColumns(
            {
                value_col: F.max(value_col).over(preceding_slices_window),
                "_carried": F.lit(True),
            }
        )
    )
    return (
        sliced_df.withColumn("_carried", F.lit(False))
        .unionByName(seed_df, allowMissingColumns=True)
        .withColumn(value_col, F.max(value_col).over(running_window))
        .filter(~F.col("_carried"))
        .drop("_carried")
    )


def as_of_join(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    probe_time_col: str,
    event_time_col: str,
) -> DataFrame:
    """Add ``latest``, a struct of the key's last event at or before ``probe_time_col``, or null.

    Events with a null timestamp sort first. Ties are broken by the remaining event columns, from
    left to right. Both sides are unioned and sorted once, so no probe row is paired with more than
    one event.
    """
    value_cols = [
        name for name in events.columns if name not in (*keys, event_time_col)
    ]
    timeline = probes.withColumns(
        {"_time": F.col(probe_time_col), "_probe": F.lit(True)}
    ).unionByName(
        events.select(
            *keys,
            F.col(event_time_col).alias("_time"),
            F.lit(False).alias("_probe"),
            F.struct(event_time_col, *value_cols).alias("latest"),
        ),
        allowMissingColumns=True,
    )
    sliced_df = with_slices(materialize(timeline), keys, "_time")
    filled_df = with_running_max(sliced_df, keys, ["_time", "_probe"], "latest")
    return filled_df.filter("_probe").select(*probes.columns, "latest")


def find_runs(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    state_col: str,
    aggregations: Mapping[str, Callable[[str], Column]] | None = None,
    wanted: Column | bool = True,
) -> DataFrame:
    """Return one row per run of a key's consecutive rows with the same state (gaps and islands).

    ``order_cols`` starts with the time column; the rest are tiebreakers. Each run has
    ``start_time``, ``end_time`` and ``length``, plus the ``next_time`` and ``next_state`` of the
    following row, which are null for the key's last run. ``aggregations`` maps additional columns
    to aggregate functions that can be reapplied to partial results, such as ``F.max`` or ``F.sum``.
    Only runs matching ``wanted`` are returned; the rest are filtered out before the second shuffle
    unless they might continue in another slice.
    """
    aggregations = aggregations or {}
    single_row_runs = sliced_df.withColumns(
        {
            "start_time": F.col(order_cols[0]),
            "end_time": F.col(order_cols[0]),
            "length": F.lit(1),
            "next_time": F.lit(None),
            "next_state": F.lit(None),
        }
    )
    partial_runs = _merge_partial_runs(
        single_row_runs, [*keys, SLICE_COLUMN], order_cols, state_col, aggregations
    )
    at_slice_boundary = (F.col("_run") == 0) | F.col("next_time").isNull()
    candidate_runs = (
        partial_runs.filter(at_slice_boundary | wanted)
        .withColumn("_enclosed_in", F.when(~at_slice_boundary, F.col(SLICE_COLUMN)))
        .withColumnRenamed("_run", "_piece")
    )
    merged_runs = _merge_partial_runs(
        candidate_runs,
        [*keys, "_enclosed_in"],
        [SLICE_COLUMN, "_piece"],
        state_col,
        aggregations,
    )
    return merged_runs.filter(F.lit(wanted)).drop("_enclosed_in", "_run")


def _merge_partial_runs(
    partial_runs: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    state_col: str,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Fill in missing ``next_time`` and ``next_state``, then merge adjacent runs of equal state."""
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    linked_runs = partial_runs.withColumns(
        {
            "next_time": F.coalesce("next_time", F.lead("start_time").over(window)),
            "next_state": F.when(
                F.col("next_time").isNull(), F.lead(state_col).over(window)
            ).otherwise(F.col("next_state")),
        }
    )
    is_run_end = F.col("next_time").isNotNull() & ~F.col("next_state").eqNullSafe(
        F.col(state_col)
    )
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        linked_runs.withColumn("_run", F.count_if(is_run_end).over(preceding_window))
        .groupBy(*group_cols, "_run", state_col)
        .agg(
            F.min("start_time").alias("start_time"),
            F.max("end_time").alias("end_time"),
            F.sum("length").alias("length"),
            F.max(F.when(is_run_end, F.col("next_time"))).alias("next_time"),
            F.max(F.when(is_run_end, F.col("next_state"))).alias("next_state"),
            *(agg_func(name).alias(name) for name, agg_func in aggregations.items()),
        )
    )
