"""Trailing time window statistics, computed with linear work and bounded task size.

Spark re-aggregates a sliding window frame for every row, in one task per key. This module instead
splits time into blocks as long as the window, so a row's trailing window is the head of its own
block plus the tail of the previous block. With a copy of every row shifted one block ahead, heads
are forward running aggregates over the originals and tails are backward running aggregates over
the copies. Partial aggregates are only merged, never subtracted, so an outlier leaves no rounding
error behind once it falls out of the window.

A map task feeding a large shuffle buffers all of its output, so most copies are created after the
shuffle: where a key's blocks are small, a bucket of consecutive blocks is shuffled as one slice.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from kelvinlake.functions.clock import floor_to, to_micros, period_start, add_duration
from kelvinlake.operators.series import (
    SPLIT_FLAG_COLUMN,
    SLICE_COLUMN,
    deduplicate_by_max,
    with_slices,
)
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize, get_rows_per_task

# Only the copies of a bucket's last block need to be shuffled.
_BLOCKS_PER_BUCKET = 16
# A bucket is left unsplit only if this many of its size fit in a task, which keeps tasks balanced.
_BUCKETS_PER_TASK = 32


class _Part(NamedTuple):
    """A mergeable partial aggregate: count, mean, population variance, minimum and maximum."""

    n: Column
    mean: Column
    variance: Column
    low: Column
    high: Column

    @classmethod
    def of(cls, value: Column) -> "_Part":
        return cls(
            F.count(value), F.avg(value), F.var_pop(value), F.min(value), F.max(value)
        )

    @classmethod
    def stored_as(cls, prefix: str) -> "_Part":
        return cls(*(F.col(f"_{prefix}_{field}") for field in cls._fields))

    def store_as(self, prefix: str) -> list[Column]:
        return [
            column.alias(f"_{prefix}_{field}")
            for field, column in zip(self._fields, self)
        ]

    def before(self, order: WindowSpec) -> "_Part":
        frame = order.rowsBetween(Window.unboundedPreceding, -1)
        return _Part(*(aggregate.over(frame) for aggregate in self))


def compute_trailing_stats(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Return the maximum value per key and timestamp, with its trailing window statistics.

    ``n_before``, ``mean_before`` and ``sigma_before`` cover the key's deduplicated values in
    ``[time - lookback, time)``. The sample standard deviation is exactly 0 if all values are equal,
    and null if there are fewer than two.
    """
    sliced_df = _slice_with_boundary_copies(rows, keys, time_col, value_col, lookback)
    is_copy = F.col("_copy")
    original_stats, copy_stats = (
        _Part.of(F.when(condition, F.col(value_col)))
        for condition in (~is_copy, is_copy)
    )
    slice_window = Window.partitionBy(
        *keys, SLICE_COLUMN, period_start(time_col, lookback)
    )
    reverse_window = slice_window.orderBy(F.desc(time_col), F.desc("_copy"))
    return (
        _with_shifted_copies(sliced_df, time_col, lookback)
        .select("*", *copy_stats.before(reverse_window).store_as("tail"))
        .filter(~is_copy)
        .select(
            "*", *original_stats.before(slice_window.orderBy(time_col)).store_as("head")
        )
        .join(
            _aggregate_other_slices(
                sliced_df, keys, original_stats, copy_stats, lookback
            ),
            [*keys, SLICE_COLUMN],
            "left",
        )
        .transform(
            _combine_stats,
            [*keys, time_col, value_col],
            ["head", "tail", "earlier", "later"],
        )
    )


def _slice_with_boundary_copies(
    rows: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    lookback: timedelta,
) -> DataFrame:
    """Slice and deduplicate by maximum, adding the ``_copy`` rows that cross a slice boundary.

    The partition count also accounts for the copies created after the shuffle.
    """
    exploded_times = F.posexplode(
        F.array(time_col, add_duration(time_col, lookback))
    ).alias("_copy", "_place")
    exploded_df = rows.select(*keys, time_col, value_col, exploded_times).withColumn(
        "_bundle", _bucket_start("_place", lookback)
    )
    bucket_sizes = materialize(
        exploded_df.groupBy(*keys, "_bundle").agg(F.count("*").alias("_size"))
    )
    n_rows = bucket_sizes.agg(F.zeroifnull(F.sum("_size"))).first()[0]
    large_buckets = bucket_sizes.filter(
        F.col("_size") * _BUCKETS_PER_TASK > get_rows_per_task(rows.sparkSession)
    )
    is_small_bucket = F.isnull("_size")
    bucket = F.col("_bundle")
    is_deferred_copy = (
        is_small_bucket
        & (F.col("_copy") == 1)
        & (bucket == _bucket_start(time_col, lookback))
    )
    slice_time = (
        F.when(is_small_bucket, bucket).otherwise(F.col("_place")).alias("_place")
    )
    shuffle_input_df = lookup_join(
        exploded_df, large_buckets, [*keys, "_bundle"], "left"
    ).filter(~is_deferred_copy)
    sliced_df = with_slices(
        shuffle_input_df.select(*keys, time_col, value_col, slice_time),
        keys,
        "_place",
        lookback,
    )
    # The copy flag is not shuffled: a copy still has its original time, which precedes its slice.
    is_copy = F.coalesce(F.unix_micros(time_col) < F.col(SLICE_COLUMN), F.lit(False))
    return deduplicate_by_max(
        sliced_df.drop("_place"), keys, value_col, n_rows
    ).withColumn("_copy", is_copy)


def _with_shifted_copies(
    sliced_df: DataFrame, time_col: str, lookback: timedelta
) -> DataFrame:
    """Create the copies that stay within a small bucket, then shift all copies one block ahead.

    The first slice of a large bucket also gets these copies, but has no originals in their block.
    """
    is_copy = F.col("_copy")
    shifted_time = add_duration(time_col, lookback)
    stays_in_slice = F.unix_micros(_bucket_start(shifted_time, lookback)).eqNullSafe(
        F.col(SLICE_COLUMN)
    )
    copy_flags = F.when(stays_in_slice & ~is_copy, F.lit([False, True])).otherwise(
        F.array(is_copy)
    )
    exploded_df = sliced_df.withColumn("_copy", F.explode(copy_flags))
    return exploded_df.withColumn(
        time_col, F.when(is_copy, shifted_time).otherwise(F.col(time_col))
    )


def _bucket_start(time_col: Column | str, lookback: timedelta) -> Column:
    return period_start(time_col, _BLOCKS_PER_BUCKET * lookback)


def _aggregate_other_slices(
    sliced_df: DataFrame,
    keys: Sequence[str],
    original_stats: _Part,
    copy_stats: _Part,
    lookback: timedelta,
) -> DataFrame:
    """For each slice of a split block, aggregate earlier slices' originals and later ones' copies.

    Unsplit blocks are filtered out last so that the shuffle of ``sliced_df`` is reused.
    """
    block_window = Window.partitionBy(*keys, "_block")
    return (
        sliced_df.filter(SPLIT_FLAG_COLUMN)
        .groupBy(*keys, SLICE_COLUMN)
        .agg(*original_stats.store_as("originals"), *copy_stats.store_as("copies"))
        .withColumn("_block", floor_to(F.col(SLICE_COLUMN), to_micros(lookback)))
        .transform(
            _with_preceding_stats,
            "originals",
            "earlier",
            block_window.orderBy(SLICE_COLUMN),
        )
        .transform(
            _with_preceding_stats,
            "copies",
            "later",
            block_window.orderBy(F.desc(SLICE_COLUMN)),
        )
        .filter(
            F.coalesce(
                _Part.stored_as("earlier").n, _Part.stored_as("later").n
            ).isNotNull()
        )
    )


def _with_preceding_stats(
    slice_stats: DataFrame, source: str, target: str, order: WindowSpec
) -> DataFrame:
    """Add the merged statistics of all preceding slices, centering the sums on the first mean."""
    partial = _Part.stored_as(source)
    offset = partial.mean - F.col("_anchor")
    running_totals = _Part(
        F.sum(partial.n),
        F.sum(partial.n * offset),
        F.sum(partial.n * (partial.variance + offset**2)),
        F.min(partial.low),
        F.max(partial.high),
    ).before(order)
    mean_offset = F.try_divide(running_totals.mean, running_totals.n)
    variance = F.abs(
        F.try_divide(running_totals.variance, running_totals.n) - mean_offset**2
    )
    merged_stats = running_totals._replace(
        mean=F.col("_anchor") + mean_offset, variance=variance
    )
    anchored_df = slice_stats.withColumn(
        "_anchor", F.first(partial.mean, ignorenulls=True).over(order)
    )
    return anchored_df.select(*slice_stats.columns, *merged_stats.store_as(target))


def _combine_stats(
    rows: DataFrame, kept: Sequence[str], prefixes: Sequence[str]
) -> DataFrame:
    """Merge the named partial aggregates and return the statistics with the ``kept`` columns.

    The statistics are emitted through a single-row generator. Otherwise the optimizer would inline
    the expressions into every downstream filter and re-evaluate them for each reference.
    """
    partials = [_Part.stored_as(prefix) for prefix in prefixes]

    def sum_partials(term: Callable[[_Part], Column]) -> Column:
        return sum(F.coalesce(term(part), F.lit(0)) for part in partials)

    n, mean = F.col("_n"), F.col("_mean")
    rows = rows.withColumn("_n", sum_partials(lambda part: part.n))
    rows = rows.withColumn(
        "_mean", F.try_divide(sum_partials(lambda part: part.n * part.mean), n)
    )
    sum_of_squares = sum_partials(
        lambda part: part.n * (part.variance + (part.mean - mean) ** 2)
    )
    min_value = F.least(*(part.low for part in partials))
    max_value = F.greatest(*(part.high for part in partials))
    stddev = F.when(
        min_value < max_value, F.sqrt(F.try_divide(sum_of_squares, n - 1))
    ).when(n > 1, 0.0)
    stats = F.struct(
        n.alias("n_before"), mean.alias("mean_before"), stddev.alias("sigma_before")
    )
    return rows.select(*kept, stats.alias("_stats")).select(
        *kept, F.inline(F.array("_stats"))
    )
