"""Message loss detection based on gaps in bus sequence numbers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.clock import integer_divide
from kelvinlake.operators.series import SLICE_COLUMN, with_previous
from kelvinlake.operators.skew import find_distinct_matches
from kelvinlake.plans.bronze import BUS_POSITION
from kelvinlake.session import materialize, get_rows_per_task
from kelvinlake.sources.dataset import read_table

_WORD_BITS = 64
_RANGES_TYPE = "array<struct<first: bigint, last: bigint>>"


def find_sequence_gaps(messages: DataFrame) -> DataFrame:
    """Return sequence gaps per bus partition, with the enqueue times before and after each gap.

    Gaps are found without shuffling or sorting the messages themselves. A second scan then
    fetches the two boundary messages of each gap.
    """
    join_keys = list(BUS_POSITION)
    gaps = materialize(_find_range_gaps(_find_contiguous_ranges(messages)))
    seq_num = F.col("sequence_number")
    first = F.col("first_missing")
    last = F.col("last_missing")
    boundaries = gaps.withColumn(
        "sequence_number", F.explode(F.array(first - 1, last + 1))
    )
    return (
        find_distinct_matches(
            messages.select(*join_keys, "enqueued_time"), boundaries.select(join_keys)
        )
        .join(boundaries, join_keys)
        .groupBy(gaps.columns)
        .agg(
            (last - first + 1).alias("n_missing"),
            F.min_by("enqueued_time", seq_num).alias("enqueued_before"),
            F.max_by("enqueued_time", seq_num).alias("enqueued_after"),
        )
    )


def _find_contiguous_ranges(messages: DataFrame) -> DataFrame:
    """Pack sequence numbers into bitmaps and return each bitmap's ``first`` to ``last`` ranges."""
    bit_index = F.pmod("sequence_number", _WORD_BITS).cast("int")
    bit_mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    bitmap, base = F.col("bits"), F.col("base")

    def decode_bitmap(mask: Column) -> Column:
        offsets = F.filter(
            F.lit(list(range(_WORD_BITS))), lambda i: F.bit_get(mask, i) == 1
        )
        return F.transform(offsets, lambda i: base + i)

    starts = decode_bitmap(bitmap.bitwiseAND(F.bitwise_not(F.shiftleft(bitmap, 1))))
    ends = decode_bitmap(
        bitmap.bitwiseAND(F.bitwise_not(F.shiftrightunsigned(bitmap, 1)))
    )
    full_range = F.array(F.struct(base, base + (_WORD_BITS - 1)))
    ranges = F.when(
        F.bit_count(bitmap) == _WORD_BITS, full_range.cast(_RANGES_TYPE)
    ).otherwise(F.arrays_zip(starts, ends).cast(_RANGES_TYPE))
    return (
        messages.groupBy(
            "partition_id", (F.col("sequence_number") - bit_index).alias("base")
        )
        .agg(F.bit_or(bit_mask).alias("bits"))
        .select("partition_id", F.inline(ranges))
    )


def _find_range_gaps(ranges: DataFrame) -> DataFrame:
    """Return the gaps between consecutive ranges.

    A bus has few partitions, so each is split into slices to increase parallelism.
    """
    sliced = ranges.withColumn(
        SLICE_COLUMN,
        integer_divide(F.col("first"), get_rows_per_task(ranges.sparkSession)),
    )
    first_missing = F.col("previous_last") + 1
    return (
        with_previous(materialize(sliced), ["partition_id"], "first", ["last"])
        .filter(first_missing < F.col("first"))
        .select(
            "partition_id",
            first_missing.alias("first_missing"),
            (F.col("first") - 1).alias("last_missing"),
        )
    )


def bus_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Report sequence gaps in the retained messages."""
    return find_sequence_gaps(read_table(spark, folder, "bus_messages"))
