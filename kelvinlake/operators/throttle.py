"""Event-time rate limiting: emit a row, then drop the key's rows until a cooldown has elapsed.

Each emitted row depends on the previous one, which would normally force a key into a single task.
To parallelize hot keys, time is split into blocks one cooldown long, and each block into the same
number of sub-intervals, or *lanes*. A cooldown that starts in one lane ends in the same lane of the
next block. The scan continues there if that (block, lane) cell has a row at or after the end of
the cooldown, and otherwise restarts at the first row of a later cell. Each lane can therefore
independently compute the candidate *segment* scanned from the first row of each of its cells. A
short sequential pass over the candidates then selects the segments that are actually reached.
"""

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinlake.functions.clock import to_micros, period_number
from kelvinlake.operators.skew import find_skewed_groups, lookup_join
from kelvinlake.session import materialize


def throttle(
    df: DataFrame, keys: Sequence[str], time_col: str, cooldown: timedelta
) -> DataFrame:
    """Keep each key's first row, then each row at least ``cooldown`` after the last kept row.

    ``time_col`` must be unique within a key. ``df`` is read several times, so it should be
    materialized. For a skewed key, the lane count is chosen so that the number of rows per lane
    roughly equals the number of segments.
    """
    n_blocks = F.approx_count_distinct(period_number(time_col, cooldown), rsd=0.25)
    skewed_keys = find_skewed_groups(
        df, keys, F.ceil(F.sqrt(F.count("*") / n_blocks)).alias("_lanes")
    )
    events = df.withColumns(
        {"_entry": F.unix_micros(time_col), "_exit": F.unix_micros(time_col)}
    )
    if skewed_keys is None:
        return _throttle_sequentially(events, keys, to_micros(cooldown)).select(
            df.columns
        )
    non_skewed_df = _throttle_sequentially(
        lookup_join(events, skewed_keys, keys, "anti"), keys, to_micros(cooldown)
    )
    skewed_df = _throttle_by_segment(
        lookup_join(events, skewed_keys, keys), keys, to_micros(cooldown)
    )
    return non_skewed_df.select(df.columns).union(skewed_df.select(df.columns))


def _throttle_sequentially(
    df: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Keep each row whose ``_entry`` is at least one cooldown after the key's last kept ``_exit``.

    Makes a single pass over each sorted partition, holding one Arrow batch in memory at a time.
    """

    def throttle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_allowed_time = 0
        for batch in batches:
            kept_indices = []
            columns = (
                np.array(batch[name]).tolist() for name in ("_opens", "_entry", "_exit")
            )
            for index, (is_new_key, entry_time, exit_time) in enumerate(zip(*columns)):
                if is_new_key or entry_time >= next_allowed_time:
                    kept_indices.append(index)
                    next_allowed_time = exit_time + cooldown_micros
            yield batch.take(pa.array(kept_indices, pa.int64()))

    is_first_row = F.row_number().over(Window.partitionBy(*keys).orderBy("_entry")) == 1
    sorted_df = df.withColumn("_opens", is_first_row).sortWithinPartitions(
        *keys, "_entry"
    )
    return sorted_df.mapInArrow(throttle_batches, sorted_df.schema).drop("_opens")


def _throttle_by_segment(
    events: DataFrame, keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Compute the same result as ``_throttle_sequentially``, in parallel across a key's lanes."""
    lane_keys = [*keys, "_lane"]
    events = events.withColumn(
        "_lane",
        F.floor(F.pmod("_entry", cooldown_micros) / cooldown_micros * F.col("_lanes")),
    )
    selected_segments = _throttle_sequentially(
        _compute_segment_exits(
            events.select(*lane_keys, "_entry", "_exit"), lane_keys, cooldown_micros
        ),
        keys,
        cooldown_micros,
    )
    segment_bounds = materialize(
        selected_segments.withColumnsRenamed(
            {"_entry": "_leg_start", "_exit": "_leg_end"}
        )
    )
    in_segment = F.col("_entry").between(F.col("_leg_start"), F.col("_leg_end"))
    return _throttle_sequentially(
        lookup_join(events, segment_bounds, lane_keys).where(in_segment),
        [*keys, "_leg_start"],
        cooldown_micros,
    )


def _compute_segment_exits(
    events: DataFrame, lane_keys: Sequence[str], cooldown_micros: int
) -> DataFrame:
    """Return each cell's first event, with ``_exit`` set to where its scan leaves the lane."""

    def compute_lane_segments(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_entry")
        times = pdf["_entry"].to_numpy()
        block_ids = times // cooldown_micros
        row_idx = np.arange(len(times))
        next_idx = np.searchsorted(times, times + cooldown_micros)
        in_next_block = next_idx < np.searchsorted(block_ids, block_ids + 2)
        end_idx = np.where(in_next_block, next_idx, row_idx)
        while (end_idx != end_idx[end_idx]).any():
            end_idx = end_idx[end_idx]
        return pdf.assign(_exit=times[end_idx])[
            np.searchsorted(block_ids, block_ids) == row_idx
        ]

    return events.groupBy(*lane_keys).applyInPandas(
        compute_lane_segments, events.schema
    )
