"""Live per-location statistics over a one-hour window that slides every 15 minutes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.functions.clock import HOUR, to_interval_string, period_start
from kelvinlake.functions.temperature import is_finite
from kelvinlake.plans.silver import read_flagged_stream, is_alarm
from kelvinlake.schemas import DOUBLE, LONG, TIMESTAMP, schema
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import ScratchWorkspace, Workspace
from kelvinlake.streaming.control import finish

SLIDE = timedelta(minutes=15)
SITE_STEPS = schema(
    l_id=LONG,
    step=TIMESTAMP,
    n_readings=LONG,
    n_alarms=LONG,
    n_finite=LONG,
    temp_sum=DOUBLE,
    max_temp=DOUBLE,
)


def _get_site_steps_table(workspace: Workspace) -> Table:
    return workspace.table("site_steps", SITE_STEPS, "step")


def start_site_stats(
    workspace: Workspace, silver: DataFrame, slide: timedelta = SLIDE
) -> StreamingQuery:
    """Append partial aggregates per location and ``slide`` interval, including all late data."""
    table = _get_site_steps_table(workspace)
    finite_temp = F.when(is_finite(), F.col("temperature"))

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        aggregates = batch_df.groupBy(
            "l_id", period_start("event_time", slide).alias("step")
        ).agg(
            F.count("*").alias("n_readings"),
            F.count_if(is_alarm()).alias("n_alarms"),
            F.count(finite_temp).alias("n_finite"),
            F.sum(finite_temp).alias("temp_sum"),
            F.max(finite_temp).alias("max_temp"),
        )
        table.append(aggregates, batch)

    required_cols = (
        "l_id",
        "event_time",
        "temperature",
        "temp_high_alert",
        "temp_low_alert",
    )
    readings = silver.select(*required_cols).dropna(subset="event_time")
    return workspace.start_batches("site_steps", readings, write_batch)


def compute_site_stats(
    workspace: Workspace, window_size: timedelta = HOUR, slide: timedelta = SLIDE
) -> DataFrame:
    """Return reading and alarm counts and mean and max finite temperature per location and window.

    Windows are built from stored partial aggregates, so ``window_size`` must be a multiple of
    ``slide``.
    """
    if window_size % slide:
        raise ValueError(f"a window of {window_size} cannot move in steps of {slide}")
    window = F.window(
        "step", to_interval_string(window_size), to_interval_string(slide)
    )
    return (
        _get_site_steps_table(workspace)
        .read()
        .groupBy("l_id", window)
        .agg(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("n_alarms").alias("n_alarms"),
            F.try_divide(F.sum("temp_sum"), F.sum("n_finite")).alias("mean_temp"),
            F.max("max_temp").alias("max_temp"),
        )
        .drop("window")
    )


def stream_site_sliding_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Return sliding-window statistics for each location over the historical readings."""
    workspace = ScratchWorkspace(spark)
    finish(start_site_stats(workspace, read_flagged_stream(spark, folder, paced=True)))
    return compute_site_stats(workspace)
