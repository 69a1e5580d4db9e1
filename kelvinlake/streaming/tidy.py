"""Measure streaming auto-compaction of small files over successive input batches."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.maintenance.inventory import summarize_layers
from kelvinlake.session import materialize
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.dataset import read_table
from kelvinlake.sources.registry import Registry
from kelvinlake.sources.replay import write_in_batches
from kelvinlake.storage.compaction import AutoCompaction
from kelvinlake.storage.table import NULL_PARTITION
from kelvinlake.storage.workspace import ScratchWorkspace
from kelvinlake.streaming.control import catch_up
from kelvinlake.streaming.enrich import new_readings, start_enrich
from kelvinlake.streaming.ingest import start_ingest


def stream_auto_compaction(
    spark: SparkSession,
    folder: str,
    deliveries: int = 12,
    compaction: AutoCompaction = AutoCompaction(),
) -> DataFrame:
    """Replay the retained messages in batches and report file and row counts per layer.

    The layers are not partitioned by date, so the small-file limit applies to each whole layer.
    """
    fleet_df = materialize(Registry.load(spark, folder).fleet())
    trigger_interval = timedelta(milliseconds=50)
    with ScratchWorkspace(
        spark, trigger_interval, compaction=compaction, dated=False
    ) as workspace:
        layers = {
            name: workspace.layers[name] for name in ("bronze", "error_queue", "silver")
        }
        peak_small_files = dict.fromkeys(layers, 0)
        bus_path = f"{workspace.folder}/bus"
        queries = [
            start_ingest(workspace, BusSource(f"{bus_path}/*")),
            start_enrich(workspace, new_readings(workspace), lambda: fleet_df),
        ]
        for _ in write_in_batches(
            read_table(spark, folder, "bus_messages"), bus_path, deliveries
        ):
            for query in queries:
                catch_up(query)
            for name, table in layers.items():
                peak_small_files[name] = max(
                    peak_small_files[name],
                    len(compaction.small_files(table, NULL_PARTITION)),
                )

    device_count = F.count_distinct("device_id")
    layer_stats = [
        (
            name,
            *table.read().agg(F.count("*"), device_count).first(),
            peak_small_files[name],
        )
        for name, table in layers.items()
    ]
    schema = "layer string, n_rows long, n_devices long, peak_small_files long"
    file_stats_df = summarize_layers(layers).withColumnRenamed("n_rows", "rows_on_disk")
    return file_stats_df.join(
        spark.createDataFrame(layer_stats, schema), "layer"
    ).select(
        "layer",
        "n_rows",
        "n_devices",
        "rows_on_disk",
        "n_files",
        "n_bytes",
        "peak_small_files",
    )
