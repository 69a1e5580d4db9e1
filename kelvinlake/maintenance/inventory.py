"""Inventory of the stored layers: data files, row counts and catalog entries."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.plans.bronze import read_bronze_history
from kelvinlake.plans.silver import silver_enriched
from kelvinlake.storage.catalog import describe
from kelvinlake.storage.table import Table
from kelvinlake.storage.workspace import ScratchWorkspace
from kelvinlake.streaming.ingest import ingest_retained


def list_data_files(table: Table) -> DataFrame:
    """Return each data file's ``path``, ``n_bytes`` and ``n_rows`` without decoding any column."""
    files_df = table.data_files()
    row_counts_df = (
        table.read().groupBy(F.col("_metadata.file_path").alias("path")).count()
    )
    return files_df.join(row_counts_df, "path", "left").select(
        "path", "n_bytes", F.coalesce("count", F.lit(0)).alias("n_rows")
    )


def summarize_layers(layers: Mapping[str, Table]) -> DataFrame:
    """Return file, byte and row totals per layer, with zeros for an empty layer."""
    layer_totals = (
        list_data_files(table).agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("n_files"),
            F.coalesce(F.sum("n_bytes"), F.lit(0)).alias("n_bytes"),
            F.coalesce(F.sum("n_rows"), F.lit(0)).alias("n_rows"),
        )
        for layer, table in layers.items()
    )
    return reduce(DataFrame.unionByName, layer_totals)


def layer_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the retained messages and return the resulting file, byte and row totals."""
    workspace = ingest_retained(spark, folder)
    return summarize_layers(
        {"bronze": workspace.bronze, "error_queue": workspace.error_queue}
    )


def bronze_device_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Register the history as a bronze table and count readings per device with SQL."""
    workspace = ScratchWorkspace(spark)
    workspace.bronze.append(read_bronze_history(spark, folder))
    workspace.publish(workspace.bronze)
    table_name = workspace.catalog_name("bronze")
    return spark.sql(
        f"SELECT device_id, count(*) AS n_readings FROM {table_name} GROUP BY ALL ORDER BY device_id"
    )


def describe_silver_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver from the history and return its column metadata from the catalog."""
    workspace = ScratchWorkspace(spark)
    workspace.silver.append(silver_enriched(spark, folder))
    workspace.publish(workspace.silver)
    return describe(spark, workspace.catalog_name("silver"))
