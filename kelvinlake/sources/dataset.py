"""Readers for input tables, each a Parquet file or directory named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from kelvinlake import schemas
from kelvinlake.session import create_file_stream_reader

TABLES = {
    "bus_messages": schemas.BUS_MESSAGES,
    "readings": schemas.READINGS,
    "devices": schemas.DEVICES,
    "sensor_types": schemas.SENSOR_TYPES,
    "locations": schemas.LOCATIONS,
    "device_changes": schemas.DEVICE_CHANGES,
    "inspections": schemas.INSPECTIONS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLES[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, folder: str, name: str, paced: bool = False
) -> DataFrame:
    """Read an input table as a stream. See ``create_file_stream_reader`` for ``paced``."""
    return (
        create_file_stream_reader(spark, paced)
        .schema(TABLES[name])
        .parquet(get_stream_path(folder, name))
    )


def get_stream_path(folder: str, name: str) -> str:
    """Return the table path as a glob, which file streams require in order to read a single file."""
    return f"{folder}/{{{name}.parquet}}"
