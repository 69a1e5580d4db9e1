"""Ingestion of readings from JSON Lines files in a landing directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kelvinlake.plans.bronze import (
    FROM_FILE,
    filter_accepted,
    to_bronze,
    decode_for_routing,
    lacks_temperature,
    rejected,
    with_wire_device_id,
)
from kelvinlake.schemas import INT, STRING, TIMESTAMP, schema
from kelvinlake.session import create_file_stream_reader
from kelvinlake.storage.merge import cached
from kelvinlake.storage.table import Batch, Table
from kelvinlake.storage.workspace import Workspace

BAD_LINES = schema(
    source_file=STRING, payload=STRING, event_time=TIMESTAMP, device_id=INT
)

# By default, Spark ignores a file that lands with a modification time of over a week ago.
_MAX_FILE_AGE = "36500d"


def get_bad_lines_table(workspace: Workspace) -> Table:
    """Return the quarantine table of lines without a temperature, with their source files."""
    return workspace.table("bad_lines", BAD_LINES)


def start_landing_ingest(workspace: Workspace, landing: str) -> StreamingQuery:
    """Ingest each file under ``landing`` once, leaving the source files in place.

    Files are read as text and each line is decoded like a bus payload, because Spark's JSON reader
    would explode a line containing an array into multiple rows.
    """
    lines = (
        create_file_stream_reader(workspace.spark, paced=True)
        .option("maxFileAge", _MAX_FILE_AGE)
        .text(landing, recursiveFileLookup=True)
        .select(
            F.col("value").alias("body"),
            F.col("_metadata.file_path").alias("source_file"),
        )
    )

    def route_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(decode_for_routing(batch_df, lacks_temperature())) as decoded:
            workspace.bronze.append(
                to_bronze(filter_accepted(decoded), FROM_FILE), batch
            )
            get_bad_lines_table(workspace).append(rejected(decoded), batch)

    return workspace.start_batches("landing", lines, route_batch)


def summarize_landing(workspace: Workspace) -> DataFrame:
    """Return the valid and rejected line counts and the latest reading time for each device."""
    valid_lines = workspace.bronze.read().filter(F.col("origin") == FROM_FILE)
    lines = valid_lines.select("device_id", "event_time", "temperature").unionByName(
        get_bad_lines_table(workspace).read().select("device_id"),
        allowMissingColumns=True,
    )
    return with_wire_device_id(
        lines.groupBy("device_id").agg(
            F.count("temperature").alias("bronze_rows"),
            F.count_if(F.col("temperature").isNull()).alias("error_rows"),
            F.max("event_time").alias("last_time"),
        )
    )
