"""Recovery of error queue readings whose temperature was sent as a quoted string."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions.payload import quoted_temperature
from kelvinlake.operators.skew import find_distinct_matches, lookup_join
from kelvinlake.plans.bronze import (
    BUS_POSITION,
    FROM_BUS,
    to_bronze,
    deduplicate_messages,
)
from kelvinlake.schemas import READINGS
from kelvinlake.session import materialize
from kelvinlake.storage.workspace import Workspace
from kelvinlake.streaming.ingest import ingest_retained


def replay_errors(workspace: Workspace) -> DataFrame:
    """Move repairable messages from the error queue to bronze and return the added readings.

    Redelivered messages are deduplicated. Bronze is written first, skipping offsets it already
    contains, so an interrupted run is completed by the next one.
    """
    bronze = workspace.bronze
    error_queue = workspace.error_queue
    offset_cols = list(BUS_POSITION)
    reparsed_df = error_queue.read().withColumn(
        "temperature", quoted_temperature(F.col("payload"))
    )
    repairable_df = materialize(
        deduplicate_messages(
            reparsed_df.filter(F.isnotnull("temperature")),
            *READINGS.names,
            "enqueued_time"
        )
    )
    bronze_offsets_df = bronze.read(bronze.dates_of(repairable_df)).select(*offset_cols)
    existing_df = find_distinct_matches(
        bronze_offsets_df, repairable_df.select(*offset_cols)
    )
    recovered_df = materialize(
        repairable_df.drop("enqueued_time").join(existing_df, offset_cols, "anti")
    )
    bronze.append(to_bronze(recovered_df, FROM_BUS))
    error_queue.rewrite(
        error_queue.dates_of(repairable_df),
        lambda df: lookup_join(
            df, repairable_df.select(*offset_cols), offset_cols, "anti"
        ),
    )
    return recovered_df


def error_queue_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the retained messages and return the readings recovered from the error queue."""
    return replay_errors(ingest_retained(spark, folder))
