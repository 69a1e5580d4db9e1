"""Manage the tables and streaming queries that share a root directory and a database."""

import posixpath
import re
from collections.abc import Callable
from datetime import timedelta
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from kelvinlake import schemas
from kelvinlake.functions.clock import to_interval_string
from kelvinlake.session import fitting_state_partitions, get_shared_folder, tune_writes
from kelvinlake.storage.catalog import (
    OWNERSHIP_MARKER,
    refresh_table,
    register,
    to_sql_literal,
)
from kelvinlake.storage.compaction import AutoCompaction
from kelvinlake.storage.files import Files
from kelvinlake.storage.table import Batch, Table

BatchWriter = Callable[[DataFrame, Batch], None]

# Main pipeline tables: name -> (schema, timestamp column used for date partitioning).
LAYERS = {
    "bronze": (schemas.BRONZE, "event_time"),
    "error_queue": (schemas.ERROR_QUEUE, "enqueued_time"),
    "silver": (schemas.SILVER, "event_time"),
    "gold": (schemas.GOLD, "interval_beginning"),
}
# A stream cannot be stored in the database, so decoded bus messages use a temporary view.
MESSAGES_VIEW = "messages"


class Workspace:
    """A single deployment. Reopening the same directory resumes streams from their checkpoints.

    Streams process the available data and stop, or keep running if ``every`` sets a trigger
    interval. They compact small files automatically. When used as a context manager, the workspace
    stops its streams on exit. If daily volume is far below the target file size, create it with
    ``dated=False`` to leave the layers unpartitioned; this choice is persisted in the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        database: str,
        every: timedelta | None = None,
        compaction: AutoCompaction = AutoCompaction(),
        dated: bool = True,
    ):
        if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", database):
            raise ValueError(f"not a plain database name: {database!r}")
        self.spark = spark
        self.files = Files(spark, folder)
        self.folder = self.files.absolute(folder)
        self.database = database
        self.every = every
        self.compaction = compaction
        dated = self._settle_layout(dated)
        self.layers = {
            name: self.table(name, schema, time_col if dated else None)
            for name, (schema, time_col) in LAYERS.items()
        }
        self.bronze, self.error_queue = (
            self.layers["bronze"],
            self.layers["error_queue"],
        )
        self.silver, self.gold = self.layers["silver"], self.layers["gold"]

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop_streams()

    def table_path(self, name: str) -> str:
        """Return a table's directory."""
        return f"{self.folder}/tables/{name}"

    def checkpoint_path(self, name: str) -> str:
        """Return a stream's checkpoint directory."""
        return f"{self.folder}/checkpoints/{name}"

    def table(
        self, name: str, schema: StructType, dated_by: str | None = None
    ) -> Table:
        """Return a handle to a table in this workspace, which need not exist yet."""
        return Table(
            self.spark, self.table_path(name), schema, dated_by, self._after_change
        )

    def catalog_name(self, name: str) -> str:
        """Return the database-qualified name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def session_name(self, name: str) -> str:
        """Namespace a query or temporary view name to avoid collisions between workspaces."""
        return f"{self.database}_{name}"

    def create_database(self) -> None:
        """Create the database if it does not exist."""
        if not self.spark.catalog.databaseExists(self.database):
            location = to_sql_literal(self.files.fresh(self.folder, "database-"))
            self.spark.sql(
                f"CREATE DATABASE IF NOT EXISTS `{self.database}` "
                f"COMMENT {to_sql_literal(OWNERSHIP_MARKER)} LOCATION {location}"
            )

    def publish(self, *tables: Table) -> None:
        """Register tables in the database. Their entries are then refreshed after each commit."""
        self.create_database()
        for table in tables:
            register(table, self.catalog_name(table.name))

    def define_view(self, name: str, query: str) -> None:
        """Create a view if it does not exist. It is evaluated on read, so it is always current."""
        name = self.catalog_name(name)
        comment = to_sql_literal(OWNERSHIP_MARKER)
        self.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} COMMENT {comment} AS {query}")

    def view(self, name: str) -> DataFrame:
        """Read the current contents of a registered table or view."""
        return self.spark.table(self.catalog_name(name))

    def follow(self, table: Table, stream_name: str, paced: bool = False) -> DataFrame:
        """Read ``table`` as a source for the named stream, each row once; see ``Table.stream``."""
        self.files.claim(self.checkpoint_path(stream_name))
        return table.stream(self.checkpoint_path(stream_name), paced)

    def start(self, name: str, writer: DataStreamWriter) -> StreamingQuery:
        """Start a named streaming query with its own checkpoint."""
        trigger = (
            {"processingTime": to_interval_string(self.every)}
            if self.every
            else {"availableNow": True}
        )
        self.files.claim(self.checkpoint_path(name))
        with fitting_state_partitions(self.spark):
            return (
                writer.queryName(self.session_name(name))
                .option("checkpointLocation", self.checkpoint_path(name))
                .trigger(**trigger)
                .start()
            )

    def start_batches(
        self,
        name: str,
        stream_df: DataFrame,
        batch_writer: BatchWriter,
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_writer`` with each micro-batch and its ``Batch``.

        ``Batch`` includes the query ID, so batches from a new checkpoint do not look like replays.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            tune_writes(
                batch_df.sparkSession
            )  # The stream's own session, not the caller's.
            query_id = self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            batch_writer(batch_df, Batch(f"{name}-{query_id[:8]}", batch_id))

        return self.start(
            name,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch),
        )

    def active_streams(self) -> dict[str, StreamingQuery]:
        """Return this workspace's active queries by name, whichever instance started them."""
        active_queries = {query.name: query for query in self.spark.streams.active}
        query_names = {
            name: self.session_name(name) for name in self._contents("checkpoints")
        }
        return {
            name: active_queries[query_name]
            for name, query_name in query_names.items()
            if query_name in active_queries
        }

    def stop_streams(self) -> None:
        """Stop only the streaming queries that belong to this workspace."""
        for query in self.active_streams().values():
            query.stop()

    def teardown(self) -> list[str]:
        """Stop the streams and drop library-owned catalog entries. Idempotent.

        Tables and checkpoints created by this process are deleted. Directories from earlier runs
        are returned for manual cleanup. A database containing user tables is preserved, as are the
        workspace directory and any other files in it.
        """
        self.stop_streams()
        self.spark.catalog.dropTempView(self.session_name(MESSAGES_VIEW))
        if self.spark.catalog.databaseExists(self.database):
            self._drop_catalog_entries()
        directories = [
            f"{self.folder}/{subdir}/{name}"
            for subdir in ("tables", "checkpoints")
            for name in self._contents(subdir)
        ]
        return [
            directory
            for directory in directories
            if not self.files.remove_if_own(directory)
        ]

    def _contents(self, subdir: str) -> list[str]:
        return self.files.names(f"{self.folder}/{subdir}")

    def _settle_layout(self, dated: bool) -> bool:
        marker = self.table_path("_undated")
        if not dated and not self._contents("tables"):
            self.files.claim(marker)
        return not self.files.exists(marker)

    def _after_change(
        self, table: Table, dates: list[str], batch: Batch | None
    ) -> None:
        if self.spark.catalog.tableExists(self.catalog_name(table.name)):
            refresh_table(table, self.catalog_name(table.name), dates)
        if batch:
            self.compaction.tidy(table, dates)

    def _drop_catalog_entries(self) -> None:
        catalog = self.spark.catalog
        entries = [
            entry
            for entry in catalog.listTables(self.database)
            if not entry.isTemporary
        ]
        owned_entries = [
            entry for entry in entries if entry.description == OWNERSHIP_MARKER
        ]
        for entry in sorted(owned_entries, key=lambda entry: entry.tableType != "VIEW"):
            object_type = "VIEW" if entry.tableType == "VIEW" else "TABLE"
            self.spark.sql(f"DROP {object_type} {self.catalog_name(entry.name)}")
        database = catalog.getDatabase(self.database)
        is_empty = owned_entries == entries and not self.files.names(
            database.locationUri
        )
        if database.description == OWNERSHIP_MARKER and is_empty:
            self.spark.sql(f"DROP DATABASE `{self.database}`")


class ScratchWorkspace(Workspace):
    """A uniquely named, single-run workspace in the cluster's shared directory."""

    def __init__(self, spark: SparkSession, every: timedelta | None = None, **options):
        shared_dir = get_shared_folder(spark)
        folder = Files(spark, shared_dir).fresh(shared_dir, prefix="kelvinlake_")
        super().__init__(spark, folder, posixpath.basename(folder), every, **options)

    def teardown(self) -> list[str]:
        """Tear down the workspace and delete its entire directory, which this run created."""
        super().teardown()
        self.files.remove_if_own(self.folder)
        return []
