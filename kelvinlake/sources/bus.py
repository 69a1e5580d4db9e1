"""Message bus source backed by any Structured Streaming connector."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime, timedelta
from typing import Literal, Self

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader

from kelvinlake.functions.clock import EPOCH
from kelvinlake.schemas import BUS_MESSAGES
from kelvinlake.session import create_file_stream_reader
from kelvinlake.sources.dataset import get_stream_path

StartPosition = datetime | Literal["earliest", "latest"]

FILE_FORMATS = ("parquet", "orc", "json", "avro")

# Maps the columns of Spark's Kafka connector to the bus message schema.
_KAFKA_COLUMNS = (
    "partition AS partition_id",
    "offset AS sequence_number",
    "timestamp AS enqueued_time",
    "CAST(key AS STRING) AS publisher",
    "value AS body",
)


@dataclass(frozen=True)
class BusSource:
    """Source configuration for reading bus messages.

    ``format``, ``path`` and ``options`` are passed to Spark's reader unchanged. Files are read with
    the declared message schema. For connectors with a different schema, ``columns`` holds the SQL
    expressions that map it to the message schema.
    """

    path: str | None = None
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    columns: Sequence[str] = ("*",)

    @classmethod
    def retained(cls, folder: str) -> Self:
        """Create a source for the ``bus_messages`` table in an input folder."""
        return cls(get_stream_path(folder, "bus_messages"))

    @classmethod
    def kafka(cls, options: Mapping[str, str]) -> Self:
        """Create a Kafka source that uses the message key as the publisher.

        Starts from the earliest offsets by default, for consistency with file sources.
        """
        options = {"startingOffsets": "earliest", **options}
        return cls(format="kafka", options=options, columns=_KAFKA_COLUMNS)

    def seek(self, start: StartPosition) -> Self | None:
        """Return a source starting at ``start``, or ``None`` if the connector cannot seek."""
        if self.format != "kafka":
            return None
        if start == "earliest":
            return self
        if start == "latest":
            return replace(self, options={**self.options, "startingOffsets": "latest"})
        start_options = {
            "startingTimestamp": str((start - EPOCH) // timedelta(milliseconds=1)),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return replace(self, options={**self.options, **start_options})

    def stream(self, spark: SparkSession, paced: bool = False) -> DataFrame:
        """Read messages as a stream. For file sources, see ``create_file_stream_reader``."""
        has_own_rate_limit = (
            self.format not in FILE_FORMATS or "maxFilesPerTrigger" in self.options
        )
        return self._load(
            create_file_stream_reader(spark, paced and not has_own_rate_limit)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the currently available messages as a batch DataFrame."""
        return self._load(spark.read)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        reader = reader.format(self.format).options(**self.options)
        if self.format in FILE_FORMATS:
            reader = reader.schema(BUS_MESSAGES)
        return reader.load(self.path).selectExpr(*self.columns).to(BUS_MESSAGES)
