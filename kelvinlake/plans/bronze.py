"""Bronze layer: decode raw messages to typed readings and route rejects to the error queue."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.functions import payload as wire
from kelvinlake.operators.skew import spread
from kelvinlake.schemas import BRONZE, READINGS
from kelvinlake.sources.dataset import read_table

# Values of the origin column, which records a reading's ingestion source.
FROM_BUS = "bus"
FROM_HISTORY = "history"
FROM_BOTH = "both"
FROM_FILE = "file"

BUS_POSITION = ("partition_id", "sequence_number")


def decode(messages: DataFrame) -> DataFrame:
    """Decode the body into ``payload`` text, ``event_time``, ``device_id`` and ``temperature``.

    A field is null if it is missing or has the wrong type; all three are null if the payload is not
    a JSON object. The fields are emitted through a single-row generator to stop the optimizer from
    inlining the JSON parsing into every downstream filter.
    """
    body_text = F.col("body").cast("string")
    fields = F.inline(F.array(wire.parse_payload_fields(body_text))).alias(
        "_time", "_device", "_temperature"
    )
    return messages.select("*", fields).select(
        *messages.columns,
        F.make_valid_utf8(body_text).alias("payload"),
        wire.event_time(F.col("_time"), body_text).alias("event_time"),
        F.col("_device").alias("device_id"),
        wire.parse_temperature(F.col("_temperature"), body_text).alias("temperature"),
    )


def lacks_temperature() -> Column:
    """Check for a null temperature, the only rejection rule for bronze. NaN is accepted."""
    return F.isnull("temperature")


def filter_accepted(decoded_df: DataFrame) -> DataFrame:
    """Return the messages accepted into bronze, including those with no device ID or timestamp."""
    return decoded_df.filter(~lacks_temperature())


def rejected(decoded_df: DataFrame) -> DataFrame:
    """Return the rejected messages, which go to the error queue."""
    return decoded_df.filter(lacks_temperature())


def decode_for_routing(batch_df: DataFrame, is_rejected: Column) -> DataFrame:
    """Decode a batch that will be cached. Only rejected messages keep their body and payload."""
    raw_columns = {
        name: F.when(is_rejected, F.col(name)) for name in ("body", "payload")
    }
    return decode(spread(batch_df)).withColumns(raw_columns)


def to_bronze(readings: DataFrame, origin: str) -> DataFrame:
    """Conform readings to the bronze schema."""
    missing_columns = {
        name: F.lit(None) for name in BUS_POSITION if name not in readings.columns
    }
    return readings.withColumns({"origin": F.lit(origin), **missing_columns}).select(
        *(F.col(field.name).cast(field.dataType) for field in BRONZE)
    )


def deduplicate_messages(decoded_df: DataFrame, *columns: str) -> DataFrame:
    """Select the bus position and ``columns``, deduplicating redelivered messages."""
    return decoded_df.select(*BUS_POSITION, *columns).distinct()


def with_wire_device_id(df: DataFrame, column: str = "device_id") -> DataFrame:
    """Cast a stored 64-bit device ID back to its 32-bit wire type."""
    return df.withColumn(column, F.col(column).cast("int"))


def read_decoded_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Read and decode the retained bus messages in an input folder."""
    return decode(spread(read_table(spark, folder, "bus_messages")))


def read_bronze_history(spark: SparkSession, folder: str) -> DataFrame:
    """Read an input folder's historical readings and conform them to the bronze schema."""
    return to_bronze(read_table(spark, folder, "readings"), FROM_HISTORY)


def decode_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """Return each message's payload text alongside its parsed fields."""
    return read_decoded_messages(spark, folder).select(
        *BUS_POSITION, "payload", *READINGS.names
    )
