"""Schema drift: the fields and types devices send, and the values the declared schema drops."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.plans.bronze import BUS_POSITION, read_decoded_messages
from kelvinlake.schemas import READINGS, WIRE_READING

# Maps each declared payload field to its decoded column.
_WIRE_FIELD_TO_COLUMN = dict(zip(WIRE_READING.names, READINGS.names, strict=True))
# Maps Spark variant type name prefixes to the non-numeric JSON types.
_VARIANT_TYPES = {
    "STRING": "string",
    "BOOLEAN": "boolean",
    "VOID": "null",
    "ARRAY": "array",
    "OBJECT": "object",
}


def profile_payload_fields(decoded_df: DataFrame) -> DataFrame:
    """Return one row per top-level key and JSON type across payloads that are complete objects.

    A value counts as lost if it populates no decoded column. Redelivered messages are deduplicated
    after being reduced to their keys and types, which avoids shuffling large payloads.
    """
    payload_map = F.from_json("payload", "map<string, variant>")
    fields = F.transform(
        F.map_entries(payload_map),
        lambda entry: _describe_field(entry["key"], entry["value"]),
    )
    messages = decoded_df.select(
        *BUS_POSITION, "publisher", "enqueued_time", fields.alias("fields")
    )
    return (
        messages.distinct()
        .select("publisher", "enqueued_time", F.inline("fields"))
        .groupBy("field_name", "json_type")
        .agg(
            F.col("field_name").isin(*_WIRE_FIELD_TO_COLUMN).alias("is_declared"),
            F.count("*").alias("n_messages"),
            F.count_if("lost").alias("n_lost"),
            F.count_distinct("publisher").alias("n_publishers"),
            F.min("enqueued_time").alias("first_enqueued"),
            F.max("enqueued_time").alias("last_enqueued"),
        )
    )


def _describe_field(key: Column, value: Column) -> Column:
    json_type_map = F.map_from_arrays(
        F.lit(list(_VARIANT_TYPES)), F.lit(list(_VARIANT_TYPES.values()))
    )
    variant_type = F.substring_index(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")), "<", 1
    )
    is_lost = F.lit(True)
    for wire_field, column in _WIRE_FIELD_TO_COLUMN.items():
        is_lost = F.when(key == wire_field, F.isnull(column)).otherwise(is_lost)
    json_type = F.coalesce(json_type_map[variant_type], F.lit("number"))
    return F.struct(
        key.alias("field_name"), json_type.alias("json_type"), is_lost.alias("lost")
    )


def payload_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report the keys and types in the retained messages, with counts of lost values."""
    return profile_payload_fields(read_decoded_messages(spark, folder))
