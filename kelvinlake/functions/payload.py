"""Column expressions that parse a sensor's JSON payload without failing on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kelvinlake.schemas import WIRE_READING

_DATE_OR_EPOCH_PATTERN = r"\A(?:\s*\d{4}-|-?\d{1,12}\z)"
# The same check on the raw payload. A key with no nested brace or escape before it is top-level.
_PLAIN_TIMESTAMP_PATTERN = (
    r'\A\s*\{[^{\\]*?"timestamp"\s*:\s*(?:"\s*\d{4}-|-?\d{1,12}\b)'
)
_QUOTED_NUMBER_PATTERN = r"\A *-?[0-9]+(?:[.,][0-9]+)? *\z"

# The years 1 to 9999 in epoch microseconds.
_TIMESTAMP_RANGE_MICROS = (-62_135_596_800_000_000, 253_402_300_799_999_999)

# Spark's JSON reader parses these strings as infinity, but no sensor uses them to mean that.
_INVALID_INFINITY_LITERALS = ("+INF", "-INF", "+Infinity")


def parse_payload_fields(payload: Column) -> Column:
    """Parse a payload's top-level fields into a struct; fields of the wrong type become null."""
    return F.from_json(payload, WIRE_READING, {"timeZone": "UTC"})


def event_time(value: Column, payload: Column) -> Column:
    """Return the parsed ``timestamp`` field ``value`` if sent as a datetime or epoch seconds.

    Strings without a time zone are read as UTC. Spark's JSON reader also assigns today's date to
    time-only strings and lets very large numbers overflow; both return null here. Only unusual
    payloads are parsed a second time for this check.
    """
    raw_timestamp = _extract_string_field(payload, "timestamp")
    is_well_formed = payload.rlike(_PLAIN_TIMESTAMP_PATTERN) | raw_timestamp.rlike(
        _DATE_OR_EPOCH_PATTERN
    )
    is_in_range = F.unix_micros(value).between(*_TIMESTAMP_RANGE_MICROS)
    return F.when(value.isNotNull() & is_in_range & is_well_formed, value)


def parse_temperature(value: Column, payload: Column) -> Column:
    """Return the parsed temperature ``value`` if sent as a number, NaN, Infinity or -Infinity."""
    return F.when(value.isNull() | (F.abs(value) != float("inf")), value).when(
        ~_extract_string_field(payload, "temperature").isin(
            *_INVALID_INFINITY_LITERALS
        ),
        value,
    )


def quoted_temperature(payload: Column) -> Column:
    """Parse a quoted temperature, accepting a decimal point or comma; return null otherwise."""
    number = F.regexp_substr(
        _extract_string_field(payload, "temperature"), F.lit(_QUOTED_NUMBER_PATTERN)
    )
    return F.translate(number, ", ", ".").cast("double")


def rejection_reason(payload: Column) -> Column:
    """Classify why no temperature could be parsed from a rejected payload."""
    parsed = F.from_json(
        payload,
        "temperature STRING, _unparsed STRING",
        {"columnNameOfCorruptRecord": "_unparsed"},
    )
    return (
        F.when(payload.isNull() | (payload == ""), "empty")
        .when(parsed.isNull() | parsed["_unparsed"].isNotNull(), "malformed")
        .when(parsed["temperature"] == "ERROR", "sensor_error")
        .when(parsed["temperature"].isNull(), "missing")
        .otherwise("wrong_type")
    )


def _extract_string_field(payload: Column, key: str) -> Column:
    return F.from_json(payload, f"`{key}` STRING")[key]
