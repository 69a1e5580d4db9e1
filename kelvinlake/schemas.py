"""Explicit schemas for the input tables and the stored layers.

Schemas are never inferred from files, so a job can start on an empty folder.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base``, if given, followed by nullable ``columns``."""
    return StructType(
        [*(base or []), *(StructField(name, dtype) for name, dtype in columns.items())]
    )


BUS_MESSAGES = schema(
    partition_id=LONG,
    sequence_number=LONG,
    enqueued_time=TIMESTAMP,
    publisher=STRING,
    body=BINARY,
)
READINGS = schema(event_time=TIMESTAMP, device_id=LONG, temperature=DOUBLE)
DEVICES = schema(device_id=LONG, s_st_id=LONG, l_id=LONG)
SENSOR_TYPES = schema(
    st_id=LONG,
    sensor_type=STRING,
    manufacturer=STRING,
    min_accept_temp=DOUBLE,
    max_accept_temp=DOUBLE,
)
SENSORS = schema(
    device_id=LONG,
    l_id=LONG,
    sensor_type=STRING,
    manufacturer=STRING,
    min_accept_temp=DOUBLE,
    max_accept_temp=DOUBLE,
)
LOCATIONS = schema(
    l_id=LONG, site_name=STRING, city=STRING, latitude=DOUBLE, longitude=DOUBLE
)
DEVICE_CHANGES = schema(
    change_id=LONG,
    device_id=LONG,
    changed_at=TIMESTAMP,
    is_removal=BOOLEAN,
    s_st_id=LONG,
    l_id=LONG,
)
INSPECTIONS = schema(
    inspection_id=LONG, device_id=LONG, inspected_at=TIMESTAMP, found_faulty=BOOLEAN
)

# The JSON payload sent by a sensor.
WIRE_READING = schema(timestamp=TIMESTAMP, deviceId=INT, temperature=DOUBLE)

# Bronze rows record their ingestion source and, for bus messages, partition and sequence number.
BRONZE = schema(READINGS, origin=STRING, partition_id=LONG, sequence_number=LONG)
ERROR_QUEUE = schema(
    BUS_MESSAGES,
    payload=STRING,
    event_time=TIMESTAMP,
    device_id=INT,
    temperature=DOUBLE,
)
SILVER = schema(
    l_id=LONG,
    device_id=LONG,
    event_time=TIMESTAMP,
    temperature=DOUBLE,
    sensor_type=STRING,
    manufacturer=STRING,
    min_accept_temp=DOUBLE,
    max_accept_temp=DOUBLE,
    site_name=STRING,
    city=STRING,
    latitude=DOUBLE,
    longitude=DOUBLE,
    temp_high_alert=BOOLEAN,
    temp_low_alert=BOOLEAN,
)
GOLD = schema(
    device_id=LONG,
    interval_beginning=TIMESTAMP,
    interval_end=TIMESTAMP,
    no_of_alarms=LONG,
)
