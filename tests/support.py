"""Helpers for building test data and comparing results."""

import json
from contextlib import redirect_stdout
from datetime import UTC, datetime, timedelta
from io import StringIO
from itertools import count
from pathlib import Path
from types import SimpleNamespace
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kelvinlake.schemas import BUS_MESSAGES
from kelvinlake.sources.bus import BusSource
from kelvinlake.sources.dataset import TABLES

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)
NAN, INF = float("nan"), float("inf")


def at(
    hours: float = 0, minutes: float = 0, seconds: float = 0, days: float = 0
) -> datetime:
    """Return a timestamp offset from ``BASE_TIME``, the midnight at which test data starts."""
    return BASE_TIME + timedelta(
        days=days, hours=hours, minutes=minutes, seconds=seconds
    )


def make_message_body(
    event_time: datetime | None, device_id: object, temperature: object
) -> bytes:
    """Build a JSON message body in the sensor payload format."""
    timestamp = event_time and str(event_time.replace(tzinfo=None))
    return json.dumps(
        {"timestamp": timestamp, "deviceId": device_id, "temperature": temperature}
    ).encode()


def make_message_row(
    sequence_number: int, body: bytes | None, enqueued: datetime | None = None
) -> tuple:
    """Build a bus message row in partition 0. Enqueue times default to one second apart."""
    return (
        0,
        sequence_number,
        enqueued or at(12, seconds=sequence_number),
        "gateway",
        body,
    )


def make_messages_df(spark: SparkSession, *bodies: bytes | None) -> DataFrame:
    """Build a DataFrame of bus messages with sequence numbers starting at 0."""
    return frame(
        spark,
        BUS_MESSAGES,
        [make_message_row(*indexed_body) for indexed_body in enumerate(bodies)],
    )


def make_arrow_table(schema: StructType, rows) -> pa.Table:
    """Build an Arrow table from tuples using the given schema."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: StructType | str, rows) -> DataFrame:
    """Build a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_input_tables(folder: Path, **rows) -> str:
    """Write all input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


class ParquetStreamSource:
    """A streaming file source that tests append to one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: StructType):
        folder.mkdir()
        self.spark = spark
        self.folder = folder
        self.schema = schema

    def add(self, *rows: tuple) -> None:
        filename = f"{uuid4().hex}.parquet"
        pq.write_table(
            make_arrow_table(self.schema, rows), self.folder / f".{filename}"
        )
        (self.folder / f".{filename}").rename(self.folder / filename)

    def stream(self) -> DataFrame:
        return self.spark.readStream.schema(self.schema).parquet(str(self.folder))


class MessageBusSource(ParquetStreamSource):
    """A streaming source of bus messages that assigns sequence numbers on send."""

    def __init__(self, spark: SparkSession, folder: Path):
        super().__init__(spark, folder, BUS_MESSAGES)
        self.source = BusSource(str(folder))
        self._numbers = count()

    def send(self, *bodies: bytes | None, enqueued: datetime | None = None) -> None:
        self.add(
            *(make_message_row(next(self._numbers), body, enqueued) for body in bodies)
        )


def collect_sorted_tuples(rows: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as sorted tuples, nulls last, with timestamps in UTC."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    table = table.select(columns or table.column_names)
    sorted_table = table.sort_by([(name, "ascending") for name in table.column_names])
    return [tuple(row.values()) for row in sorted_table.to_pylist()]


def collect_records(rows: DataFrame | pa.Table) -> list[SimpleNamespace]:
    """Collect rows as objects with one attribute per column. Order is not guaranteed."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def to_local_path(path: str) -> Path:
    """Convert a ``file:`` URI returned by the library to a local path."""
    return Path(path.removeprefix("file:"))


def get_executed_plan(rows: DataFrame) -> str:
    """Execute the query and return its final adaptive plan, including reused exchanges."""
    rows.collect()
    with redirect_stdout(StringIO()) as output:
        rows.explain()
    return output.getvalue().split("== Initial Plan ==")[0]


def get_physical_plan(rows: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def run_duckdb_query(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``folder``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding."""
    actual = actual_df.toArrow()
    assert actual.column_names == expected.column_names, (
        actual.schema,
        expected.schema,
    )
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row, f"{actual_row} is not {expected_row}"
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls differ in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-9, err_msg=name
        )
