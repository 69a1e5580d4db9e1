"""Helpers for running Arrow code in Spark tasks, capping batch size to bound worker memory."""

import shutil
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from pathlib import Path
from uuid import uuid4
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Task output: maps each column name to an Arrow array, NumPy array or list.
Columns = Mapping[str, object]

MEGABYTE = 1024**2
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def select_id_and_text(docs: DataFrame, *extra_columns) -> DataFrame:
    """Select ``doc_id`` and ``text`` in the types the operators expect, plus any extra columns."""
    return docs.select(F.col("doc_id").cast("long"), valid_text("text"), *extra_columns)


def valid_text(name: str) -> Column:
    """Convert a column to valid UTF-8, as Spark strings can hold bytes Python cannot decode."""
    return F.make_valid_utf8(F.col(name).cast("string")).alias(name)


def map_partition_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str | StructType,
    max_batch_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Stream each partition through ``func`` in batches of at most ``max_batch_bytes``.

    A row that exceeds the limit gets its own batch.
    """
    _ship_package(df.sparkSession.sparkContext)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches):
        chunks = (
            chunk for batch in batches for chunk in _split_batch(batch, max_batch_bytes)
        )
        for columns in func(chunks):
            yield from pa.Table.from_pydict(columns, schema=arrow_schema).to_batches()

    return df.mapInArrow(process_partition, schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str | StructType,
    max_batch_bytes: int = 2 * MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to each batch independently."""
    return map_partition_batches(
        df, lambda batches: map(func, batches), schema, max_batch_bytes
    )


def map_rows(df: DataFrame, func: Callable[[dict], Columns], schema: str) -> DataFrame:
    """Apply ``func`` to each row as a dict. Best suited to large rows."""
    return map_partition_batches(
        df, lambda batches: map(func, iter_rows(batches)), schema
    )


def map_sorted_rows(
    df: DataFrame,
    sort_columns: Sequence[str],
    func: Callable[[Iterator[dict]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Stream each partition's rows through ``func`` as dicts, sorted by ``sort_columns``.

    Unlike a grouped map, this does not need to hold an entire group in memory.
    """
    sorted_df = df.sortWithinPartitions(*sort_columns)
    return map_partition_batches(
        sorted_df, lambda batches: func(iter_rows(batches)), schema
    )


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Iterate over the rows of record batches as dicts."""
    return (row for batch in batches for row in batch.to_pylist())


def rows_to_columns(rows: Iterable[tuple], *names: str) -> Columns:
    """Transpose row tuples into columns with the given names."""
    return dict(zip(names, list(zip(*rows)) or [()] * len(names), strict=True))


def _split_batch(
    batch: pa.RecordBatch, max_batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    if batch.num_rows > 1 and batch.nbytes > max_batch_bytes:
        yield from _split_batch(batch.slice(0, batch.num_rows // 2), max_batch_bytes)
        yield from _split_batch(batch.slice(batch.num_rows // 2), max_batch_bytes)
    elif batch.num_rows:
        yield batch


def _ship_package(context: SparkContext) -> None:
    """Ship this package to the executors once per context, so they don't need it installed."""
    if context not in _contexts_with_package:
        package = Path(__file__).parents[1]
        target = Path(
            SparkFiles.getRootDirectory(), "outgoing", f"{package.name}-{uuid4().hex}"
        )
        if package.is_dir():
            context.addPyFile(
                shutil.make_archive(target, "zip", package.parent, package.name)
            )
        _contexts_with_package.add(context)
