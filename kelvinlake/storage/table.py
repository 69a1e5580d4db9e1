"""A table stored as plain Parquet files: ``PATH/utc_date=2025-03-06/part-*.parquet``.

The directory contains exactly the table's rows, so any Spark user can read it by path. Changes are
staged and renamed into place (see ``staging``). Like streaming checkpoints, this requires a file
system with atomic renames. A read that overlaps with a rewrite must be retried.
"""

import posixpath
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta
from functools import reduce
from itertools import chain, starmap
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelvinlake.functions.clock import (
    DAY,
    HOUR,
    floor_to,
    to_micros,
    period_start,
    utc_date,
)
from kelvinlake.session import create_file_stream_reader, tuned_writes
from kelvinlake.storage.files import Files
from kelvinlake.storage.followers import StreamConsumers, file_suffix, is_unread_by
from kelvinlake.storage.staging import Staging

DATE_COLUMN = "utc_date"
# Spark's partition name for rows with a null date.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_DATA_FILE_GLOB = "*.parquet"
# Beyond this many time ranges, predicate pushdown costs more than it saves.
_MAX_PUSHDOWN_RANGES = 64


class ConsumerLagError(RuntimeError):
    """Raised when a rewrite targets files that a stream consumer has not read yet."""


class Batch(NamedTuple):
    """Identifies a stream's micro-batch. A replayed batch keeps its original number."""

    stream: str
    number: int


def date_partition(time_col: Column | str) -> Column:
    """Return the partition value: the UTC date as a string, or ``NULL_PARTITION`` for null."""
    return F.coalesce(utc_date(time_col).cast("string"), F.lit(NULL_PARTITION))


class Table:
    """A Parquet table with a fixed schema, optionally partitioned by the UTC date of ``dated_by``.

    After each commit, ``on_change`` receives the table, the dates with new files and the batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        dated_by: str | None = None,
        on_change: Callable[["Table", list[str], Batch | None], None] = lambda *_: None,
    ):
        self.spark = spark
        self.schema = schema
        self.dated_by = dated_by
        self._on_change = on_change
        self._files = Files(spark, path)
        self.path = self._files.absolute(path)
        self.name = posixpath.basename(self.path)
        self.followers = StreamConsumers(spark, self._files, self.path)
        self._staging = Staging(self._files, self.path)

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        self._staging.complete()
        return self._files.exists(f"{self.path}/_written")

    def make_folder(self) -> None:
        """Create the table directory if it does not exist."""
        self._files.claim(self.path)

    def retired_folder(self) -> str | None:
        """Return the directory where replaced files from earlier runs await deletion, if any."""
        return (
            self._staging.retired if self._files.exists(self._staging.retired) else None
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the given date partitions, or all by default. Later appends are not visible."""
        return self._scan(self._folders(dates))

    def read_around(
        self, rows: DataFrame, time_col: str, tolerance: timedelta = timedelta()
    ) -> DataFrame:
        """Read a superset of the stored rows within ``tolerance`` of any ``time_col`` in ``rows``.

        Only matching partitions are listed, and file statistics let the scan skip other hours.
        """
        start_micros = F.unix_micros(F.min(time_col)) - to_micros(tolerance)
        end_micros = F.unix_micros(F.max(time_col)) + to_micros(tolerance)
        day_starts = F.sequence(
            floor_to(start_micros, to_micros(DAY)), end_micros, F.lit(to_micros(DAY))
        )
        dates = F.transform(
            day_starts, lambda day_start: date_partition(F.timestamp_micros(day_start))
        )
        hours = rows.dropna(subset=time_col).groupBy(period_start(time_col, HOUR))
        hours = hours.agg(
            F.array(start_micros, end_micros).alias("ends"), dates.alias("dates")
        ).collect()
        existing_df = self.read(
            {day for hour in hours for day in hour.dates} if self.dated_by else None
        )
        if len(hours) > _MAX_PUSHDOWN_RANGES:
            return existing_df
        time_ranges = (
            [F.timestamp_micros(F.lit(bound)) for bound in hour.ends] for hour in hours
        )
        return existing_df.filter(
            reduce(or_, starmap(F.col(time_col).between, time_ranges), F.lit(False))
        )

    def stream(self, checkpoint: str, paced: bool = False) -> DataFrame:
        """Stream the table: all existing rows on a checkpoint's first run, then each append."""
        self.make_folder()
        self._staging.complete()
        reader = create_file_stream_reader(self.spark, paced).schema(self.schema)
        rows = reader.parquet(self.path, recursiveFileLookup=True)
        return rows.filter(is_unread_by(self.followers.enrol(checkpoint))).select(
            *self.schema.names
        )

    def data_files(self) -> DataFrame:
        """Return the ``path`` and ``n_bytes`` of each data file without reading its contents."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        path = F.col("_metadata.file_path").alias("path")
        size = F.col("length").alias("n_bytes")
        return reader.load(self._folders()).select(path, size)

    def file_sizes(self, date: str) -> dict[str, int]:
        """Return the size in bytes of each data file in a date partition, keyed by path."""
        return self._files.sizes(self._folder(self.path, date), _DATA_FILE_GLOB)

    def partition(self) -> Column:
        """Return an expression for each row's partition value."""
        return date_partition(self.dated_by) if self.dated_by else F.lit(NULL_PARTITION)

    def dates(self) -> list[str]:
        """List partitions in ascending order, including empty ones; ``NULL_PARTITION`` is last."""
        self._staging.complete()
        return self._dates_in(self.path)

    def dates_of(self, rows: DataFrame) -> list[str]:
        """Collect the distinct partition values of ``rows``, at most one per calendar day."""
        if not self.dated_by:
            return [NULL_PARTITION]
        days_df = rows.select(period_start(self.dated_by, DAY).alias("day")).distinct()
        return [row[0] for row in days_df.select(date_partition("day")).collect()]

    def by_date(self, rows: DataFrame) -> DataFrame:
        """Rebalance ``rows`` by date, letting adaptive query execution split large partitions."""
        with_date_df = rows.withColumn(DATE_COLUMN, self._date())
        return with_date_df.hint("rebalance", DATE_COLUMN).drop(DATE_COLUMN)

    def append(
        self,
        rows: DataFrame,
        batch: Batch | None = None,
        rows_per_file: int | None = None,
        rebalance: bool = True,
    ) -> None:
        """Append ``rows`` in as few files as their size allows, skipping already committed batches.

        With ``rebalance=False`` there is no shuffle, and each task writes one file per date.
        """
        markers = self._markers(batch.stream) if batch else {}
        if any(committed_id >= batch.number for committed_id in markers):
            rows.count()  # Stateful streams fail unless every batch is evaluated, even on replay.
            return
        with self._staged(
            rows, rebalance and not rows_per_file, rows_per_file
        ) as staging_dir:
            self._publish(staging_dir, list(markers.values()), seen_by=0, batch=batch)

    def rewrite(
        self,
        dates: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        rebalance: bool = True,
    ) -> None:
        """Overwrite date partitions with ``transform(rows)``, which must stay within ``dates``.

        Concurrently appended rows are preserved. Rewrites are not emitted to stream consumers.
        ``rebalance`` is unnecessary if the transform keeps each date's rows co-located.
        """
        if dates:
            self.rewrite_files(
                self.require_followed(dates), dates, transform, rebalance=rebalance
            )

    def require_followed(self, dates: Collection[str]) -> list[str]:
        """Return the data files for ``dates``, raising if any consumer has not read them all."""
        paths = self._paths(dates)
        if self.followers.unread(paths):
            raise ConsumerLagError(
                f"let the streams that follow {self.path} catch up first"
            )
        return paths

    def rewrite_files(
        self,
        paths: Sequence[str],
        dates: Collection[str],
        transform: Callable[[DataFrame], DataFrame],
        check: Callable[[DataFrame, DataFrame], None] | None = None,
        rebalance: bool = False,
    ) -> None:
        """Rewrite the given files within ``dates``. All consumers must already have read them.

        ``check`` receives the existing and staged rows and may raise to abort the rewrite.
        """
        seen_by = self.followers.count()
        existing_df = self._scan(paths)
        with self._staged(transform(existing_df), rebalance) as staging_dir:
            if set(self._dates_in(staging_dir)) - set(dates):
                raise ValueError(
                    f"a rewrite of {self.path} produced rows outside its dates"
                )
            if check:
                check(existing_df, self._scan([staging_dir]))
            self._publish(staging_dir, paths, seen_by)

    def concatenate(
        self,
        file_groups: Sequence[Sequence[str]],
        dates: Collection[str],
        check: Callable[[DataFrame, DataFrame], None] | None = None,
    ) -> None:
        """Merge each group of same-date files into one without a shuffle; see ``rewrite_files``."""
        group_dfs = (self._scan(group).coalesce(1) for group in file_groups)
        # Without the empty scan, Spark would run a union of single partitions as a single task.
        union_df = reduce(DataFrame.union, group_dfs, self._scan([]))
        self.rewrite_files(list(chain(*file_groups)), dates, lambda _: union_df, check)

    @contextmanager
    def replacing(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Stage ``rows``, yield the staged data, and overwrite the table if the block succeeds.

        Existing stream consumers skip the overwrite and resume at the next append.
        """
        with self._staged(rows, rebalance=bool(self.dated_by)) as staging_dir:
            yield self._scan([staging_dir])
            self._publish(
                staging_dir, self._paths(self.dates()), self.followers.count()
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with ``rows``."""
        with self.replacing(rows):
            pass

    def _date(self) -> Column:
        return utc_date(self.dated_by) if self.dated_by else F.lit(NULL_PARTITION)

    def _folder(self, root: str, date: str) -> str:
        return f"{root}/{DATE_COLUMN}={date}" if self.dated_by else root

    def _dates_in(self, root: str) -> list[str]:
        if not self.dated_by:
            return [NULL_PARTITION]
        return [
            name.split("=")[1] for name in self._files.names(root, f"{DATE_COLUMN}=*")
        ]

    def _folders(self, dates: Collection[str] | None = None) -> list[str]:
        self._staging.complete()
        directories = (
            [self.path]
            if dates is None
            else [self._folder(self.path, day) for day in dates]
        )
        return list(filter(self._files.exists, directories))

    def _paths(self, dates: Collection[str]) -> list[str]:
        directories = self._folders(dates)
        return [
            f"{directory}/{name}"
            for directory in directories
            for name in self._files.names(directory, _DATA_FILE_GLOB)
        ]

    def _markers(self, stream: str) -> dict[int, str]:
        """Return the path of the empty file marking a stream's last commit, keyed by batch ID."""
        self._staging.complete()
        names = self._files.names(f"{self.path}/_written", f"{stream}-*")
        return {
            int(name.rsplit("-", 1)[1]): f"{self.path}/_written/{name}"
            for name in names
        }

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    @contextmanager
    def _staged(
        self, rows: DataFrame, rebalance: bool, rows_per_file: int | None = None
    ) -> Iterator[str]:
        self.make_folder()
        with self._staging.folder() as staging_dir:
            with tuned_writes(rows.sparkSession):
                rows = rows.select(*self.schema.names).to(self.schema)
                rows = self.by_date(rows) if rebalance else rows
                with_date_df = rows.withColumn(DATE_COLUMN, self._date())
                writer = (
                    with_date_df.write.partitionBy(DATE_COLUMN)
                    if self.dated_by
                    else rows.write
                )
                writer.option("maxRecordsPerFile", rows_per_file or 0).parquet(
                    staging_dir
                )
            yield staging_dir

    def _publish(
        self,
        staging_dir: str,
        replaced_paths: Sequence[str],
        seen_by: int,
        batch: Batch | None = None,
    ) -> None:
        dates, renames = self._dates_in(staging_dir), {}
        for date in dates:
            source_dir = self._folder(staging_dir, date)
            target_dir = self._folder(self.path, date)
            for name in self._files.names(source_dir, _DATA_FILE_GLOB):
                part_prefix = f"part-{name.split('-')[1]}-"
                target_path = self._files.fresh(
                    target_dir, part_prefix, file_suffix(seen_by)
                )
                renames[posixpath.relpath(f"{source_dir}/{name}", staging_dir)] = (
                    target_path
                )
        if batch or not self.exists():
            self._files.write_text(f"{staging_dir}/_marker")
            marker_affixes = (f"{batch.stream}-", f"-{batch.number}") if batch else ()
            renames["_marker"] = self._files.fresh(
                f"{self.path}/_written", *marker_affixes
            )
        self._staging.publish(staging_dir, renames, replaced_paths)
        self._on_change(self, dates, batch)
