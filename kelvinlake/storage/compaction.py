"""Compact the small files produced by streaming writes into fewer, larger files."""

import math
from collections.abc import Collection
from contextlib import suppress
from dataclasses import dataclass
from heapq import heapreplace
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.storage.staging import ConcurrentWriteError
from kelvinlake.storage.table import Table

TARGET_FILE_BYTES = 128 * 1024**2

# Each output file needs its own scan, so this limits the query plan size per write.
_FILES_PER_WRITE = 256


class RowMismatchError(RuntimeError):
    """Raised when the written rows do not match the expected rows."""


@dataclass(frozen=True)
class AutoCompaction:
    """Compaction policy that limits streaming writes to ``max_small_files`` per partition.

    A file is small if it is under a quarter of ``target_bytes``.
    """

    target_bytes: int = TARGET_FILE_BYTES
    max_small_files: int = 8

    def small_files(self, table: Table, date: str) -> dict[str, int]:
        """Return the size in bytes of each small file in a date partition, keyed by path."""
        return _list_small_files(self.target_bytes / 4, table, date)

    def tidy(self, table: Table, dates: Collection[str]) -> None:
        """Compact any of ``dates`` with too many small files, ignoring write conflicts."""
        files_by_date = {date: self.small_files(table, date) for date in dates}
        to_compact = {
            date: sizes
            for date, sizes in files_by_date.items()
            if len(sizes) > self.max_small_files
        }
        with suppress(ConcurrentWriteError):
            _merge_files(table, to_compact, self.target_bytes)


def compact(table: Table, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
    """Compact undersized files where this reduces the file count, and return the affected dates.

    Files that a stream consumer has not read yet are skipped until a later run.
    """
    files_by_date = {
        date: _list_small_files(target_bytes, table, date) for date in table.dates()
    }
    return _merge_files(table, files_by_date, target_bytes)


def require_same_rows(old: DataFrame, new: DataFrame) -> None:
    """Raise if the DataFrames differ in row count or sum of row hashes, counting duplicates."""

    def hash_rows(df: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(*old.columns, *map(F.isnull, old.columns)).cast(
            "decimal(20, 0)"
        )
        return df.select(F.lit(sign).alias("rows"), (row_hash * sign).alias("digest"))

    difference = (
        hash_rows(old, 1)
        .union(hash_rows(new, -1))
        .agg(F.sum("rows"), F.sum("digest"))
        .first()
    )
    if any(difference):
        raise RowMismatchError(
            f"the rewritten rows differ; {difference[0]} fewer than before"
        )


def _list_small_files(
    threshold_bytes: float, table: Table, date: str
) -> dict[str, int]:
    return {
        path: size
        for path, size in table.file_sizes(date).items()
        if size < threshold_bytes
    }


def _merge_files(
    table: Table, files_by_date: dict[str, dict[str, int]], target_bytes: int
) -> list[str]:
    """Merge files with one task per output file, committing only after the rows are validated.

    Tasks read whole files because shuffled rows are several times larger than they are in Parquet.
    """
    unread_paths = table.followers.unread(
        path for file_sizes in files_by_date.values() for path in file_sizes
    )
    merge_plan = []
    for date, sizes in files_by_date.items():
        eligible_files = {
            path: sizes[path] for path in sorted(sizes.keys() - unread_paths)
        }
        merge_plan += [
            (date, paths)
            for paths in _bin_pack_files(eligible_files, target_bytes)
            if len(paths) > 1
        ]
    for chunk in batched(merge_plan, _FILES_PER_WRITE):
        dates, file_groups = zip(*chunk, strict=True)
        table.concatenate(file_groups, dates, check=require_same_rows)
    return list(dict(merge_plan))


def _bin_pack_files(sizes: dict[str, int], target_bytes: int) -> list[list[str]]:
    """Pack files into ``ceil(total / target_bytes)`` bins, largest first into the smallest bin."""
    bins = [(0, []) for _ in range(math.ceil(sum(sizes.values()) / target_bytes))]
    for path in sorted(sizes, key=sizes.get, reverse=True):
        bin_bytes, paths = bins[0]
        paths.append(path)
        heapreplace(bins, (bin_bytes + sizes[path], paths))
    return [paths for _, paths in bins]
