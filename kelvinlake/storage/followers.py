"""Track a table's stream consumers so they do not reprocess rewritten files.

A file stream treats every new file name as new data. Consumers therefore get sequential IDs when
they register, and each data file's name records how many consumers have already seen its rows:
none for an append, all for a rewrite.
"""

import posixpath
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kelvinlake.storage.files import Files

_SEEN_BY_PATTERN = r"-seen(\d+)\.parquet$"


def file_suffix(seen_by: int) -> str:
    """Return the suffix for a data file whose rows the first ``seen_by`` consumers have seen."""
    return f"-seen{seen_by}.parquet"


def is_unread_by(consumer_id: int) -> Column:
    """Return a predicate matching rows from files that the given consumer needs to read."""
    seen_by = F.regexp_extract("_metadata.file_name", _SEEN_BY_PATTERN, 1).try_cast(
        "int"
    )
    return F.coalesce(seen_by, F.lit(0)) <= consumer_id


class StreamConsumers:
    """Registry of streams reading the table at ``root``, tracked while their checkpoints exist."""

    def __init__(self, spark: SparkSession, files: Files, root: str):
        self._spark, self._files = spark, files
        self._roll = f"{root}/_followers"
        self._ticket = f"follows-{posixpath.basename(root)}"

    def count(self) -> int:
        """Return the number of consumers ever registered."""
        return len(self._files.names(self._roll))

    def enrol(self, checkpoint: str) -> int:
        """Return the consumer ID for a checkpoint, registering it under the next ID if new."""
        id_path = f"{checkpoint}/{self._ticket}"
        if not self._files.exists(id_path):
            consumer_id = self.count()
            self._files.write_text(f"{self._roll}/{consumer_id}", checkpoint)
            self._files.write_text(id_path, str(consumer_id))
        return int(self._files.read_text(id_path))

    def unread(self, paths: Iterable[str]) -> set[str]:
        """Return the paths that at least one consumer has not finished processing."""
        seen_by = {
            path: int((re.findall(_SEEN_BY_PATTERN, path) or [0])[0]) for path in paths
        }
        unread_paths = set()
        for consumer_id in range(self.count() if seen_by else 0):
            checkpoint = self._files.read_text(f"{self._roll}/{consumer_id}")
            candidates = {
                posixpath.basename(path): path
                for path, n in seen_by.items()
                if n <= consumer_id
            }
            if candidates and self._files.exists(f"{checkpoint}/{self._ticket}"):
                unread_paths |= {
                    candidates[name]
                    for name in candidates.keys()
                    - self._finished(checkpoint, list(candidates))
                }
        return unread_paths

    def _finished(self, checkpoint: str, file_names: list[str]) -> set[str]:
        """Return the file names that the checkpoint records in a committed batch."""
        committed_ids = self._files.names(f"{checkpoint}/commits", "[0-9]*")
        if not committed_ids:
            return set()
        reader = self._spark.read.schema("path string, batchId long")
        source_log_df = reader.option("ignoreMissingFiles", True).json(
            f"{checkpoint}/sources/*"
        )
        committed_df = source_log_df.filter(
            F.col("batchId") <= max(map(int, committed_ids))
        )
        committed_df = committed_df.select(
            F.substring_index("path", "/", -1).alias("name")
        )
        names_df = self._spark.createDataFrame(pa.table({"name": file_names}))
        return {
            row.name for row in committed_df.join(names_df, "name", "semi").collect()
        }
