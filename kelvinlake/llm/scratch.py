"""Store intermediate tables in the cluster's shared directory so they survive executor loss."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession

from kelvinlake.session import setting, get_shared_folder
from kelvinlake.storage.files import Files

_SHUFFLE_CLEANUP_CONF = (
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
    "true",
)
# Each Arrow batch is held off-heap in the executor, with a second copy in its Python worker.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", 10 * 1024**2
# A single row can be several megabytes. Small row groups limit reader and writer memory usage.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 * 1024**2,
    "parquet.page.size.row.check.min": 1,
}


class Scratch:
    """A unique directory for one job's intermediate tables, removed on leaving a ``with`` block."""

    def __init__(self, spark: SparkSession):
        shared_dir = get_shared_folder(spark)
        self._files = Files(spark, shared_dir)
        self.folder = self._files.fresh(shared_dir, prefix="corpus_")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._files.remove_if_own(self.folder)

    def table(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a Parquet table in this directory."""
        return stored(df, self._files.fresh(self.folder))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new Parquet path and read it back, cleaning up its shuffle files."""
    spark = df.sparkSession
    with setting(spark, *_SHUFFLE_CLEANUP_CONF), setting(
        spark, *_ARROW_BATCH_BYTES_CONF
    ):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared directory, retaining the files that back the result."""
    return Scratch(df.sparkSession).table(df)
