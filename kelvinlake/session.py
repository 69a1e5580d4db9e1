"""Spark session setup and library configuration."""

import atexit
import math
import tempfile
from collections import Counter
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

SHARED_FOLDER_CONF = "spark.checkpoint.dir"
ROWS_PER_TASK_CONF = "spark.kelvinlake.rowsPerTask"
ROWS_PER_PARTITION_CONF = "spark.kelvinlake.rowsPerPartition"
BROADCAST_BYTES_CONF = "spark.kelvinlake.broadcastBytes"
BATCH_BYTES_CONF = "spark.kelvinlake.batchBytes"
SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_WRITE_SETTINGS = {
    # Unlike INT96, this type has the statistics that time filters need to skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Each task writes few date partitions, so keep a writer open for each to avoid a sort by date.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
}
_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints so that they do not accumulate in streaming jobs.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of every expression would slow down planning for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()
_settings_overrides: dict[SparkSession, ExitStack] = {}


def session_builder(app_name: str = "kelvinlake") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return SparkSession.builder.appName(app_name).config(
        map=_SESSION_SETTINGS | _WRITE_SETTINGS
    )


def tune_writes(spark: SparkSession) -> None:
    """Apply the write settings of ``session_builder`` without overriding values already set."""
    for key, value in _WRITE_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))


@contextmanager
def tuned_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the ``tune_writes`` settings and enable adaptive query execution (AQE).

    Session settings are shared across threads, so they are restored only when the last active
    context exits.
    """
    with _settings_lock:
        if not _running_writes[spark]:
            overrides = _settings_overrides[spark] = ExitStack()
            for key, value in _WRITE_SETTINGS.items():
                overrides.enter_context(setting(spark, key, spark.conf.get(key, value)))
            # Spark disables AQE in the session of a stateful streaming query.
            overrides.enter_context(
                setting(spark, "spark.sql.adaptive.enabled", "true")
            )
        _running_writes[spark] += 1
    try:
        yield
    finally:
        with _settings_lock:
            _running_writes[spark] -= 1
            if not _running_writes[spark]:
                del _running_writes[spark]
                _settings_overrides.pop(spark).close()


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the row count threshold for splitting a group across multiple tasks."""
    return int(spark.conf.get(ROWS_PER_TASK_CONF, "500000"))


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int | None:
    """Return the partition count for sorting ``n_rows``, or ``None`` if they fit in one partition.

    AQE never splits the partitions of a window or an aggregation, and it coalesces them by
    compressed size, which is much smaller than their in-memory size.
    """
    n_partitions = math.ceil(
        n_rows / int(spark.conf.get(ROWS_PER_PARTITION_CONF, "500000"))
    )
    return (
        max(n_partitions, spark.sparkContext.defaultParallelism)
        if n_partitions > 1
        else None
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, of a table that can be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(64 * 1024**2)))


def create_file_stream_reader(
    spark: SparkSession, paced: bool = False
) -> DataStreamReader:
    """Create a file stream reader, rate-limited by ``maxBytesPerTrigger`` if ``paced``.

    By default, all available files are read in one micro-batch. Use ``paced`` only for jobs whose
    results do not depend on batch boundaries. Files are not ordered by event time, so other jobs
    would treat rows in later batches as late data.
    """
    if not paced:
        return spark.readStream
    max_bytes = spark.conf.get(BATCH_BYTES_CONF, str(256 * 1024**3))
    return spark.readStream.option("maxBytesPerTrigger", max_bytes)


@contextmanager
def setting(spark: SparkSession, key: str, value: str | int) -> Iterator[None]:
    """Temporarily override a session setting, restoring it on exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def fitting_state_partitions(spark: SparkSession) -> Iterator[None]:
    """Give streams started in this context one state partition per local core instead of 200.

    Has no effect on a cluster or if the shuffle partition count is explicitly configured.
    """
    if not _is_local(spark) or spark.conf.get(SHUFFLE_PARTITIONS_CONF, None):
        yield
        return
    with setting(spark, SHUFFLE_PARTITIONS_CONF, spark.sparkContext.defaultParallelism):
        yield


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory for intermediate results, shared by all executors.

    It must be configured on a cluster. Local sessions fall back to a temporary directory that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SHARED_FOLDER_CONF, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not _is_local(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_CONF} to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="kelvinlake-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
