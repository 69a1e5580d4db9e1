"""Data skew detection and skew-aware joins, repartitioning and deduplication."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinlake.session import (
    get_broadcast_threshold,
    materialize,
    estimate_partition_count,
    get_rows_per_task,
)

# Caps the broadcast list of salted keys. Any key past the cap has under 0.01% of the rows.
_MAX_SALTED_KEYS = 10_000
_DEFAULT_SALT_COUNT = 16
# Maximum factor by which the partition count of a small source is increased.
_MAX_SPREAD = 8
_FIELD_BYTES = 8
# Enough hash buckets that one exceeds the per-task row limit only if it contains a hot key.
_BUCKETS_PER_TASK = 16


def find_skewed_groups(
    df: DataFrame, keys: Sequence[str], *aggregations: Column
) -> DataFrame | None:
    """Return the groups that exceed the per-task row limit, or ``None`` if there are none.

    Each group includes its row count, ``group_rows``, and the given aggregations. Costs one
    pre-aggregated pass over the key columns.
    """
    group_sizes = df.groupBy(*keys).agg(F.count("*").alias("group_rows"), *aggregations)
    skewed_groups = materialize(
        group_sizes.filter(F.col("group_rows") > get_rows_per_task(df.sparkSession))
    )
    return None if skewed_groups.isEmpty() else skewed_groups


def spread(df: DataFrame) -> DataFrame:
    """Repartition to increase parallelism if the source has fewer partitions than cores.

    Useful before expensive per-row work. A large source is returned unchanged. The increase is
    capped so that a small source does not create a tiny task, and later a tiny file, on every core
    of a large cluster.
    """
    current_partitions = df.rdd.getNumPartitions()
    target_partitions = min(
        current_partitions * _MAX_SPREAD,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        df.repartition(target_partitions)
        if current_partitions < target_partitions
        else df
    )


def partitioned(df: DataFrame, keys: Sequence[str], n_rows: int) -> DataFrame:
    """Repartition by ``keys``, scaling the partition count to fit up to ``n_rows`` rows."""
    n_partitions = estimate_partition_count(df.sparkSession, n_rows)
    return (
        df.repartition(n_partitions, *keys) if n_partitions else df.repartition(*keys)
    )


def deduplicate_by_keys(
    df: DataFrame, keys: Sequence[str], partition_keys: Sequence[str]
) -> DataFrame:
    """Deduplicate by ``keys``, scaling the partition count with the input to bound task size.

    On its own, ``dropDuplicates`` holds a whole input partition in memory before its shuffle, which
    only pays off when there are many duplicates. It is therefore applied directly only to skewed
    buckets. All other rows are first repartitioned by ``partition_keys``, a subset of ``keys``.
    Costs two passes over ``df``.
    """
    keys, n_rows = list(keys), df.count()
    if not estimate_partition_count(df.sparkSession, n_rows):
        return df.dropDuplicates(keys)
    n_buckets = _BUCKETS_PER_TASK * math.ceil(
        n_rows / get_rows_per_task(df.sparkSession)
    )
    bucketed_df = df.withColumn(
        "_bucket", F.pmod(F.xxhash64(*partition_keys), n_buckets)
    )
    skewed_buckets = find_skewed_groups(bucketed_df, ["_bucket"])
    if skewed_buckets is None:
        return partitioned(df, partition_keys, n_rows).dropDuplicates(keys)
    non_skewed_df, skewed_df = (
        bucketed_df.join(F.broadcast(skewed_buckets), "_bucket", how).drop("_bucket")
        for how in ("anti", "semi")
    )
    non_skewed_df = partitioned(non_skewed_df, partition_keys, n_rows)
    return non_skewed_df.dropDuplicates(keys).unionByName(
        skewed_df.dropDuplicates(keys)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check if a flat table's uncompressed size is within the broadcast threshold. Runs one job."""
    row_bytes = F.lit(_FIELD_BYTES * (len(df.columns) + 1))
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def lookup_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    small: bool | None = None,
    backlog: DataFrame | None = None,
) -> DataFrame:
    """Join a large, skewed batch or stream to a dimension that has one or a few rows per key.

    The dimension is broadcast if ``small`` is true; if ``small`` is ``None``, its size is measured.
    Otherwise fact rows are counted per key for a ``salted_join``. A stream cannot be counted, so
    its skew is estimated from the batch ``backlog``; without one, every key gets the default salt
    count. ``how`` is ``inner``, ``left``, ``semi`` or ``anti``.
    """
    if fits_broadcast(dim_df) if small is None else small:
        return fact_df.join(F.broadcast(dim_df), list(keys), how)
    batch_df = backlog if fact_df.isStreaming else fact_df
    if batch_df is None:
        return _join_with_salts(fact_df, dim_df, keys, F.lit(_DEFAULT_SALT_COUNT), how)
    return salted_join(fact_df, dim_df, keys, batch_df.groupBy(*keys).count(), how)


def salted_join(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame,
    how: str = "inner",
) -> DataFrame:
    """Run a salted shuffle join, replicating a hot key's dimension rows once per task it needs.

    ``key_counts`` holds the join keys and, as its last column, the fact row count for each key.
    """
    keys, rows_per_task = list(keys), get_rows_per_task(fact_df.sparkSession)
    skewed_keys = key_counts.toDF(*keys, "_rows").filter(F.col("_rows") > rows_per_task)
    hot_keys = materialize(skewed_keys.orderBy(F.desc("_rows")).limit(_MAX_SALTED_KEYS))
    if hot_keys.isEmpty():
        return fact_df.join(dim_df, keys, how)
    fact_df, dim_df = (
        df.join(F.broadcast(hot_keys), keys, "left") for df in (fact_df, dim_df)
    )
    salt_count = F.coalesce(F.ceil(F.col("_rows") / rows_per_task), F.lit(1))
    return _join_with_salts(fact_df, dim_df, keys, salt_count, how).drop("_rows")


def _join_with_salts(
    fact_df: DataFrame,
    dim_df: DataFrame,
    keys: Sequence[str],
    salt_count: Column,
    how: str,
) -> DataFrame:
    """Salt the join by input partition ID, which spreads identical rows and is stable on retry."""
    partition_id = F.spark_partition_id()
    # A null join key never matches, so it can take any salt.
    has_null_key = F.greatest(F.lit(False), *map(F.isnull, keys))
    salted_df = fact_df.withColumn(
        "_salt", F.when(has_null_key, partition_id).otherwise(partition_id % salt_count)
    )
    replicated_df = dim_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salt_count - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def find_distinct_matches(fact_df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Semi-join ``fact_df`` to ``lookup_df`` on all lookup columns and return the distinct rows.

    ``lookup_df`` may be too large to replicate for salting. If it cannot be broadcast, the fact
    rows are deduplicated before the join instead, which reduces duplicates ahead of the shuffle.
    """
    if fits_broadcast(lookup_df):
        return fact_df.join(
            F.broadcast(lookup_df), lookup_df.columns, "semi"
        ).distinct()
    return fact_df.distinct().join(lookup_df, lookup_df.columns, "semi")
