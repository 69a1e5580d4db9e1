"""Table upserts that read and rewrite only the affected date partitions."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.storage.table import Table


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse within a ``with`` block and unpersist it on exit."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def merge(
    table: Table, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
) -> None:
    """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``."""
    with cached(df):
        table.rewrite(table.dates_of(df), lambda existing_df: merge_fn(existing_df, df))


def upsert_max(table: Table, df: DataFrame, value_col: str) -> None:
    """Idempotently upsert the maximum of ``value_col``, using all other columns as the key."""
    keys = [name for name in table.schema.names if name != value_col]

    def merge_max(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy(keys)
            .agg(F.max(value_col).alias(value_col))
        )

    merge(table, df, merge_max)


def upsert_latest(
    table: Table, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert the latest row per key by ``order_by``. Stale and duplicate rows have no effect."""
    merge(
        table,
        get_latest_rows(df.select(*table.schema.names), keys, order_by),
        lambda existing_df, updates_df: get_latest_rows(
            existing_df.unionByName(updates_df), keys, order_by
        ),
    )


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values for each key.

    Unlike a ranking window, this allows partial aggregation before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(F.struct(*order_by, *value_cols)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "_latest.*")
