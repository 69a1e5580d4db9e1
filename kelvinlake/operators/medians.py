"""Exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinlake.functions.statistics import median_of_sorted
from kelvinlake.operators.skew import find_skewed_groups, lookup_join
from kelvinlake.session import materialize

_SKETCH_ACCURACY = 50_000


def compute_medians(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Return each group's median of ``value_col`` as ``output_col`` and its size as ``n_values``.

    The median of an even number of values is the mean of the middle two. Keys and values must not
    be null. Only groups whose row count is known to fit in one task are sorted in memory.
    """
    values_df = df.select(*keys, F.col(value_col).alias("_value"))
    skewed_keys_df = find_skewed_groups(values_df, keys)
    if skewed_keys_df is None:
        return _compute_medians_in_memory(values_df, keys, output_col)
    non_skewed_df = _compute_medians_in_memory(
        lookup_join(values_df, skewed_keys_df, keys, "anti"), keys, output_col
    )
    return non_skewed_df.unionByName(
        _compute_medians_with_sketch(
            lookup_join(values_df, skewed_keys_df, keys, "semi"), keys, output_col
        )
    )


def _compute_medians_in_memory(
    values_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute medians by collecting and sorting each group's values.

    Most groups are tiny, and for those a list is much cheaper than ``median``'s hash map.
    """
    n_values = F.size("_sorted").cast("bigint").alias("n_values")
    return (
        values_df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list("_value")).alias("_sorted"))
        .select(*keys, median_of_sorted("_sorted").alias(output_col), n_values)
    )


def _compute_medians_with_sketch(
    values_df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Compute exact medians by sorting only the values within bounds from a quantile sketch.

    Clamping all other values to the bounds preserves the median and lets them aggregate into two
    counts before the shuffle. About one value in 8,000 remains.
    """
    margin = 3 / _SKETCH_ACCURACY
    bounds = F.percentile_approx(
        "_value", [0.5 - margin, 0.5 + margin], _SKETCH_ACCURACY
    )
    bounds_df = materialize(
        values_df.groupBy(*keys).agg(bounds[0].alias("_low"), bounds[1].alias("_high"))
    )
    counts_df = (
        lookup_join(values_df, bounds_df, keys)
        .groupBy(*keys, F.least(F.greatest("_value", "_low"), "_high").alias("_value"))
        .count()
    )
    group_window = Window.partitionBy(*keys)
    ranked_df = counts_df.withColumns(
        {
            "_rank": F.sum("count").over(group_window.orderBy("_value")),
            "n_values": F.sum("count").over(group_window),
        }
    )
    lower = F.min(F.when(2 * F.col("_rank") >= F.col("n_values"), F.col("_value")))
    upper = F.min(F.when(2 * F.col("_rank") > F.col("n_values"), F.col("_value")))
    return ranked_df.groupBy(*keys, "n_values").agg(
        (lower / 2 + upper / 2).alias(output_col)
    )
