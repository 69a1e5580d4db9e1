"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import materialize


def connected_components(df: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Return each linked ``node`` with its ``component``, identified by its smallest node.

    This is the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014). The edge count never grows, no adjacency list is collected, and the number
    of iterations is logarithmic in the path length.
    """
    high = F.greatest(src_col, dst_col)
    low = F.least(src_col, dst_col)
    edges_df = materialize(
        df.filter(high != low).select(high.alias("high"), low.alias("low"))
    )
    while True:
        edges_df = materialize(_small_star(_large_star(edges_df)))
        if _is_star_forest(edges_df):
            break
    nodes_df = edges_df.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return nodes_df.distinct().withColumnRenamed("low", "component")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the minimum of the node and its neighbors."""
    min_neighbors_df = (
        edges_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined_df = lookup_join(edges_df, min_neighbors_df, ["low"], "left", small=False)
    return joined_df.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    min_neighbors_df = edges_df.groupBy("high").agg(F.min("low").alias("least"))
    source_node = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return (
        edges_df.join(min_neighbors_df, "high")
        .select(source_node, "least")
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree one."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("points_down").alias("leaf"), F.count("*").alias("n")
    )
    return degrees_df.filter((F.col("leaf") == 1) & (F.col("n") > 1)).isEmpty()
