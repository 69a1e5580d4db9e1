"""Overlap set similarity join: link members sharing several items without generating all pairs.

Light members (few items) are grouped by each subset they could share, which generates no pairs.
Heavy members (flagged ``busy``) would have too many subsets, so they are compared directly, but
only with members they are not yet connected to. A member switches to subset enumeration once that
is cheaper than its next comparisons, so its cost is bounded by its own item count regardless of the
number of members. The cost-based split follows Deng, Tao and Li, "Overlap Set Similarity Joins with
Theoretical Guarantees" (2018).
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinlake.session import materialize

_GROWTH_FACTOR = 8


def find_spanning_edges(
    member_items_df: DataFrame,
    member: str,
    item: Sequence[str],
    min_shared: int,
    max_light_items: int = 12,
) -> DataFrame:
    """Return ``leader`` to ``member`` edges with the same connected components as the full graph.

    Two members are linked if they share at least ``min_shared`` items; ``member_items_df`` has one
    row per member and item. A member with more than ``max_light_items`` items starts as heavy,
    which affects performance but not connectivity.
    """
    item = list(item)
    ranked_df = _rank_items_by_frequency(
        member_items_df.withColumnRenamed(member, "member"), item, min_shared
    )
    ranked_df = materialize(
        ranked_df.withColumn("busy", F.col("held") > max_light_items)
    )
    light_edges_df = _link_by_subsets(
        ranked_df.filter(~F.col("busy")), item, min_shared
    )
    return reduce(
        DataFrame.union, _link_by_leaders(ranked_df, item, min_shared), light_edges_df
    )


def _rank_items_by_frequency(
    member_items_df: DataFrame, item: list[str], min_shared: int
) -> DataFrame:
    """Return the member-item rows that can contribute to an edge.

    ``held`` is their count per member, and ``place`` ranks them by descending item frequency.
    """
    frequencies_df = (
        member_items_df.groupBy(*item)
        .agg(F.count("*").alias("crowd"))
        .filter(F.col("crowd") > 1)
    )
    member_window = Window.partitionBy("member")
    return (
        member_items_df.join(frequencies_df, item)
        .select(
            *item,
            "member",
            F.row_number()
            .over(member_window.orderBy(F.desc("crowd"), *item))
            .alias("place"),
            F.count("*").over(member_window).alias("held"),
        )
        .filter(F.col("held") >= min_shared)
    )


def _link_by_subsets(
    member_items_df: DataFrame, item: list[str], min_shared: int
) -> DataFrame:
    """Link members that share a subset of ``min_shared`` items to the smallest such member."""
    subset_cols = [f"item_{n}" for n in range(min_shared)]
    sorted_items = F.sort_array(F.collect_list(F.struct(*item)))
    subsets_df = member_items_df.groupBy("member").agg(sorted_items.alias("rest"))
    for col_name in subset_cols:
        subsets_df = (
            subsets_df.select("*", F.posexplode("rest").alias("skipped", col_name))
            .withColumn("rest", F.slice("rest", F.col("skipped") + 2, F.size("rest")))
            .drop("skipped")
        )
    leaders_df = subsets_df.groupBy(subset_cols).agg(
        F.min("member").alias("leader"), F.count("*").alias("n")
    )
    shared_df = subsets_df.join(leaders_df.filter(F.col("n") > 1), subset_cols)
    return (
        shared_df.select("leader", "member")
        .filter(F.col("leader") != F.col("member"))
        .distinct()
    )


def _link_by_leaders(
    member_items_df: DataFrame, item: list[str], min_shared: int
) -> Iterator[DataFrame]:
    """Yield the edges of heavy members, one iteration at a time.

    Each iteration picks a few heavy members per item as leaders, compares them with the item's
    other members, and removes them from that item. Members with the same ``label`` are already
    connected and are skipped, so a fully connected group needs one comparison per member. The
    number of leaders grows until no items remain.

    Prefix filtering: the rarest of ``min_shared`` shared items has ``place >= min_shared`` for both
    members, so a member's most frequent items need not generate candidates.
    """
    initial_label = F.struct((-F.col("held")).alias("idleness"), "member")
    pending_df = member_items_df.filter(F.col("place") >= min_shared).withColumn(
        "label", initial_label
    )
    leader_rank = F.row_number().over(
        Window.partitionBy(*item).orderBy("label", "member")
    )
    leaders_per_item = 1
    while not pending_df.filter("busy").isEmpty():
        ranked_df = pending_df.filter("busy").withColumn("turn", leader_rank)
        leaders_df = ranked_df.filter(F.col("turn") <= leaders_per_item).select(
            *item, "member", "label"
        )
        edges_df = materialize(
            _compare(leaders_df, pending_df, member_items_df, item, min_shared)
        )
        yield edges_df.select("leader", "member")
        remaining_df = pending_df.join(leaders_df, [*item, "member"], "anti")
        leaders_per_item *= _GROWTH_FACTOR
        unresolved_df = _propagate_labels_and_prune(remaining_df, edges_df, item)
        pending_df = materialize(
            _reclassify_heavy_members(unresolved_df, leaders_per_item, min_shared)
        )
        if not pending_df.filter("calmed").isEmpty():
            light_df = member_items_df.join(
                pending_df.filter(~F.col("busy")), "member", "semi"
            )
            yield _link_by_subsets(light_df, item, min_shared)


def _reclassify_heavy_members(
    pending_df: DataFrame, leaders_per_item: int, min_shared: int
) -> DataFrame:
    """Reclassify heavy members as light, flagged ``calmed``, once subset enumeration is cheaper."""
    n_subsets = math.prod((F.col("held") - n) / (n + 1) for n in range(min_shared))
    n_comparisons = F.sum(F.least("rivals", F.lit(leaders_per_item))).over(
        Window.partitionBy("member")
    )
    flagged_df = pending_df.withColumn(
        "calmed", F.col("busy") & (n_subsets <= n_comparisons * F.col("held"))
    )
    return flagged_df.withColumn("busy", F.col("busy") & ~F.col("calmed"))


def _compare(
    leaders_df: DataFrame,
    pending_df: DataFrame,
    member_items_df: DataFrame,
    item: list[str],
    min_shared: int,
) -> DataFrame:
    """Return edges between leaders and their items' other members, counting overlap on all items.

    A heavy member with a smaller label is skipped: it is also a leader in this iteration, so the
    pair is compared from its side.
    """
    label = F.col("label")
    leader_label = F.col("leader_label")
    candidates_df = (
        leaders_df.withColumnsRenamed({"member": "leader", "label": "leader_label"})
        .join(pending_df, item)
        .filter((label > leader_label) | ((label < leader_label) & ~F.col("busy")))
        .select("leader", "leader_label", "member")
        .distinct()
    )
    items_df = member_items_df.select("member", *item)
    return (
        candidates_df.join(items_df, "member")
        .join(items_df.withColumnRenamed("member", "leader"), ["leader", *item], "semi")
        .groupBy("leader", "leader_label", "member")
        .count()
        .filter(F.col("count") >= min_shared)
    )


def _propagate_labels_and_prune(
    pending_df: DataFrame, edges_df: DataFrame, item: list[str]
) -> DataFrame:
    """Propagate leader labels to linked members and prune items with nothing left to link.

    ``rivals`` is the number of heavy members still pending for an item.
    """
    min_labels_df = edges_df.groupBy("member").agg(F.min("leader_label").alias("offer"))
    labeled_df = pending_df.join(min_labels_df, "member", "left").select(
        *item, "member", "held", "busy", F.least("label", "offer").alias("label")
    )
    is_unresolved = F.bool_or("busy") & (F.min("label") != F.max("label"))
    item_stats_df = labeled_df.groupBy(*item).agg(
        is_unresolved.alias("open"), F.count_if("busy").alias("rivals")
    )
    return labeled_df.join(item_stats_df.filter("open").drop("open"), item)
