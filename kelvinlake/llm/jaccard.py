"""Exact Jaccard self-join on word shingles, and near-duplicate grouping based on it.

Identical shingle sets are represented by their smallest id. Spark partitions the representatives
into blocks (``shingles``), and each task indexes a block's count vectors in an R-tree (``rtree``).
Text is fetched for pair verification only for documents that pass the R-tree's similarity bound.
Blocks too large for one task are split into chunks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.rtree import label_candidate_groups, find_verified_pairs
from kelvinlake.llm.scratch import Scratch, materialize_result
from kelvinlake.llm.shingles import Similarity, blocks, build_shingle_profiles
from kelvinlake.llm.tasks import (
    Columns,
    rows_to_columns,
    select_id_and_text,
    map_sorted_rows,
    map_partition_batches,
)
from kelvinlake.operators.components import connected_components
from kelvinlake.operators.skew import lookup_join

CHUNK_SHINGLES = 2_000_000
COUNTERS = 1 << 22
# Memory cost of one member's count vector, in shingles.
_MEMBER_WEIGHT = 1000
# Number of chunks whose compact vectors fit in one task.
_CHUNKS_OF_VECTORS = 8
_ASSIGNMENTS_SCHEMA = "doc_id long, n_shingles long, block long"
_ASSIGNMENT_BATCH_SIZE = 10_000


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
    counters: int = COUNTERS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the connected component's minimum id.

    Already connected pairs are skipped, which does not affect connectivity. Rows with a null id
    have no component, and rows with a duplicate id each get one. A task holds about twice
    ``chunk_shingles``, and ``counters`` frequencies are broadcast; neither affects the result.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, chunk_shingles, counters, scratch)
        components = join.components().toDF("representative", "component")
        joined = lookup_join(join.membership(), components, ["representative"], "left")
        component = F.coalesce("component", "representative").alias("component_id")
        return materialize_result(joined.select("doc_id", "n_shingles", component))


def find_similar_pairs(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    chunk_shingles: int = CHUNK_SHINGLES,
    counters: int = COUNTERS,
) -> tuple[DataFrame, DataFrame]:
    """Return all similar pairs of distinct shingle sets, and each document's ``representative``.

    Each pair has the representatives ``first`` < ``second`` and their ``similarity``. Near
    duplicates can produce quadratically many pairs; ``near_duplicate_groups`` avoids that cost.
    """
    with Scratch(docs.sparkSession) as scratch:
        join = _SimilarityJoin(docs, similarity, chunk_shingles, counters, scratch)
        return materialize_result(join.all_links()), materialize_result(
            join.membership()
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep rows whose id is null or the smallest in its near-duplicate group, with all columns."""
    groups = near_duplicate_groups(docs, similarity)
    duplicate_ids = (
        groups.filter(F.col("component_id") < F.col("doc_id"))
        .select("doc_id")
        .distinct()
    )
    deduplicated = lookup_join(docs, duplicate_ids, ["doc_id"], "anti")
    return deduplicated.select(*(f"`{name}`" for name in docs.columns))


class _SimilarityJoin:
    """Blocked self-join of a corpus. Each ``_seats`` row assigns a representative to a block."""

    def __init__(
        self,
        docs: DataFrame,
        similarity: Similarity,
        chunk_shingles: int,
        counters: int,
        scratch: Scratch,
    ):
        self._similarity = similarity
        self._chunk = chunk_shingles
        self._scratch = scratch
        texts = select_id_and_text(docs)
        self._profiles = scratch.table(
            build_shingle_profiles(texts, similarity, counters)
        )
        eligible = self._profiles.filter(
            (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
        )
        aggs = F.min("doc_id").alias("representative"), F.count("*").alias("copies")
        self._copied = scratch.table(
            eligible.groupBy("digest").agg(*aggs).filter("copies > 1")
        )

        joined = lookup_join(eligible, self._copied, ["digest"], "left")
        unique = joined.filter(F.col("representative").isNull())
        representatives = joined.filter(
            F.col("representative") == F.col("doc_id")
        ).dropDuplicates(["digest"])
        assignments = self._in_needed_blocks(
            blocks(unique.union(representatives), similarity, scratch)
        )
        self._seats = scratch.table(self._in_needed_blocks(self._screened(assignments)))
        candidate_ids = scratch.table(self._seats.select("doc_id").distinct())
        self._texts = scratch.table(
            lookup_join(texts, candidate_ids, ["doc_id"], "semi").distinct()
        )

    def membership(self) -> DataFrame:
        profiles = self._profiles.select("doc_id", "n_shingles", "digest")
        representative = F.when(
            F.col("doc_id").isNotNull(), F.coalesce("representative", "doc_id")
        )
        profiles = lookup_join(profiles, self._copied, ["digest"], "left")
        return profiles.select(
            "doc_id", "n_shingles", representative.alias("representative")
        )

    def all_links(self) -> DataFrame:
        assignments = self._seats.withColumns(
            {"label": F.col("doc_id"), "pending": F.lit(True)}
        )
        return self._links(self._across_chunks(assignments), spanning=False).distinct()

    def components(self) -> DataFrame:
        """Return the connected component of each representative that has a match.

        Joining within chunks connects most of a large block. Only members outside its largest
        component then need to be compared with the rest of the block.
        """
        oversized = self._seats.filter(F.col("chunks") > 1)
        all_fit = oversized.isEmpty()
        assignments = (
            self._seats.withColumn("hub", F.lit(None))
            if all_fit
            else self._with_hubs(oversized)
        )
        edges = self._scratch.table(
            self._links(self._within_chunks(assignments), spanning=True)
        )
        components = self._scratch.table(connected_components(edges, "first", "second"))
        if all_fit:
            return components
        assignments = oversized.join(
            components.toDF("doc_id", "label"), "doc_id", "left"
        )
        assignments = self._scratch.table(
            assignments.withColumn("label", F.coalesce("label", "doc_id"))
        )
        sizes = assignments.groupBy("block", "label").count()
        largest = sizes.groupBy("block").agg(
            F.max_by("label", "count").alias("largest")
        )
        assignments = lookup_join(assignments, self._scratch.table(largest), ["block"])
        assignments = assignments.withColumn(
            "pending", F.col("label") != F.col("largest")
        )
        new_edges = self._scratch.table(
            self._links(self._across_chunks(assignments), spanning=True)
        )
        if new_edges.isEmpty():
            return components
        all_edges = components.union(new_edges.select("first", "second"))
        return self._scratch.table(connected_components(all_edges, "node", "component"))

    def _chunks(self) -> Column:
        return F.ceil(F.sum(F.col("n_shingles") + _MEMBER_WEIGHT) / self._chunk)

    def _in_needed_blocks(self, assignments: DataFrame) -> DataFrame:
        """Drop singleton blocks, deduplicate blocks by membership, and add their ``chunks`` count.

        Near duplicates recur together in the block of every unrelated document sharing a shingle.
        """
        assignments = self._scratch.table(assignments)
        members_hash = F.array(
            *(F.bit_xor(F.xxhash64("doc_id", F.lit(seed))) for seed in (0, 1))
        )
        sizes = assignments.groupBy("block").agg(
            self._chunks().alias("chunks"),
            F.count("*").alias("n"),
            members_hash.alias("roster"),
        )
        distinct_blocks = (
            sizes.filter("n > 1")
            .groupBy("roster", "chunks")
            .agg(F.min("block").alias("block"))
        )
        return lookup_join(
            assignments, self._scratch.table(distinct_blocks.drop("roster")), ["block"]
        )

    def _screened(self, assignments: DataFrame) -> DataFrame:
        """Split blocks into candidate groups by count vector, where the vectors fit in one task."""
        vectors = self._profiles.select("doc_id", "n_shingles", "vector").distinct()
        fits_in_task = F.col("chunks") <= _CHUNKS_OF_VECTORS
        small_blocks = assignments.filter(fits_in_task).join(
            vectors, ["doc_id", "n_shingles"]
        )
        filter_candidates = partial(_filter_block_candidates, self._similarity)
        groups = map_sorted_rows(
            small_blocks.repartition("block"),
            ["block", "doc_id"],
            filter_candidates,
            _ASSIGNMENTS_SCHEMA,
        )
        return groups.unionByName(assignments.filter(~fits_in_task).drop("chunks"))

    def _with_hubs(self, oversized: DataFrame) -> DataFrame:
        """Return all assignments, with each oversized block's most likely original as ``hub``."""
        members = oversized.join(
            self._profiles.select("doc_id", "commonness"), "doc_id"
        )
        hub = F.max(F.struct("commonness", "doc_id"))["doc_id"].alias("hub")
        hubs = self._scratch.table(members.groupBy("block").agg(hub))
        return lookup_join(self._seats, hubs, ["block"], "left")

    def _within_chunks(self, assignments: DataFrame) -> DataFrame:
        """Build one tile per chunk. Large blocks are hash-partitioned twice so their chunks overlap.

        The ``hub`` is replicated to every chunk, since duplicates may match it but not each other.
        """
        hash_round = F.explode(F.sequence(F.lit(1), F.least("chunks", F.lit(2))))
        hashed_chunk = F.array(
            F.pmod(F.xxhash64("doc_id", "block", "deal"), F.col("chunks"))
        )
        all_chunks = F.sequence(F.lit(0), F.col("chunks") - 1)
        chunk = F.explode(
            F.when(F.col("doc_id") == F.col("hub"), all_chunks).otherwise(hashed_chunk)
        )
        assignments = assignments.withColumn("deal", hash_round).withColumn(
            "chunk", chunk
        )
        return assignments.select(
            "doc_id",
            F.array("block", "deal", "chunk").alias("tile"),
            F.col("doc_id").alias("label"),
            F.lit(True).alias("indexed"),
            F.lit(True).alias("probing"),
        )

    def _across_chunks(self, assignments: DataFrame) -> DataFrame:
        """Build tiles pairing each chunk of ``pending`` members with each chunk of their block."""
        tree_counts = (
            assignments.filter("pending")
            .groupBy("block")
            .agg(self._chunks().alias("trees"))
        )
        assignments = lookup_join(
            assignments, self._scratch.table(tree_counts), ["block"]
        )
        tree = F.when(F.col("pending"), F.pmod(F.xxhash64("doc_id"), F.col("trees")))
        chunk = F.pmod(F.xxhash64("doc_id"), F.col("chunks"))
        assignments = assignments.withColumn(
            "tree", F.explode(F.sequence(F.lit(0), F.col("trees") - 1))
        )
        is_indexed = F.col("tree").eqNullSafe(tree)
        target_chunks = F.when(
            is_indexed, F.sequence(F.lit(0), F.col("chunks") - 1)
        ).otherwise(F.array(chunk))
        return assignments.withColumn("chunk", F.explode(target_chunks)).select(
            "doc_id",
            F.array("block", "tree", "chunk").alias("tile"),
            "label",
            is_indexed.alias("indexed"),
            (F.col("chunk") == chunk).alias("probing"),
        )

    def _links(self, tiles: DataFrame, spanning: bool) -> DataFrame:
        members = tiles.join(self._texts, "doc_id").repartition("tile")
        join_partition = partial(_join_tiles, self._similarity, spanning)
        schema = "first long, second long, similarity double"
        return map_partition_batches(
            members.sortWithinPartitions("tile", "doc_id"), join_partition, schema
        )


def _filter_block_candidates(
    similarity: Similarity, rows: Iterator[dict]
) -> Iterator[Columns]:
    threshold = similarity.fraction

    def iter_candidates() -> Iterator[tuple]:
        for block, block_rows in groupby(rows, itemgetter("block")):
            members = list(block_rows)
            vectors = [np.frombuffer(row["vector"], np.uint8) for row in members]
            labels = label_candidate_groups(vectors, threshold)
            for i in np.flatnonzero(np.bincount(labels)[labels] > 1):
                group_id = hash((block, members[labels[i]]["doc_id"]))
                yield members[i]["doc_id"], members[i]["n_shingles"], group_id

    for assignments in batched(iter_candidates(), _ASSIGNMENT_BATCH_SIZE):
        yield rows_to_columns(assignments, "doc_id", "n_shingles", "block")


def _join_tiles(
    similarity: Similarity, spanning: bool, pieces: Iterator
) -> Iterator[Columns]:
    threshold = similarity.fraction
    fields = ("doc_id", "indexed", "probing", "label")
    rows_with_shingles = chain.from_iterable(
        zip(batch.drop_columns("text").to_pylist(), similarity.sets(batch["text"]))
        for batch in pieces
    )
    for _, tile in groupby(rows_with_shingles, lambda member: member[0]["tile"]):
        members, shingle_sets = zip(*tile)
        ids, *join_metadata = (
            np.array([row[field] for row in members]) for field in fields
        )
        pairs = find_verified_pairs(shingle_sets, *join_metadata, threshold, spanning)
        edges = ((*sorted(ids[[i, j]].tolist()), score) for i, j, score in pairs)
        yield rows_to_columns(edges, "first", "second", "similarity")
