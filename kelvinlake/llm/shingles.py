"""Shingling and prefix-filter blocking, such that every similar document pair shares a block.

Shingles are ordered globally by ascending frequency, so the first few shingles that two similar
sets share fall within a short prefix of each. Shingles with the same minimum and maximum document
ID map to one block, so near-duplicates share a few small blocks rather than one per shingle.
The filters have no false negatives: the ordering only affects the number of false positives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import combine, rolling_reduce, sorted_unique
from kelvinlake.llm.packing import pack, unpack
from kelvinlake.llm.rtree import compact_vector, meets_jaccard_threshold
from kelvinlake.llm.scratch import Scratch
from kelvinlake.llm.tasks import (
    rows_to_columns,
    map_batches,
    map_sorted_rows,
    map_partition_batches,
)
from kelvinlake.llm.words import Words
from kelvinlake.operators.skew import salted_join

_PROFILES_SCHEMA = (
    "doc_id long, n_shingles long, digest binary, vector binary, commonness int, witnesses int, "
    "prefix array<long>"
)
_COUNTER_SLICES = 128
# A shingle in more prefixes indicates a large duplicate cluster, blocked by minimum doc_id only.
_HIGH_FREQUENCY_THRESHOLD = 10_000
# Extend the prefix by one per this many shingles, so a few chance matches don't yield a candidate.
_SHINGLES_PER_PREFIX_MATCH = 40


@dataclass(frozen=True)
class Similarity:
    """Documents are similar if their sets of ``width``-word shingles meet the Jaccard threshold.

    Text is split on ASCII whitespace and ASCII-lowercased. A text shorter than ``width`` words is
    a single shingle. A text that is null or has no words yields an empty set and never matches.
    """

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"not a similarity: {self}")

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so boundary cases use exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes."""
        words = Words.lowered(texts)
        shingles = rolling_reduce(words.hashes, self.width)
        for index, (start, count) in enumerate(
            zip(words.bounds.tolist(), words.counts.tolist())
        ):
            if count >= self.width:
                yield sorted_unique(shingles[start : start + count - self.width + 1])
            else:
                yield combine(
                    rolling_reduce(words.of_text(index), count), np.uint64(count)
                )


def build_shingle_profiles(
    docs: DataFrame, similarity: Similarity, n_counters: int
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles``, and shingle set ``digest`` and ``prefix``.

    ``witnesses`` is the minimum number of prefix shingles shared with any similar document.
    ``vector`` holds the shingle counts per group, at about 1/30 of the text's size.
    ``commonness`` is the rarest shingle's frequency rank, favouring originals over edited copies.
    """
    frequency_ranks = docs.sparkSession.sparkContext.broadcast(
        _compute_frequency_ranks(docs, similarity, n_counters)
    )
    numerator, denominator = similarity.fraction.as_integer_ratio()

    def build_profile(shingles: np.ndarray) -> tuple:
        size = len(shingles)
        min_overlap = -(-size * numerator // denominator)
        ranks = frequency_ranks.value[_counter_index(shingles, n_counters)]
        rank_order = np.argsort(ranks, kind="stable")
        min_rank = int(ranks.min()) if size else 0
        prefix = shingles[rank_order[: size - min_overlap + _min_prefix_overlap(size)]]
        digest = xxhash.xxh3_128_digest(shingles.tobytes())
        vector = compact_vector(shingles).tobytes()
        return (
            size,
            digest,
            vector,
            min_rank,
            _min_prefix_overlap(min_overlap),
            prefix.view(np.int64),
        )

    def profile_batch(batch):
        profiles = map(build_profile, similarity.sets(batch["text"]))
        names = "n_shingles", "digest", "vector", "commonness", "witnesses", "prefix"
        return {"doc_id": batch["doc_id"], **rows_to_columns(profiles, *names)}

    return map_batches(docs, profile_batch, _PROFILES_SCHEMA)


def blocks(profiles: DataFrame, similarity: Similarity, scratch: Scratch) -> DataFrame:
    """Assign profiles to blocks, returning ``doc_id``, ``n_shingles`` and ``block`` rows."""
    exploded_prefix = F.posexplode("prefix").alias("position", "shingle")
    postings = profiles.select("doc_id", "n_shingles", "witnesses", exploded_prefix)
    stats = postings.groupBy("shingle").agg(
        F.xxhash64(
            F.min("doc_id"),
            F.when(F.count("*") <= _HIGH_FREQUENCY_THRESHOLD, F.max("doc_id")),
        ).alias("block"),
        F.min("n_shingles").alias("smallest"),
        F.count("*").alias("holders"),
    )
    stats = scratch.table(stats.filter(F.col("holders") > 1))
    shared_postings = salted_join(
        postings, stats, ["shingle"], stats.select("shingle", "holders")
    )
    # Positional filter: a pair only needs its first shared shingle, and has no overlap before it.
    size = F.col("n_shingles")
    can_match = meets_jaccard_threshold(
        size - F.col("position"), size, F.col("smallest"), similarity.fraction
    )
    candidates = shared_postings.groupBy("doc_id", "n_shingles", "witnesses").agg(
        F.count("*").alias("shared"),
        F.collect_set(F.when(can_match, F.col("block"))).alias("own"),
    )
    candidates = candidates.filter(F.col("shared") >= F.col("witnesses"))
    return candidates.select("doc_id", "n_shingles", F.explode("own").alias("block"))


def _min_prefix_overlap(size: int) -> int:
    return 1 + size // _SHINGLES_PER_PREFIX_MATCH


def _counter_index(shingles: np.ndarray, n_counters: int) -> np.ndarray:
    return (shingles % np.uint64(n_counters)).view(np.int64)


def _compute_frequency_ranks(
    docs: DataFrame, similarity: Similarity, n_counters: int
) -> np.ndarray:
    """Sum shingle document frequencies into ``n_counters`` hash buckets and return dense ranks."""

    def count_shingles(batches):
        counts = np.zeros(n_counters, np.int64)
        for batch in batches:
            shingles = np.concatenate(list(similarity.sets(batch["text"])))
            np.add.at(counts, _counter_index(shingles, n_counters), 1)
        slices = (pack([part]) for part in np.array_split(counts, _COUNTER_SLICES))
        yield rows_to_columns(enumerate(slices), "slice", "counts")

    def merge_counts(rows):
        for slice_id, slice_rows in groupby(rows, itemgetter("slice")):
            total = sum(unpack(row["counts"])[0] for row in slice_rows)
            yield {"slice": [slice_id], "counts": [pack([total])]}

    schema = "slice int, counts binary"
    partial_counts = map_partition_batches(
        docs.select("text"), count_shingles, schema
    ).repartition("slice")
    totals = sorted(
        map_sorted_rows(partial_counts, ["slice"], merge_counts, schema).collect()
    )
    counts = np.concatenate(
        [unpack(row.counts)[0] for row in totals] or [np.zeros(n_counters)]
    )
    ranks = np.searchsorted(sorted_unique(counts), counts)
    return ranks.astype(np.min_scalar_type(ranks.max()))
