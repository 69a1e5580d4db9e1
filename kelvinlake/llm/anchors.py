"""Route candidate duplicate passages to the same bucket (``site``) to avoid comparing all pairs.

A window's anchor is its minimizer: the minimum hash of the shorter word n-grams it contains.
Identical windows have the same anchor and adjacent windows usually do, so only about one row is
emitted per 16 words. All windows with a given anchor go to the site of the first document that
contains it. Consecutive windows with the same site are merged into a passage, so duplicated text
is shuffled roughly once rather than once per anchor.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import concat_ranges, rolling_reduce, find_run_offsets
from kelvinlake.llm.scratch import Scratch
from kelvinlake.llm.tasks import Columns, map_batches, map_partition_batches
from kelvinlake.llm.words import Words
from kelvinlake.operators.skew import salted_join

# The version distinguishes rows with the same id but different text.
DOCUMENT_KEY = ["doc_id", "version"]

# Long documents are split into one site per this many words.
_SITE_WORDS = 2048
_RUNS_SCHEMA = "doc_id long, version int, key long, start int, stop int"
_PASSAGES_SCHEMA = (
    "is_reference boolean, site long, doc_id long, version int, start int, text binary"
)


def route_passages(
    documents: DataFrame, width: int, hot_threshold: int, scratch: Scratch
) -> DataFrame:
    """Return the passages to index (flagged ``is_reference``) and the passages to look up.

    If a window of ``width`` words occurs in several documents, a single site receives it in a
    reference passage from the first document and in a lookup passage from each of the others.

    A hot anchor, one with more than ``hot_threshold`` occurrences, would cause skew by sending all
    the surrounding text to one site. Its windows are keyed by their own hashes instead, so a single
    occurrence in the first document suffices as the reference. A site therefore holds at most
    ``hot_threshold`` variants of a document segment.
    """
    anchors_df = scratch.table(
        map_batches(documents, partial(_find_anchor_runs, width=width), _RUNS_SCHEMA)
    )
    routed_df = _find_shared_runs(anchors_df, scratch).withColumns(
        {
            "crowded": F.col("occurrences") > hot_threshold,
            "indexed": F.col("doc_id") < F.col("last"),
        }
    )
    candidates_df = scratch.table(
        documents.join(_collect_routes(routed_df), DOCUMENT_KEY)
    )

    hot_docs_df = candidates_df.filter(F.array_contains("routes.crowded", True))
    if not hot_docs_df.isEmpty():
        windows_df = scratch.table(
            map_batches(
                hot_docs_df, partial(_split_hot_anchor_runs, width=width), _RUNS_SCHEMA
            )
        )
        is_first = (F.col("doc_id") == F.col("first")) & (
            F.col("start") == F.col("first_start")
        )
        routed_df = _find_shared_runs(windows_df, scratch).withColumns(
            {"crowded": F.lit(False), "indexed": is_first}
        )
        candidates_df = candidates_df.unionByName(
            hot_docs_df.drop("routes").join(_collect_routes(routed_df), DOCUMENT_KEY)
        )
    return scratch.table(
        map_partition_batches(
            candidates_df, partial(_extract_passages, width=width), _PASSAGES_SCHEMA
        )
    )


def _find_shared_runs(runs_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return runs whose key occurs in several documents, with its site and first and last doc id."""
    key_stats_df = runs_df.groupBy("key").agg(
        F.min("doc_id").alias("first"),
        F.max("doc_id").alias("last"),
        F.count("*").alias("occurrences"),
        F.min_by("start", "doc_id").alias("first_start"),
    )
    key_stats_df = scratch.table(key_stats_df.filter(F.col("first") < F.col("last")))
    segment = F.floor(F.col("first_start") / _SITE_WORDS)
    key_stats_df = key_stats_df.withColumn("site", F.xxhash64("first", segment))
    return salted_join(
        runs_df, key_stats_df, ["key"], key_stats_df.select("key", "occurrences")
    )


def _collect_routes(routed_df: DataFrame) -> DataFrame:
    """Collect sorted runs per document. Runs never overlap, so its length bounds the array size."""
    needs_lookup = (F.col("doc_id") > F.col("first")).alias("looked_up")
    route = F.struct("start", "stop", "site", "crowded", "indexed", needs_lookup)
    return routed_df.groupBy(DOCUMENT_KEY).agg(
        F.sort_array(F.collect_set(route)).alias("routes")
    )


def _find_anchor_runs(batch: pa.RecordBatch, width: int) -> Columns:
    """Find runs of consecutive windows with the same anchor, split at site boundaries."""
    words = Words(batch["text"])
    ngram_size = max(1, 2 * width // 5)
    starts = words.window_starts(width)
    anchors = rolling_reduce(
        rolling_reduce(words.hashes, ngram_size), width - ngram_size + 1, np.minimum
    )[starts]
    doc_indices = np.repeat(
        np.arange(len(batch)), np.maximum(words.counts - width + 1, 0)
    )
    run_offsets = find_run_offsets(
        doc_indices, anchors, (starts - words.bounds[doc_indices]) // _SITE_WORDS
    )
    return _build_run_columns(
        batch,
        words,
        anchors[run_offsets[:-1]],
        starts[run_offsets[:-1]],
        np.diff(run_offsets),
    )


def _split_hot_anchor_runs(batch: pa.RecordBatch, width: int) -> Columns:
    """Split the runs of hot anchors into single-window runs keyed by window hash."""
    words = Words(batch["text"])
    routes = _flatten_routes(batch, words)
    start = routes["start"][routes["crowded"]]
    stop = routes["stop"][routes["crowded"]]
    window_starts = concat_ranges(start, stop - start)
    return _build_run_columns(
        batch,
        words,
        rolling_reduce(words.hashes, width)[window_starts],
        window_starts,
        1,
    )


def _build_run_columns(
    batch: pa.RecordBatch, words: Words, keys, starts, lengths
) -> Columns:
    doc_indices, starts = words.locate(starts)
    doc_keys = {name: batch[name].take(doc_indices) for name in DOCUMENT_KEY}
    return {
        **doc_keys,
        "key": keys.view(np.int64),
        "start": starts,
        "stop": starts + lengths,
    }


def _extract_passages(
    pieces: Iterator[pa.RecordBatch], width: int
) -> Iterator[Columns]:
    for batch in pieces:
        words = Words(batch["text"])
        routes = _flatten_routes(batch, words)
        for role in ("indexed", "looked_up"):
            route_indices = np.flatnonzero(routes[role] & ~routes["crowded"])
            route_indices = route_indices[
                np.argsort(routes["site"][route_indices], kind="stable")
            ]
            site = routes["site"][route_indices]
            start = routes["start"][route_indices]
            end = routes["stop"][route_indices] + width - 1
            doc_indices, positions = words.locate(start)
            span_ids = np.cumsum(start > np.roll(end, 1))
            offsets = find_run_offsets(site, doc_indices, span_ids)
            first_runs, last_runs = offsets[:-1], offsets[1:] - 1
            yield {
                "is_reference": np.full(len(first_runs), role == "indexed"),
                "site": site[first_runs],
                **{
                    name: batch[name].take(doc_indices[first_runs])
                    for name in DOCUMENT_KEY
                },
                "start": positions[first_runs],
                "text": list(map(words.passage, start[first_runs], end[last_runs])),
            }


def _flatten_routes(batch: pa.RecordBatch, words: Words) -> dict[str, np.ndarray]:
    """Flatten the routes of all documents in a batch, making word positions batch-relative."""
    routes = batch["routes"].flatten()
    columns = {field.name: np.array(routes.field(field.name)) for field in routes.type}
    offsets = np.repeat(words.bounds[:-1], batch["routes"].value_lengths().to_numpy())
    return columns | {name: columns[name] + offsets for name in ("start", "stop")}
