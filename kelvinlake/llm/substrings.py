"""Exact substring deduplication across documents, using suffix automata.

Passages that later documents may repeat are partitioned into reference shards of bounded size,
and executors build one suffix automaton per shard. Lookup passages are streamed through the
automata to compute matching statistics, and every maximal match that meets the threshold is
removed. Matching compares the actual words; hashes are only used for shard assignment.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kelvinlake.llm.anchors import DOCUMENT_KEY, route_passages
from kelvinlake.llm.automaton import SuffixAutomaton, build_automaton
from kelvinlake.llm.scratch import Scratch, materialize_result
from kelvinlake.llm.tasks import (
    Columns,
    rows_to_columns,
    select_id_and_text,
    map_batches,
    map_sorted_rows,
)
from kelvinlake.llm.words import Words
from kelvinlake.operators.skew import lookup_join
from kelvinlake.session import get_broadcast_threshold

_MATCHES_SCHEMA = "doc_id long, version int, start int, stop int"
_ADDED_COLUMNS_SCHEMA = (
    "n_words long, n_removed long, spans array<struct<start: int, stop: int>>"
)
# Lookup volume served by one automaton replica, as a multiple of the shard size.
_LOOKUPS_PER_REPLICA = 16
_PASSAGE_BATCH_SIZE = 1024


def remove_repeats(
    docs: DataFrame, min_words: int = 50, shard_bytes: int = 256 * 1024, crowd: int = 32
) -> DataFrame:
    """Remove runs of at least ``min_words`` words that also occur under a smaller ``doc_id``.

    Words are delimited by ASCII whitespace. Matches are computed against the original input, and
    repeats within a document are kept. All columns are preserved, as is the formatting of the
    remaining ``text``. Adds ``n_words``, ``n_removed`` and ``spans`` (the removed word ranges),
    replacing any existing columns with those names.

    A null text stays null and has no words. Rows with a null ID are excluded from matching, and
    rows with the same ID are not deduplicated against each other. ``shard_bytes`` is the reference
    text size per automaton; see ``route_passages`` for ``crowd``. Neither affects the result.
    """
    version = F.hash(F.col("text").cast("string")).alias("version")
    with Scratch(docs.sparkSession) as scratch:
        rows = select_id_and_text(docs, version).filter(F.col("doc_id").isNotNull())
        passages = route_passages(rows, min_words, crowd, scratch)
        matches = _find_maximal_matches(
            passages, min_words, shard_bytes, scratch
        ).groupBy(DOCUMENT_KEY)
        spans = F.sort_array(F.collect_set(F.struct("start", "stop")))
        matches = materialize_result(matches.agg(spans.alias("spans")))

    added_fields = StructType.fromDDL(_ADDED_COLUMNS_SCHEMA)
    base_docs = docs.drop(*added_fields.names)
    passthrough = F.struct(
        *(f"`{name}`" for name in base_docs.drop("text").columns)
    ).alias("others")
    with_spans = select_id_and_text(base_docs, version, passthrough).join(
        matches, DOCUMENT_KEY, "left"
    )
    schema = StructType(
        [with_spans.schema["others"], with_spans.schema["text"], *added_fields]
    )
    deduplicated = map_batches(
        with_spans.select("others", "text", "spans"), _remove_spans, schema
    )
    deduplicated = deduplicated.select("others.*", "text", *added_fields.names)
    return deduplicated.select(
        *(f"`{name}`" for name in (*base_docs.columns, *added_fields.names))
    )


def _find_maximal_matches(
    passages: DataFrame, min_words: int, shard_bytes: int, scratch: Scratch
) -> DataFrame:
    """Find the maximal matches of each lookup passage in its shard's automaton."""
    is_reference = F.col("is_reference")
    n_shards = (
        math.ceil(_total_bytes(passages.filter(is_reference), "text") / shard_bytes)
        or 1
    )
    passages = passages.withColumn("shard", F.pmod("site", F.lit(n_shards)))
    references = passages.filter(is_reference).groupBy("shard", "text")
    references = references.agg(F.min("doc_id").alias("doc_id")).repartition("shard")
    shard_automata = map_sorted_rows(
        references,
        ["shard", "doc_id"],
        _build_shard_automata,
        "shard long, automaton binary",
    )
    automata = scratch.table(shard_automata)
    lookups = passages.filter(~is_reference).select(
        "shard", *DOCUMENT_KEY, "start", "text"
    )

    spark = passages.sparkSession
    if _total_bytes(automata, "automaton") <= get_broadcast_threshold(spark):
        broadcast = spark.sparkContext.broadcast(
            {row[0]: bytes(row[1]) for row in automata.collect()}
        )
        find_matches = partial(
            _stream_matches, min_words, lambda shard, _: broadcast.value[shard]
        )
        return map_sorted_rows(lookups, ["shard"], find_matches, _MATCHES_SCHEMA)
    find_matches = partial(
        _stream_matches, min_words, lambda _, rows: next(rows)["automaton"]
    )
    copartitioned = _copartition_automata(
        automata, lookups, _LOOKUPS_PER_REPLICA * shard_bytes, scratch
    )
    return map_sorted_rows(
        copartitioned, ["shard", "doc_id"], find_matches, _MATCHES_SCHEMA
    )


def _copartition_automata(
    automata: DataFrame, lookups: DataFrame, bytes_per_replica: int, scratch: Scratch
) -> DataFrame:
    """Co-partition automata with their lookups when they are too large to broadcast.

    Each shard gets one replica per ``bytes_per_replica`` of lookups. Automaton rows have a null
    ``doc_id``, so they sort first.
    """
    replica_counts = lookups.groupBy("shard").agg(
        F.ceil(F.sum(F.length("text")) / bytes_per_replica).alias("copies")
    )
    replica_counts = scratch.table(replica_counts)
    replica_id = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    replicas = lookup_join(automata, replica_counts, ["shard"]).withColumn(
        "copy", replica_id
    )
    salt = F.pmod(F.xxhash64("doc_id", "start"), F.col("copies"))
    salted = lookup_join(lookups, replica_counts, ["shard"]).withColumn("copy", salt)
    return replicas.unionByName(salted, allowMissingColumns=True).repartition(
        "shard", "copy"
    )


def _total_bytes(rows: DataFrame, column: str) -> int:
    return rows.agg(F.sum(F.length(column))).first()[0] or 0


def _build_shard_automata(references: Iterator[dict]) -> Iterator[Columns]:
    for shard, shard_rows in groupby(references, itemgetter("shard")):
        automaton = build_automaton(
            (row["doc_id"], row["text"].split()) for row in shard_rows
        )
        yield {"shard": [shard], "automaton": [automaton]}


def _stream_matches(
    min_words: int, get_automaton: Callable, rows: Iterator[dict]
) -> Iterator[Columns]:
    for shard, shard_rows in groupby(rows, itemgetter("shard")):
        automaton = SuffixAutomaton(get_automaton(shard, shard_rows))
        for lookups in batched(
            filter(itemgetter("text"), shard_rows), _PASSAGE_BATCH_SIZE
        ):
            matches = (
                (row["doc_id"], row["version"], *(span + row["start"]).tolist())
                for row in lookups
                for span in automaton.repeats(
                    row["text"].split(), row["doc_id"], min_words
                )
            )
            yield rows_to_columns(matches, *DOCUMENT_KEY, "start", "stop")


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words = Words(batch["text"])
    texts = batch["text"].to_pylist()
    spans = [_merged(matches or []) for matches in batch["spans"].to_pylist()]
    for row, row_spans in enumerate(spans):
        if row_spans:
            # Remove trailing but not leading whitespace, so the surrounding words stay separated.
            starts = [*words.character_spans(row)[0].tolist(), len(texts[row])]
            keep_bounds = [
                0,
                *(starts[pos] for span in row_spans for pos in span),
                len(texts[row]),
            ]
            texts[row] = "".join(
                texts[row][start:end] for start, end in batched(keep_bounds, 2)
            )
    return {
        "others": batch["others"],
        "text": texts,
        "n_words": words.counts,
        "n_removed": [
            sum(stop - start for start, stop in row_spans) for row_spans in spans
        ],
        "spans": spans,
    }


def _merged(matches: list[dict]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent matches into disjoint spans. The input must be sorted."""
    spans = []
    for start, stop in map(itemgetter("start", "stop"), matches):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], max(spans[-1][1], stop))
        else:
            spans.append((start, stop))
    return spans
