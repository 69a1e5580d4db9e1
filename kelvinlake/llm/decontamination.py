"""Detect training documents that are contaminated with benchmark items.

Each passage of each document queries a BM25 index of the items' word trigrams. Retrieved candidates
are then verified by their overlap with the question and the answer. Matching ignores case,
punctuation and whitespace. The corpus is scanned but never shuffled.
"""

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import rolling_reduce, find_run_offsets
from kelvinlake.llm.bm25 import Bm25Index
from kelvinlake.llm.scratch import materialize_result
from kelvinlake.llm.tasks import (
    rows_to_columns,
    select_id_and_text,
    map_batches,
    valid_text,
)
from kelvinlake.llm.words import Words
from kelvinlake.operators.skew import lookup_join

_TERM_WORDS = 3
# Fixed index overhead per item, measured in words.
_ITEM_WEIGHT = 4
_EVIDENCE_COLUMNS = ("score", "question_overlap", "answer_overlap")


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for deciding whether a benchmark item has leaked.

    An item has leaked if a text span covers ``min_overlap`` of the question's words with shared
    trigrams, or contains ``min_run`` consecutive words of the question or the answer.

    A trigram repeated in the question matches at most as many times as it occurs in the text.
    Passages are ``2 * stride`` trigrams long and overlap by half.
    """

    min_overlap: float = 0.7
    min_run: int = 13
    stride: int = 64

    def needed_terms(self, n_question_words: int) -> int:
        """Return the minimum number of trigrams a leak must share with its item."""
        run_terms = self.min_run - _TERM_WORDS + 1
        overlap_terms = math.ceil(self.min_overlap * n_question_words / _TERM_WORDS)
        return max(
            1,
            (
                min(run_terms, overlap_terms)
                if n_question_words >= _TERM_WORDS
                else run_terms
            ),
        )


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    rule: LeakRule = LeakRule(),
    index_words: int = 2_000_000,
) -> DataFrame:
    """Return one row per document and leaked item, with match metrics.

    ``items`` has the columns ``item_id``, ``question`` and, optionally, ``answer``. ``score`` is
    the best passage's BM25 score divided by the item's threshold. ``question_overlap`` and
    ``answer_overlap`` are the fraction of each field's words found around that passage, or 0 if the
    field is null or empty. Null texts never match, nor do items with fewer than three words in both
    fields.

    Each broadcast index holds ``index_words`` words of the items, at about 80 bytes per word.
    Larger benchmarks are sharded, with one corpus scan per shard.
    """
    if "answer" not in items.columns:
        items = items.withColumn("answer", F.lit(None))
    text_cols = map(valid_text, ("question", "answer"))
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    n_words = F.regexp_count(
        F.concat_ws(" ", "question", "answer"), F.lit(r"[\pL\pM\pN]+")
    )
    n_shards = math.ceil(
        (items.agg(F.sum(n_words + _ITEM_WEIGHT)).first()[0] or 1) / index_words
    )
    shard_col = F.pmod(F.xxhash64(*items.columns), n_shards)
    leak_dfs = (
        _scan(docs, items.filter(shard_col == shard), rule) for shard in range(n_shards)
    )
    return reduce(DataFrame.union, leak_dfs)


def flag_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, a ``contaminated`` flag and its sorted ``item_ids``.

    Rows with the same id get the same result, as do all rows with a null id.
    """
    leaks_by_doc = leaks.groupBy(F.col("doc_id").alias("leaky")).agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids")
    )
    joined_df = docs.select("doc_id").join(
        leaks_by_doc, F.col("doc_id").eqNullSafe(F.col("leaky")), "left"
    )
    return joined_df.select(
        "doc_id",
        F.col("item_ids").isNotNull().alias("contaminated"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop documents whose id is in ``leaks``, keeping all columns and any rows with a null id."""
    clean_df = lookup_join(docs, leaks.select("doc_id").distinct(), ["doc_id"], "anti")
    return clean_df.select(*(f"`{name}`" for name in docs.columns))


def _scan(docs: DataFrame, items: DataFrame, rule: LeakRule) -> DataFrame:
    index_bc = docs.sparkSession.sparkContext.broadcast(
        _BenchmarkIndex(items.toArrow(), rule)
    )

    def scan_batch(batch):
        matches = rows_to_columns(
            index_bc.value.leaks(batch["text"]), "text", "item_id", *_EVIDENCE_COLUMNS
        )
        return {
            "doc_id": batch["doc_id"].take(pa.array(matches["text"], pa.int64())),
            **matches,
        }

    schema = "doc_id long, item_id long, " + ", ".join(
        f"{name} double" for name in _EVIDENCE_COLUMNS
    )
    leaks = materialize_result(
        map_batches(select_id_and_text(docs), scan_batch, schema)
    )
    index_bc.unpersist()
    return leaks


class _BenchmarkIndex:
    """A BM25 index of benchmark items, plus their words for verifying candidates."""

    def __init__(self, items: pa.Table, rule: LeakRule):
        self._rule = rule
        self._ids = items["item_id"].to_pylist()
        fields = [Words.normalised(items[name]) for name in ("question", "answer")]
        self._words = [
            [field.of_text(item_idx) for field in fields]
            for item_idx in range(len(items))
        ]
        self._index = Bm25Index(
            [
                np.concatenate([rolling_reduce(field, _TERM_WORDS) for field in item])
                for item in self._words
            ],
            [rule.needed_terms(len(question)) for question, _ in self._words],
        )

    def leaks(self, texts: pa.Array) -> Iterator[tuple]:
        """Yield the text index, item id and best match metrics for each leak."""
        words = Words.normalised(texts)
        for (text_idx, item_idx), passages in self._retrieve(words).items():
            if metrics := self._verify(item_idx, words.of_text(text_idx), passages):
                yield text_idx, self._ids[item_idx], *metrics

    def _verify(
        self, item_idx: int, text: np.ndarray, passages: list[tuple]
    ) -> tuple | None:
        """Return the match metrics of the top-scoring passage with a leak, or None.

        Ties go to the earliest passage. Passages within one item length of each other are checked
        as a single span, so the cost depends only on the text length.
        """
        (question, answer), stride = self._words[item_idx], self._rule.stride
        margin = len(question) + len(answer)
        span_scores = {}
        passages_per_span = max(1, margin // stride)
        for passage, score in sorted(passages, key=lambda hit: -hit[1]):
            span_scores.setdefault(passage - passage % passages_per_span, score)
        for first, score in span_scores.items():
            start = first * stride - margin
            end = (first + passages_per_span + 1) * stride + margin
            span = text[max(0, start) : end]
            overlap = _trigram_coverage(question, span)
            if overlap >= self._rule.min_overlap or self._shares_run(item_idx, span):
                return score, overlap, _trigram_coverage(answer, span)
        return None

    def _retrieve(self, words: Words) -> dict[tuple[int, int], list[tuple[int, float]]]:
        """Return the candidate passages and their scores, keyed by text index and item index."""
        hits, terms = self._index.terms.find(rolling_reduce(words.hashes, _TERM_WORDS))
        text_indices, positions = words.locate(hits)
        passage_hits = np.stack([text_indices, positions // self._rule.stride, terms])
        passage_hits = passage_hits[
            :, positions + _TERM_WORDS <= words.counts[text_indices]
        ]
        prev_passage_hits = passage_hits[:, passage_hits[1] > 0] - [[0], [1], [0]]
        text_indices, passages, terms = np.unique(
            np.hstack([passage_hits, prev_passage_hits]), axis=1
        )
        query_offsets = find_run_offsets(text_indices, passages)
        candidates = defaultdict(list)
        for query_idx, item_idx, score in self._index.search_all(terms, query_offsets):
            start = query_offsets[query_idx]
            candidates[text_indices.item(start), item_idx].append(
                (passages.item(start), score)
            )
        return candidates

    def _shares_run(self, item_idx: int, text: np.ndarray) -> bool:
        return any(
            _match_ngrams(field, text, self._rule.min_run).any()
            for field in self._words[item_idx]
        )


def _match_ngrams(field: np.ndarray, text: np.ndarray, width: int) -> np.ndarray:
    """Flag the n-grams of ``field`` found in ``text``, using each text n-gram at most once."""
    field_ngrams = rolling_reduce(field, width)
    text_ngrams = np.sort(rolling_reduce(text, width))
    order = np.argsort(field_ngrams, kind="stable")
    field_ngrams = field_ngrams[order]
    matched = np.empty(len(order), bool)
    duplicate_rank = np.arange(len(field_ngrams)) - field_ngrams.searchsorted(
        field_ngrams
    )
    matched[order] = text_ngrams.searchsorted(
        field_ngrams
    ) + duplicate_rank < text_ngrams.searchsorted(field_ngrams, "right")
    return matched


def _trigram_coverage(field: np.ndarray, text: np.ndarray) -> float:
    """Return the fraction of words in ``field`` covered by trigrams that also occur in ``text``."""
    if not len(field):
        return 0.0
    width = min(_TERM_WORDS, len(field))
    return float(
        np.mean(np.convolve(_match_ngrams(field, text, width), np.ones(width)) > 0)
    )
