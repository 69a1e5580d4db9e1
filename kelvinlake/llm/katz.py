"""Train a Katz backoff language model on a corpus and score documents with it.

Text is split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Nothing is
pruned or broadcast: the vocabulary, counts and backoff weights are hash-partitioned tables that
grow with the corpus (``gram_tables``).
"""

import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import lengths_to_offsets, concat_ranges
from kelvinlake.llm.backoff import (
    MAX_DISCOUNTED_COUNT,
    Discounting,
    compute_context_weights,
    contexts_table_name,
    counts_table_name,
    good_turing_losses,
    get_lookup_keys,
    get_required_tables,
)
from kelvinlake.llm.gram_tables import (
    PARTS_SCHEMA,
    Blocks,
    PartitionedKeys,
    Entries,
    GramTables,
    Hop,
    merge_partial_counts,
)
from kelvinlake.llm.packing import pack, unpack
from kelvinlake.llm.scratch import Scratch, materialize_result
from kelvinlake.llm.tasks import (
    MEGABYTE,
    Columns,
    select_id_and_text,
    map_batches,
    map_rows,
)
from kelvinlake.llm.words import Words

_UNKNOWN, _START, _END, _FIRST_WORD = range(4)
_VOCABULARY_TABLE = "vocabulary"
# Additive smoothing constant for the unigram baseline.
_PSEUDOCOUNT = 0.1
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """A trained Katz backoff model, consisting of partitioned tables and discounts."""

    tables: GramTables
    discounting: Discounting

    def save(self, path: str) -> None:
        """Save the model to a new directory."""
        self.tables.rows.write.partitionBy("table").parquet(f"{path}/tables")
        settings = json.dumps({"hop": self.tables.hop, **asdict(self.discounting)})
        spark = self.tables.rows.sparkSession
        spark.range(1).select(F.lit(settings)).write.text(f"{path}/settings")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a saved model from a directory."""
        settings = json.loads(spark.read.text(f"{path}/settings").first()[0])
        tables_df = spark.read.schema(PARTS_SCHEMA).parquet(f"{path}/tables")
        return cls(
            GramTables(tables_df, Hop(*settings.pop("hop"))), Discounting(**settings)
        )


def train(
    docs: DataFrame,
    order: int = 2,
    shard_tokens: int = 1_500_000,
    block_bytes: int = 6 * MEGABYTE,
    max_fanout: int = 2048,
) -> KatzModel:
    """Train a model on all rows, including duplicates. Null text counts as a single end token.

    Each table has one shard per ``shard_tokens`` corpus tokens. A task processes ``block_bytes`` of
    text at a time and shuffles its n-grams to at most ``max_fanout`` destinations. None of these
    three settings affects the model.
    """
    with Scratch(docs.sparkSession) as scratch:
        blocks = _build_token_blocks(docs, block_bytes, scratch)
        n_tokens = blocks.rows.agg(F.sum("n_tokens")).first()[0] or 0
        hop = Hop.first(math.ceil(n_tokens / shard_tokens) or 1, max_fanout)
        word_counts = map_rows(
            blocks.rows.select("content"), partial(_count_words, hop), PARTS_SCHEMA
        )
        tables = GramTables(
            materialize_result(
                merge_partial_counts(word_counts, hop, partial(_assign_ids, hop.shards))
            ),
            hop,
        )
        count_fn = partial(_count_ngrams, order, hop)
        partial_counts = tables.consult(
            blocks, [_VOCABULARY_TABLE], _spellings, count_fn, PARTS_SCHEMA, scratch
        )
        counts = materialize_result(merge_partial_counts(partial_counts, hop))
    tables = tables.plus(counts)
    discounting = _estimate_discounts(counts, order, n_tokens)
    for length in range(2, order + 1):
        tables = tables.plus(_build_contexts_table(tables, discounting, length))
    return KatzModel(tables, discounting)


def score(
    docs: DataFrame, model: KatzModel, block_bytes: int = 6 * MEGABYTE
) -> DataFrame:
    """Return each ``doc_id`` with the log10 probability of its full text as ``score``.

    ``n_tokens`` includes the end token, the only token in a null or empty text. ``n_known`` counts
    the tokens seen in training. ``unigram_score`` is a baseline from a unigram model with add-0.1
    smoothing. Both scores are 0 if the model was trained on an empty corpus.
    """
    order = len(model.discounting.losses)
    lookup = model.tables.consult

    def get_ngram_keys(content: Entries) -> dict[str, Entries]:
        return get_lookup_keys(_build_ngrams(*content[-2:], order))

    with Scratch(docs.sparkSession) as scratch:
        with Scratch(docs.sparkSession) as encoding_scratch:
            blocks = _build_token_blocks(docs, block_bytes, encoding_scratch)
            schema = "content array<binary>"
            encoded = lookup(
                blocks,
                [_VOCABULARY_TABLE],
                _spellings,
                _encode_block,
                schema,
                encoding_scratch,
            )
            encoded = Blocks.stored(encoded, scratch)
        score_fn = partial(_score_block, model.discounting)
        return materialize_result(
            lookup(
                encoded,
                get_required_tables(order),
                get_ngram_keys,
                score_fn,
                _SCORES_SCHEMA,
                scratch,
            )
        )


def _build_token_blocks(docs: DataFrame, block_bytes: int, scratch: Scratch) -> Blocks:
    schema = "n_tokens long, content array<binary>"
    return Blocks.stored(
        map_batches(select_id_and_text(docs), _tokenise, schema, block_bytes), scratch
    )


def _tokenise(batch: pa.RecordBatch) -> Columns:
    """Build a block of ids, their null mask, word counts and dictionary-encoded word hashes."""
    words = Words.lowered(batch["text"])
    ids = batch["doc_id"]
    columns = np.array(ids.fill_null(0)), np.array(ids.is_null()), words.counts
    content = [pack(columns), pack(pd.factorize(words.hashes))]
    return {"n_tokens": [len(words.hashes) + len(batch)], "content": [content]}


def _count_words(hop: Hop, block: dict) -> Columns:
    word_indices, word_hashes = unpack(block["content"][-1])
    return PartitionedKeys([word_hashes], hop).parts(
        _VOCABULARY_TABLE, [np.bincount(word_indices)]
    )


def _assign_ids(shards: int, shard: int, counts: Entries) -> Entries:
    """Assign word ids that are unique across shards. Frequent words get small ids to pack well."""
    ranks = np.argsort(np.argsort(-counts[0], kind="stable"))
    return [_FIRST_WORD + ranks * shards + shard]


def _spellings(content: Entries) -> dict[str, Entries]:
    return {_VOCABULARY_TABLE: content[-1:]}


def _resolve_word_ids(content: Entries, values: dict[str, Entries]) -> np.ndarray:
    *_, word_indices, word_hashes = content
    (ids,) = values[_VOCABULARY_TABLE] or np.full((1, len(word_hashes)), _UNKNOWN)
    return ids.astype(np.int64)[word_indices]


def _encode_block(content: Entries, values: dict[str, Entries]) -> Iterator[Columns]:
    yield {"content": [[pack([*content[:3], _resolve_word_ids(content, values)])]]}


def _build_ngrams(n_words: np.ndarray, word_ids: np.ndarray, order: int) -> Entries:
    """Build the n-gram ending at each token, left-padding each text with start tokens."""
    tokens = np.insert(word_ids, lengths_to_offsets(n_words)[1:], _END)
    positions = concat_ranges(np.zeros_like(n_words), n_words + 1)
    lags = reversed(range(order))
    return [np.where(positions >= lag, np.roll(tokens, lag), _START) for lag in lags]


def _count_ngrams(
    order: int, hop: Hop, content: Entries, values: dict
) -> Iterator[Columns]:
    ngrams = _build_ngrams(content[2], _resolve_word_ids(content, values), order)
    for length in range(1, order + 1):
        yield PartitionedKeys(ngrams[-length:], hop).parts(
            counts_table_name(length), [np.ones(len(ngrams[0]))]
        )


def _estimate_discounts(counts: DataFrame, order: int, n_tokens: int) -> Discounting:
    """Estimate Good-Turing discounts from the counts of counts of each n-gram order."""

    def compute_histogram(shard: dict) -> Columns:
        n = np.bincount(
            np.minimum(unpack(shard["values"])[0], MAX_DISCOUNTED_COUNT + 2)
        )
        return {"table": [shard["table"]] * len(n), "count": np.arange(len(n)), "n": n}

    histograms = map_rows(
        counts.drop("keys"), compute_histogram, "table string, count long, n long"
    )
    counts_of_counts = {counts_table_name(length): {} for length in range(1, order + 1)}
    for table, count, n in histograms.groupBy("table", "count").sum("n").collect():
        counts_of_counts[table][count] = n
    losses = list(map(good_turing_losses, counts_of_counts.values()))
    unigram_histogram = counts_of_counts[counts_table_name(1)]
    leftover_mass = sum(
        loss * unigram_histogram.get(count, 0) for count, loss in enumerate(losses[0])
    )
    return Discounting(losses, n_tokens, sum(unigram_histogram.values()), leftover_mass)


def _build_contexts_table(
    tables: GramTables, discounting: Discounting, order: int
) -> DataFrame:
    """Compute one order's backoff weights from lower orders without collecting successor lists."""
    hop = tables.hop

    def get_suffix_keys(content: Entries) -> dict[str, Entries]:
        return get_lookup_keys(content[1:order])

    def sum_by_context(
        content: Entries, values: dict[str, Entries]
    ) -> Iterator[Columns]:
        *context, _, counts = content
        lower_order_probs = discounting.probability(order - 1, values, len(counts))
        sums = [counts, discounting.loss(order, counts), lower_order_probs]
        yield PartitionedKeys(context, hop).parts(contexts_table_name(order), sums)

    ngrams = tables.as_blocks(counts_table_name(order))
    lower_order_tables = get_required_tables(order - 1)
    with Scratch(tables.rows.sparkSession) as scratch:
        partial_sums = tables.consult(
            ngrams,
            lower_order_tables,
            get_suffix_keys,
            sum_by_context,
            PARTS_SCHEMA,
            scratch,
        )
        return materialize_result(
            merge_partial_counts(
                partial_sums, hop, lambda _, sums: compute_context_weights(*sums)
            )
        )


def _score_block(
    discounting: Discounting, content: Entries, values: dict
) -> Iterator[Columns]:
    doc_ids, null_mask, n_words, _ = content
    *starts, n_tokens = lengths_to_offsets(n_words + 1)
    (counts,) = values[counts_table_name(1)] or np.zeros((1, n_tokens))
    total = discounting.n_tokens + _PSEUDOCOUNT * (discounting.n_types + 1)
    probabilities = discounting.probability(len(discounting.losses), values, n_tokens)
    yield {
        "doc_id": pa.array(doc_ids, mask=null_mask.astype(bool)),
        "n_tokens": n_words + 1,
        "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(
            np.log10((counts + _PSEUDOCOUNT) / total), starts
        ),
        "score": np.add.reduceat(np.log10(probabilities), starts),
    }
