"""Quality filtering by the log-likelihood ratio between trusted text and the raw corpus.

Both are modelled as multinomials over hashed unigrams and bigrams, as in Xie et al., "Data
Selection for Language Models via Importance Resampling" (2023). Only built-in Spark functions are
used, and documents are scored row by row, without a shuffle.
"""

import json
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.words import WORD_PATTERN

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

_SYMBOL_PATTERN = r"[#*$%&|<>]"
# Tokenize punctuation separately from words so that noise symbols map to shared features.
_TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|[^\s\p{L}\p{M}\p{N}]+"
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "log_ratio",
)


def fit_log_ratios(
    docs: DataFrame, is_trusted: Column, n_buckets: int = 1 << 15, prior: float = 4.0
) -> list[float]:
    """Return each bucket's log ratio of relative frequency in trusted rows versus all rows.

    The n-grams of ``text`` are counted in one pass; only per-bucket totals are collected. Each
    bucket is smoothed with ``prior`` pseudocounts at the corpus rate, so sparse buckets stay near
    0. A null ``is_trusted`` counts as false. Without trusted text, all log ratios are 0.
    """
    ngrams_df = docs.select(
        is_trusted.alias("trusted"),
        F.explode(_hash_to_buckets(_text_or_empty(), n_buckets)).alias("at"),
    )
    counts = ngrams_df.groupBy("at").agg(F.count_if("trusted"), F.count("*")).collect()
    trusted_fraction = sum(row[1] for row in counts) / max(
        1, sum(row[2] for row in counts)
    )
    ratios = [0.0] * n_buckets
    for bucket, n_trusted, n_corpus in counts:
        ratios[bucket] = math.log(
            (n_trusted + prior) / (n_corpus * trusted_fraction + prior)
        )
    return ratios


def score_quality(
    docs: DataFrame, log_ratios: Sequence[float], threshold: float = -0.25
) -> DataFrame:
    """Add the following quality columns to ``docs``, replacing any with the same names.

    - ``n_words``, ``word_chars``, ``n_symbols``: counts of words, their code points, and markup
      symbols.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: number of words in five-word windows that repeat within the text.
    - ``log_ratio``: the mean of ``log_ratios`` over all n-grams of the text; 0 if it has none.
    - ``base_failed``: fewer than ten words, or over 20% repeated. Null text is treated as empty.
    - ``kept``: not ``base_failed``, and ``log_ratio`` is at least ``threshold``. The default is
      below 0 to allow for noise in short texts.
    """
    text = _text_or_empty()
    # Use a JSON literal that Spark parses once, rather than one expression per bucket.
    weights = F.from_json(
        F.lit(json.dumps([round(x, 4) for x in log_ratios])), "array<double>"
    )

    def compute_metrics(words: Column) -> Column:
        values = (
            F.size(words).cast("long"),
            F.length(F.array_join(words, "")).cast("long"),
            F.regexp_count(text, F.lit(_SYMBOL_PATTERN)).cast("long"),
            _count_duplicate_lines(text),
            _count_repeated_words(words),
            _mean_weight(_hash_to_buckets(text, len(log_ratios)), weights),
        )
        return F.struct(
            *(value.alias(name) for name, value in zip(_METRIC_COLUMNS, values))
        )

    # The inline generator prevents a downstream filter from recomputing the metrics.
    metrics = F.inline(
        F.array(
            _let(F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0), compute_metrics)
        )
    )
    n_words = F.col("n_words")
    n_repeated = F.col("n_repeat_words")
    failed = (n_words < MIN_WORDS) | (100 * n_repeated > MAX_REPEATED_PERCENT * n_words)
    flags = {"base_failed": failed, "kept": ~failed & (F.col("log_ratio") >= threshold)}
    return docs.drop(*_METRIC_COLUMNS, *flags).select("*", metrics).withColumns(flags)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once regardless of how it is referenced."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _zip_with_lead(
    values: Column, offset: int, combine: Callable[[Column, Column], Column]
) -> Column:
    """Combine each element with the one ``offset`` positions ahead, or null past the end."""
    return _let(
        values,
        lambda arr: F.zip_with(arr, F.slice(arr, offset + 1, F.size(arr)), combine),
    )


def _hash_to_buckets(text: Column, n_buckets: int) -> Column:
    """Hash each unigram and bigram to a bucket. The last bigram pairs the last token with null."""

    def hash_ngrams(tokens: Column) -> Column:
        unigrams = F.transform(tokens, lambda token: F.pmod(F.hash(token), n_buckets))
        bigrams = _zip_with_lead(
            tokens, 1, lambda left, right: F.pmod(F.xxhash64(left, right), n_buckets)
        )
        return F.concat(unigrams, bigrams.cast("array<int>"))

    return _let(F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0), hash_ngrams)


def _mean_weight(buckets: Column, weights: Column) -> Column:
    def mean(bucket_ids: Column) -> Column:
        total = F.aggregate(
            bucket_ids, F.lit(0.0), lambda acc, idx: acc + F.get(weights, idx)
        )
        return total / F.greatest(F.size(bucket_ids), F.lit(1))

    return _let(buckets, mean)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return _let(lines, _count_duplicates).cast("long")


def _count_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows. Windows are compared by a 64-bit hash."""
    n_windows = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    hashes, covered = words, 1
    while covered < REPEAT_WINDOW:
        step = min(covered, REPEAT_WINDOW - covered)
        hashes = _zip_with_lead(
            hashes, step, lambda left, right: F.xxhash64(left, right)
        )
        covered += step

    def count_if_repeated(windows: Column) -> Column:
        indexed = F.transform(
            windows, lambda key, pos: F.struct(key.alias("key"), pos.alias("at"))
        )
        return F.when(
            _count_duplicates(windows) > 0,
            _let(F.sort_array(indexed), _count_covered_words),
        ).otherwise(0)

    return _let(F.slice(hashes, 1, n_windows), count_if_repeated).cast("long")


def _count_covered_words(sorted_windows: Column) -> Column:
    """Count the words covered by duplicate windows, given windows sorted by hash key."""

    def is_duplicate(window: Column, index: Column) -> Column:
        return window["key"].isin(
            F.get(sorted_windows, index - 1)["key"],
            F.get(sorted_windows, index + 1)["key"],
        )

    starts = F.sort_array(F.filter(sorted_windows, is_duplicate)["at"])
    word_counts = _zip_with_lead(
        starts,
        1,
        lambda start, next_start: F.least(next_start - start, F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(word_counts, F.lit(0), lambda acc, count: acc + count)
