"""Nearest-centroid language identification with multiple TF-IDF centroids per language."""

import sys
import unicodedata
from dataclasses import dataclass
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kelvinlake.llm.arrays import find_run_offsets
from kelvinlake.llm.tasks import (
    rows_to_columns,
    select_id_and_text,
    map_batches,
    map_sorted_rows,
    map_partition_batches,
    valid_text,
)

UNDETERMINED = "und"
# Together with the number of clusters, these two bound the size of the broadcast model.
MAX_LANGUAGES = 256
_FEATURE_BITS = 15

_NUM_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 4
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_CLUSTERING_PASSES = 8
_RADIUS_QUANTILE = 0.99

# Sparse vector for a text: feature indices and their weights.
Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LanguageModel:
    """Nearest-centroid model. Each ``centroids`` column is a unit vector with a language and radius.

    The radius is the cosine distance that covers nearly all of the language's training examples.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    radii: np.ndarray

    def classify(self, text: str | None, slack: float) -> tuple[str, str, float]:
        """Return the accepted language, nearest language and cosine similarity to its centroid."""
        features, weights = _tfidf_vector(text, self.idf)
        if not len(features) or not self.languages:
            return UNDETERMINED, UNDETERMINED, 0.0
        similarities = weights @ self.centroids.take(features, axis=0)
        best = similarities.argmax()
        similarity = float(similarities[best])
        nearest = self.languages[best]
        radius = self.radii[best]
        accepted = 1 - similarity <= radius + slack * (1 - radius)
        return nearest if accepted else UNDETERMINED, nearest, min(similarity, 1.0)


def fit_languages(
    labelled: DataFrame, n_clusters: int = 4, examples_per_language: int = 1000
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, skipping rows with a null language or no letters.

    Document frequencies of hashed character 1- to 4-grams are counted over all rows. Centroids are
    fitted with spherical k-means on at most ``examples_per_language`` distinct texts, sampled by
    hash so that the result is independent of row order.
    """
    train_df = labelled.select(valid_text("lang"), valid_text("text"))
    train_df = train_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    sizes = _sizes_by_language(train_df)
    idf = (
        np.log(
            (1 + sum(size.n_rows for size in sizes))
            / (1 + _document_frequencies(train_df))
        )
        + 1
    )
    idf = idf.astype(np.float32)

    def fit_centroids(examples):
        for language, rows in groupby(examples, itemgetter("lang")):
            centroids, radius = _fit_spherical_kmeans(
                [_tfidf_vector(row["text"], idf) for row in rows], n_clusters
            )
            centroid_rows = (
                (language, centroid.tobytes(), radius) for centroid in centroids.T
            )
            yield rows_to_columns(centroid_rows, "lang", "centroid", "radius")

    examples = _sample_by_language(
        train_df, {size.lang: size.n_texts for size in sizes}, examples_per_language
    )
    schema = "lang string, centroid binary, radius double"
    centroid_rows = sorted(
        map_sorted_rows(examples, ["lang", "lot"], fit_centroids, schema).collect()
    )
    centroids = np.frombuffer(
        b"".join(row.centroid for row in centroid_rows), np.float32
    )
    return LanguageModel(
        idf,
        np.ascontiguousarray(centroids.reshape(-1, _NUM_FEATURES).T),
        [row.lang for row in centroid_rows],
        np.array([row.radius for row in centroid_rows]),
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, slack: float = 0.5
) -> DataFrame:
    """Return each document's ``nearest`` language, cosine similarity ``score`` and ``lang``.

    ``lang`` is ``und`` if the prediction is rejected, i.e. the cosine distance exceeds
    ``radius + slack * (1 - radius)``. If the text is null or has no letters, or the model has no
    languages, both language columns are ``und`` and the score is 0. Ties go to the language that
    sorts first.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def classify_batch(batch):
        predictions = (
            broadcast_model.value.classify(text, slack)
            for text in batch["text"].to_pylist()
        )
        return {
            "doc_id": batch["doc_id"],
            **rows_to_columns(predictions, "lang", "nearest", "score"),
        }

    schema = "doc_id long, lang string, nearest string, score double"
    return map_batches(select_id_and_text(docs), classify_batch, schema)


def _sizes_by_language(df: DataFrame) -> list:
    n_texts = F.approx_count_distinct("text").alias("n_texts")
    sizes = df.groupBy("lang").agg(F.count("*").alias("n_rows"), n_texts)
    sizes = sizes.limit(MAX_LANGUAGES + 1).collect()
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"a model holds at most {MAX_LANGUAGES} languages")
    return sizes


def _sample_by_language(
    df: DataFrame, n_texts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample each language's lowest-hash distinct texts into one partition, with minimal shuffle."""
    fraction = F.lit(1.0)
    for language, count in n_texts.items():
        fraction = F.when(
            F.col("lang") == language, (2 * sample_size + 50) / count
        ).otherwise(fraction)
    candidates = df.withColumn("lot", F.xxhash64("text") / 2.0**64 + 0.5).filter(
        F.col("lot") <= fraction
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("lot"))
    return (
        candidates.distinct()
        .withColumn("place", rank)
        .filter(F.col("place") <= sample_size)
    )


def _document_frequencies(df: DataFrame) -> np.ndarray:
    def count_features(batches):
        counts = np.zeros(_NUM_FEATURES, np.int64)
        for batch in batches:
            for text in batch["text"].to_pylist():
                counts[_hash_char_ngrams(text)] += 1
        yield {"feature": np.flatnonzero(counts), "n": counts[counts > 0]}

    partial_counts = map_partition_batches(
        df.select("text"), count_features, "feature long, n long"
    )
    totals = partial_counts.groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(
        totals["feature"].to_numpy(), totals["n"].to_numpy(), _NUM_FEATURES
    )


def _fit_spherical_kmeans(
    vectors: list[Vector], n_clusters: int
) -> tuple[np.ndarray, float]:
    """Fit spherical k-means, initialized by nonzero feature count; return centroids and radius."""
    vectors = sorted(vectors, key=lambda vector: len(vector[0]))
    labels = np.arange(len(vectors)) * n_clusters // len(vectors)
    for _ in range(_CLUSTERING_PASSES):
        sums = np.zeros((n_clusters, _NUM_FEATURES), np.float32)
        for label, (features, weights) in zip(labels, vectors):
            sums[label, features] += weights
        sums = sums[np.unique(labels)]
        centroids = np.ascontiguousarray(
            sums.T / np.linalg.norm(sums, axis=1).clip(min=1e-9)
        )
        similarities = np.array(
            [weights @ centroids[features] for features, weights in vectors]
        )
        labels = similarities.argmax(axis=1)
    return centroids, float(np.quantile(1 - similarities.max(axis=1), _RADIUS_QUANTILE))


def _tfidf_vector(text: str | None, idf: np.ndarray) -> Vector:
    ngrams = np.sort(_hash_char_ngrams(text))
    offsets = find_run_offsets(ngrams)
    features = ngrams[offsets[:-1]].astype(np.intp)
    weights = (1 + np.log(np.diff(offsets), dtype=np.float32)) * idf[features]
    return features, weights / (np.linalg.norm(weights) or 1)


def _hash_char_ngrams(text: str | None) -> np.ndarray:
    """Hash each character n-gram to a feature index. Runs of non-word characters become a space."""
    code_points = np.frombuffer(
        f" {text or ''} ".lower().encode("utf-32-le"), np.uint32
    )
    categories = _unicode_categories().take(code_points)
    is_letter = categories == ord("L")
    if not is_letter.any():
        return code_points[:0]
    in_word = is_letter | (categories == ord("M"))
    code_points = np.where(in_word, code_points, ord(" "))[
        in_word | np.append(True, in_word[:-1])
    ]
    hashes = [code_points * _HASH_MULTIPLIER]
    for offset in range(1, _MAX_NGRAM_LENGTH):
        hashes.append((hashes[-1][:-1] + code_points[offset:]) * _HASH_MULTIPLIER)
    return np.concatenate(hashes) >> (32 - _FEATURE_BITS)


@cache
def _unicode_categories() -> np.ndarray:
    """Build a lookup table from code point to the first letter of its Unicode category."""
    major_classes = (
        unicodedata.category(chr(code))[0] for code in range(sys.maxunicode + 1)
    )
    return np.frombuffer("".join(major_classes).encode(), np.uint8)
