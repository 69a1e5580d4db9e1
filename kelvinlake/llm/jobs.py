"""Predefined jobs, each applying one operator to a full table in a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). When an operator's
output is as large as the corpus, the job returns digests of it instead.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.llm import bpe, katz
from kelvinlake.llm.decontamination import find_leaks, flag_contaminated
from kelvinlake.llm.html_text import extract_main_text
from kelvinlake.llm.jaccard import near_duplicate_groups
from kelvinlake.llm.language import fit_languages, identify_languages
from kelvinlake.llm.licenses import scan_licenses
from kelvinlake.llm.quality import fit_log_ratios, score_quality
from kelvinlake.llm.scratch import Scratch, materialize_result
from kelvinlake.llm.shingles import Similarity
from kelvinlake.llm.substrings import remove_repeats
from kelvinlake.llm.warc import Archive, resolve_revisits
from kelvinlake.operators.skew import lookup_join, spread


def read_corpus(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``sf_dir``."""
    return spark.read.parquet(f"{sf_dir}/{table}.parquet")


def load_default_tokenizer(directory: str | None = None) -> bpe.Tokenizer:
    """Load the 50,257-token byte-level vocabulary from ``directory`` (default ``TOKENIZER_DIR``)."""
    return bpe.Tokenizer(
        os.path.join(directory or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )


def read_benchmark_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read the benchmark items, with ``text`` aliased to ``question``."""
    items = read_corpus(spark, sf_dir, "benchmark")
    return items.select("item_id", F.col("text").alias("question"))


def score_quality_with_labels(docs: DataFrame, sf_dir: str) -> DataFrame:
    """Score the quality of ``docs``, using those labelled high quality as the trusted corpus."""
    trusted = read_corpus(docs.sparkSession, sf_dir, "labels").filter(
        F.col("quality") == 1
    )
    trusted = trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    labelled = lookup_join(docs.select("doc_id", "text"), trusted, ["doc_id"], "left")
    return score_quality(docs, fit_log_ratios(labelled, F.col("trusted")))


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        _read_repartitioned(spark, sf_dir), load_default_tokenizer(), packed=True
    ).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training.

    ``rejected`` flags texts too far from every centroid for the prediction to be accepted.
    """
    docs = _read_repartitioned(spark, sf_dir)
    held_out = _is_in_fold(2, of=4)
    return identify_languages(docs, fit_languages(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("nearest").alias("lang_pred"),
        "score",
        (F.col("lang") != F.col("nearest")).alias("rejected"),
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and report the matching items."""
    docs = _read_repartitioned(spark, sf_dir)
    return flag_contaminated(
        docs, find_leaks(docs, read_benchmark_items(spark, sf_dir))
    )


def repeated_passage_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeats of 50+ words; return per-document word counts and a retained-text digest."""
    deduplicated = remove_repeats(
        _read_repartitioned(spark, sf_dir).select("doc_id", "text"), min_words=50
    )
    # Only whitespace other than a single space needs normalizing.
    normalized = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\x09-\x0D]", " "
    )
    digest = F.sha2(F.trim(normalized), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


def archive_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages, read them back, and return each page's payload size and digest."""
    archive = Archive(spark, Scratch(spark).folder)
    archive.write(read_corpus(spark, sf_dir, "pages"))
    payload_stats = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    records = materialize_result(
        archive.read().withColumns(payload_stats).drop("payload", "url")
    )
    resolved = resolve_revisits(records, list(payload_stats))
    return resolved.select("page_id", *payload_stats, "record_type", "refers_to")


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate group at 85% Jaccard similarity on 4-word shingles."""
    return near_duplicate_groups(
        _read_repartitioned(spark, sf_dir), Similarity(width=4, threshold=0.85)
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    extracted = extract_main_text(_read_repartitioned(spark, sf_dir, "pages"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under a bigram model trained with 10% held out."""
    docs = _read_repartitioned(spark, sf_dir)
    held_out = _is_in_fold(0, of=10)
    model = katz.train(docs.filter(~held_out))
    return katz.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.discounting.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality filter."""
    docs = read_corpus(spark, sf_dir).select("doc_id", "text")
    return score_quality_with_labels(docs, sf_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "log_ratio",
    )


def license_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect licenses in each document and return the coverage and span of every match."""
    return scan_licenses(_read_repartitioned(spark, sf_dir))


JOBS = (
    token_round_trip,
    document_languages,
    benchmark_contamination,
    repeated_passage_removal,
    archive_round_trip,
    near_duplicate_components,
    page_main_text,
    language_model_scores,
    quality_verdicts,
    license_findings,
)


def _read_repartitioned(
    spark: SparkSession, sf_dir: str, table: str = "documents"
) -> DataFrame:
    return spread(read_corpus(spark, sf_dir, table))


def _is_in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
