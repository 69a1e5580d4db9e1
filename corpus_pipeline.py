"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage reads the full output of the previous one. All but the last preserve the schema of
``documents``, so any of them can be run alone or skipped.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kelvinlake.llm import bpe, jobs
from kelvinlake.llm.decontamination import drop_contaminated, find_leaks
from kelvinlake.llm.jaccard import drop_near_duplicates
from kelvinlake.llm.scratch import Scratch, materialize_result, stored
from kelvinlake.llm.shingles import Similarity
from kelvinlake.llm.substrings import remove_repeats
from kelvinlake.session import session_builder
from kelvinlake.storage.files import Files

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or unlike those labelled good."""
    return (
        jobs.score_quality_with_labels(docs, sf_dir)
        .filter("kept")
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near duplicates, keeping the smallest id per cluster and all texts without words."""
    return drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), Similarity(width=5, threshold=0.8)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans of 50+ words seen in an earlier document, and drop documents this empties."""
    deduplicated = remove_repeats(docs.select(DOCUMENT_COLUMNS), min_words=50)
    is_unchanged = F.col("n_removed") == 0
    n_chars = F.when(is_unchanged, F.col("n_chars")).otherwise(F.length("text"))
    retained_docs = deduplicated.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_words"))
    )
    return retained_docs.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item; null and empty texts are kept."""
    leaks = find_leaks(docs, jobs.read_benchmark_items(spark, sf_dir))
    return drop_contaminated(docs.select(DOCUMENT_COLUMNS), leaks)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids`` (none for null text) and a hash of the decoded text."""
    return bpe.round_trip(docs, jobs.load_default_tokenizer()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    *filter_stages, (_, final_stage) = STAGES
    docs = jobs.read_corpus(spark, sf_dir)
    with Scratch(spark) as scratch:
        for _, stage in filter_stages:
            docs = scratch.table(stage(spark, docs, sf_dir))
        return materialize_result(final_stage(spark, docs, sf_dir))


def run_with_checkpoints(
    spark: SparkSession, sf_dir: str, output_dir: str
) -> dict[str, int]:
    """Like ``run``, but checkpoint each stage in ``output_dir`` and return per-stage row counts.

    A table is renamed to its stage's name only once fully written. Rerunning with the same
    directory skips completed stages, which resumes a failed run. Use a new directory for new input.
    """
    files = Files(spark, output_dir)
    docs = jobs.read_corpus(spark, sf_dir)
    counts = {}
    for name, stage in STAGES:
        if not files.exists(path := f"{output_dir}/{name}"):
            staging_path = files.fresh(output_dir, prefix="_")
            try:
                stored(stage(spark, docs, sf_dir), staging_path)
                files.rename(staging_path, path)
            finally:
                files.remove_if_own(staging_path)
        docs = spark.read.parquet(path)
        counts[name] = docs.count()
    return counts


def main() -> None:
    """Run or resume the pipeline, and print the document count after each stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument("--tables", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="folder for the table of each stage"
    )
    options = parser.parse_args()
    counts = run_with_checkpoints(
        session_builder().getOrCreate(), options.tables, options.output
    )
    for name, count in counts.items():
        print(f"{name:20}{count:>15,}")


if __name__ == "__main__":
    main()
