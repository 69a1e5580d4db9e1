"""Tests for every operator on empty tables, duplicate rows, null IDs and column name conflicts."""

import pytest
from pyspark.sql import functions as F

from kelvinlake.llm import bpe, jobs, katz
from kelvinlake.llm.decontamination import find_leaks, flag_contaminated
from kelvinlake.llm.html_text import extract_main_text
from kelvinlake.llm.jaccard import near_duplicate_groups
from kelvinlake.llm.language import fit_languages, identify_languages
from kelvinlake.llm.licenses import scan_licenses
from kelvinlake.llm.quality import fit_log_ratios, score_quality
from kelvinlake.llm.scratch import Scratch
from kelvinlake.llm.substrings import remove_repeats
from kelvinlake.llm.warc import Archive
from tests.llm.support import EDGE_CASE_DOCUMENTS, TABLES
from tests.support import frame, collect_sorted_tuples

CONFLICTING_COLUMNS = (
    "ids score kept n_words spans version others key start site shard block digest label trusted "
    "at lot payload original matches licenses representative n_shingles content item_ids leaky"
).split()


def as_pages(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def archived(docs):
    archive = Archive(docs.sparkSession, Scratch(docs.sparkSession).folder)
    archive.write(as_pages(docs))
    return archive.read().drop("record_id", "record_type")


def decontaminated(docs):
    items = docs.withColumns(
        {"item_id": F.col("doc_id"), "question": F.left("text", F.lit(99))}
    )
    return flag_contaminated(docs, find_leaks(docs, items))


OPERATORS = {
    "encode": lambda docs: bpe.encode(docs, jobs.load_default_tokenizer()),
    "language": lambda docs: identify_languages(docs, fit_languages(docs)),
    "decontaminate": decontaminated,
    "substrings": remove_repeats,
    "archive": archived,
    "jaccard": near_duplicate_groups,
    "html": lambda docs: extract_main_text(as_pages(docs).withColumn("text", F.lit(1))),
    "katz": lambda docs: katz.score(docs, katz.train(docs)),
    "quality": lambda docs: score_quality(
        docs, fit_log_ratios(docs, F.col("lang") == "en")
    ),
    "licenses": scan_licenses,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_returns_one_result_per_row_and_identical_results_for_duplicates(spark, name):
    rows = [
        *EDGE_CASE_DOCUMENTS,
        EDGE_CASE_DOCUMENTS[1],
        (None, *EDGE_CASE_DOCUMENTS[1][1:]),
        (None,) * 5,
    ]
    docs = frame(spark, TABLES["documents"], rows).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, F.lit("x"))
    )
    actual = OPERATORS[name](docs).toArrow()
    id_column = actual.column_names[0]
    assert collect_sorted_tuples(actual, id_column) == collect_sorted_tuples(
        docs, "doc_id"
    )
    first, second = (row for row in actual.to_pylist() if row[id_column] == 2)
    assert first == second


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_job_returns_empty_result_for_empty_tables(spark, empty_corpus, job):
    assert job(spark, empty_corpus).collect() == []
