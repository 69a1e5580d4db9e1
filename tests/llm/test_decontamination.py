"""Tests for BM25 retrieval against brute-force scoring and for leak detection on synthetic data."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelvinlake.llm.bm25 import THRESHOLD, Bm25Index
from kelvinlake.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from kelvinlake.llm.jobs import benchmark_contamination
from tests.llm.support import make_documents, replace_words, random_text, read_rows
from tests.support import frame, collect_records, collect_sorted_tuples

ITEMS_SCHEMA = "item_id long, question string, answer string"
QUESTION = "Which river flows through the old capital of the kingdom?"
ANSWER = "The Blue Anse"
LONG_QUESTION = random_text(100, 400)


def brute_force_scores(items, required_terms, query) -> dict[int, float]:
    doc_freq = Counter(term for item in items for term in set(item))
    mean_length = np.mean(list(map(len, items)))
    scores = {}
    for item_id, item in enumerate(items):
        norm = 1.2 * (0.25 + 0.75 * len(item) / mean_length)
        idf = {
            t: math.log(1 + (len(items) - doc_freq[t] + 0.5) / (doc_freq[t] + 0.5))
            for t in item
        }
        weights = {t: idf[t] * n * 2.2 / (n + norm) for t, n in Counter(item).items()}
        if weights:
            threshold = sum(sorted(weights.values())[: required_terms[item_id]])
            scores[item_id] = sum(weights.get(term, 0) for term in query) / threshold
    return {item_id: score for item_id, score in scores.items() if score >= THRESHOLD}


@pytest.mark.parametrize("block_size", [1, 4, 64])
def test_block_max_wand_matches_brute_force(block_size):
    rng = np.random.default_rng(block_size)
    items = [
        rng.zipf(1.3, rng.integers(0, 30)).astype(np.uint64) % 90 for _ in range(200)
    ]
    required_terms = rng.integers(2, 12, len(items)).tolist()
    index = Bm25Index(items, required_terms, block_size)
    total_hits = 0
    for size in range(0, 60, 3):
        terms = rng.choice(len(index.terms.members), size, replace=False)
        expected = brute_force_scores(items, required_terms, index.terms.members[terms])
        assert dict(index.search(terms.tolist())) == pytest.approx(expected)
        total_hits += len(expected)
    assert 200 < total_hits < 3000


def test_detects_exact_reformatted_edited_and_partial_leaks(spark):
    texts = [
        f"{random_text(1, 90)} {QUESTION} {ANSWER}. {random_text(2, 90)}",
        f"{random_text(3, 5000)} {QUESTION.upper().replace(' ', ',\n')}",
        f"{QUESTION} {random_text(4, 1000)} {ANSWER}",
        replace_words(LONG_QUESTION, 5, 40),
        " ".join([random_text(6, 50), *LONG_QUESTION.split()[200:213]]),
        " ".join([random_text(7, 50), *LONG_QUESTION.split()[200:212]]),
        f"Which river flows through {random_text(8, 20)} {ANSWER}",
        " ".join(sorted(LONG_QUESTION.split())),
        "Which river flows through the",
        "old capital of the kingdom?",
        None,
    ]
    items = [*[(1, QUESTION, ANSWER)] * 2, (2, LONG_QUESTION, None), (3, None, None)]
    docs = make_documents(spark, texts).coalesce(1).sortWithinPartitions("doc_id")
    leaks = find_leaks(docs, frame(spark, ITEMS_SCHEMA, items))
    assert collect_sorted_tuples(
        leaks, "doc_id", "item_id", "question_overlap", "answer_overlap"
    ) == [
        (0, 1, 1.0, 1.0),
        (1, 1, 1.0, 0.0),
        (2, 1, 1.0, 0.0),
        (3, 2, pytest.approx(0.87, abs=0.04), 0.0),
        (4, 2, 13 / 400, 0.0),
    ]
    assert (
        collect_sorted_tuples(drop_contaminated(docs, leaks))
        == list(enumerate(texts))[5:]
    )
    item_ids_by_doc = {
        row.doc_id: row.item_ids
        for row in collect_records(flag_contaminated(docs, leaks))
    }
    assert item_ids_by_doc == dict(enumerate([[1]] * 3 + [[2]] * 2 + [[]] * 6))


def test_detects_leaks_at_any_offset_with_sharded_benchmark(spark):
    items = [(n, random_text(1000 + n, 13), None) for n in range(140)]
    texts = [
        f"{random_text(n, n)} {question} {random_text(-n, 70)}"
        for n, question, _ in items
    ]
    questions = frame(spark, ITEMS_SCHEMA, items).drop("answer")
    leaks = find_leaks(make_documents(spark, texts), questions, index_words=1000)
    assert collect_sorted_tuples(leaks, "doc_id", "item_id") == [
        (n, n) for n in range(140)
    ]


def test_short_fragment_of_repetitive_item_is_not_a_leak(spark):
    question = "Invert " + "0 0 0 1 " * 9
    docs = make_documents(
        spark,
        [f"{random_text(1, 40)} 0 0 0 1 0 0 {random_text(2, 40)}", f"Task: {question}"],
    )
    leaks = find_leaks(docs, frame(spark, ITEMS_SCHEMA, [(1, question, None)]))
    assert collect_sorted_tuples(leaks, "doc_id", "question_overlap") == [(1, 1.0)]


def test_detects_long_item_with_invalid_utf8(spark):
    long_text = random_text(1, 60_000)
    # The trailing byte is deliberately invalid UTF-8.
    malformed_question = F.concat("question", F.lit(b" \xff").cast("string"))
    items = frame(spark, ITEMS_SCHEMA, [(1, long_text, None)]).withColumn(
        "question", malformed_question
    )
    leaks = find_leaks(
        make_documents(spark, [long_text, random_text(2, 60_000)]), items
    )
    assert collect_sorted_tuples(leaks, "doc_id", "question_overlap") == [(0, 1.0)]


def test_job_flags_documents_containing_benchmark_items(spark, medium_fleet):
    def normalize_text(row) -> str:
        return " ".join(re.findall(r"\w+", row["text"].lower()))

    items = {
        row["item_id"]: normalize_text(row)
        for row in read_rows(medium_fleet, "benchmark")
    }
    texts = {
        row["doc_id"]: normalize_text(row)
        for row in read_rows(medium_fleet, "documents")
    }
    expected = {
        doc_id: [n for n in items if items[n] in text] for doc_id, text in texts.items()
    }
    actual = collect_records(benchmark_contamination(spark, medium_fleet))
    assert {row.doc_id: row.item_ids for row in actual} == expected
    assert (
        sum(row.contaminated for row in actual)
        == sum(map(bool, expected.values()))
        > 10
    )
