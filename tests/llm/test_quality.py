"""Tests for quality metrics against reference SQL and filter decisions against held-out labels."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from kelvinlake.llm.jobs import quality_verdicts, read_corpus
from kelvinlake.llm.plain_sql import QUALITY_MEASURES_SQL
from kelvinlake.llm.quality import fit_log_ratios, score_quality
from kelvinlake.llm.words import WORD_PATTERN
from tests.llm.support import make_documents, random_text, run_sql
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_records,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("corpus", ["small_fleet", "odd_corpus"])
def test_metrics_match_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    actual = quality_verdicts(spark, corpus_dir).drop("kept", "log_ratio")
    assert_same_rows(actual, run_sql(corpus_dir, QUALITY_MEASURES_SQL))


def test_requires_ten_words_and_at_most_twenty_percent_repetition(spark):
    duplicate_lines = "a b c d e\na b c d e\n \n \n"
    texts = [
        random_text(1, 9),
        random_text(1, 10),
        duplicate_lines + random_text(2, 40),
        duplicate_lines + random_text(2, 39),
        "x " * 6,
        None,
    ]
    actual = score_quality(make_documents(spark, texts), [0.0])
    assert collect_sorted_tuples(
        actual, "doc_id", "n_dup_lines", "n_repeat_words", "kept"
    ) == [
        (0, 0, 0, False),
        (1, 0, 0, True),
        (2, 1, 10, True),
        (3, 1, 10, False),
        (4, 0, 6, False),
        (5, 0, 0, False),
    ]


def test_score_is_mean_log_ratio_regardless_of_length(spark):
    docs = make_documents(spark, ["good"] * 6 + ["bad"] * 2)
    ratios = fit_log_ratios(docs, F.col("doc_id") < 4, prior=1)
    actual = collect_sorted_tuples(
        score_quality(make_documents(spark, ["good", "bad", ""]), ratios), "log_ratio"
    )
    expected = [math.log(1 / (2 / 2 + 1)), 0, math.log((4 + 1) / (6 / 2 + 1))]
    assert [score for (score,) in actual] == pytest.approx(expected, abs=1e-4)
    at_threshold = score_quality(
        make_documents(spark, [random_text(1, 20), random_text(2, 2000)]), [-0.25]
    )
    assert (
        collect_sorted_tuples(at_threshold, "log_ratio", "kept") == [(-0.25, True)] * 2
    )


def test_filter_decisions_match_held_out_quality_labels(spark, medium_fleet):
    labels = read_corpus(spark, medium_fleet, "labels")
    docs = read_corpus(spark, medium_fleet).join(labels, "doc_id", "left")
    ratios = fit_log_ratios(docs, (F.col("quality") == 1) & (F.col("doc_id") % 2 == 0))
    scored = collect_records(
        score_quality(docs.where("doc_id % 2 = 1"), ratios).where("n_words >= 10")
    )
    assert np.mean([row.kept for row in scored if row.quality == 1]) > 0.98
    assert np.mean([row.kept for row in scored if row.quality == 0]) < 0.05


def test_plan_has_no_python_udf_or_shuffle_and_tokenizes_once(spark, small_fleet):
    plan = get_physical_plan(quality_verdicts(spark, small_fleet).where("kept"))
    assert not any(node in plan for node in ("Python", "Arrow", "Pandas", "Exchange"))
    assert plan.count(f"{WORD_PATTERN}, 0)") == 1
