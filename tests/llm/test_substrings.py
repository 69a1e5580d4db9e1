"""Tests for substring deduplication against a brute-force sliding window scan."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kelvinlake.llm.anchors import route_passages
from kelvinlake.llm.automaton import SuffixAutomaton, build_automaton
from kelvinlake.llm.jobs import repeated_passage_removal
from kelvinlake.llm.plain_sql import REPEATED_PASSAGES_SQL
from kelvinlake.llm.scratch import Scratch
from kelvinlake.llm.substrings import remove_repeats
from tests.llm.support import make_documents, replace_words, random_text, run_sql
from tests.support import (
    assert_same_rows,
    frame,
    collect_records,
    collect_sorted_tuples,
)

LETTERS = st.text("abc", max_size=25)


def brute_force_deduplicate(texts: list[str], width: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
        removed = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(width)
        }
        deduplicated.append([word for i, word in enumerate(words) if i not in removed])
        seen.update(windows)
    return deduplicated


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(st.lists(LETTERS, max_size=5), LETTERS, st.integers(0, 5))
def test_matching_statistics_count_only_earlier_documents(references, text, doc_id):
    def to_tokens(letters):
        return [letter.encode() for letter in letters]

    def longest_match_length(end):
        starts = (i for i in range(end) if text[i:end] in " ".join(references[:doc_id]))
        return end - next(starts, end)

    automaton = SuffixAutomaton(build_automaton(enumerate(map(to_tokens, references))))
    actual = list(automaton.matching_statistics(to_tokens(text), doc_id))
    assert actual == [longest_match_length(end) for end in range(1, len(text) + 1)]


@pytest.mark.parametrize(("width", "vocabulary"), [(7, 4), (50, 3000)])
def test_removes_all_repeated_windows_regardless_of_routing(
    spark, either_way, width, vocabulary
):
    rng = Random(width)
    shared_passage = random_text(0, 90, vocabulary)
    texts = ["la " * 130, "la " * 55]
    for n in range(1, 70):
        source = rng.choice(texts).split()
        start = rng.randrange(len(source))
        parts = [
            random_text(n, 30, vocabulary),
            *source[start : start + rng.randrange(120)],
        ]
        texts.append(
            " ".join([*parts, replace_words(shared_passage, n, n % 3) if n % 2 else ""])
        )
    actual = remove_repeats(
        make_documents(spark, texts), width, shard_bytes=300, crowd=4
    )
    expected = brute_force_deduplicate(texts, width)
    for doc_id, text, n_words, n_removed in collect_sorted_tuples(actual.drop("spans")):
        assert (text.split(), n_words - n_removed) == (
            expected[doc_id],
            len(expected[doc_id]),
        )


def test_removes_repeats_of_at_least_fifty_words_and_preserves_whitespace(spark):
    passage = random_text(1, 50)
    other_text = random_text(2, 60)
    rows = [
        (5, f"Ü {passage} {passage}", "a"),
        (6, f"Ö one\n\n{passage.replace(' ', '\t ')}\nlast  line", "b"),
        (7, passage.rsplit(" ", 1)[0], "c"),
        (8, passage.upper(), "d"),
        (None, passage, "e"),
        *[(9, f"{other_text} {passage}", "f")] * 2,
        (9, other_text, "g"),
        (10, None, "h"),
    ]
    docs = frame(spark, "doc_id long, text string, `version` string", rows)
    actual = remove_repeats(docs.withColumn("n_words", F.lit("clash")))
    assert actual.columns == [*docs.columns, "n_words", "n_removed", "spans"]
    changed_texts = {"b": "Ö one\n\nlast  line", "f": f"{other_text} "}
    expected = [
        (version, changed_texts.get(version, text)) for _, text, version in rows
    ]
    assert collect_sorted_tuples(actual, "version", "text") == expected
    assert [row.spans for row in collect_records(actual) if row.doc_id == 6] == [
        [{"start": 2, "stop": 52}]
    ]


def count_indexed_bytes(spark, texts: list[str], hot_key_threshold: int) -> int:
    docs = make_documents(spark, texts).withColumn("version", F.lit(0))
    with Scratch(spark) as scratch:
        references = route_passages(docs, 50, hot_key_threshold, scratch).filter(
            "is_reference"
        )
        return references.agg(F.sum(F.length("text"))).first()[0]


def test_indexes_few_variants_of_passage_shared_by_all_documents(spark):
    shared_passage = random_text(0, 200)
    assert count_indexed_bytes(
        spark, [replace_words(shared_passage, n, 1) for n in range(400)], 8
    ) < 8 * len(shared_passage)


def test_indexes_long_run_of_repeated_words_as_one_window(spark):
    assert count_indexed_bytes(spark, ["la " * 100_000] * 2, 32) == len("la " * 50) - 1


def test_other_columns_of_any_type_pass_through(spark, strained):
    extra_columns = [
        "timestamp'2025-03-03 08:00:00' AS `a.b`",
        "map('k', array(1.5)) AS m",
        "null AS n",
    ]
    docs = make_documents(spark, ["one", None]).selectExpr("*", *extra_columns)
    actual = remove_repeats(docs).drop("n_words", "n_removed", "spans")
    assert sorted(actual.collect()) == sorted(docs.collect())


@pytest.mark.parametrize("corpus", ["small_fleet", "odd_corpus"])
def test_job_matches_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(corpus_dir, REPEATED_PASSAGES_SQL)
    assert any(expected["n_removed"].to_pylist())
    assert_same_rows(repeated_passage_removal(spark, corpus_dir), expected)
