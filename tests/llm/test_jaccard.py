"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from kelvinlake.llm.jaccard import (
    _SimilarityJoin,
    drop_near_duplicates,
    near_duplicate_groups,
    find_similar_pairs,
)
from kelvinlake.llm.jobs import near_duplicate_components
from kelvinlake.llm.plain_sql import NEAR_DUPLICATE_COMPONENTS_SQL
from kelvinlake.llm.rtree import (
    CountTree,
    label_candidate_groups,
    compact_vector,
    meets_jaccard_threshold,
    find_verified_pairs,
)
from kelvinlake.llm.scratch import Scratch
from kelvinlake.llm.shingles import Similarity, blocks, build_shingle_profiles
from tests.llm.support import make_documents, replace_words, random_text, run_sql
from tests.support import assert_same_rows, frame, collect_sorted_tuples
from tests.test_operators import find_components_brute_force

FOUR_FIFTHS = Fraction(4, 5)


def brute_force_links(texts: list[str], similarity: Similarity) -> list[tuple]:
    sets = [
        set(zip(*(text.split()[n:] for n in range(similarity.width)))) for text in texts
    ]
    pairs = combinations(range(len(texts)), 2)
    scored = (
        (a, b, Fraction(len(sets[a] & sets[b]), len(sets[a] | sets[b])))
        for a, b in pairs
    )
    return [
        (a, b, float(jaccard))
        for a, b, jaccard in scored
        if jaccard >= similarity.fraction
    ]


@pytest.fixture(scope="module")
def families():
    """Return texts derived from one another by small edits, forming long near-duplicate chains."""
    rng = Random(1)
    texts = [random_text(n, 40 + 50 * n) for n in range(4)]
    for n in range(110):
        parent = rng.choice(texts)
        texts.append(
            f"{replace_words(parent, n, rng.randrange(1, 5))} {random_text(-n, n % 4)}".strip()
        )
    return rng.sample(texts, len(texts))


def test_tree_search_returns_exactly_the_points_within_jaccard_bound():
    rng = np.random.default_rng(1)
    points = rng.poisson(2, (20, 32))[rng.integers(0, 20, 700)]
    points += rng.poisson(0.2, points.shape)
    tree = CountTree(points)
    sizes = points.sum(axis=1)
    for point in points[:40]:
        within_bound = meets_jaccard_threshold(
            np.minimum(points, point).sum(axis=1), point.sum(), sizes, FOUR_FIFTHS
        )
        actual = tree.search(point, FOUR_FIFTHS, np.ones(len(points), bool))
        assert sorted(actual) == np.flatnonzero(within_bound).tolist()
        assert 0 < len(actual) < 70


def test_compact_vectors_group_only_similar_sets_at_any_size():
    rng, sets = np.random.default_rng(2), []
    for size in (5, 40, 500, 520, 600, 1030, 1100, 20_000) * 5:
        tokens = rng.integers(0, 2**64, size, np.uint64)
        sets += [tokens, tokens[size // 5 :]]
    labels = label_candidate_groups(list(map(compact_vector, sets)), FOUR_FIFTHS)
    assert (labels[::2] == labels[1::2]).all() and len(set(labels)) == 40


def test_near_duplicate_cluster_yields_only_spanning_links():
    sets = [np.array([*range(100), 1000 + n], np.uint64) for n in range(500)]
    full_mask = np.ones(len(sets), bool)
    links = find_verified_pairs(
        sets, full_mask, full_mask, np.arange(len(sets)), FOUR_FIFTHS, True
    )
    assert len(list(links)) == 499


def test_links_original_to_its_near_duplicates_in_one_search():
    rng = np.random.default_rng(3)
    original, edits = (
        rng.integers(0, 2**64, shape, np.uint64) for shape in (100, (300, 10))
    )
    variants = (
        np.append(rng.choice(original, 90, replace=False), new_tokens)
        for new_tokens in edits
    )
    sets = list(map(np.sort, [*variants, original]))
    full_mask = np.ones(301, bool)
    with patch.object(
        CountTree, "search", autospec=True, side_effect=CountTree.search
    ) as search_spy:
        links = find_verified_pairs(
            sets, full_mask, full_mask, np.arange(len(sets)), FOUR_FIFTHS, True
        )
        assert [link[0] for link in links] == [300] * 300
    assert search_spy.call_count == 1


def test_variants_similar_only_to_original_skip_cross_chunk_comparison(spark):
    texts = [replace_words(random_text(1, 200), n, 4) for n in range(150)]
    docs = make_documents(spark, [*texts[:70], random_text(1, 200), *texts[70:]])
    across_chunks = _SimilarityJoin._across_chunks
    pending_counts = []

    def across_chunks_spy(join, assignments):
        pending_counts.append(assignments.filter("pending").count())
        return across_chunks(join, assignments)

    with patch.object(_SimilarityJoin, "_across_chunks", across_chunks_spy):
        actual = near_duplicate_groups(docs, chunk_shingles=12_000, counters=1 << 16)
    assert collect_sorted_tuples(actual, "component_id") == [
        (0,)
    ] * 151 and pending_counts == [0]


@pytest.mark.parametrize("chunk", [10**6, 5000], ids=["whole blocks", "chunks"])
def test_groups_match_brute_force_components(spark, families, chunk):
    links = [link[:2] for link in brute_force_links(families, Similarity())]
    expected = {n: n for n in range(len(families))} | dict(
        find_components_brute_force(links)
    )
    actual = near_duplicate_groups(
        make_documents(spark, families), chunk_shingles=chunk, counters=4096
    )
    assert dict(collect_sorted_tuples(actual, "doc_id", "component_id")) == expected
    assert 10 < len(set(expected.values())) < 90


def test_pairs_are_unique_and_duplicates_map_to_representative(
    spark, strained, families
):
    similarity = Similarity(3, 0.7)
    docs = make_documents(spark, [*families, families[0].upper()])
    links, members = find_similar_pairs(
        docs, similarity, chunk_shingles=9000, counters=16
    )
    assert collect_sorted_tuples(links) == brute_force_links(families, similarity)
    assert collect_sorted_tuples(members, "doc_id", "representative")[-2:] == [
        (113, 113),
        (114, 0),
    ]


def test_passage_shared_by_all_documents_creates_no_blocks(spark):
    docs = make_documents(
        spark, [f"{random_text(0, 100)} {random_text(n, 60)}" for n in range(1, 200)]
    )
    with Scratch(spark) as scratch:
        assert blocks(
            build_shingle_profiles(docs, Similarity(), 1 << 16), Similarity(), scratch
        ).isEmpty()


def test_deduplication_handles_exact_threshold_and_edge_case_rows(spark):
    words = random_text(1, 24).split()
    retained = [
        (1, " ".join(words)),
        (3, " ".join(words[9:])),
        (4, "a b"),
        (6, "b a"),
        (7, "É"),
    ]
    retained += [(8, "é"), (9, ""), (10, ""), (11, None), (4, "a b"), (None, "a b")]
    dropped = [(2, " ".join(words[:20])), (5, "A\nB "), (5, "A\nB ")]
    docs = frame(spark, "doc_id long, text string", retained + dropped)
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == collect_sorted_tuples(
        frame(spark, docs.schema, retained)
    )


@pytest.mark.parametrize("corpus", ["medium_fleet", "odd_corpus"])
def test_job_matches_reference_sql(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = run_sql(corpus_dir, NEAR_DUPLICATE_COMPONENTS_SQL)
    assert_same_rows(near_duplicate_components(spark, corpus_dir), expected)
