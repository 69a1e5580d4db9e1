"""Tests for the Katz backoff language model against a dict-based reference implementation."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from kelvinlake.llm import katz
from kelvinlake.llm.backoff import good_turing_losses
from kelvinlake.llm.jobs import language_model_scores
from tests.llm.support import make_documents, read_rows
from tests.support import collect_records, collect_sorted_tuples

START, END = "start", "end"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceKatz:
    def __init__(self, texts, order):
        self.order, self.followers = order, {}
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for offset in range(order):
                self.followers.setdefault(ngram[offset:-1], Counter())[ngram[-1]] += 1
        count_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.followers.items():
            count_of_counts[len(context)].update(counts.values())
        self.losses = list(map(good_turing_losses, count_of_counts))

    def grams(self, text):
        padded = [START] * (self.order - 1) + tokenize(text)
        return zip(*(padded[n:] for n in range(self.order)))

    def probability(self, context, word):
        if context not in self.followers:
            return self.probability(context[1:], word)
        counts = self.followers[context]
        discounts = self.losses[len(context)]
        discounted = {
            token: n - discounts[min(n, len(discounts) - 1)]
            for token, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        if word in discounted:
            return discounted[word] / total
        backoff_mass = 1 - sum(discounted.values()) / total
        if not context:
            return backoff_mass / (len(counts) + 1)
        lower_order_unseen_mass = 1 - sum(
            self.probability(context[1:], token) for token in counts
        )
        return (
            backoff_mass * self.probability(context[1:], word) / lower_order_unseen_mass
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


@pytest.fixture(scope="module")
def texts():
    rng = np.random.default_rng(3)
    generated = [" ".join(f"W{n % 300}" for n in rng.zipf(1.4, 14)) for _ in range(70)]
    return [*["always together"] * 7, None, *generated, "always end unheard"]


def test_good_turing_discounts_sum_to_singleton_mass():
    count_of_counts = {1: 1000, 2: 300, 3: 140, 4: 80, 5: 52, 6: 36}
    discounts = good_turing_losses(count_of_counts)
    cutoff_ratio = 6 * 36 / 1000
    assert 1 - discounts[1] == pytest.approx(
        (2 * 300 / 1000 - cutoff_ratio) / (1 - cutoff_ratio)
    )
    assert sum(
        discounts[count] * n for count, n in count_of_counts.items()
    ) == pytest.approx(1000)
    assert len(good_turing_losses(count_of_counts | {6: 60})) == len(discounts) - 1
    assert good_turing_losses({2: 9}) == [0, 0.5, 0.5, 0.5, 0.5, 0.5, 0]


def test_reference_probabilities_sum_to_one(texts):
    model = ReferenceKatz(texts[:60], 3)
    vocabulary = model.followers[()]
    for context in [(START, START), (START, b"always"), (b"w1", b"w2"), (b"?", b"w1")]:
        oov_mass = model.probability(context, b"?") * (len(vocabulary) + 1)
        assert oov_mass + sum(
            model.probability(context, w) for w in vocabulary
        ) == pytest.approx(1)


@pytest.mark.parametrize(
    ("order", "shard", "fanout"),
    [(1, 10**6, 99), (2, 10**6, 99), (3, 60, 99), (2, 60, 3)],
)
def test_scores_match_reference_regardless_of_sharding(
    spark, texts, order, shard, fanout
):
    model = katz.train(
        make_documents(spark, texts[:60]), order, shard, 500, max_fanout=fanout
    )
    actual = collect_sorted_tuples(
        katz.score(make_documents(spark, texts), model, block_bytes=300),
        "doc_id",
        "score",
    )
    expected = map(ReferenceKatz(texts[:60], order).score, texts)
    assert [score for _, score in actual] == pytest.approx(list(expected), rel=1e-9)


def test_reloaded_model_matches_reference_score(spark, texts, tmp_path):
    docs = make_documents(spark, texts)
    katz.train(docs).save(str(tmp_path))
    actual = collect_sorted_tuples(
        katz.score(docs, katz.KatzModel.load(spark, str(tmp_path))), "doc_id", "score"
    )
    assert actual[-1][1] == pytest.approx(ReferenceKatz(texts, 2).score(texts[-1]))


def test_empty_model_has_no_known_tokens_and_scores_zero(spark):
    docs = make_documents(spark, ["two words"])
    assert collect_sorted_tuples(katz.score(docs, katz.train(docs.limit(0)))) == [
        (0, 3, 0, 0.0, 0.0)
    ]


@pytest.mark.parametrize("corpus", ["small_fleet", "odd_corpus"])
def test_job_counts_only_training_documents_and_beats_baseline(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    doc_tokens = {
        row["doc_id"]: tokenize(row["text"])
        for row in read_rows(corpus_dir, "documents")
    }
    held_out = {doc_id for doc_id in doc_tokens if zlib.crc32(b"%d" % doc_id) % 10 == 0}
    counts = Counter(
        token for doc_id in doc_tokens.keys() - held_out for token in doc_tokens[doc_id]
    )
    total = counts.total()
    actual = collect_records(language_model_scores(spark, corpus_dir))
    assert sorted(row.doc_id for row in actual) == sorted(doc_tokens)
    for row in actual:
        train_counts = np.array([counts[token] for token in doc_tokens[row.doc_id]])
        baseline = np.log10(
            (train_counts + 0.1) / (total + 0.1 * (len(counts) + 1))
        ).sum()
        assert (row.held_out, row.train_tokens) == (row.doc_id in held_out, total)
        assert (row.n_tokens, row.n_known) == (
            len(train_counts),
            np.count_nonzero(train_counts),
        )
        assert row.base_score == pytest.approx(baseline) and -math.inf < row.score < 0
    if corpus == "small_fleet":
        assert sum(row.score - row.base_score for row in actual if row.held_out) > 0
