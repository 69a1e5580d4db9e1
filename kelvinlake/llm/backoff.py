"""Vectorised Katz backoff computations on n-gram counts.

See Katz, "Estimation of Probabilities from Sparse Data for the Language Model Component of a
Speech Recognizer" (1987). N-grams are stored as one column of word ids per position, in text order.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from kelvinlake.llm.gram_tables import Entries

# Counts above this are not discounted.
MAX_DISCOUNTED_COUNT = 5
# Absolute discount for small counts when the counts of counts give no valid Good-Turing estimate.
_FALLBACK_DISCOUNT = 0.5


def counts_table_name(order: int) -> str:
    """Return the name of the table mapping n-grams of this order to their counts."""
    return f"counts_{order}"


def contexts_table_name(order: int) -> str:
    """Return the name of the table mapping n-gram contexts to a denominator and backoff weight."""
    return f"contexts_{order}"


def get_lookup_keys(ngrams: Sequence) -> dict[str, Sequence]:
    """Return the keys to look up in each table to compute the probability of ``ngrams``."""
    keys = {
        counts_table_name(order): ngrams[-order:] for order in range(1, len(ngrams) + 1)
    }
    return keys | {
        contexts_table_name(order): ngrams[-order:-1]
        for order in range(2, len(ngrams) + 1)
    }


def get_required_tables(order: int) -> list[str]:
    """Return the names of the tables needed to compute probabilities of the given order."""
    return list(get_lookup_keys(range(order)))


def good_turing_losses(counts_of_counts: Mapping[int, int]) -> list[float]:
    """Return the discounts for counts 0, 1, 2, ..., given the number of n-grams with each count.

    Summed over all n-grams, the discounts equal the number of singletons, the Good-Turing mass of
    unseen n-grams. If a discount is out of range, the cutoff is lowered. The last entry, 0, applies
    to all higher counts.
    """
    n = [counts_of_counts.get(count, 0) for count in range(MAX_DISCOUNTED_COUNT + 2)]
    for cutoff in range(MAX_DISCOUNTED_COUNT, 1, -1):
        counts = range(1, cutoff + 1)
        if all(n[1 : cutoff + 2]) and (cutoff + 1) * n[cutoff + 1] < n[1]:
            normaliser = 1 - (cutoff + 1) * n[cutoff + 1] / n[1]
            discounts = [
                (count - (count + 1) * n[count + 1] / n[count]) / normaliser
                for count in counts
            ]
            if all(0 < discount < count for discount, count in zip(discounts, counts)):
                return [0.0, *discounts, 0.0]
    return [0.0, *[_FALLBACK_DISCOUNT] * MAX_DISCOUNTED_COUNT, 0.0]


def compute_context_weights(total_count, total_discount, lower_order_mass) -> Entries:
    """Return the denominator and backoff weight that make a context's probabilities sum to 1.

    The arguments are sums over the context's observed continuations: their counts, discounts and
    next-lower-order probabilities. A context with no discounted mass gets a pseudocount of 1 for
    unseen words.
    """
    pseudocount = total_discount == 0
    return [
        total_count + pseudocount,
        (total_discount + pseudocount)
        / (total_count + pseudocount)
        / (1 - lower_order_mass),
    ]


@dataclass(frozen=True)
class Discounting:
    """Model parameters that are not stored in the n-gram tables.

    The discounted unigram mass is distributed uniformly over ``n_types + 1`` unseen words.
    """

    losses: list[list[float]]
    n_tokens: int
    n_types: int
    freed_by_unigrams: float

    def loss(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the discount to subtract from each count at the given n-gram order."""
        return np.take(self.losses[order - 1], counts.astype(np.int64), mode="clip")

    def probability(
        self, order: int, entries: Mapping[str, Entries], size: int
    ) -> np.ndarray:
        """Return P(last word | context) for ``size`` n-grams from ``get_lookup_keys`` entries."""
        (counts,) = entries[counts_table_name(order)] or np.zeros((1, size))
        if order == 1:
            total, weight = compute_context_weights(
                self.n_tokens, self.freed_by_unigrams, 0
            )
            unseen_prob = weight / (self.n_types + 1)
        else:
            total, weight = entries[contexts_table_name(order)] or np.zeros((2, size))
            unseen_prob = np.where(total > 0, weight, 1) * self.probability(
                order - 1, entries, size
            )
        seen_prob = (counts - self.loss(order, counts)) / np.maximum(total, 1)
        return np.where(counts > 0, seen_prob, unseen_prob)
