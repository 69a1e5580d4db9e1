"""A BM25 inverted index that retrieves every item above its threshold with block-max WAND.

See Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011).
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate
from operator import attrgetter

import numpy as np

from kelvinlake.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
)

# Standard BM25 parameters for term frequency saturation and length normalisation.
_K1, _B = 1.2, 0.75
# Scores are normalised by each item's threshold; the tolerance allows for rounding error.
THRESHOLD = 1 - 1e-9


class Bm25Index:
    """Posting lists of hashed terms, with the maximum impact score per list and per block.

    An item's threshold is the sum of its ``min_matches`` lowest term scores, so a query sharing
    that many distinct terms with it always retrieves it. An item without terms is never retrieved.
    """

    def __init__(
        self,
        items: Sequence[np.ndarray],
        min_matches: Sequence[int],
        block_size: int = 64,
    ):
        lengths = np.array([len(terms) for terms in items], np.int64)
        terms = np.concatenate([np.empty(0, np.uint64), *items])
        order = np.argsort(terms, kind="stable")
        terms, item_ids = terms[order], np.repeat(np.arange(len(items)), lengths)[order]
        posting_offsets = find_run_offsets(terms, item_ids)
        terms, self.items = terms[posting_offsets[:-1]], item_ids[posting_offsets[:-1]]
        self.lists = find_run_offsets(terms)
        self.terms = HashLookup(terms[self.lists[:-1]])

        doc_freq = np.diff(self.lists)
        term_freq = np.diff(posting_offsets)
        idf = np.repeat(
            np.log1p((len(items) - doc_freq + 0.5) / (doc_freq + 0.5)), doc_freq
        )
        relative_length = lengths[self.items] * len(items) / max(1, lengths.sum())
        scores = (
            idf
            * term_freq
            * (_K1 + 1)
            / (term_freq + _K1 * (1 - _B + _B * relative_length))
        )
        self.impacts = (
            scores / _sum_lowest_scores(scores, self.items, min_matches)[self.items]
        )

        self.block_size = block_size
        n_blocks = -(-doc_freq // block_size)
        self.blocks = lengths_to_offsets(n_blocks)
        block_starts = concat_ranges(np.zeros_like(n_blocks), n_blocks) * block_size
        block_starts += np.repeat(self.lists[:-1], n_blocks)
        self.block_maxima = np.maximum.reduceat(self.impacts, block_starts)
        self.block_lasts = np.maximum.reduceat(self.items, block_starts)
        self.maxima = np.maximum.reduceat(self.impacts, self.lists[:-1])

    def search_all(
        self, term_ids: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query index, item, score)`` for queries given as slices of ``term_ids``.

        Most queries have no initial pivot, so a vectorised check filters those out first.
        """
        has_pivot = np.add.reduceat(self.maxima[term_ids], offsets[:-1]) >= THRESHOLD
        for query in np.flatnonzero(has_pivot).tolist():
            for item, score in self.search(
                term_ids[offsets[query] : offsets[query + 1]].tolist()
            ):
                yield query, item, score

    def search(self, term_ids: Sequence[int]) -> Iterator[tuple[int, float]]:
        """Yield ``(item, score)`` for each item reaching its threshold, given distinct term ids."""
        cursors = [_PostingCursor(self, term_id) for term_id in term_ids]
        while True:
            cursors.sort(key=attrgetter("item"))
            pivot = bisect_left(
                list(accumulate(cursor.maximum for cursor in cursors)), THRESHOLD
            )
            if pivot == len(cursors) or cursors[pivot].item == math.inf:
                return
            target = pivot_item = cursors[pivot].item
            leading = [cursor for cursor in cursors if cursor.item <= pivot_item]
            block_maxima, last_items = zip(
                *(cursor.block_at(pivot_item) for cursor in leading)
            )
            if sum(block_maxima) < THRESHOLD:
                next_cursors = cursors[len(leading) : len(leading) + 1]
                target = min(
                    [min(last_items) + 1, *(cursor.item for cursor in next_cursors)]
                )
            elif leading[0].item == pivot_item:
                score = float(self.impacts[[cursor.at for cursor in leading]].sum())
                if score >= THRESHOLD:
                    yield pivot_item, score
                target = pivot_item + 1
            for cursor in leading:
                cursor.seek(target)


class _PostingCursor:
    """A cursor over one term's posting list; ``item`` is infinity once the list is exhausted."""

    def __init__(self, index: Bm25Index, term_id: int):
        self._index = index
        self.at, self._end = index.lists[term_id : term_id + 2].tolist()
        self._block, self._blocks_end = index.blocks[term_id : term_id + 2].tolist()
        self.maximum = index.maxima.item(term_id)
        self.item = index.items.item(self.at)

    def seek(self, item: int) -> None:
        """Advance to the first posting at or after ``item``."""
        self.at = bisect_left(self._index.items, item, self.at, self._end)
        self.item = self._index.items.item(self.at) if self.at < self._end else math.inf

    def block_at(self, item: int) -> tuple[float, float]:
        """Return the maximum impact and last item of the block that would contain ``item``."""
        block = bisect_left(
            self._index.block_lasts, item, self._block, self._blocks_end
        )
        if block == self._blocks_end:
            return 0.0, math.inf
        return self._index.block_maxima.item(block), self._index.block_lasts.item(block)


def _sum_lowest_scores(
    scores: np.ndarray, item_ids: np.ndarray, min_matches: Sequence[int]
) -> np.ndarray:
    order = np.lexsort([scores, item_ids])
    term_counts = np.bincount(item_ids, minlength=len(min_matches))
    lowest_indices = order[
        concat_ranges(
            lengths_to_offsets(term_counts)[:-1],
            np.minimum(term_counts, np.array(min_matches, np.int64)),
        )
    ]
    return np.bincount(
        item_ids[lowest_indices], scores[lowest_indices], len(min_matches)
    )
