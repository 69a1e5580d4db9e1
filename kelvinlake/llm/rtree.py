"""A set similarity join within a single task, using an R-tree of count vectors.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The
overlap of two sets is at most the sum of their element-wise minima, and a bounding box's upper
corner gives the same bound for all points in it. See Zhang et al., "An Efficient Framework for
Exact Set Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from typing import NamedTuple

import numpy as np

_FANOUT = 16
_FEWEST_GROUPS, _MOST_GROUPS = 64, 1024
_TOKENS_PER_GROUP = 8


def meets_jaccard_threshold(overlap, size, other_size, threshold: Fraction):
    """Check if Jaccard similarity is at least ``threshold``; accepts scalars, arrays or columns."""
    return overlap * sum(threshold.as_integer_ratio()) >= threshold.numerator * (
        size + other_size
    )


class _Level(NamedTuple):
    """The bounding boxes of one tree level, each with its upper corner and set size range."""

    corners: np.ndarray
    smallest: np.ndarray
    largest: np.ndarray

    def parents(self) -> "_Level":
        starts = np.arange(0, len(self.corners), _FANOUT)
        return _Level(
            np.maximum.reduceat(self.corners, starts),
            np.minimum.reduceat(self.smallest, starts),
            np.maximum.reduceat(self.largest, starts),
        )


class CountTree:
    """A bulk-loaded R-tree; the children of box ``i`` start at index ``i * _FANOUT``."""

    def __init__(self, points: np.ndarray):
        sizes = points.sum(axis=1, dtype=np.int64)
        self._order = _bulk_load_order(
            np.column_stack([sizes, points]), np.arange(len(points))
        )
        self._levels = [
            _Level(points[self._order], sizes[self._order], sizes[self._order])
        ]
        while len(self._levels[0].corners) > _FANOUT:
            self._levels.insert(0, self._levels[0].parents())

    def search(
        self, point: np.ndarray, threshold: Fraction, eligible: np.ndarray
    ) -> np.ndarray:
        """Return indices of ``eligible`` points that pass pruning, by descending overlap bound."""
        size = int(point.sum())
        boxes = np.zeros(1, np.int64)
        for level in self._levels:
            boxes = (boxes[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            boxes = boxes[boxes < len(level.corners)]
            if level is self._levels[-1]:
                boxes = boxes[eligible[self._order[boxes]]]
            minima = np.minimum(level.corners[boxes], point).sum(axis=1)
            overlap = np.minimum(minima, level.largest[boxes])
            may_match = meets_jaccard_threshold(
                overlap, size, np.maximum(level.smallest[boxes], overlap), threshold
            )
            boxes = boxes[may_match]
            overlap = overlap[may_match]
        return self._order[boxes[np.argsort(-overlap, kind="stable")]]


def count_vector(tokens: np.ndarray, n_buckets: int) -> np.ndarray:
    """Count the token hashes in each of ``n_buckets`` buckets."""
    return np.bincount(
        (tokens % n_buckets).astype(np.intp), minlength=n_buckets
    ).astype(np.int32)


def compact_vector(tokens: np.ndarray) -> np.ndarray:
    """Build a count vector with just enough buckets to distinguish unrelated sets.

    The bucket count is a power of two, so the vector can be folded to a smaller set's width.
    """
    n_buckets = max(
        _FEWEST_GROUPS, 1 << (len(tokens) // _TOKENS_PER_GROUP).bit_length()
    )
    return count_vector(tokens, n_buckets).astype(np.uint8)


def label_candidate_groups(
    vectors: Sequence[np.ndarray], threshold: Fraction
) -> np.ndarray:
    """Label each ``compact_vector`` so that sets with different labels cannot be similar."""
    sizes = np.array([vector.sum() for vector in vectors], np.int64)
    widths = np.array(list(map(len, vectors)))
    labels = np.arange(len(vectors))
    for width in set(widths.tolist()):
        max_size = sizes[widths == width].max()
        passes_size_filter = (widths > width) & meets_jaccard_threshold(
            max_size, max_size, sizes, threshold
        )
        candidates = np.flatnonzero((widths == width) | passes_size_filter)
        if len(candidates) > 1:
            folded = [
                vectors[i].reshape(-1, width).sum(axis=0, dtype=np.int32)
                for i in candidates
            ]
            search = _PairSearch(
                np.array(folded),
                widths[candidates] == width,
                labels[candidates],
                threshold,
            )
            for left, right in search.pairs(np.ones(len(candidates), bool)):
                search.merge(left, right)
                labels[labels == labels[candidates[right]]] = labels[candidates[left]]
    return labels


def find_verified_pairs(
    sets: Sequence[np.ndarray],
    indexed: np.ndarray,
    probe_mask: np.ndarray,
    labels: np.ndarray,
    threshold: Fraction,
    spanning: bool,
) -> Iterator[tuple[int, int, float]]:
    """Yield similar pairs of a probe set and an ``indexed`` set, with their Jaccard similarity.

    Each set is a sorted, non-empty array of hashes. Sets with the same label are not compared. If
    ``spanning`` is true, each match merges two labels, so a cluster of near-duplicates costs about
    one comparison per member rather than one per pair.
    """
    n_buckets = int(np.clip(max(map(len, sets)), _FEWEST_GROUPS, _MOST_GROUPS))
    points = np.array([count_vector(tokens, n_buckets) for tokens in sets])
    search = _PairSearch(points, indexed, labels, threshold)
    for probe, candidate in search.pairs(probe_mask):
        left, right = sets[probe], sets[candidate]
        overlap = np.count_nonzero(
            right.take(right.searchsorted(left), mode="clip") == left
        )
        if meets_jaccard_threshold(overlap, len(left), len(right), threshold):
            yield probe, candidate, overlap / (len(left) + len(right) - overlap)
            if spanning:
                search.merge(probe, candidate)


class _PairSearch:
    """Generate candidate pairs from the overlap bound, skipping any that already share a label."""

    def __init__(
        self,
        points: np.ndarray,
        indexed: np.ndarray,
        labels: np.ndarray,
        threshold: Fraction,
    ):
        self._points = points
        self._indexed = indexed
        self._threshold = threshold
        self._labels = labels.copy()

    def pairs(self, probe_mask: np.ndarray) -> Iterator[tuple[int, int]]:
        members = np.flatnonzero(self._indexed)
        labels = self._labels
        tree = CountTree(self._points[members])
        unprobed = np.ones(len(labels), bool)
        for probe in self._central_first(np.flatnonzero(probe_mask)).tolist():
            # Emit symmetric pairs only once, from the point that is probed first.
            eligible = ((labels != labels[probe]) & (unprobed | ~self._indexed[probe]))[
                members
            ]
            unprobed[probe] = False
            if eligible.any():
                candidates = members[
                    tree.search(self._points[probe], self._threshold, eligible)
                ]
                yield from (
                    (probe, i)
                    for i in candidates.tolist()
                    if labels[i] != labels[probe]
                )

    def merge(self, left: int, right: int) -> None:
        self._labels[self._labels == self._labels[right]] = self._labels[left]

    def _central_first(self, probes: np.ndarray) -> np.ndarray:
        """Sort probes by distance to their centroid, if there are more than ``_FANOUT``.

        An original tends to be central among its edited copies, so probing it first links the
        copies before they are compared with each other.
        """
        if len(probes) <= _FANOUT:
            return probes
        points = self._points[probes].astype(np.float32)
        return probes[
            np.argsort(np.abs(points - points.mean(axis=0)).sum(axis=1), kind="stable")
        ]


def _bulk_load_order(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Order points for locality by splitting the highest-variance axis at subtree boundaries."""
    if len(indices) <= _FANOUT:
        return indices
    subtree_size = _FANOUT
    while subtree_size * _FANOUT < len(indices):
        subtree_size *= _FANOUT
    split_idx = max(1, len(indices) // subtree_size // 2) * subtree_size
    indices = indices[
        np.argsort(points[indices, points[indices].var(axis=0).argmax()], kind="stable")
    ]
    return np.concatenate(
        [_bulk_load_order(points, part) for part in np.split(indices, [split_idx])]
    )
