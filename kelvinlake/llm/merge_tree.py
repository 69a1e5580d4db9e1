"""Byte-pair encoding (BPE) merges using a segment tree over the ranks of adjacent pairs.

Leaf ``i`` holds ``rank * width + i`` for the pair starting at position ``i``, and each internal
node holds the minimum of its children. The root is therefore the leftmost lowest-rank merge. A
merge updates three leaves, and each update propagates to the root in logarithmic time.
"""

from functools import cached_property

import numpy as np
import pandas as pd

from kelvinlake.llm.arrays import concat_ranges

# Sentinel for a position that was merged into its left neighbour or is past the end of a piece.
TOMBSTONE = -1
# Minimum number of same-width pieces for vectorization to outweigh its overhead.
_VECTORIZE_THRESHOLD = 16
_LEAF_BATCH_SIZE = 1 << 17


class Merges:
    """BPE merge table: the rule at ``rank`` merges ``left[rank]`` and ``right[rank]``."""

    def __init__(self, left: np.ndarray, right: np.ndarray, merged: np.ndarray):
        self._pairs = pd.Index(_encode_pair(left, right))
        self._merged = merged
        self._never = len(merged)

    def apply(self, tokens: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Merge within each piece until no rule applies; removed tokens become ``TOMBSTONE``."""
        tokens = tokens.astype(np.int64)
        lengths = np.diff(bounds)
        depths = np.ceil(np.log2(np.maximum(lengths, 1))).astype(int)
        for depth in np.unique(depths[depths > 0]).tolist():
            same_depth = np.flatnonzero(depths == depth)
            for pieces in np.array_split(
                same_depth, -(-(len(same_depth) << depth) // _LEAF_BATCH_SIZE)
            ):
                positions = concat_ranges(bounds[pieces], lengths[pieces])
                token_mask = np.arange((1 << depth) + 1) < lengths[pieces, None]
                padded = np.full(token_mask.shape, TOMBSTONE)
                padded[token_mask] = tokens[positions]
                if len(pieces) >= _VECTORIZE_THRESHOLD:
                    self._merge_side_by_side(padded)
                else:
                    for piece, tree in zip(padded, self._trees(padded)):
                        piece[:] = self._merge_alone(piece.tolist(), tree.tolist())
                tokens[positions] = padded[token_mask]
        return tokens

    @cached_property
    def _rank_of(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(_encode_pair(left, right).ravel()).reshape(
            left.shape
        )
        return np.where(ranks < 0, self._never, ranks)

    def _trees(self, padded: np.ndarray) -> np.ndarray:
        """Build a segment tree per row, with the root at index 1 and leaves in the second half."""
        width = size = padded.shape[1] - 1
        trees = np.zeros((len(padded), 2 * width), np.int64)
        trees[:, width:] = self._ranks(
            padded[:, :-1], padded[:, 1:]
        ) * width + np.arange(width)
        while size > 1:
            children = trees[:, size : 2 * size]
            trees[:, size // 2 : size] = np.minimum(children[:, ::2], children[:, 1::2])
            size //= 2
        return trees

    def _merge_alone(self, tokens: list[int], tree: list[int]) -> list[int]:
        width = len(tokens) - 1
        prev_pos = [0, *range(width)]
        next_pos = [*range(1, width + 1), width]
        while tree[1] < self._never * width:
            rank, left = divmod(tree[1], width)
            right = next_pos[left]
            tokens[left], tokens[right] = int(self._merged[rank]), TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for leaf in (prev_pos[left], left, right):
                rank = self._rank_of.get(
                    _encode_pair(tokens[leaf], tokens[next_pos[leaf]]), self._never
                )
                node, min_key = width + leaf, rank * width + leaf
                while node and tree[node] != min_key:
                    tree[node] = min_key
                    node, min_key = node >> 1, min(min_key, tree[node ^ 1])
        return tokens

    def _merge_side_by_side(self, padded: np.ndarray) -> None:
        """Run the ``_merge_alone`` algorithm in place, vectorized across all unfinished rows."""
        n_rows, width = len(padded), padded.shape[1] - 1
        tokens = padded.ravel()
        trees = self._trees(padded).ravel()
        next_pos = np.arange(1, len(tokens) + 1)
        prev_pos = next_pos - 2
        prev_pos[:: width + 1] += 1
        rows = np.arange(n_rows)
        while len(rows := rows[trees[2 * width * rows + 1] < self._never * width]):
            tree_start = 2 * width * rows
            row_start = (width + 1) * rows
            rank, offset = np.divmod(trees[tree_start + 1], width)
            left = row_start + offset
            right = next_pos[left]
            tokens[left], tokens[right] = self._merged[rank], TOMBSTONE
            next_pos[left] = next_pos[right]
            prev_pos[next_pos[left]] = left
            for leaf in (prev_pos[left], left, right):
                rank = self._ranks(tokens[leaf], tokens[next_pos[leaf]])
                offset = leaf - row_start
                node = width + offset
                min_key = rank * width + offset
                for _ in range(width.bit_length()):
                    trees[tree_start + node] = min_key
                    node, min_key = node >> 1, np.minimum(
                        min_key, trees[tree_start + (node ^ 1)]
                    )


def _encode_pair(left, right):
    """Pack two token IDs into one integer, which is negative if either is ``TOMBSTONE``."""
    return left << 32 | right
