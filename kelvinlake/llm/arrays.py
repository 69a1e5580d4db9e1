"""NumPy helpers for ragged data stored as a flat array plus offsets."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def combine(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two 64-bit hashes element-wise. The result depends on argument order."""
    mixed = left * _GOLDEN_GAMMA + right
    mixed ^= mixed >> 30
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def rolling_reduce(
    values: np.ndarray, width: int, reduce_fn: Callable = combine
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values to its hash, or minimum with ``np.minimum``.

    The window size doubles on each pass, and the final pass may merge two overlapping windows.
    """
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reduce_fn(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges given by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets delimiting runs of rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values`` and their ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class HashLookup:
    """Bulk lookup in a sorted set of hashes, with a bitmap prefilter that rejects most misses."""

    def __init__(self, members: np.ndarray):
        self.members = members
        prefix_bits = min(24, len(members).bit_length() + 7)
        self._shift = 64 - prefix_bits
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[members >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their indices in ``members``."""
        candidates = np.flatnonzero(
            self._occupied[(hashes >> self._shift).view(np.int64)]
        )
        member_indices = np.searchsorted(self.members, hashes[candidates]).clip(
            max=len(self.members) - 1
        )
        is_match = self.members[member_indices] == hashes[candidates]
        return candidates[is_match], member_indices[is_match]
