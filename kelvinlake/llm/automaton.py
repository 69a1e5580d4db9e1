"""A word-level suffix automaton that tracks the earliest document containing each substring."""

import struct
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import zstandard

from kelvinlake.llm.arrays import lengths_to_offsets
from kelvinlake.llm.packing import pack, unpack

_LENGTH_STRUCT = struct.Struct("<q")


def build_automaton(passages: Iterable[tuple[int, Sequence[bytes]]]) -> bytes:
    """Build and serialise an automaton from ``(doc_id, words)`` pairs sorted by ascending id.

    The automaton has at most two states and three transitions per word.
    """
    builder = _AutomatonBuilder()
    for doc_id, words in passages:
        builder.add(doc_id, words)
    return builder.serialise()


class SuffixAutomaton:
    """A deserialised automaton in flat arrays, with each state's transitions sorted by symbol."""

    def __init__(self, serialised: bytes):
        vocab_offset = _LENGTH_STRUCT.size + _LENGTH_STRUCT.unpack_from(serialised)[0]
        columns = unpack(serialised[_LENGTH_STRUCT.size : vocab_offset])
        (
            doc_ids,
            first_doc_indices,
            links,
            length_deltas,
            degrees,
            labels,
            target_deltas,
        ) = columns
        vocab = zstandard.decompress(serialised[vocab_offset:]).split()
        self._symbols = dict(zip(vocab, range(len(vocab))))
        self._firsts = memoryview(doc_ids[first_doc_indices])
        self._links = memoryview(links)
        self._lengths = memoryview(_zigzag_decode(length_deltas).cumsum())
        self._edges = memoryview(lengths_to_offsets(degrees))
        self._labels = memoryview(labels)
        self._targets = memoryview(
            np.repeat(np.arange(len(degrees)), degrees) + _zigzag_decode(target_deltas)
        )

    def matching_statistics(self, words: Iterable[bytes], doc_id: int) -> Iterator[int]:
        """Yield the longest match length ending at each word, among documents with a smaller id."""
        edge_offsets = self._edges
        labels = self._labels
        targets = self._targets
        first_doc_ids = self._firsts
        state = match_length = 0
        for word in words:
            symbol = self._symbols.get(word, -1)
            while True:
                end = edge_offsets[state + 1]
                edge = bisect_left(labels, symbol, edge_offsets[state], end)
                if (
                    edge < end
                    and labels[edge] == symbol
                    and first_doc_ids[targets[edge]] < doc_id
                ):
                    state = targets[edge]
                    match_length = match_length + 1
                    break
                if not state:
                    break
                state = self._links[state]
                match_length = self._lengths[state]
            yield match_length

    def repeats(
        self, words: Iterable[bytes], doc_id: int, min_words: int
    ) -> np.ndarray:
        """Return a ``(start, stop)`` row for each maximal match of at least ``min_words`` words."""
        lengths = np.fromiter(self.matching_statistics(words, doc_id), np.int64)
        last_indices = np.flatnonzero(
            (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
        )
        return np.stack(
            [last_indices + 1 - lengths[last_indices], last_indices + 1], axis=1
        )


class _AutomatonBuilder:
    """The online construction of Blumer et al. (1985), generalised to multiple strings.

    Documents are added in id order, so a state's earliest document is the one that created it.
    A cloned state inherits the earliest document of the original.
    """

    def __init__(self):
        self._symbols: dict[bytes, int] = {}
        self._doc_ids = [0]
        self._edges: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        self._firsts = [0]

    def add(self, doc_id: int, words: Sequence[bytes]) -> None:
        edges = self._edges
        links = self._links
        symbols = self._symbols
        doc_index = len(self._doc_ids)
        self._doc_ids.append(doc_id)
        last = 0
        for word in words:
            symbol = symbols.setdefault(word, len(symbols))
            state = last
            if symbol in edges[state]:
                last = self._split(state, symbol)
                continue
            last = self._new_state({}, 0, self._lengths[state] + 1, doc_index)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = links[state]
            if state >= 0:
                links[last] = self._split(state, symbol)

    def serialise(self) -> bytes:
        degrees = np.fromiter(map(len, self._edges), np.int64)
        sources = np.repeat(np.arange(len(degrees)), degrees)
        labels = np.fromiter(chain.from_iterable(self._edges), np.int64)
        targets = np.fromiter(
            chain.from_iterable(map(dict.values, self._edges)), np.int64
        )
        order = np.argsort(sources << 32 | labels)
        states = (
            self._firsts,
            np.maximum(self._links, 0),
            _zigzag_encode(np.diff([0, *self._lengths])),
        )
        transitions = (degrees, labels[order], _zigzag_encode(targets[order] - sources))
        packed = pack(map(np.asarray, (self._doc_ids, *states, *transitions)))
        return (
            _LENGTH_STRUCT.pack(len(packed))
            + packed
            + zstandard.compress(b" ".join(self._symbols))
        )

    def _split(self, state: int, symbol: int) -> int:
        """Return or clone the state whose longest string is that of ``state`` plus ``symbol``."""
        edges, links = self._edges, self._links
        target = edges[state][symbol]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._new_state(
            edges[target].copy(), links[target], length, self._firsts[target]
        )
        links[target] = clone
        while state >= 0 and edges[state][symbol] == target:
            edges[state][symbol] = clone
            state = links[state]
        return clone

    def _new_state(
        self, edges: dict[int, int], link: int, length: int, first_doc_index: int
    ) -> int:
        self._edges.append(edges)
        self._links.append(link)
        self._lengths.append(length)
        self._firsts.append(first_doc_index)
        return len(self._edges) - 1


def _zigzag_encode(values: np.ndarray) -> np.ndarray:
    """Map signed integers to non-negative ones so that small magnitudes pack into fewer bytes."""
    return values << 1 ^ values >> 63


def _zigzag_decode(values: np.ndarray) -> np.ndarray:
    return values >> 1 ^ -(values & 1)
