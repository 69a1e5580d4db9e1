"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from kelvinlake.llm.arrays import lengths_to_offsets, combine, concat_ranges

# Spark regex matching one word: a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
_ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))
_LANE_BYTES = 8
_LANE_MASKS = np.array([256**size - 1 for size in range(_LANE_BYTES + 1)], np.uint64)
_LONG_WORD_BYTES = 4 * _LANE_BYTES


class Words:
    """A tokenised batch of texts. Text ``i`` has the word indices ``bounds[i]:bounds[i + 1]``.

    A null text has no words. ``starts`` and ``ends`` are byte offsets into ``data``.
    """

    def __init__(self, texts: pa.Array, word_byte_table: bytes = _NOT_SPACE):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        self.data = b" ".join([b"", *encoded, b" " * _LANE_BYTES])
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def lowered(cls, texts: pa.Array) -> Self:
        """Lowercase ASCII letters and split on whitespace."""
        return cls(pc.ascii_lower(texts))

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Split into lowercase alphanumeric tokens, ignoring whitespace and punctuation."""
        cleaned = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
        return cls(pc.utf8_lower(cleaned), _ALPHANUMERIC)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed eight bytes at a time."""
        lanes = np.ndarray(
            len(self.data) - _LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64)
        remaining = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, _LANE_BYTES):
            mask = _LANE_MASKS[np.minimum(lengths[remaining] - offset, _LANE_BYTES)]
            lane = lanes[self.starts[remaining] + offset] & mask
            hashes[remaining] = combine(hashes[remaining], lane)
            remaining = np.flatnonzero(lengths > offset + _LANE_BYTES)
        for word_index in remaining:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.passage(word_index, word_index + 1)
            )
        return hashes

    def of_text(self, text_index: int) -> np.ndarray:
        """Return the word hashes for one text."""
        return self.hashes[self.bounds[text_index] : self.bounds[text_index + 1]]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of every ``width``-word window that fits within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - width + 1, 0))

    def locate(self, word_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map batch-level word indices to text indices and word positions within each text."""
        text_indices = np.searchsorted(self.bounds, word_indices, "right") - 1
        return text_indices, word_indices - self.bounds[text_indices]

    def passage(self, start: int, stop: int) -> bytes:
        """Return the bytes of words ``[start, stop)``, including the separators between them."""
        return self.data[self.starts[start] : self.ends[stop - 1]]

    def character_spans(self, text_index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end offsets of each word within one text, in code points."""
        start, end = self._text_starts[text_index : text_index + 2]
        char_starts = np.flatnonzero(
            np.frombuffer(self.data[start:end], np.uint8) >> 6 != 0b10
        )
        word_slice = slice(*self.bounds[text_index : text_index + 2])
        return tuple(
            char_starts.searchsorted(offsets[word_slice] - start)
            for offsets in (self.starts, self.ends)
        )
