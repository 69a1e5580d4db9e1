"""Pre-tokenization: split texts into the pieces within which byte-level BPE merges apply.

A piece is an English contraction, a run of letters, digits or other symbols with at most one
leading space, or whitespace. The last whitespace character before a word is split from its run.
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers import Regex, normalizers

from kelvinlake.llm.arrays import lengths_to_offsets

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Contraction suffixes that, together with the preceding apostrophe, form separate pieces.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_SURROGATES = range(0xD800, 0xE000)


class Pretokenizer:
    """Split text into pieces, keeping added tokens intact."""

    def __init__(self, added_tokens: Iterable[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._classes = _character_classes()

    def cut(self, texts: list[bytes]) -> np.ndarray:
        """Return the piece boundaries as byte offsets into the concatenated UTF-8 ``texts``."""
        data = b"".join(texts)
        offsets = np.flatnonzero(np.frombuffer(data + b" ", np.uint8) >> 6 != 0b10)
        text_bounds = lengths_to_offsets([len(text) for text in texts])
        spans = [
            match.span()
            for start, end in pairwise(text_bounds.tolist())
            for match in self._added.finditer(data, start, end)
        ]
        added_spans = np.searchsorted(offsets, spans).reshape(-1, 2)
        hard_bounds = np.zeros(len(offsets), bool)
        hard_bounds[np.searchsorted(offsets, text_bounds)] = hard_bounds[
            added_spans
        ] = True
        split_mask = self._cuts(
            np.frombuffer(data.decode().encode("utf-32-le"), np.uint32), hard_bounds
        )
        for start, end in added_spans:
            split_mask[start + 1 : end] = False
        return offsets[split_mask]

    def _cuts(self, code_points: np.ndarray, hard_bounds: np.ndarray) -> np.ndarray:
        """Return whether to split before each character. No rule matches across ``hard_bounds``."""
        classes = self._classes[code_points]
        split_mask = hard_bounds.copy()
        split_mask[1:-1] |= classes[1:] != classes[:-1]
        last_spaces = np.flatnonzero(
            (classes == _SPACE) & split_mask[1:] & ~hard_bounds[1:]
        )
        split_mask[last_spaces] = True
        split_mask[last_spaces[code_points[last_spaces] == ord(" ")] + 1] = False
        apostrophes = np.flatnonzero((code_points == ord("'")) & split_mask[:-1])
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, start=1):
                matches = matches[~hard_bounds[matches + offset]]
                matches = matches[code_points[matches + offset] == ord(letter)]
            split_mask[matches + 1], split_mask[matches + 1 + len(suffix)] = False, True
        return split_mask


def _character_classes() -> np.ndarray:
    """Classify every code point using the Unicode version that the vocabulary files assume."""
    alphabet = "".join(
        chr(code) for code in range(sys.maxunicode + 1) if code not in _SURROGATES
    )
    classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    for char_class, negated_pattern in (
        (_LETTER, r"\P{L}+"),
        (_NUMBER, r"\P{N}+"),
        (_SPACE, r"\S+"),
    ):
        members = normalizers.Replace(Regex(negated_pattern), "").normalize_str(
            alphabet
        )
        classes[np.frombuffer(members.encode("utf-32-le"), np.uint32)] = char_class
    return classes
