"""Detect license texts and notices in documents.

Each template is winnowed to a few word-trigram fingerprints (Schleimer et al., "Winnowing:
Local Algorithms for Document Fingerprinting", 2003), which are stored in an inverted index. When
enough hits fall along one diagonal, a banded alignment measures the template's coverage.
Matching ignores case, punctuation, comment markers and line breaks.
"""

import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kelvinlake.llm.alignment import align_in_band
from kelvinlake.llm.arrays import HashLookup, rolling_reduce
from kelvinlake.llm.license_texts import standard_templates
from kelvinlake.llm.tasks import MEGABYTE, select_id_and_text, map_batches
from kelvinlake.llm.words import Words

# Limits the size of the broadcast index.
MAX_TEMPLATE_BYTES = 8 * MEGABYTE

_NGRAM_SIZE = 3
_WINNOW_WINDOW = 4
# Minimum fraction of a template's fingerprints that must match at a candidate location.
_CANDIDATE_THRESHOLD = 0.2
_MATCHES_SCHEMA = (
    "array<struct<license: string, coverage: double, start: int, stop: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    min_coverage: float = 0.7,
    band: int = 24,
) -> DataFrame:
    """Return each ``doc_id`` with its sorted, distinct ``licenses`` and ``matches`` in text order.

    A match holds the ``license``, the ``coverage`` of the template's words, and the half-open span
    ``[start, stop)`` in code points. When matches overlap, the one with more matched words is
    kept. Null or empty text has no matches. Templates use the ``license_texts`` format and need
    at least three words. Alignment with a long template may drift up to ``band`` words either way.
    """
    templates = standard_templates() if templates is None else templates
    if sum(len(text.encode()) for _, text in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            f"templates may have {MAX_TEMPLATE_BYTES} bytes; scan for them in parts"
        )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_coverage, band)
    )

    def scan_batch(batch):
        return {
            "doc_id": batch["doc_id"],
            "matches": broadcast_index.value.scan(batch["text"]),
        }

    matches_df = map_batches(
        select_id_and_text(docs), scan_batch, f"doc_id long, matches {_MATCHES_SCHEMA}"
    )
    licenses = F.sort_array(F.array_distinct("matches.license")).alias("licenses")
    return matches_df.select("doc_id", licenses, "matches")


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of the rightmost minimum hash in each sliding window."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))
    rightmost = windows.shape[1] - 1 - windows[:, ::-1].argmin(axis=1)
    return np.unique(np.arange(len(windows)) + rightmost)


class _Template(NamedTuple):
    license: str
    words: list[int]
    required: set[int]
    n_fingerprints: int

    def coverage_bound(self, text_words: list[int]) -> float:
        """Return an upper bound on coverage, ignoring order; 0 if a required word is missing."""
        word_counts = Counter(text_words)
        if not all(word_counts[self.words[pos]] for pos in self.required):
            return 0.0
        return (Counter(self.words) & word_counts).total() / len(self.words)


class _Match(NamedTuple):
    """A license match with its span in word positions. Better matches sort last."""

    n_matched: int
    coverage: float
    license: str
    first: int
    last: int


class LicenseIndex:
    """Inverted index from fingerprints to the templates and positions where they occur."""

    def __init__(
        self, templates: Sequence[tuple[str, str]], min_coverage: float, band: int
    ):
        self._min_coverage = min_coverage
        self._band = band
        self._templates: list[_Template] = []
        postings = defaultdict(list)
        for template_idx, (name, text) in enumerate(templates):
            words = Words.normalised(pa.array(re.split("[{}]", text)))
            ngrams = rolling_reduce(words.hashes, _NGRAM_SIZE)
            if not len(ngrams):
                raise ValueError(
                    f"a template of {name} has fewer than {_NGRAM_SIZE} words"
                )
            # Keep more trigrams for short notices so that matching tolerates one changed word.
            positions = winnow(
                ngrams, min(_WINNOW_WINDOW, 1 + len(ngrams) // 8)
            ).tolist()
            for position in positions:
                postings[ngrams.item(position)].append((template_idx, position))
            in_braces = np.repeat(np.arange(len(words.counts)) % 2, words.counts)
            required = set(np.flatnonzero(in_braces).tolist())
            self._templates.append(
                _Template(name, words.hashes.tolist(), required, len(positions))
            )
        self._fingerprints = HashLookup(np.array(sorted(postings), np.uint64))
        self._postings = [postings[fingerprint] for fingerprint in sorted(postings)]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's matches. Every trigram is looked up, so no fingerprint is missed."""
        words = Words.normalised(texts)
        hits, fingerprints = self._fingerprints.find(
            rolling_reduce(words.hashes, _NGRAM_SIZE)
        )
        diagonals = defaultdict(list)
        for text_idx, text_pos, fingerprint in np.stack(
            [*words.locate(hits), fingerprints], 1
        ).tolist():
            for template_idx, template_pos in self._postings[fingerprint]:
                diagonals[text_idx, template_idx].append(text_pos - template_pos)
        candidates_by_text = defaultdict(list)
        for (text_idx, template_idx), offsets in diagonals.items():
            for match in self._align(
                self._templates[template_idx], words.of_text(text_idx), sorted(offsets)
            ):
                candidates_by_text[text_idx].append(match)
        matches = [[] for _ in range(len(texts))]
        for text_idx, candidates in candidates_by_text.items():
            starts, ends = words.character_spans(text_idx)
            for match in _select_non_overlapping(candidates):
                span = starts.item(match.first), ends.item(match.last)
                matches[text_idx].append((match.license, match.coverage, *span))
        return matches

    def _align(
        self, template: _Template, text_words: np.ndarray, diagonals: list
    ) -> Iterator[_Match]:
        """Align diagonals by descending hit count, skipping those in an earlier match's band."""
        size = len(template.words)
        covered_diagonals = set()
        band = min(self._band, size // 3)
        for diagonal, _ in Counter(diagonals).most_common():
            support = bisect_right(diagonals, diagonal + band)
            support -= bisect_left(diagonals, diagonal - band)
            if (
                diagonal in covered_diagonals
                or support < _CANDIDATE_THRESHOLD * template.n_fingerprints
            ):
                continue
            start = max(0, diagonal - band)
            window = text_words[start : diagonal + size + band].tolist()
            if template.coverage_bound(window) < self._min_coverage:
                continue
            pairs = align_in_band(template.words, window, diagonal - start, band)
            coverage = len(pairs) / size
            if coverage >= self._min_coverage and template.required <= {
                pos for pos, _ in pairs
            }:
                first = start + pairs[0][1]
                last = start + pairs[-1][1]
                yield _Match(len(pairs), coverage, template.license, first, last)
                path_diagonals = [
                    start + window_pos - template_pos
                    for template_pos, window_pos in pairs
                ]
                covered_diagonals.update(
                    range(min(path_diagonals) - band, max(path_diagonals) + band + 1)
                )


def _select_non_overlapping(matches: list[_Match]) -> list[_Match]:
    """Greedily select the best non-overlapping matches and return them in text order."""
    selected: list[_Match] = []
    for match in sorted(matches, reverse=True):
        insert_idx = bisect_right(selected, match.last, key=lambda other: other.first)
        if not insert_idx or selected[insert_idx - 1].last < match.first:
            insort(selected, match, key=lambda other: other.first)
    return selected
