"""Banded local sequence alignment."""

from collections.abc import Sequence

import numpy as np

_MATCH, _MISMATCH, _GAP = 2, -1, -1


def align_in_band(
    pattern: Sequence, text: Sequence, shift: int, band_radius: int
) -> list[tuple[int, int]]:
    """Return the matching (``pattern``, ``text``) positions of the best Smith-Waterman alignment.

    Pattern position ``i`` is compared only with text positions within ``band_radius`` of
    ``i + shift``, so the alignment cost scales with the pattern and band sizes, not the text size.
    """
    if not pattern or not text:
        return []
    # Fast path: an exact match already has the highest possible score.
    if shift >= 0 and pattern == text[shift : shift + len(pattern)]:
        return [(i, i + shift) for i in range(len(pattern))]

    codes = {symbol: code for code, symbol in enumerate(pattern)}
    pattern_codes, text_codes = (
        np.array([codes.get(symbol, -1) for symbol in seq]) for seq in (pattern, text)
    )
    text_pos = np.arange(len(pattern))[:, None] + np.arange(
        shift - band_radius, shift + band_radius + 1
    )
    is_match = (
        (text_pos >= 0)
        & (text_pos < len(text))
        & (text_codes.take(text_pos, mode="clip") == pattern_codes[:, None])
    )
    substitution_scores = np.where(is_match, _MATCH, _MISMATCH)
    return [
        (i, text_pos.item(i, k))
        for i, k in _traceback_matches(
            _compute_score_matrix(substitution_scores), substitution_scores
        )
    ]


def _compute_score_matrix(substitution_scores: np.ndarray) -> np.ndarray:
    """Return the best score ending at each band cell, zero-padded on the top and right."""
    length, width = substitution_scores.shape
    scores = np.zeros((length + 1, width + 1), np.int64)
    gap_penalties = _GAP * np.arange(width)
    for prev_row, row, substitution_row in zip(scores, scores[1:], substitution_scores):
        from_prev_row = np.maximum(
            np.maximum(prev_row[:-1] + substitution_row, prev_row[1:] + _GAP), 0
        )
        # With a linear gap penalty, the best run of gaps within a row is a running maximum.
        row[:-1] = np.maximum.accumulate(from_prev_row - gap_penalties) + gap_penalties
    return scores


def _traceback_matches(
    scores: np.ndarray, substitution_scores: np.ndarray
) -> list[tuple[int, int]]:
    """Trace back from the highest score and return the matching cells in alignment order."""
    row, k = divmod(int(scores.argmax()), scores.shape[1])
    matches = []
    while score := scores.item(row, k):
        substitution_score = substitution_scores.item(row - 1, k)
        if score == scores.item(row - 1, k) + substitution_score:
            row -= 1
            if substitution_score == _MATCH:
                matches.append((row, k))
        elif score == scores.item(row - 1, k + 1) + _GAP:
            row, k = row - 1, k + 1
        else:
            k -= 1
    return matches[::-1]
