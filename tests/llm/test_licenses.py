"""Tests for license scanning on synthetic documents with injected notices."""

import textwrap
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kelvinlake.llm.alignment import align_in_band
from kelvinlake.llm.jobs import license_findings
from kelvinlake.llm.license_texts import standard_templates
from kelvinlake.llm.licenses import LicenseIndex, scan_licenses, winnow
from tests.llm.support import make_documents, replace_words, random_text, read_rows
from tests.support import collect_records

TEMPLATES = [
    (name, text.replace("{", "").replace("}", ""))
    for name, text in standard_templates()
]
MIT = TEMPLATES[0][1]
NOTICES = {
    "the MIT License": "MIT",
    "Apache License, Version 2.0": "Apache-2.0",
    "GNU General Public License, version 3": "GPL-3.0",
    "CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "LicenseRef-All-Rights-Reserved",
}


def scan(*texts) -> list[list[tuple]]:
    return LicenseIndex(standard_templates(), 0.7, 24).scan(
        pa.array(texts, pa.string())
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("abc", max_size=12), st.text("abc", max_size=12))
def test_wide_band_finds_optimal_local_alignment(pattern, text):
    scores = np.zeros((len(pattern) + 1, len(text) + 1), int)
    for i, j in np.ndindex(len(pattern), len(text)):
        match_score = 2 if pattern[i] == text[j] else -1
        scores[i + 1, j + 1] = max(
            0, scores[i, j] + match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    pairs = align_in_band(pattern, text, 0, 12)
    penalty = (np.diff(np.reshape(pairs, (-1, 2)), axis=0).max(axis=1) - 1).sum()
    assert all(pattern[i] == text[j] for i, j in pairs)
    assert 2 * len(pairs) - penalty == scores.max()


def test_alignment_ignores_matches_outside_band():
    assert align_in_band("abc", "xxxxabc", 1, 2) == []
    assert align_in_band("abc", "xxxxabc", 2, 2) == [(0, 4), (1, 5), (2, 6)]


def test_winnowing_selects_fingerprint_in_every_window():
    positions = winnow(np.random.default_rng(1).integers(0, 2**60, 2000), 4)
    assert np.diff([-1, *positions, 2000]).max() <= 4 and len(positions) < 900


def test_each_template_matches_itself_with_correct_span():
    texts = [
        f"Ünï 😀 {random_text(1, 30)}. {text} {random_text(2, 30)}"
        for _, text in TEMPLATES
    ]
    for (name, template), text, matches in zip(TEMPLATES, texts, scan(*texts)):
        ((matched_name, coverage, start, stop),) = matches
        assert (matched_name, coverage, text[start:stop]) == (
            name,
            1.0,
            template.rstrip("./"),
        )


def test_matching_tolerates_comment_markers_insertions_edits_and_truncation():
    commented = textwrap.indent(textwrap.fill(MIT.upper(), 40), " * ")
    with_insertion = MIT.replace("conditions:", f"conditions: {random_text(1, 15)}")
    actual = scan(
        commented, with_insertion, replace_words(MIT, 1, 16), MIT[: len(MIT) * 4 // 5]
    )
    assert [[match[0] for match in matches] for matches in actual] == [["MIT"]] * 4
    assert [matches[0][1] for matches in actual] == pytest.approx(
        [1, 1, 0.9, 0.8], abs=0.03
    )


def test_near_misses_and_fragments_do_not_match():
    texts = [
        "under the Acme License",
        "under the Apache License, Version 1.1",
        MIT[:300],
    ]
    texts += [" ".join(sorted(MIT.split())), "All rights", "reserved", "", None]
    assert scan(*texts) == [[]] * len(texts)


def test_each_occurrence_is_reported_in_order():
    (matches,) = scan("All rights reserved. " * 500 + f"{MIT}\n{MIT} CC BY-SA 3.0")
    assert [match[0] for match in matches[499:]] == [
        matches[0][0],
        "MIT",
        "MIT",
        "CC-BY-SA-3.0",
    ]


def test_spurious_fingerprints_do_not_each_realign_full_license(monkeypatch):
    align_spy = Mock(wraps=align_in_band)
    monkeypatch.setattr("kelvinlake.llm.licenses.align_in_band", align_spy)
    assert [
        match[0]
        for match in scan(f"{random_text(1, 30)} {replace_words(MIT, 1, 5)}")[0]
    ] == ["MIT"]
    assert align_spy.call_count <= 2


def test_supports_custom_templates(spark):
    docs = make_documents(spark, ["For use at Acme only.", MIT])
    actual = collect_records(scan_licenses(docs, [("Acme", "for use at {Acme} only")]))
    assert {row.doc_id: row.licenses for row in actual} == {0: ["Acme"], 1: []}
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(docs, [("Acme", "Acme only")])


def test_job_detects_license_notices_in_corpus(spark, medium_fleet):
    expected = {
        row["doc_id"]: sorted(
            name for notice, name in NOTICES.items() if notice in row["text"]
        )
        for row in read_rows(medium_fleet, "documents")
    }
    actual = collect_records(license_findings(spark, medium_fleet))
    assert {row.doc_id: row.licenses for row in actual} == expected
    assert any(expected.values())
