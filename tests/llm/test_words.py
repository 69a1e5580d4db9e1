"""Tests for the array helpers shared by all operators."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from kelvinlake.llm.arrays import HashLookup, rolling_reduce
from kelvinlake.llm.packing import pack, unpack
from kelvinlake.llm.words import Words

deterministic_settings = settings(deadline=None, database=None, derandomize=True)
TEXTS = st.lists(st.none() | st.text("ab é😀\0\t\n\x0b\x1c\xa0", max_size=60))


@deterministic_settings
@given(TEXTS)
def test_words_split_on_ascii_whitespace_and_hash_consistently(texts):
    words = Words(pa.array(texts, pa.string()))
    expected = [(text or "").encode().split() for text in texts]
    all_tokens = [token for tokens in expected for token in tokens]
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        len(set(zip(all_tokens, words.hashes)))
        == len(set(all_tokens))
        == len(set(words.hashes))
    )
    for index, (text, tokens) in enumerate(zip(texts, expected)):
        assert [
            text[start:end].encode()
            for start, end in zip(*words.character_spans(index))
        ] == tokens


def test_word_hash_depends_on_last_byte_at_any_length():
    text = " ".join("x" * length + suffix for length in range(70) for suffix in "ab")
    assert len(set(Words(pa.array([text])).hashes)) == 140


def test_normalised_words_ignore_unicode_case_and_punctuation():
    words = Words.normalised(pa.array(["“ÉTÉ”—Straße, 12!", "été straße 12"]))
    assert words.of_text(0).tolist() == words.of_text(1).tolist()


@deterministic_settings
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 12))
def test_rolling_windows_match_slices(values, width):
    array = np.array(values, np.uint64)
    windows = [
        tuple(values[start : start + width]) for start in range(len(values) - width + 1)
    ]
    hashes = rolling_reduce(array + 1, width)
    assert rolling_reduce(array, width, np.minimum).tolist() == list(map(min, windows))
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@deterministic_settings
@given(st.lists(st.integers(-(2**63), 2**63 - 1)), st.lists(st.floats(-1e15, 1e15)))
def test_pack_unpack_round_trip_is_lossless(ints, floats):
    columns = [
        np.array(ints, np.int64),
        np.sort(np.array(ints, np.int64)),
        np.array(floats),
    ]
    assert [col.tolist() for col in unpack(pack(columns))] == [
        col.tolist() for col in columns
    ]


def test_hash_lookup_finds_all_members_without_false_positives():
    hashes = np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64)
    members = np.sort(hashes[::50])
    positions, slots = HashLookup(members).find(hashes)
    assert positions.tolist() == list(range(0, 5000, 50))
    assert (members[slots] == hashes[positions]).all()
    assert not len(HashLookup(members[:0]).find(hashes)[0])
