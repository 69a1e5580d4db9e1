"""Test BPE encoding and decoding against the ``tokenizers`` reference implementation."""

import hashlib
import os
import sys
from random import Random

import numpy as np
import pyarrow as pa
import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from kelvinlake.llm import bpe
from kelvinlake.llm.jobs import load_default_tokenizer, token_round_trip
from tests.llm.support import make_documents, read_rows
from tests.support import get_physical_plan, collect_sorted_tuples

FRAGMENTS = [
    *"'strevmld 'a1!.\n\t\xa0\x85é😀",
    "  ",
    "'ll",
    "'re",
    "<|endoftext|>",
    "<|end",
    "the",
]
TEXTS = st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join)
deterministic_settings = settings(deadline=None, database=None, derandomize=True)


@pytest.fixture(scope="module")
def ours():
    return load_default_tokenizer()


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )


def assert_same_ids(tokenizer, reference, texts):
    ids = tokenizer.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        encoding.ids for encoding in reference.encode_batch(texts)
    ]
    assert tokenizer.decode(ids) == texts


@deterministic_settings
@given(texts=st.lists(TEXTS, min_size=1, max_size=30))
def test_token_ids_match_reference_for_arbitrary_text(ours, library, texts):
    assert_same_ids(ours, library, texts)


@pytest.mark.parametrize("pieces", [3, 400], ids=["alone", "side by side"])
def test_tied_ranks_merge_leftmost_first(ours, library, pieces):
    rng = Random(pieces)
    runs = (
        rng.choices(rng.choice(["a", "ab", "-=", "01"]), k=n) for n in range(1, pieces)
    )
    assert_same_ids(
        ours, library, [*map("".join, runs), "a" * 50_001, " " * 5000 + "x"]
    )


def test_pretokenization_matches_reference_across_unicode_planes(ours, library):
    code_points = [
        code for code in range(0, sys.maxunicode // 4, 7) if not 0xD800 <= code < 0xE000
    ]
    assert_same_ids(ours, library, [f"{chr(code)}'s" for code in code_points])


@deterministic_settings
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_250, 50_300)))
def test_decode_matches_reference_for_invalid_utf8_and_unknown_ids(ours, library, ids):
    decoded = ours.decode(pa.array([ids, None], pa.list_(pa.int32())))
    assert decoded == [library.decode(ids, skip_special_tokens=False), ""]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.Tokenizer(f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


@pytest.mark.parametrize("packed", [False, True])
def test_documents_round_trip_without_shuffle(spark, ours, packed):
    docs_df = make_documents(spark, ["It's 5 °C", None, ""]).checkpoint()
    decoded_df = bpe.decode(bpe.encode(docs_df, ours, packed), ours)
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (0, "It's 5 °C"),
        (1, ""),
        (2, ""),
    ]
    assert "Exchange" not in get_physical_plan(decoded_df)


@pytest.mark.parametrize("corpus", ["small_fleet", "odd_corpus"])
def test_round_trip_job_reports_token_id_and_text_digests(
    spark, request, library, corpus
):
    folder = request.getfixturevalue(corpus)
    expected = []
    for row in read_rows(folder, "documents"):
        text = row["text"] or ""
        ids = np.array(library.encode(text, add_special_tokens=False).ids, "<u4")
        digests = (
            hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), text.encode())
        )
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted_tuples(token_round_trip(spark, folder)) == sorted(expected)
