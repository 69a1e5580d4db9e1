"""Tests for language identification on held-out documents and synthetic languages."""

import zlib
from random import Random

import numpy as np
import pytest

from kelvinlake.llm.jobs import document_languages
from kelvinlake.llm.language import MAX_LANGUAGES, fit_languages, identify_languages
from tests.llm.support import make_documents, read_rows, write_corpus
from tests.support import frame, collect_records, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
LATIN = "bcdfga"
CYRILLIC = "бвгджа"
VOWELS = "aeiouy"


def random_text_from_alphabet(alphabet: str, seed: int) -> str:
    rng = Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=4)) for _ in range(20 + seed % 50))


@pytest.fixture(scope="module")
def examples(spark):
    scripts = [("sr", LATIN), ("sr", CYRILLIC), ("vo", VOWELS)]
    rows = [
        (lang, random_text_from_alphabet(alphabet, seed))
        for lang, alphabet in scripts
        for seed in range(40)
    ]
    return frame(
        spark, LABELLED_SCHEMA, [*rows, (None, "abc"), ("xx", None), ("xx", "12")]
    )


def test_identifies_language_of_held_out_documents(spark, medium_fleet):
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_fleet, "documents")
    }
    predictions = collect_records(document_languages(spark, medium_fleet))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert len(predictions) == len(labels) and all(
        0 < row.score <= 1 for row in predictions
    )
    assert (
        np.mean(
            [row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out]
        )
        > 0.98
    )
    assert np.mean([row.rejected for row in predictions]) < 0.02


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    rows = [
        (
            n,
            random_text_from_alphabet(LATIN, n),
            "held" if zlib.crc32(b"%d" % n) % 4 == 2 else "sr",
            None,
            None,
        )
        for n in range(30)
    ]
    predictions = document_languages(spark, write_corpus(tmp_path, documents=rows))
    assert set(collect_sorted_tuples(predictions, "lang_pred")) == {("sr",)}


def test_accepts_both_scripts_of_a_language_and_rejects_unknown_script(spark, examples):
    texts = [
        random_text_from_alphabet(alphabet, 99)
        for alphabet in (LATIN, CYRILLIC.upper(), VOWELS, "αβγδεζ")
    ]
    predictions = identify_languages(
        make_documents(spark, [*texts, None, "", "1 ?"]), fit_languages(examples)
    )
    _, langs, nearest, scores = zip(*collect_sorted_tuples(predictions))
    assert langs == ("sr", "sr", "vo", "und", "und", "und", "und")
    assert (
        nearest[3] != "und" and nearest[4:] == ("und",) * 3 and scores[4:] == (0, 0, 0)
    )
    assert min(scores[:3]) > 0.6 > 0.2 > scores[3]


def test_model_is_independent_of_row_order(examples):
    model_a, model_b = (fit_languages(examples.repartition(n), 3, 9) for n in (1, 5))
    assert model_a.languages == model_b.languages
    assert np.array_equal(model_a.centroids, model_b.centroids)
    assert np.linalg.norm(model_a.centroids, axis=0) == pytest.approx(1, abs=1e-4)


def test_rejects_too_many_languages_to_broadcast(spark):
    labelled_df = frame(
        spark, LABELLED_SCHEMA, [(str(n), "text") for n in range(MAX_LANGUAGES + 1)]
    )
    with pytest.raises(ValueError, match="at most"):
        fit_languages(labelled_df)
