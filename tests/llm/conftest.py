"""Shared corpus fixtures for the LLM tests."""

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, blank and very long texts, duplicates and degenerate items."""
    article = f"<h1>Title</h1><p>{'A sentence of the article. ' * 5}</p>"
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (1, 1, 0),
            (1, 1, 0),
            (2, None, None),
            (None, 1, 0),
            (5, 1, 0),
            (999, 0, 1),
        ],
        benchmark=[
            (0, None),
            (1, ""),
            (2, "two words"),
            (None, EDGE_CASE_DOCUMENTS[0][1][:200]),
        ],
        pages=[
            (1, None, None),
            (2, "http://a.example/x y\r\nEvil: 1", ""),
            (3, "http://a.example/", article),
            (4, "http://b.example/", article),
            (5, "", "<div>" * 5000 + "deep ü"),
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
