"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from tests.llm.support import EDGE_CASE_DOCUMENTS, prose, write_corpus
from tippool.llm import queries


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    """Write a corpus with nulls, empty and long texts, duplicates, and conflicting column names."""
    benchmark = [(10, prose(3, 20)), (9, prose(3, 14).upper()), (9, prose(43, 12))]
    benchmark += [(2, "TWO words")]
    benchmark += [
        (None, prose(41, 10)),
        (3, None),
        (4, "?!"),
        *[(5, "and again " * 6)] * 2,
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[
            (0, 1),
            (0, 0),
            (1, 0),
            (3, None),
            (None, 1),
            (7, 0),
            (30, 1),
            (31, 0),
            (99, 1),
        ],
        benchmark=benchmark,
        pages=[
            (doc_id, f"https://example.org/{doc_id}", text)
            for doc_id, text in EDGE_CASE_DOCUMENTS
        ],
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def tokenizer_file():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return queries.tokenizer_file()
