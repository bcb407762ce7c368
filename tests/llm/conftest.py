"""Shared fixtures for corpus folders and tokenizer files."""

import os
from itertools import cycle
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    labels = zip(
        (row[0] for row in EDGE_CASE_DOCUMENTS),
        cycle([1, 1, 0, None]),
        cycle([0, None, 1]),
    )
    vectors = [(1, [1, 0], 0), (2, [1, 0.1], 0), (3, None, 0), (4, [1, 0], None)]
    folder = tmp_path_factory.mktemp("odd_corpus")
    return write_corpus(
        folder, documents=EDGE_CASE_DOCUMENTS, labels=labels, embeddings=vectors
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    return Path(os.environ["TOKENIZER_DIR"])
