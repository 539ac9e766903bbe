"""Shared corpus and tokenizer fixtures."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from carelane.llm.vocabulary import DEFAULT_TOKENIZER, load_vocabulary
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    labels = [
        (7, 1),
        (7, 1),
        (7, 0),
        (6, 1),
        (1, 0),
        (None, 1),
        (4, None),
        (5, 3),
        (99, 1),
    ]
    return write_corpus(
        tmp_path_factory.mktemp("odd"), documents=EDGE_CASE_DOCUMENTS, labels=labels
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def any_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
