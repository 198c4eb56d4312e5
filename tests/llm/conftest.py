"""Shared fixtures for the corpus operator tests."""

import os

import pytest

from trialweave.llm.vocabulary import Vocabulary


@pytest.fixture(scope="session")
def tokenizer_folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def vocabulary(tokenizer_folder):
    return Vocabulary.load()
