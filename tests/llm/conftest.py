"""Fixtures for the corpus operators."""

import pytest
from tokenizers import Tokenizer

from slotcast.llm.tokenizing import default_tokenizer


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return default_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path)
