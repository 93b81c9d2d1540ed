"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from shoptrail.llm.queries import VOCABULARY
from shoptrail.llm.tokenizing import tokenizer_file


@pytest.fixture(scope="session")
def vocabulary():
    return tokenizer_file(VOCABULARY)


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a reference encoder that gets token IDs directly from the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(vocabulary)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
