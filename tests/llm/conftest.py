"""Fixtures for the text operators."""

import pytest

from nightfare.llm.bpe import load_tokenizer


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)
