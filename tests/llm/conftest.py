"""Fixtures for the training-data operators."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from accountwire.llm.bpe import tokenizer_path
from accountwire.llm.queries import TOKENIZER_FILE
from accountwire.sources.tables import read_table


@pytest.fixture(scope="session")
def library_tokenizer() -> Tokenizer:
    """Load the reference byte-level tokenizer with the ``tokenizers`` library."""
    return Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def sample_docs(spark: SparkSession, sample_dir: str) -> DataFrame:
    """Read the sample corpus of about a thousand documents in four languages."""
    return read_table(spark, sample_dir, "documents")
