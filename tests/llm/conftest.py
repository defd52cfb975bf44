"""Fixtures for the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cache

import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from postlake.llm.tokenizer import (
    BroadcastTokenizer,
    get_tokenizer_path,
    broadcast_tokenizer,
)
from tests.llm.corpora import DOC_SCHEMA, edge_case_documents, with_conflicting_columns


@pytest.fixture(scope="session")
def tokenizers(spark) -> Callable[..., tuple[BroadcastTokenizer, Tokenizer]]:
    """Return a cached loader that builds a broadcast tokenizer and a reference library tokenizer from one file."""

    @cache
    def load(name: str = "word_bpe_49k.json") -> tuple[BroadcastTokenizer, Tokenizer]:
        reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        return broadcast_tokenizer(spark, get_tokenizer_path(name)), reference

    return load


@pytest.fixture(scope="session")
def odd_docs(table) -> DataFrame:
    """Return edge-case documents with extra columns whose names conflict with the operators' internal columns."""
    return with_conflicting_columns(table(DOC_SCHEMA, *edge_case_documents()))
