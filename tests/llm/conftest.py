"""Shared fixtures providing a corpus of regular and edge-case documents for plan tests."""

import pytest

from slotmill.llm import presets
from slotmill.llm.tokenizer_files import TokenizerFile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    load_corpus_texts,
    with_conflicting_columns,
    write_table,
)


@pytest.fixture(scope="session")
def texts(data_root) -> list[str | None]:
    return load_corpus_texts(data_root) + EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def folder(spark, texts, tmp_path_factory) -> str:
    return write_table(
        with_conflicting_columns(documents(spark, texts)).repartition(3),
        tmp_path_factory.mktemp("corpus"),
    )


@pytest.fixture(scope="session")
def tokenizer() -> TokenizerFile:
    return TokenizerFile.named(presets.TOKENIZER)
