"""Shared fixtures for the corpus operator tests."""

from __future__ import annotations

import pytest

from tallyhouse.llm.vocabulary import Vocabulary, load_vocabulary
from tests.llm.samples import read_rows


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return load_vocabulary()


@pytest.fixture(scope="session")
def given_texts(data_dir) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]
