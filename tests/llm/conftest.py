"""Shared fixtures for the corpus operator tests."""

import pytest

from tests.llm.corpus import (
    edge_case_documents,
    edge_case_pages,
    with_conflicting_columns,
    write_corpus,
)
from tillstar.llm.tables import read_corpus_table


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    docs = edge_case_documents()
    labels = [(row[0], i % 2, [0, 0, 1, None, 7][i % 5]) for i, row in enumerate(docs)]
    corpus_dir = tmp_path_factory.mktemp("odd-corpus")
    return write_corpus(
        spark, corpus_dir, documents=docs, pages=edge_case_pages(), labels=labels
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["odd_corpus", "medium_dir", "empty_corpus"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def clashing(spark, odd_corpus):
    """Return the edge-case documents with extra columns that conflict with operator column names."""
    return with_conflicting_columns(read_corpus_table(spark, odd_corpus, "documents"))
