"""Corpus fixtures shared by all operator tests."""

import pytest
from pyspark.sql import DataFrame

from tests.llm.support import EDGE_CASE_DOCUMENTS, make_corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def odd(spark) -> DataFrame:
    """An edge-case corpus: nulls, blank and very long texts, duplicate rows and IDs, and conflicting column names."""
    return with_conflicting_columns(
        make_corpus(spark, EDGE_CASE_DOCUMENTS)
    ).checkpoint()


@pytest.fixture(scope="session")
def empty(spark) -> DataFrame:
    return make_corpus(spark, [])


@pytest.fixture(scope="session")
def sample_corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")
