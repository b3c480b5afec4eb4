import pytest

from tests.llm.corpora import EDGE_CASE_ROWS, corpus, with_conflicting_columns


@pytest.fixture(scope="session")
def awkward(spark):
    """Edge-case corpus with nulls, duplicate rows and ids, empty and very long texts, and conflicting column names."""
    return with_conflicting_columns(corpus(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_documents(spark):
    return corpus(spark, [])
