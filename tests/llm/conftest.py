import pytest
from hypothesis import settings

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, write_corpus

settings.register_profile("repeatable", deadline=None, derandomize=True, database=None)
settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("odd_corpus"), documents=EDGE_CASE_DOCUMENTS
    )


@pytest.fixture(scope="session")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"))
