import pytest

from tablewright.llm.tokens.vocabulary import Vocabulary
from tests.llm.corpora import write_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Write corpus tables with nulls, edge-case text and injected test cases."""
    return write_corpus(tmp_path_factory.mktemp("corpus"))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary()
