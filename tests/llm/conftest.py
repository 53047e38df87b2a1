import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"), EDGE_CASE_TEXTS)


@pytest.fixture(params=["data_dir", "odd_corpus"])
def any_corpus(request) -> str:
    """Parametrize a test over the generated corpus and the handwritten edge-case corpus."""
    return request.getfixturevalue(request.param)
