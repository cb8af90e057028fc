import pytest

from tests.llm.corpus import make_edge_case_documents, write_corpus


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("odd-corpus"), documents=make_edge_case_documents()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(params=["shop", "odd_corpus", "empty_corpus"])
def any_corpus(request):
    return request.getfixturevalue(request.param)
