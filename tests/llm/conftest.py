import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    tables = {
        "documents": corpora.EDGE_CASE_DOCUMENTS,
        "benchmark": corpora.BENCHMARK_ITEMS,
        "pages": corpora.EDGE_CASE_PAGES,
    }
    return corpora.write(tmp_path_factory.mktemp("odd_corpus"), **tables)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write(
        tmp_path_factory.mktemp("empty_corpus"), **dict.fromkeys(corpora.SCHEMAS, [])
    )


@pytest.fixture(scope="session", params=["sample", "odd_corpus"])
def corpus(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def documents(corpus):
    """Return a ``(doc_id, text)`` tuple for each document in the corpus."""
    return corpora.read(corpus, "documents", "doc_id", "text")
