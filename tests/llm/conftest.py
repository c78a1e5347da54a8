import pytest

from tests.llm.corpora import EDGE_CASE_DOCUMENTS, documents


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    """Return a data directory of documents with nulls, duplicates, and empty and very long text."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    documents(spark, EDGE_CASE_DOCUMENTS).coalesce(2).write.parquet(
        f"{corpus_dir}/documents.parquet"
    )
    return str(corpus_dir)


@pytest.fixture
def odd_docs(spark, odd_corpus):
    return spark.read.parquet(f"{odd_corpus}/documents.parquet")
