import pytest

from edgewarden.llm import jobs


@pytest.fixture(scope="session")
def sample_texts(spark, small_dir):
    docs = jobs.read_corpus_table(spark, small_dir, "documents")
    return {row.doc_id: row.text for row in docs.collect()}


@pytest.fixture(scope="session")
def byte_tokenizer():
    return jobs.get_tokenizer_path(jobs.BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return jobs.get_tokenizer_path(jobs.WORD_TOKENIZER)
