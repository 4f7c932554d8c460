import pytest
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from holdfast.llm.tables import read_corpus_table
from holdfast.llm.tokens import read_tokenizer
from tests.llm.corpora import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return create_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_docs(spark, sample_data) -> DataFrame:
    return read_corpus_table(spark, sample_data, "documents")


@pytest.fixture(scope="session")
def encode():
    tokenizer = Tokenizer.from_str(read_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
