import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riskloom.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from riskloom.llm.tokenizer import tokenizer_file
from tests.llm.corpus import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, SCHEMA


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory for document DataFrames with extra columns that collide with the operators' internal names."""
    extra_columns = {
        name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "with.dot"]
    }
    return lambda rows: table(rows, SCHEMA).repartition(3).withColumns(extra_columns)


@pytest.fixture(scope="session")
def odd_documents(documents):
    return documents(EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents([])


class Vocabulary:
    """A vocabulary file and a reference tokenizer that encodes whole texts with the ``tokenizers`` library."""

    def __init__(self, name):
        self.path = tokenizer_file(name)
        self.library = Tokenizer.from_file(self.path)

    def ids(self, text):
        return self.library.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def byte_vocabulary():
    return Vocabulary(BYTE_VOCABULARY)


@pytest.fixture(scope="session", params=[BYTE_VOCABULARY, WORD_VOCABULARY])
def vocabulary(request):
    return Vocabulary(request.param)
