import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakestage.llm import jobs
from lakestage.sources.tables import table_path
from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_rows():
    return corpus.edge_case_docs()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return corpus.to_dataframe(spark, odd_rows)


@pytest.fixture(scope="session")
def no_docs(spark):
    return corpus.to_dataframe(spark, [])


@pytest.fixture(scope="session")
def sample_rows(sample_dir):
    table = pq.read_table(table_path(sample_dir, "documents"))
    return [corpus.Doc(**row) for row in table.to_pylist()]


@pytest.fixture(scope="session")
def plain_ids():
    """Return a reference encoder that calls the tokenizer directly and appends END_ID."""
    tokenizer = Tokenizer.from_file(jobs.default_tokenizer())
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        jobs.END_ID,
    ]
