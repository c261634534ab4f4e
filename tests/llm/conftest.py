import pytest

from tests.llm.corpus import DOCUMENT_SCHEMA


@pytest.fixture(scope="session")
def corpus_dir(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="session")
def documents(spark, corpus_dir):
    """Return the sample documents keyed by `doc_id`."""
    return {
        row.doc_id: row
        for row in spark.read.parquet(f"{corpus_dir}/documents.parquet").collect()
    }


@pytest.fixture
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)
