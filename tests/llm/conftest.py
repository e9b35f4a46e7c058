import pytest

from roadlens.llm.queries import read_table


@pytest.fixture(scope="session")
def corpus(spark, sample):
    """Generated documents keyed by ``doc_id``."""
    return {
        row.doc_id: row
        for row in read_table(spark, sample.folder, "documents").collect()
    }


@pytest.fixture(scope="session")
def corpus_labels(spark, sample):
    return {
        row.doc_id: row for row in read_table(spark, sample.folder, "labels").collect()
    }
