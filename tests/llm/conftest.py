import pytest


@pytest.fixture(scope="session")
def texts(spark):
    """A table of (doc_id, text) from a list of texts, ids from 0, with an extra column."""
    def make(values):
        rows = [(k, t, "x") for k, t in enumerate(values)]
        return spark.createDataFrame(rows, "doc_id long, text string, score string")

    return make
