import pytest

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string, score double, runs int"


@pytest.fixture
def documents(spark):
    """A table of (doc_id, text) pairs, with more columns whose names the operators also use."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, None, "s", len(t) if t is not None else None, "r", 0.5, 1) for i, t in rows], COLUMNS
        )

    return make
