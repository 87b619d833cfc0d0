import pytest

from tests.conftest import scratch_dir, spark

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def documents(spark):
    """Make a documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    def make(rows):
        full = [(*row, None, None)[:4] for row in rows]
        return spark.createDataFrame([(*row, len(row[1] or "")) for row in full], COLUMNS)
    return make
