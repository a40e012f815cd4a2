import os

import pytest

# Python workers of the session find the package through this path.
ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
os.environ["PYTHONPATH"] = os.pathsep.join([ROOT, os.environ.get("PYTHONPATH", "")])

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture
def docs_of(spark):
    """Documents from (id, text, source) rows; the other columns do not matter."""
    def make(rows):
        return spark.createDataFrame([(i, t, "en", s, None) for i, t, s in rows], SCHEMA)
    return make
