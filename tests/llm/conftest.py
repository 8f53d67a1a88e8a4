"""A local Spark session for the corpus operators."""

from __future__ import annotations

import pytest

from shift_analytics.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("local[4]", 4, str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def documents(spark):
    """Makes a documents table, with columns that clash with names the operators use."""

    def make(texts):
        rows = [(i, text, "en", None, len(text or ""), "x", "y") for i, text in enumerate(texts)]
        schema = "doc_id long, text string, lang string, source string, n_chars long, name string, items string"
        return spark.createDataFrame(rows, schema)

    return make
