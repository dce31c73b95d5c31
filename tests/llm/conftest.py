"""Small tables that the tests of corpus operators build."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(spark):
    """Builds a documents table, with a column whose name clashes with the operators' results."""

    def build(texts):
        rows = [(i, t, f"src{i % 3}", "kept") for i, t in (texts.items() if isinstance(texts, dict) else enumerate(texts))]
        return spark.createDataFrame(rows, "doc_id long, text string, source string, score string")

    return build
