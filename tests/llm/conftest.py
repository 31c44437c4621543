"""Shared tables for the tests of the text-corpus operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a ``documents`` table from ``{doc_id: text}`` or ``[(doc_id, text), ...]``."""

    def make(texts):
        rows = texts.items() if isinstance(texts, dict) else texts
        return spark.createDataFrame([(i, t, None, None, None) for i, t in rows], DOCS)

    return make
