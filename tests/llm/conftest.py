from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Builds a documents table from (doc_id, text[, source[, lang]]) rows."""

    def build(rows):
        full = []
        for doc_id, text, *rest in rows:
            source, lang = (*rest, None, None)[:2]
            full.append((doc_id, text, lang, source, None if text is None else len(text)))
        return spark.createDataFrame(full, DOCUMENTS)

    return build
