"""Fixtures for the training-data tests."""

import pytest

from tests.llm.corpora import DOCUMENTS_SCHEMA, document


@pytest.fixture
def documents(frame):
    """Build documents from ``(doc_id, text[, lang[, source]])``, adding conflicting columns."""
    return lambda rows: frame([document(*row) for row in rows], DOCUMENTS_SCHEMA)


@pytest.fixture
def folder(tmp_path):
    """Return a path that does not exist yet."""
    return str(tmp_path / "new folder")
