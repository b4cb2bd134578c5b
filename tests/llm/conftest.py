"""Fixtures for the corpus operators. All text generated by the tests is synthetic."""

from __future__ import annotations

import pytest


@pytest.fixture
def docs(table):
    """Return a factory that builds a documents DataFrame from (doc_id, text) rows."""
    return lambda *rows: table("doc_id bigint, text string", *rows)


@pytest.fixture(scope="session")
def corpus_dir(data_root) -> str:
    return str(data_root / "sf0.01")
