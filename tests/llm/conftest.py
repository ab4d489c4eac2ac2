"""Fixtures for the corpus operators."""

import os

import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Return the path to a generated dataset with a few hundred documents."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def corpus_rows(corpus_dir) -> list[dict]:
    """Return the generated documents sorted by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
