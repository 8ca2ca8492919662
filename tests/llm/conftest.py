"""Fixtures for the sample corpus in `$TEST_DATA_DIR`."""

import os
from pathlib import Path

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus_database(corpus_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="session")
def large_corpus_dir() -> str:
    """Return the path to a corpus with enough labelled documents to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
