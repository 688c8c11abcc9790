"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    """Return the path to a dataset with enough labelled documents to evaluate a classifier."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
