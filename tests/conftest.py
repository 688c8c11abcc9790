"""Shared Spark session and input dataset fixtures."""

from __future__ import annotations

import json
import logging
import os
from pathlib import Path
from urllib.parse import urlparse

import pytest

from farelane.operators.joins import HOT_KEY_ROWS_SETTING
from farelane.operators.ranges import RANGE_ROWS_SETTING
from farelane.session import build_session
from tests.support.awkward import make_edge_case_tables
from tests.support.tables import write_tables

# These settings force small tables through the large-table code paths.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    HOT_KEY_ROWS_SETTING: "20",
    RANGE_ROWS_SETTING: "30",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(root / "shared"),
        "spark.sql.warehouse.dir": str(root / "warehouse"),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        # Compilation dominates runtime on small tables, so limit the JIT and cache generated code.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
    }
    session = build_session("tests", "local[*]", settings)
    session.sparkContext.setLogLevel("FATAL")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force salted shuffle joins and split window partitions into many ranges."""
    for key, value in LARGE_TABLE_SETTINGS.items():
        spark.conf.set(key, value)
    yield
    for key in LARGE_TABLE_SETTINGS:
        spark.conf.unset(key)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Realistic dataset, large enough to train meaningful models."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **make_edge_case_tables()
    )


@pytest.fixture
def skewed_dir(awkward_dir, as_if_large) -> str:
    """Edge-case dataset with thresholds lowered so its hot keys trigger skew handling."""
    return awkward_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample", "awkward", "skewed", "empty"])
def any_dir(request) -> str:
    """Parametrize a test over all datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(params=["sample", "awkward"])
def filled_dir(request) -> str:
    """Parametrize a test over the non-empty datasets."""
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def reports(caplog):
    """Return a function that loads the job reports written so far, as a record list per title."""
    caplog.set_level(logging.INFO, "farelane")

    def load_reports() -> dict[str, list[dict]]:
        by_title = {}
        for record in caplog.records:
            if hasattr(record, "stored_at"):
                path = Path(urlparse(record.stored_at).path)
                assert path.parent.name == "reports"
                by_title[record.title] = list(
                    map(json.loads, path.read_bytes().splitlines())
                )
        return by_title

    return load_reports
