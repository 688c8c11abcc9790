"""Test shared storage of intermediate results and propagation of local properties to threads."""

import time
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import StorageLevel

from farelane import workspace
from farelane.concurrency import map_concurrently


def session_without_shared_folder(master: str) -> Mock:
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_checkpoints_and_default_outputs_use_shared_folder(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_checkpoints = set(shared_dir.glob("*/rdd-*"))
    materialized_df = workspace.materialize(spark.range(5))
    assert set(shared_dir.glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5

    job_dirs = {
        workspace.job_folder(spark, "job", source) for source in ("one", "one", "other")
    }
    assert len(job_dirs) == 2
    assert all(Path(job_dir).is_relative_to(shared_dir) for job_dir in job_dirs)


def test_shared_folder_must_be_configured_on_cluster():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_folder(session_without_shared_folder("yarn"))


def test_local_mode_creates_checkpoint_dir():
    session = session_without_shared_folder("local[2]")
    workspace.shared_folder(session)
    (checkpoint_dir,) = session.sparkContext.setCheckpointDir.call_args.args
    assert Path(checkpoint_dir).is_dir()


def test_cached_unpersists_on_error(spark):
    df = spark.range(3)
    with pytest.raises(KeyError), workspace.cached(df):
        assert df.storageLevel.useDisk
        raise KeyError
    assert df.storageLevel == StorageLevel.NONE


def test_map_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext

    def read_property_after_delay(delay):
        time.sleep(delay)
        return delay, sc.getLocalProperty("team")

    sc.setLocalProperty("team", "data")
    assert map_concurrently(spark, read_property_after_delay, [0.05, 0]) == [
        (0.05, "data"),
        (0, "data"),
    ]
