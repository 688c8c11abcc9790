"""Shared storage locations that let job checkpoints and outputs survive executor loss."""

from __future__ import annotations

import contextlib
import functools
import hashlib
import tempfile
import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def subfolder(folder: str, *parts: str) -> str:
    """Join path parts without assuming a file system, so that any URI scheme works."""
    return "/".join([str(folder).rstrip("/"), *parts])


@functools.cache
def _process_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="farelane-", ignore_cleanup_errors=True)


def shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors, setting it as the checkpoint directory if needed.

    Clusters must configure it in ``spark.checkpoint.dir``. In local mode it defaults to a
    temporary folder that lasts for the lifetime of the process.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_folder or _process_folder().name)
    return configured_folder or sc.getCheckpointDir()


def application_folder(spark: SparkSession) -> str:
    """Return the current application's subfolder of the shared folder."""
    return subfolder(shared_folder(spark), "farelane", spark.sparkContext.applicationId)


def job_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Return the default output folder for a job and input. Reruns in this application reuse it."""
    digest = hashlib.sha256(str(data_dir).encode()).hexdigest()[:12]
    return subfolder(application_folder(spark), f"{job}-{digest}")


def unique_folder_name(prefix: str) -> str:
    """Return a unique folder name made of ``prefix`` and a random suffix."""
    return f"{prefix}-{uuid.uuid4().hex[:12]}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a reliable checkpoint so that plans reusing it compute it only once."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


@contextlib.contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache ``frame`` for the duration of the block. Lost partitions are recomputed."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()
