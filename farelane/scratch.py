"""Intermediate tables for multi-step jobs.

They are written as Parquet to the folder shared by all executors, so each step is computed once,
its size is known when planning the next, and losing an executor affects only the running step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.session import overridden
from farelane.sources.files import PARQUET, get_hadoop_fs_and_path
from farelane.workspace import application_folder, unique_folder_name, subfolder

_SCRATCH_FORMAT = PARQUET.with_options(
    **{"compression": "zstd", "parquet.block.size": 16 << 20}
)
# Upstream shuffle files are no longer needed once a table is written.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _write_and_read_back(frame: DataFrame, folder: str) -> DataFrame:
    with overridden(frame.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        _SCRATCH_FORMAT.write(frame, folder)
    return _SCRATCH_FORMAT.read(frame.sparkSession, folder, frame.schema)


def keep(frame: DataFrame) -> DataFrame:
    """Materialize a table that a job's result depends on, in a new application subfolder."""
    return _write_and_read_back(
        frame,
        subfolder(application_folder(frame.sparkSession), unique_folder_name("kept")),
    )


class Scratch:
    """Context manager for a temporary folder of intermediate tables, deleted on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = subfolder(
            application_folder(spark), unique_folder_name("scratch")
        )

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *exc_info: object) -> None:
        fs, hadoop_path = get_hadoop_fs_and_path(self._spark, self._folder)
        fs.delete(hadoop_path, True)

    def new_folder(self) -> str:
        """Return an unused path that is deleted when the context exits."""
        return subfolder(self._folder, unique_folder_name("table"))

    def store(self, frame: DataFrame) -> DataFrame:
        """Materialize ``frame`` in the scratch folder and read it back."""
        return _write_and_read_back(frame, self.new_folder())
