"""Run streaming queries over incoming files, and replay tables as file streams."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from farelane.operators.sizing import estimate_task_count
from farelane.sources.files import (
    ROWS_PER_FILE,
    FileFormat,
    count_part_files,
    is_complete,
)
from farelane.sources.tables import raw_table
from farelane.workspace import unique_folder_name, job_folder, subfolder

FILES_PER_BATCH = 1000
# Minimum number of micro-batches used to replay a table.
REPLAY_BATCHES = 3

_REPLAYED_BYTES_PER_TASK = 1 << 20
_STATE_STORE = "spark.sql.streaming.stateStore"
_ROCKSDB_STATE_SETTINGS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Feed:
    """A file stream's folders under ``root``, input format, batch size and state partition count.

    Rerunning a stream on the same feed resumes from its checkpoint. ``state_partitions`` is fixed
    by the first run and defaults to the session's number of shuffle partitions.
    """

    root: str
    form: FileFormat
    files_per_batch: int = FILES_PER_BATCH
    state_partitions: int | None = None

    @property
    def inbox(self) -> str:
        """The input folder. Files must be added atomically and never modified afterwards."""
        return subfolder(self.root, "inbox")

    @property
    def table(self) -> str:
        """The path of the stream's output table."""
        return subfolder(self.root, "table")

    @property
    def checkpoint(self) -> str:
        """The checkpoint location for the stream's offsets and state."""
        return subfolder(self.root, "checkpoint")

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the input folder as a stream. State is kept in RocksDB, so it can exceed the heap."""
        return self.form.read_stream(
            self._session(spark), self.inbox, schema, self.files_per_batch
        )

    def catch_up(self, writer: DataStreamWriter) -> None:
        """Process all files that have arrived since the last run, then stop."""
        checkpointed_writer = writer.option("checkpointLocation", self.checkpoint)
        query = checkpointed_writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def append(self, spark: SparkSession, rows: DataFrame) -> DataFrame:
        """Append all available rows of a stream to the output table and return the full table.

        Readers only see files committed to the sink's metadata log, so a retried batch does not
        produce duplicate rows.
        """
        self.catch_up(rows.writeStream.format("parquet").option("path", self.table))
        return spark.read.schema(rows.schema).parquet(self.table)

    def _session(self, spark: SparkSession) -> SparkSession:
        """Clone the session so that the stream's settings don't affect the caller's queries."""
        settings = {
            key: value
            for key, value in spark.conf.getAll.items()
            if spark.conf.isModifiable(key)
        }
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        session = spark.newSession()
        for key, value in {**_ROCKSDB_STATE_SETTINGS, **settings}.items():
            session.conf.set(key, value)
        return session


def new_replay_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """Return a unique default root, so a stream only resumes if the caller specifies a folder."""
    return subfolder(job_folder(spark, job, data_dir), unique_folder_name("replay"))


def replay(
    spark: SparkSession, data_dir: str, name: str, root: str, form: FileFormat
) -> Feed:
    """Stage a table as a feed's input files for several micro-batches. Restarts reuse the files."""
    raw_df = raw_table(spark, data_dir, name)
    num_tasks = estimate_task_count(raw_df, _REPLAYED_BYTES_PER_TASK)
    feed = Feed(root, form, state_partitions=num_tasks)
    if not is_complete(spark, feed.inbox):
        rows_per_file = min(
            math.ceil(raw_df.count() / (REPLAY_BATCHES * num_tasks)), ROWS_PER_FILE
        )
        form.with_options(maxRecordsPerFile=rows_per_file).write(
            raw_df, feed.inbox, "overwrite"
        )
    files_per_batch = math.ceil(count_part_files(spark, feed.inbox) / REPLAY_BATCHES)
    return replace(feed, files_per_batch=min(max(files_per_batch, 1), FILES_PER_BATCH))
