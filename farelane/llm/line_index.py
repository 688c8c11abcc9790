"""An incremental index of line hashes, stored in a folder as an LSM tree of sorted runs.

A run holds hashes with their document counts. Every batch adds a run at level 0, and ``fanout``
runs of one level are compacted into a single run of the next. Both the number of rewrites per hash
and the number of runs read per batch are therefore logarithmic.

All runs are bucketed and sorted by hash, which lets Spark merge them without a shuffle. A run is
visible only once its write is complete, so interrupted batch or compaction writes are ignored.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.sources.files import list_complete_subfolders, qualify_path
from farelane.sources.literal import from_rows
from farelane.workspace import unique_folder_name, subfolder

FANOUT = 2

_SCHEMA = "hash binary, documents long"
_RUN_NAME = re.compile(r"level(\d+)-batches(\d+)to(\d+)-buckets(\d+)-\w+")


@dataclass(frozen=True)
class SortedRun:
    """A sorted run stored in subfolder ``name``, covering batches ``first`` through ``last``."""

    name: str
    level: int
    first: int
    last: int
    buckets: int


def _table_name() -> str:
    return unique_folder_name("line_run").replace("-", "_")


@dataclass(frozen=True)
class LineIndex:
    """An index in ``folder``. A hash is frequent once it occurs in ``min_documents`` documents.

    Counting stops at that threshold, so always open a folder with the same ``min_documents``. Only
    one application may write at a time. Runs superseded by compaction stay on disk for in-flight
    readers; any subfolder not listed by ``runs`` may be deleted later.
    """

    spark: SparkSession
    folder: str
    min_documents: int
    buckets: int
    fanout: int = FANOUT

    def runs(self) -> list[SortedRun]:
        """Return the runs not superseded by compaction, oldest first."""
        matches = map(
            _RUN_NAME.fullmatch, list_complete_subfolders(self.spark, self.folder)
        )
        committed_runs = [
            SortedRun(match[0], *map(int, match.groups())) for match in matches if match
        ]
        active_runs: list[SortedRun] = []
        for run in sorted(committed_runs, key=lambda run: (run.first, -run.last)):
            if not active_runs or run.first > active_runs[-1].last:
                active_runs.append(run)
        return active_runs

    def _read(self, run: SortedRun) -> DataFrame:
        """Read a run via a short-lived table, as Spark gets bucket metadata only from a catalog."""
        table = _table_name()
        self.spark.sql(
            f"CREATE TABLE {table} ({_SCHEMA}) USING parquet "
            f"CLUSTERED BY (hash) SORTED BY (hash) INTO {run.buckets} BUCKETS LOCATION {{folder}}",
            folder=qualify_path(self.spark, subfolder(self.folder, run.name)),
        )
        try:
            return self.spark.table(table).select("hash", "documents")
        finally:
            self.spark.sql(f"DROP TABLE {table}")

    def _write(
        self, counts: DataFrame, level: int, first_batch: int, last_batch: int
    ) -> None:
        name = unique_folder_name(
            f"level{level}-batches{first_batch}to{last_batch}-buckets{self.buckets}"
        )
        table = _table_name()
        path = qualify_path(self.spark, subfolder(self.folder, name))
        writer = counts.repartition(self.buckets, "hash").write.bucketBy(
            self.buckets, "hash"
        )
        writer.sortBy("hash").saveAsTable(table, "parquet", path=path)
        self.spark.sql(f"DROP TABLE {table}")

    def _merged(self, runs: list[SortedRun]) -> DataFrame:
        def merge_counts(left: DataFrame, right: DataFrame) -> DataFrame:
            joined = left.join(right.toDF("hash", "more").hint("merge"), "hash", "full")
            return joined.selectExpr(
                "hash", "zeroifnull(documents) + zeroifnull(more) AS documents"
            )

        tables = [self._read(run) for run in reversed(runs)]
        return (
            functools.reduce(merge_counts, tables)
            if tables
            else from_rows(self.spark, [], _SCHEMA)
        )

    def add(self, hashes: DataFrame) -> None:
        """Add a batch containing one ``hash`` row per distinct line of each document."""
        runs = self.runs()
        counts = hashes.groupBy("hash").agg(F.count("*").alias("documents"))
        for run in runs:
            already_frequent = self._read(run).filter(
                F.col("documents") >= self.min_documents
            )
            counts = counts.join(already_frequent.hint("merge"), "hash", "left_anti")
        batch_id = runs[-1].last + 1 if runs else 0
        self._write(counts, 0, batch_id, batch_id)
        self._compact()

    def _compact(self) -> None:
        level = 0
        while (
            len(level_runs := [run for run in self.runs() if run.level == level])
            >= self.fanout
        ):
            self._write(
                self._merged(level_runs),
                level + 1,
                level_runs[0].first,
                level_runs[-1].last,
            )
            level += 1

    def frequent(self) -> DataFrame:
        """Return every ``hash`` seen in at least ``min_documents`` documents across all batches."""
        totals = self._merged(self.runs())
        return totals.filter(F.col("documents") >= self.min_documents).select("hash")
