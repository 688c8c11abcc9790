"""File formats (Parquet, ORC, JSON, delimited and plain text) and file system helpers."""

from __future__ import annotations

import contextlib
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from farelane.workspace import subfolder

Schema = StructType | str

# Files that may contain multiline fields can't be split across tasks, so keep them small.
ROWS_PER_FILE = 250_000

_SUCCESS_MARKER = "_SUCCESS"
_MARK_SUCCESS_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


@dataclass(frozen=True)
class FileFormat:
    """A Spark file format with the options that its reader and writer must share."""

    name: str
    options: Mapping[str, object] = field(default_factory=dict)

    def with_options(self, **options: object) -> FileFormat:
        """Return a copy of this format with the given Spark options added or overridden."""
        return FileFormat(self.name, {**self.options, **options})

    def read(
        self, spark: SparkSession, folder: str, schema: Schema | None = None
    ) -> DataFrame:
        """Read a folder, inferring the schema from the files if ``schema`` is omitted."""
        return spark.read.load(folder, self.name, schema, **self.options)

    def read_stream(
        self, spark: SparkSession, folder: str, schema: Schema, files_per_batch: int
    ) -> DataFrame:
        """Read a folder as a streaming file source."""
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        return reader.load(folder, self.name, schema, **self.options)

    def write(self, df: DataFrame, folder: str, mode: str = "error") -> None:
        """Write ``df`` to a folder. Fails by default if the folder exists."""
        df.write.option(_MARK_SUCCESS_SETTING, True).save(
            folder, self.name, mode, **self.options
        )


PARQUET = FileFormat("parquet")
ORC = FileFormat("orc")
JSON_LINES = FileFormat("json")
TEXT_LINES = FileFormat("text", {"lineSep": "\n"})

# Preserves delimiters, quotes, surrounding whitespace and newlines in free-text fields.
# Fields map to the schema by position; empty or malformed values are read as null. For files
# known to have one row per line, ``multiLine=False`` lets Spark split a large file across tasks.
CSV_WITH_HEADER = FileFormat(
    "csv",
    {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "lineSep": "\n",
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": ROWS_PER_FILE,
    },
)
CSV = CSV_WITH_HEADER.with_options(header=False)
TSV_WITH_HEADER = CSV_WITH_HEADER.with_options(sep="\t")
TSV = CSV.with_options(sep="\t")

FORMATS_BY_NAME = {
    "csv": CSV_WITH_HEADER,
    "tsv": TSV,
    "tsv_bzip2": TSV.with_options(compression="bzip2"),
    "json": JSON_LINES,
    "parquet": PARQUET,
    "orc": ORC,
    "text": TEXT_LINES,
}


def store(df: DataFrame, folder: str, file_format: FileFormat = PARQUET) -> DataFrame:
    """Overwrite a folder with ``df`` and read it back."""
    file_format.write(df, folder, "overwrite")
    return file_format.read(df.sparkSession, folder, df.schema)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def count_part_files(spark: SparkSession, folder: str) -> int:
    """Count the part files that Spark has written to a folder."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, subfolder(folder, "part-*"))
    return len(fs.globStatus(hadoop_path))


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has the ``_SUCCESS`` marker of a completed write."""
    return bool(_glob_paths(spark, subfolder(folder, _SUCCESS_MARKER)))


def list_complete_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of the subfolders of ``folder`` that have a ``_SUCCESS`` marker."""
    markers = _glob_paths(spark, subfolder(folder, "*", _SUCCESS_MARKER))
    return [marker.getParent().getName() for marker in markers]


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its URI scheme."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a small file."""
    fs, hadoop_path = get_hadoop_fs_and_path(spark, path)
    with contextlib.closing(fs.create(hadoop_path, True)) as stream:
        stream.write(content)


def _glob_paths(spark: SparkSession, pattern: str) -> list:
    fs, hadoop_path = get_hadoop_fs_and_path(spark, pattern)
    return [status.getPath() for status in fs.globStatus(hadoop_path) or ()]


def get_hadoop_fs_and_path(spark: SparkSession, path: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for any URI scheme; PySpark has no such API."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
