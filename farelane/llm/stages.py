"""Pipeline stages that turn documents into token ids for training.

Each stage takes a session, the previous stage's output, and the directory of the other tables.
All but the last preserve their input columns.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.llm.columns import temp_column_name
from farelane.llm.decontamination import drop_contaminated
from farelane.llm.jaccard_join import drop_near_duplicates
from farelane.llm.language import drop_rejected, fit_languages
from farelane.llm.line_dedup import drop_frequent_lines
from farelane.llm.queries import read_corpus_table, tokenizer_file
from farelane.llm.tokenization import encode
from farelane.sources.files import PARQUET
from farelane.workspace import application_folder, unique_folder_name, subfolder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents matching no corpus language, including those with null text or no letters."""
    return drop_rejected(docs, fit_languages(docs))


def strip_shared_lines(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove lines shared by ten or more documents and recompute ``n_chars``.

    Every document is retained, even if all its lines are removed.
    """
    temp_names = {name: temp_column_name() for name in ("n_lines", "n_dropped")}
    cleaned = drop_frequent_lines(docs.withColumnsRenamed(temp_names)).drop(*temp_names)
    restored = cleaned.withColumnsRenamed(
        {alias: name for name, alias in temp_names.items()}
    )
    return restored.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate at 80% Jaccard similarity of five-word shingles, keeping the smallest id."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop the documents that contain ten consecutive words of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return each document's token ``ids``, token count, and whether its text round-trips."""
    return encode(docs, tokenizer_file(), and_decode=True).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trips"),
    )


def run_stages(
    spark: SparkSession,
    data_dir: str,
    stages: Sequence[tuple[str, Stage]],
    output_dir: str | None = None,
) -> DataFrame:
    """Run the stages on ``documents``, writing each result to a new ``output_dir/NAME``."""
    output_dir = output_dir or subfolder(
        application_folder(spark), unique_folder_name("corpus")
    )
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in stages:
        result = stage(spark, docs, data_dir)
        PARQUET.write(result, subfolder(output_dir, name))
        docs = PARQUET.read(spark, subfolder(output_dir, name), result.schema)
    return docs
