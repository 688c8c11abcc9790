"""Training corpus pipeline: the ordered stages that turn raw documents into token IDs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from farelane.llm import stages

STAGES = [
    ("language_id", stages.keep_known_languages),
    ("line_dedup", stages.strip_shared_lines),
    ("jaccard_join", stages.keep_one_per_group),
    ("decontamination", stages.drop_benchmark_leaks),
    ("bpe", stages.tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` in ``sf_dir``, writing each result under ``output``."""
    return stages.run_stages(spark, sf_dir, STAGES, output)
