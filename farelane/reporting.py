"""Reports that a job writes alongside its main result.

They are stored under ``reports`` in the job's output folder, and logged by the ``farelane`` logger.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from farelane.sources.files import store, write_bytes
from farelane.workspace import subfolder

LOGGER = logging.getLogger("farelane")


def write_report_records(
    spark: SparkSession, output: str, title: str, records: Sequence[Mapping]
) -> None:
    """Write a small set of records to ``output/reports/TITLE.json`` as JSON Lines, and log them."""
    path = subfolder(output, "reports", f"{title}.json")
    lines = [json.dumps(record, default=str, ensure_ascii=False) for record in records]
    write_bytes(spark, path, "".join(f"{line}\n" for line in lines).encode())
    LOGGER.info(
        "%s: %s", title, " ".join(lines), extra={"title": title, "stored_at": path}
    )


def write_report(
    spark: SparkSession, output: str, title: str, **fields: object
) -> None:
    """Write a single-record report with ``write_report_records``."""
    write_report_records(spark, output, title, [fields])


def write_report_table(title: str, df: DataFrame, output: str) -> DataFrame:
    """Write a report that scales with the input as a table at ``output/reports/TITLE``."""
    folder = subfolder(output, "reports", title)
    stored_df = store(df, folder)
    write_report(df.sparkSession, output, title, folder=folder)
    return stored_df
