"""Write a globally sorted table to a few files, without sorting a whole file in one task."""

from __future__ import annotations

import functools
import math
import re

from pyspark.sql import DataFrame

from farelane.operators.ranges import Order, sort_orders
from farelane.scratch import Scratch
from farelane.session import overridden
from farelane.sources.files import PARQUET, FileFormat
from farelane.workspace import subfolder

ROWS_PER_SORT = 1_000_000

_RANGE_FORMAT = PARQUET.with_options(
    **{"maxRecordsPerFile": 0, "parquet.block.size": 16 << 20}
)
# Prevent a union of single-partition DataFrames from collapsing into one partition.
_KEEP_PARTITIONS_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


def write_sorted(
    df: DataFrame, order: Order, folder: str, form: FileFormat, files: int
) -> None:
    """Overwrite a folder with at most ``files`` files, sorted by ``order`` when read in name order.

    Each task sorts a range partition of up to about ``ROWS_PER_SORT`` rows. If there are more
    ranges than files, they are staged first and consecutive ranges are concatenated into each file.
    """
    spark = df.sparkSession
    sort_exprs = sort_orders(order)
    num_ranges = files * max(math.ceil(df.count() / (files * ROWS_PER_SORT)), 1)
    sorted_df = df.repartitionByRange(num_ranges, *sort_exprs).sortWithinPartitions(
        sort_exprs
    )
    with Scratch(spark) as scratch, overridden(spark, _KEEP_PARTITIONS_SETTINGS):
        if num_ranges > files:
            sorted_df = _coalesce_in_order(sorted_df, files, scratch.new_folder())
        form.with_options(maxRecordsPerFile=0).write(sorted_df, folder, "overwrite")


def _coalesce_in_order(df: DataFrame, num_partitions: int, folder: str) -> DataFrame:
    """Coalesce ``df`` while preserving row order, by staging one file per input partition.

    Each file is read separately because a multi-file scan orders the files by size.
    """
    spark = df.sparkSession
    _RANGE_FORMAT.write(df, folder)
    paths = _RANGE_FORMAT.read(spark, folder, df.schema).inputFiles()
    file_names = [path.rpartition("/")[2] for path in paths]
    file_names.sort(key=lambda name: int(re.match(r"part-(\d+)", name)[1]))
    groups = [[] for _ in range(num_partitions)]
    for index, name in enumerate(file_names):
        range_df = _RANGE_FORMAT.read(spark, subfolder(folder, name), df.schema)
        groups[index * num_partitions // len(file_names)].append(range_df)
    coalesced = (
        functools.reduce(DataFrame.union, group).coalesce(1)
        for group in groups
        if group
    )
    return functools.reduce(DataFrame.union, coalesced)
