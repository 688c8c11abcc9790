"""Apply Python functions to Arrow batches in chunks to limit worker memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from farelane.shipping import ship_library

MAX_CHUNK_BYTES = 2 << 20

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)
# Maps each output column name to its values, as a list, NumPy array or Arrow array.
Columns = dict[str, object]


def iter_chunks(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield the rows in order, in chunks of at most ``MAX_CHUNK_BYTES`` or a single row."""
    for batch in batches:
        if len(batch) > 1 and batch.nbytes > MAX_CHUNK_BYTES:
            midpoint = len(batch) // 2
            yield from iter_chunks([batch.slice(0, midpoint), batch.slice(midpoint)])
        elif len(batch):
            yield batch


def map_chunks(
    df: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each Arrow chunk of ``df`` and return the resulting rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pydict(func(chunk), arrow_schema)

    ship_library(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def make_struct_udf(
    spark: SparkSession, func: Callable[[pa.Array], Columns], schema: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that returns a struct whose fields ``func`` computes for each chunk."""
    result_type = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(batches):
            yield pa.RecordBatch.from_pydict(
                func(chunk), arrow_schema
            ).to_struct_array()

    ship_library(spark)
    return F.arrow_udf(process_batches, result_type)


def list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays."""
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(arrays))
