"""Find records with duplicate keys in a very large dataset where most keys are unique.

Per-row overhead would far exceed a record's few bytes. Records are therefore shuffled as packed
binary blocks, one per input batch and hash bucket, and only the duplicates are unpacked into rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from farelane.llm.batches import Columns, map_chunks
from farelane.operators.sizing import get_shuffle_partitions

RECORDS_PER_BUCKET = 250_000


def _pack_buckets(records: np.ndarray, key: str, num_buckets: int) -> Columns:
    """Pack records into one binary block per hash bucket.

    Two occurrences are enough to identify a duplicate key. Further occurrences need no comparison
    and are spread evenly across negative bucket IDs, so that hot keys don't cause skew.
    """
    keys = pd.Series(records[key])
    duplicate_keys = keys[keys.duplicated()]
    overflow_indices = duplicate_keys.index[duplicate_keys.duplicated()].to_numpy()
    bucket_ids = records[key] % num_buckets
    bucket_ids[overflow_indices] = (
        -1
        - (
            bucket_ids[overflow_indices]
            + np.arange(len(overflow_indices))
            + bucket_ids.sum()
        )
        % num_buckets
    )
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(-num_buckets)), kind="stable"
    )
    offsets = np.flatnonzero(np.diff(bucket_ids[order], prepend=num_buckets))
    blocks = np.split(records.take(order), offsets[1:])
    return {
        "bucket": bucket_ids[order[offsets]],
        "records": [block.tobytes() for block in blocks],
    }


def find_duplicate_key_records(
    df: DataFrame,
    build_records: Callable[[pa.RecordBatch], np.ndarray],
    record_dtype: np.dtype,
    key: str,
    estimated_count: int,
) -> DataFrame:
    """Return a row for each record whose ``key`` field, a 64-bit hash, occurs more than once.

    ``build_records`` returns one or more records of type ``record_dtype`` for a batch of ``df``.
    ``estimated_count`` is the expected total number of records and only affects partitioning.
    """
    num_buckets = max(
        4 * get_shuffle_partitions(df), estimated_count // RECORDS_PER_BUCKET
    )
    schema = pa.schema(
        {name: pa.from_numpy_dtype(record_dtype[name]) for name in record_dtype.names}
    )

    def pack_batch(batch: pa.RecordBatch) -> Columns:
        return _pack_buckets(build_records(batch), key, num_buckets)

    def select_duplicates(bucket_key: tuple, blocks: pa.Table) -> pa.Table:
        records = np.frombuffer(b"".join(blocks["records"].to_pylist()), record_dtype)
        if bucket_key[0].as_py() >= 0:
            records = records[pd.Series(records[key]).duplicated(keep=False).to_numpy()]
        return pa.table(
            {name: records[name].copy() for name in record_dtype.names}, schema
        )

    blocks = map_chunks(df, pack_batch, "bucket long, records binary")
    return blocks.groupBy("bucket").applyInArrow(
        select_duplicates, from_arrow_schema(schema)
    )
