"""Tests comparing duplicate-key detection with exact key counts."""

import random
from collections import Counter

import numpy as np

from farelane.llm.recurring import _pack_buckets, find_duplicate_key_records
from farelane.sources.literal import from_rows

RECORD_DTYPE = np.dtype([("key", "<i8"), ("number", "<i4")])


def test_returns_only_records_with_duplicate_keys(spark):
    rng = random.Random(21)
    keys = [
        *(rng.randrange(-2_000, 2_000) for _ in range(2_000)),
        *[7] * 1_000,
        -(2**63),
    ]
    rows = [(key, number) for number, key in enumerate(keys)]
    df = from_rows(spark, rows, "key long, number int").repartition(5)

    def to_records(batch):
        return np.rec.fromarrays(
            [column.to_numpy() for column in batch.columns], RECORD_DTYPE
        )

    actual = find_duplicate_key_records(
        df, to_records, RECORD_DTYPE, "key", len(rows)
    ).collect()
    counts = Counter(keys)
    assert sorted(map(tuple, actual)) == sorted(
        row for row in rows if counts[row[0]] > 1
    )


def test_hot_key_is_distributed_across_all_buckets():
    packed_buckets = _pack_buckets(np.zeros(12_802, RECORD_DTYPE), "key", 128)
    bucket_sizes = dict(
        zip(packed_buckets["bucket"], map(len, packed_buckets["records"]))
    )
    assert bucket_sizes.pop(0) == 2 * RECORD_DTYPE.itemsize
    assert set(bucket_sizes.values()) == {100 * RECORD_DTYPE.itemsize}
