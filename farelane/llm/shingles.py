"""Word shingle sets and a candidate filter for Jaccard similarity with no false negatives.

Unrelated texts share no shingles, so they are all at Jaccard distance 1 from any pivot, and no
pivot can separate them. The filter therefore first partitions the corpus into components that no
similar pair crosses, and drops the singletons.

It relies on the pigeonhole principle. Similar sets differ in at most ``h`` shingles. If the
shingles are hash-partitioned into more than ``h`` parts, the sets are equal in all but ``h`` of the
parts, and so also in one of the ``h + 1`` parts that are rarest in the corpus.
"""

from __future__ import annotations

import functools
import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.llm.hashing import mix
from farelane.llm.recurring import find_duplicate_key_records
from farelane.scratch import Scratch

_BYTES_PER_WORD = 6
_PART_DTYPE = np.dtype([("signature", "<i8"), ("node", "<i8"), ("spare", "<i4")])


def shingle_set(text: bytes, shingle_size: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct ``shingle_size``-word shingles.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer words
    produces one shingle, and a text without words produces none.
    """
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, text.lower().split()), np.uint64)
    shingles = hashes
    for offset in range(1, min(shingle_size, len(hashes))):
        shingles = mix(shingles[:-1]) + hashes[offset:]
    ordered = np.sort(shingles.view(np.int64))
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the ``shingle_set`` of each text."""
    return [
        shingle_set(text, shingle_size) for text in texts.cast(pa.binary()).to_pylist()
    ]


@functools.lru_cache(maxsize=8192)
def _partition_schemes(size: int, threshold: Fraction) -> tuple[tuple[int, int], ...]:
    """Return a set's partition schemes as (number of parts, number of skippable parts) pairs.

    The part count is a step function of set size. A pair matches under its smaller set's scheme,
    so each set is also partitioned with the schemes of its smallest possible matches.
    """
    diff_ratio = (1 - threshold) / threshold
    min_diff = math.floor(math.ceil(size * threshold) * diff_ratio)
    max_diff = math.floor(size * diff_ratio)
    schemes, differences = [], 0
    while True:
        if differences >= min_diff:
            num_parts = differences + 1 + math.ceil(differences / 4)
            schemes.append((num_parts, num_parts - min(max_diff, differences) - 1))
        if differences >= max_diff:
            return tuple(schemes)
        differences += differences // 2 + 1


def _signatures(shingles: np.ndarray, num_parts: int) -> np.ndarray:
    """Hash the contents of each part, seeded with the part index and the part count."""
    sums = mix(np.arange(num_parts, dtype=np.uint64) + np.uint64(num_parts << 32)).view(
        np.int64
    )
    np.add.at(sums, shingles % num_parts, shingles)
    return sums


def _estimate_part_count(texts: DataFrame, threshold: Fraction) -> int:
    """Estimate the total number of parts: two per allowed difference, plus one per text."""
    count, total_bytes = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    return count + math.ceil(
        2 * (total_bytes or 0) / _BYTES_PER_WORD * (1 - threshold) / threshold
    )


def find_candidate_components(
    texts: DataFrame, shingle_size: int, threshold: Fraction, scratch: Scratch
) -> DataFrame:
    """Return ``node`` and ``component`` for the (``node``, ``text``) rows that may have a match.

    Two texts whose similarity reaches ``threshold`` are always in the same component.
    """

    def compute_signatures(chunk: pa.RecordBatch) -> np.ndarray:
        sets = shingle_sets(chunk["text"], shingle_size)
        partitioned = [
            (node, num_skippable, _signatures(shingles, num_parts))
            for node, shingles in zip(chunk["node"].to_pylist(), sets, strict=True)
            for num_parts, num_skippable in _partition_schemes(len(shingles), threshold)
        ]
        nodes, skip_counts, signatures = zip(*partitioned, strict=True)
        counts = list(map(len, signatures))
        fields = (
            np.concatenate(signatures),
            np.repeat(nodes, counts),
            np.repeat(skip_counts, counts),
        )
        return np.rec.fromarrays(fields, _PART_DTYPE).view(np.ndarray)

    texts, estimated_parts = texts.select("node", "text"), _estimate_part_count(
        texts, threshold
    )
    parts = scratch.store(
        find_duplicate_key_records(
            texts, compute_signatures, _PART_DTYPE, "signature", estimated_parts
        )
    )
    signature_stats = parts.groupBy("signature").agg(
        F.count("*").alias("sets"), F.min("node").alias("hub")
    )
    stored_stats = scratch.store(signature_stats)
    frequency_window = Window.partitionBy("node", "spare").orderBy(
        F.desc("sets"), "signature"
    )
    ranked = parts.join(stored_stats, "signature").withColumn(
        "place", F.rank().over(frequency_window)
    )
    return connected_components(
        ranked.filter("place > spare").select("node", "hub"), scratch
    )
