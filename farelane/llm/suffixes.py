"""A sparse suffix array of a corpus, built by distributed prefix doubling.

Only suffixes starting at anchors are sorted. A window's anchor (its minimizer) is the position of
the smallest hash among its leading n-grams, so equal windows have their anchors at the same offset
and no repeat is missed. This samples about one suffix per quarter of a window's length.

A suffix's rank identifies one of its prefixes. Each round pairs it with the rank of an anchor near
that prefix's end, sorts the pairs in Spark, and reranks them; the offset between the two grows
geometrically. A suffix is finished once its prefix is unique or reaches the window length.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, map_chunks
from farelane.scratch import Scratch

# Fibonacci hashing: 2 ** 64 over the golden ratio, an odd multiplier that mixes the high bits well.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A rank's low bits hold the round number, so ranks from different rounds never collide.
_ROUND_BITS = 6
_SINGLETON = -1


@dataclass(frozen=True)
class AnchorStrategy:
    """Anchor selection for windows of ``window`` bytes."""

    window: int

    @property
    def choices(self) -> int:
        """The number of candidate anchor positions at the start of a window."""
        return max(1, self.window * 2 // 5)

    @property
    def core(self) -> int:
        """The initial prefix length: the bytes from an anchor onward shared by all its windows."""
        return self.window - self.choices + 1

    @property
    def gram(self) -> int:
        """The length of the n-grams hashed to select an anchor."""
        return min(8, max(1, self.window // 10))

    def anchor_by_start(self, body: bytes) -> np.ndarray:
        """Return the anchor position for each start offset whose candidates all fit in ``body``."""
        count = len(body) - self.gram + 1
        ngrams = np.ndarray(count, "<u8", body + bytes(8), strides=(1,)) << (
            64 - 8 * self.gram
        )
        minimizers = ((ngrams * _HASH_MULTIPLIER) >> 32 << 32) | np.arange(
            count, dtype=np.uint64
        )
        width = 1
        while width < self.choices:
            step = min(width, self.choices - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width += step
        return (minimizers & 0xFFFFFFFF).astype(np.int32)

    def suffixes(self, body: bytes) -> dict[str, np.ndarray]:
        """Return the anchors followed by a full core. ``body`` must be at least one window long.

        ``partner`` is the anchor of the last start offset whose candidates all lie within the
        core, so it depends only on the core's bytes.
        """
        anchors = self.anchor_by_start(body)
        starts = anchors[np.flatnonzero(np.diff(anchors, prepend=-1))]
        starts = starts[starts + self.core <= len(body)]
        core_size = self.core
        hashes = [
            xxhash.xxh3_64_intdigest(body[pos : pos + core_size])
            for pos in starts.tolist()
        ]
        return {
            "start": starts,
            "partner": anchors[starts + (core_size - self.choices - self.gram + 1)],
            "rank": np.array(hashes, np.uint64).view(np.int64),
        }


def _rerank(
    suffixes: DataFrame, key_columns: list[str], round_number: int, scratch: Scratch
) -> DataFrame:
    """Sort by ``key_columns``, rank each group by its first row's id, and drop singleton groups.

    The sort key includes the position, so a skewed group is spread over many tasks. Each batch
    ranks its own groups; the first and last may cross batch boundaries and are merged afterwards.
    """
    sort_columns = [*key_columns, "node", "start"]
    row_id = F.shiftleft(F.monotonically_increasing_id(), _ROUND_BITS) + round_number
    ordered = suffixes.repartitionByRange(*sort_columns).sortWithinPartitions(
        *sort_columns
    )

    def rank_batch(batch: pa.RecordBatch) -> Columns:
        keys = np.stack([batch[name].to_numpy() for name in key_columns])
        group_starts = np.flatnonzero(
            np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)]
        )
        sizes = np.diff(group_starts, append=len(batch))
        is_boundary = np.isin(group_starts, group_starts[[0, -1]])
        keep_mask = is_boundary | (sizes > 1)
        boundary_sizes = np.zeros(len(batch), np.int64)
        boundary_sizes[group_starts[is_boundary]] = sizes[is_boundary]
        columns = {name: batch[name].to_numpy() for name in batch.schema.names}
        columns |= {
            "place": columns["place"][group_starts].repeat(sizes),
            "cut_size": boundary_sizes,
        }
        row_indices = np.flatnonzero(keep_mask.repeat(sizes))
        return {name: values[row_indices] for name, values in columns.items()}

    schema = ", ".join([*map(" ".join, suffixes.dtypes), "place long", "cut_size long"])
    with Scratch(suffixes.sparkSession) as local_scratch:
        ranked = local_scratch.store(
            map_chunks(ordered.withColumn("place", row_id), rank_batch, schema)
        )
        boundary_groups = ranked.filter("cut_size > 0").select(
            *key_columns, "place", "cut_size"
        )
        merged_rank = F.when(F.sum("cut_size") > 1, F.min("place")).otherwise(
            _SINGLETON
        )
        merged_groups = boundary_groups.groupBy(key_columns).agg(
            merged_rank.alias("mended")
        )
        corrections = local_scratch.store(
            boundary_groups.join(merged_groups, key_columns).select("place", "mended")
        )
        joined = ranked.drop("cut_size", *key_columns).join(
            corrections, "place", "left"
        )
        reranked = joined.withColumn("rank", F.coalesce("mended", "place")).drop(
            "mended", "place"
        )
        return scratch.store(reranked.filter(F.col("rank") != _SINGLETON))


def rank_cores(
    texts: DataFrame, strategy: AnchorStrategy, scratch: Scratch
) -> DataFrame:
    """Return ``node``, ``start``, ``partner`` and initial ``rank`` for anchors whose core repeats.

    ``texts`` must have ``node`` and a binary ``body`` at least one window long.
    """

    def extract_suffixes(chunk: pa.RecordBatch) -> Columns:
        doc_suffixes = [strategy.suffixes(body) for body in chunk["body"].to_pylist()]
        nodes = np.repeat(
            chunk["node"].to_numpy(), [len(entry["start"]) for entry in doc_suffixes]
        )
        return {"node": nodes} | {
            name: np.concatenate([entry[name] for entry in doc_suffixes])
            for name in doc_suffixes[0]
        }

    schema = "node long, start int, partner int, rank long"
    suffixes = map_chunks(texts.select("node", "body"), extract_suffixes, schema)
    return _rerank(suffixes, ["rank"], 0, scratch)


def double_prefixes(
    cores: DataFrame, strategy: AnchorStrategy, scratch: Scratch
) -> DataFrame:
    """Return ``node``, ``start`` and ``end`` of repeated prefixes at least one window long."""
    columns = ["node", "start", "end", "partner", "rank"]
    suffixes = cores.withColumn("end", F.col("start") + strategy.core).select(columns)
    is_complete = F.col("end") - F.col("start") >= strategy.window
    active = suffixes.filter(~is_complete)
    completed = suffixes.filter(is_complete)
    for round_number in itertools.count(1):
        if active.isEmpty():
            break
        heads = active.selectExpr(
            "node", "start AS head", "partner AS start", "rank AS first"
        )
        pairs = heads.join(active.union(completed), ["node", "start"]).selectExpr(
            "node", "head AS start", "end", "partner", "first", "rank AS second"
        )
        suffixes = _rerank(
            scratch.store(pairs), ["first", "second"], round_number, scratch
        )
        active = suffixes.filter(~is_complete).select(columns)
        completed = completed.union(suffixes.filter(is_complete).select(columns))
    return completed.select("node", "start", "end")
