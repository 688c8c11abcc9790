"""Pairwise comparison of group members using fixed-size matrix tiles.

Each group is hash-partitioned into blocks, and each pair of blocks is an independent tile, so no
task holds more than two blocks regardless of group size. A tile emits one row per member, with its
link count and a node it is connected to; individual links are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.components import find_local_roots
from farelane.shipping import ship_library

_COLUMNS_PER_PRODUCT = 4096

# Takes two blocks of members and returns the boolean adjacency matrix between their rows.
LinkPredicate = Callable[[pa.Table, pa.Table], np.ndarray]


def compare_in_tiles(members: DataFrame, link_predicate: LinkPredicate) -> DataFrame:
    """Return ``node``, ``n_links`` and ``root`` for each linked member, once per tile.

    ``members`` must have ``group``, ``blocks`` (the group's block count), ``node``, ``copies``
    (the number of rows a node represents), and any columns ``link_predicate`` reads. A link counts
    once per copy of the other node.
    """

    def compare_tile(tile_key: tuple, rows: pa.Table) -> pa.Table:
        _, low, high = tile_key
        left, right = (
            rows.filter(pc.equal(rows["block"], block)) for block in (low, high)
        )
        adjacency = np.zeros((len(left), len(right)), bool)
        if adjacency.size:
            adjacency = link_predicate(left, right)
        src, dst = np.nonzero(np.triu(adjacency, 1) if low == high else adjacency)
        if low != high:
            rows, dst = pa.concat_tables([left, right]), dst + len(left)
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        n_links = np.zeros(len(nodes), np.int64)
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        roots = nodes[find_local_roots(src, dst, len(nodes))]
        return pa.table({"node": nodes, "n_links": n_links, "root": roots}).filter(
            n_links > 0
        )

    ship_library(members.sparkSession)
    with_block = members.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.col("blocks"))
    )
    paired = with_block.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = (
        paired.withColumns(tile_columns)
        .drop("blocks", "partner")
        .groupBy("group", "low", "high")
    )
    return tiles.applyInArrow(compare_tile, "node long, n_links long, root long")


def intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return pairwise intersection sizes of the duplicate-free lists in ``left`` and ``right``."""
    sides = [column.combine_chunks() for column in (left, right)]
    values = [side.flatten().to_numpy() for side in sides]
    _, value_ids = np.unique(np.concatenate(values), return_inverse=True)
    value_ids = np.split(value_ids, [len(values[0])])
    left_counts, right_counts = (
        np.bincount(ids, minlength=sum(map(len, values))) for ids in value_ids
    )
    is_shared = (left_counts > 0) & (right_counts > 0)
    column_indices = np.cumsum(is_shared) - 1

    def iter_indicator_matrices(side: pa.ListArray, ids: np.ndarray):
        rows = np.repeat(np.arange(len(side)), side.value_lengths().to_numpy())[
            is_shared[ids]
        ]
        chunk_ids, offsets = np.divmod(
            column_indices[ids[is_shared[ids]]], _COLUMNS_PER_PRODUCT
        )
        for chunk_id in range(chunk_ids.max(initial=-1) + 1):
            matrix = np.zeros((len(side), offsets.max() + 1), np.float32)
            matrix[rows[chunk_ids == chunk_id], offsets[chunk_ids == chunk_id]] = 1
            yield matrix

    counts = np.zeros((len(left), len(right)), np.int64)
    for left_matrix, right_matrix in zip(
        *map(iter_indicator_matrices, sides, value_ids), strict=True
    ):
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts
