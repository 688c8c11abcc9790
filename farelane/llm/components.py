"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step rewires edges towards the smallest node of a neighbourhood, until every component is a
star around its smallest node. The number of steps is logarithmic in the component size.
Neighbour lists are never collected: the minimum neighbour is aggregated and then joined back.
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, map_chunks
from farelane.scratch import Scratch


def find_local_roots(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node reachable from each node in ``range(num_nodes)`` via the edges."""
    roots = np.arange(num_nodes)
    while (unmerged := roots[src] != roots[dst]).any():
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _contract_edges(edges: pa.RecordBatch) -> Columns:
    """Contract a batch of edges into stars with the same connectivity, to reduce iterations."""
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    nodes, node_indices = np.unique(endpoints, return_inverse=True)
    roots = nodes[find_local_roots(*np.split(node_indices, 2), len(nodes))]
    return {"node": nodes[roots != nodes], "other": roots[roots != nodes]}


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("other").alias("node"), F.col("node").alias("other"))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return _reverse_edges(edges).join(nodes, "node").select("other", "lowest")


def _small_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    rewired_node = F.when(F.col("other") == F.col("lowest"), F.col("node")).otherwise(
        F.col("other")
    )
    return edges.join(nodes, "node").select(rewired_node.alias("moved"), "lowest")


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each ``node`` linked to another with its ``component``, the smallest reachable node.

    ``edges`` must have two non-null columns of long node ids.
    """
    steps = itertools.cycle([_large_star, _small_star])
    while True:
        edges = scratch.store(
            map_chunks(edges, _contract_edges, "node long, other long").distinct()
        )
        neighbours = edges.union(_reverse_edges(edges)).groupBy("node")
        min_node = F.least(F.min("other"), F.col("node")).alias("lowest")
        nodes = scratch.store(neighbours.agg(min_node, F.count("*").alias("degree")))
        if nodes.filter("lowest < node AND degree > 1").isEmpty():
            return nodes.select("node", F.col("lowest").alias("component"))
        edges = next(steps)(edges, nodes)
