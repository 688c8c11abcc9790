"""Exact Jaccard set-similarity self-join using recursive Voronoi partitioning.

Pivots are sampled from a region, and each set is assigned to its home cell, that of its nearest
pivot. By the triangle inequality, a neighbour within ``radius`` can belong to another cell only if
that cell's pivot is at most ``2 * radius`` farther away, so the set is replicated to those cells.
Each cell is further split into rings around its pivot, with a replication window of ``radius`` at
each ring's inner edge. The rings become the next level's regions and are split recursively as long
as that reduces the number of comparisons.

Sets are only replicated to lower-numbered cells and inner rings, and each replication sets a bit in
the ``guest`` bitmask. A pair within the radius therefore has disjoint bitmasks in exactly one leaf
region, which prevents duplicate pairs.
"""

from __future__ import annotations

import functools
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import let
from farelane.llm.tiles import compare_in_tiles, intersection_sizes
from farelane.scratch import Scratch

PIVOTS_PER_REGION = 16
SETS_PER_BLOCK = 512
SHINGLES_PER_BLOCK = 500_000

# Each level uses two bits of the guest bitmask, which is a long.
_MAX_LEVELS = 31
# Cell 0 belongs to a virtual pivot at this distance from every set. It collects outliers that are
# far from all real pivots and would otherwise be replicated to all of their cells.
_OUTER_RING_THRESHOLD = 0.5
# Split a region only if at most this fraction of its comparisons remains.
_SPLIT_PROGRESS_THRESHOLD = 0.8
# Widens the replication windows so that rounding errors can add a replica but never drop one.
_EPSILON = 1e-9


def _distance(first: Column, second: Column) -> Column:
    total_size = F.size(first) + F.size(second)
    return let(
        F.size(F.array_intersect(first, second)),
        lambda overlap: 1 - overlap / (total_size - overlap),
    )


def _select_pivots(members: DataFrame, level: int, radius: float) -> DataFrame:
    """Sample pivots for each region.

    Skip candidates so close to an earlier pivot that the replication window would cover their cell.
    """
    bucket = F.pmod(F.xxhash64("node", F.lit(level)), F.lit(PIVOTS_PER_REGION))
    candidates = members.groupBy("region", bucket).agg(
        F.min_by("shingles", F.xxhash64(F.lit(level), "node")).alias("pivot")
    )

    def append_if_distant(selected: Column, pivot: Column) -> Column:
        is_distant = F.forall(
            selected, lambda other: _distance(pivot, other) > 3 * radius
        )
        return F.when(is_distant, F.array_append(selected, pivot)).otherwise(selected)

    empty_array = F.array().cast("array<array<bigint>>")
    pivots = F.aggregate(F.collect_list("pivot"), empty_array, append_if_distant)
    return candidates.groupBy("region").agg(pivots.alias("pivots"))


def _assign_cells(distances: Column, radius: float) -> Column:
    """Return the ``cell``, ``ring`` and guest ``bits`` of each copy of a set, given its pivot distances."""
    min_distance = F.array_min(distances)
    home_cell = F.array_position(distances, min_distance) - 1
    ring_width = max(2 * radius, 0.01)

    def assign_rings(cell: Column) -> Column:
        home_ring = F.floor(distances[cell] / ring_width)
        min_ring = F.greatest(
            F.floor((distances[cell] - radius - _EPSILON) / ring_width), F.lit(0)
        )

        def build_assignment(ring: Column) -> Column:
            bits = (cell != home_cell).cast("long") + 2 * (ring != home_ring).cast(
                "long"
            )
            return F.struct(cell.alias("cell"), ring.alias("ring"), bits.alias("bits"))

        return F.transform(F.sequence(min_ring, home_ring), build_assignment)

    max_distance = min_distance + 2 * radius + _EPSILON
    cells = F.filter(
        F.sequence(F.lit(0), home_cell), lambda cell: distances[cell] <= max_distance
    )
    return F.flatten(F.transform(cells, assign_rings))


def _divide(
    members: DataFrame, level: int, radius: float, scratch: Scratch
) -> DataFrame:
    """Assign members to the next level's regions, recording the current region as ``parent``."""
    pivot_distances = F.transform(
        "pivots", lambda pivot: _distance(F.col("shingles"), pivot)
    )
    assignments = let(
        F.array_prepend(pivot_distances, _OUTER_RING_THRESHOLD),
        lambda distances: _assign_cells(distances, radius),
    )
    pivots = scratch.store(_select_pivots(members, level, radius))
    assigned = members.join(pivots, "region").select(
        "region", "node", "guest", F.inline(assignments)
    )
    return assigned.select(
        F.col("region").alias("parent"),
        F.concat_ws("/", "region", "cell", "ring").alias("region"),
        "node",
        F.col("guest").bitwiseOR(F.shiftleft("bits", 2 * level)).alias("guest"),
        (F.col("bits") == 0).alias("at_home"),
    )


def voronoi_regions(
    sets: DataFrame, radius: float, leaf_size: int, scratch: Scratch
) -> DataFrame:
    """Recursively partition ``sets`` and return ``region``, ``node`` and ``guest`` for each copy.

    Splitting stops when a region has at most ``leaf_size`` sets or would save too few comparisons.
    """
    columns = ["region", "node", "guest"]
    pending = sets.select("region", "node", F.lit(0).cast("long").alias("guest"))
    members = sets.withColumn("guest", F.lit(0).cast("long"))
    leaves = []
    for level in range(_MAX_LEVELS):
        assigned = scratch.store(_divide(members, level, radius, scratch))
        region_stats = assigned.groupBy("parent", "region").agg(
            F.count("*").alias("size"),
            F.count_if("at_home").alias("residents"),
            F.bit_and("guest").alias("common_bits"),
        )
        needs_comparison = (F.col("common_bits") == 0) & (F.col("size") > 1)
        split_cost = F.sum(F.when(needs_comparison, F.pow("size", 2)).otherwise(0))
        should_split = split_cost <= _SPLIT_PROGRESS_THRESHOLD * F.pow(
            F.sum("residents"), 2
        )
        children = F.collect_list(F.when(needs_comparison, F.struct("region", "size")))
        parents = region_stats.groupBy("parent").agg(
            should_split.alias("pays"), children.alias("new")
        )
        split_parents = scratch.store(parents.filter("pays"))
        leaves.append(
            pending.join(split_parents, F.col("region") == F.col("parent"), "left_anti")
        )
        sizes = split_parents.select(F.inline("new"))
        large = sizes.filter(f"size > {leaf_size}")
        small = sizes.filter(f"size <= {leaf_size}")
        leaves.append(assigned.join(small, "region").select(columns))
        if large.isEmpty():
            break
        pending = scratch.store(assigned.join(large, "region").select(columns))
        members = pending.join(sets.drop("region"), "node")
    else:
        leaves.append(pending)
    return scratch.store(functools.reduce(DataFrame.unionByName, leaves))


def join_sets(
    sets: DataFrame, threshold: Fraction, leaf_size: int, scratch: Scratch
) -> DataFrame:
    """Find all similar pairs within each ``region``, in the output format of ``compare_in_tiles``.

    ``sets`` must have the columns ``region``, ``node``, ``copies`` and ``shingles``.
    """

    def compute_match_mask(left: pa.Table, right: pa.Table) -> np.ndarray:
        overlaps = intersection_sizes(left["shingles"], right["shingles"])
        sizes = [
            pc.list_value_length(side["shingles"]).to_numpy() for side in (left, right)
        ]
        union_sizes = np.add.outer(*sizes) - overlaps
        owns_pair = (
            np.bitwise_and.outer(left["guest"].to_numpy(), right["guest"].to_numpy())
            == 0
        )
        return owns_pair & (
            overlaps * threshold.denominator >= union_sizes * threshold.numerator
        )

    assigned = voronoi_regions(sets, float(1 - threshold), leaf_size, scratch)
    members = assigned.join(
        sets.drop("region").withColumn("size", F.size("shingles")), "node"
    )
    required_blocks = F.greatest(
        F.count("*") / SETS_PER_BLOCK, F.sum("size") / SHINGLES_PER_BLOCK
    )
    block_counts = members.groupBy("region").agg(
        F.least(F.ceil(required_blocks), F.count("*")).alias("blocks")
    )
    grouped = members.join(scratch.store(block_counts), "region").withColumnRenamed(
        "region", "group"
    )
    return compare_in_tiles(grouped.drop("size"), compute_match_mask)
