"""An index that partitions unit vectors into cells using hierarchical spherical k-means.

Each oversized cell is fitted independently, within a task, on a sample of its vectors. The number
of cells therefore scales with the table, and centroids are never collected to the driver. Each
vector is then assigned to its nearest cells, so similar vectors can match across cell boundaries.

The number of probes required depends on the count and distribution of the vectors, so it is tuned
empirically: synthetic pairs are indexed too, and the probes double until their recall is on target.
"""

from __future__ import annotations

import functools
import itertools
import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.columns import digest
from farelane.scratch import Scratch
from farelane.shipping import ship_library

_KMEANS_ITERATIONS = 15
_VECTORS_PER_TASK = 4096
# Enough pairs to estimate a recall of 0.9 or higher with a standard error below 0.01.
_RECALL_SAMPLE_PAIRS = 1024
# A cell retaining more than this fraction of its parent holds near-duplicates; do not split it.
_SPLIT_PROGRESS_THRESHOLD = 0.75
_ASSIGNMENT_TYPES = {
    "node": pa.int64(),
    "cell": pa.int64(),
    "child": pa.int64(),
    "cosine": pa.float64(),
}


def normalize_rows(vectors: pa.ChunkedArray) -> np.ndarray:
    """Stack finite, non-zero vectors of equal dimension into a matrix of L2-normalized rows."""
    matrix = vectors.combine_chunks().flatten().to_numpy().reshape(len(vectors), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def spherical_kmeans(points: np.ndarray, k: int, threshold: float) -> np.ndarray:
    """Fit up to ``k`` unit centroids, initialized from the first ``k`` points.

    A centroid is dropped if its cosine similarity to an earlier one is at least ``threshold``,
    because the two would split a cluster of near-duplicates.
    """
    centroids = points[:k]
    for _ in range(_KMEANS_ITERATIONS):
        centroids = centroids[
            ~np.triu(centroids @ centroids.T >= threshold, 1).any(axis=0)
        ]
        sums = np.eye(len(centroids))[(points @ centroids.T).argmax(axis=1)].T @ points
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _generate_probe_vectors(members_df: DataFrame, threshold: float) -> DataFrame:
    """Generate worst-case synthetic neighbours, at cosine ``threshold``, for a sample of each cell.

    Each source vector is perturbed along a direction in which its cell's vectors vary, since that
    is where the boundaries lie. The new ``node`` is the source's bitwise complement, so negative.
    """

    def perturb(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by("key")
        rng = np.random.default_rng(0)
        points = normalize_rows(sample["vector"])
        tangents = rng.normal(size=(len(points), len(points))) @ (
            points - points.mean(axis=0)
        )
        tangents += rng.normal(scale=1e-6, size=points.shape)
        tangents -= points * (tangents * points).sum(axis=1, keepdims=True)
        norms = np.linalg.norm(tangents, axis=1, keepdims=True)
        tangents = np.divide(tangents, norms, out=points.copy(), where=norms > 0)
        rotated = threshold * points + math.sqrt(1 - threshold**2) * tangents
        vectors = pa.array(list(rotated.astype(np.float32)))
        return sample.select(["cell", "node", "key"]).append_column("vector", vectors)

    is_sampled = (
        F.pmod(F.xxhash64("key", F.lit("trial")), F.col("size")) < _RECALL_SAMPLE_PAIRS
    )
    samples = members_df.filter(is_sampled).groupBy("cell")
    synthetic_df = samples.applyInArrow(
        perturb, "cell long, node long, key binary, vector array<float>"
    )
    return synthetic_df.withColumns(
        {"node": F.bitwise_not("node"), "key": digest(F.col("key"))}
    )


def _estimate_recall(synthetic_df: DataFrame, assignments_df: DataFrame) -> DataFrame:
    """Estimate ``recall`` per initial ``cell``: the fraction of synthetic pairs sharing a cell."""
    origins_df = synthetic_df.select(
        F.bitwise_not("node").alias("origin"), F.col("cell").alias("start")
    )
    endpoints_df = assignments_df.withColumn(
        "origin", F.greatest("node", F.bitwise_not("node"))
    )
    pairs = endpoints_df.join(origins_df, "origin").groupBy("start", "origin")
    hits_df = pairs.agg(
        (F.size(F.collect_set("cell")) < F.count("*")).cast("int").alias("met")
    )
    return hits_df.groupBy(F.col("start").alias("cell")).agg(
        F.avg("met").alias("recall")
    )


@dataclass(frozen=True)
class CellIndex:
    """A hierarchical k-means index and its parameters.

    Each cell is split into up to ``branches`` children of about ``cell_size`` vectors, fitted on
    about ``sample_size`` of its vectors. A vector is initially assigned to up to ``probes`` cells
    per level. For each initial cell, that number doubles until estimated recall reaches ``recall``.
    """

    cell_size: int = 256
    probes: int = 4
    branches: int = 128
    sample_size: int = 8192
    recall: float = 0.98

    def _fit(self, members_df: DataFrame, level: int, threshold: float) -> DataFrame:
        def fit_centroids(sample: pa.Table) -> pa.Table:
            target_k = math.ceil(
                self.probes * sample["size"][0].as_py() / self.cell_size
            )
            points = normalize_rows(sample.sort_by("key")["vector"])
            centroids = spherical_kmeans(
                points, min(target_k, self.branches), threshold
            )
            return pa.table(
                {"cell": sample["cell"][:1], "centroids": [centroids.tobytes()]}
            )

        is_sampled = (
            F.pmod(F.xxhash64("key", F.lit(level)), F.col("size")) < self.sample_size
        )
        sample_df = members_df.filter(
            is_sampled | (F.xxhash64("key") == F.col("least_hash"))
        )
        return sample_df.groupBy("cell").applyInArrow(
            fit_centroids, "cell long, centroids binary"
        )

    def _place(
        self, members_df: DataFrame, centroids_df: DataFrame, threshold: float
    ) -> DataFrame:
        radius = math.sqrt(2 - 2 * threshold)

        def assign_to_cells(rows: pa.Table, model: pa.Table) -> pa.Table:
            if not len(rows):
                return pa.schema(_ASSIGNMENT_TYPES).empty_table()
            points = normalize_rows(rows["vector"])
            centroids = np.frombuffer(model["centroids"][0].as_py()).reshape(
                -1, points.shape[1]
            )
            cosines = points @ centroids.T
            nearest = np.argsort(-cosines, axis=1, kind="stable")[:, : self.probes]
            top_cosines = np.take_along_axis(cosines, nearest, axis=1)
            centroid_dists = np.sqrt(np.maximum(2 - 2 * centroids @ centroids.T, 0))
            # A neighbour can belong to another cell only if the boundary is within the match radius.
            row, rank = np.nonzero(
                top_cosines[:, :1] - top_cosines
                <= radius * centroid_dists[nearest[:, :1], nearest]
            )
            columns = [
                rows["node"].take(row),
                rows["cell"].take(row),
                nearest[row, rank],
                top_cosines[row, rank],
            ]
            return pa.table(columns, schema=pa.schema(_ASSIGNMENT_TYPES))

        num_salts = F.ceil(F.col("size") / _VECTORS_PER_TASK)
        salted_df = members_df.select(
            "cell", F.pmod(F.xxhash64("key"), num_salts).alias("salt"), "node", "vector"
        )
        models_df = centroids_df.select(
            F.col("cell").alias("fitted_cell"),
            F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt"),
            "centroids",
        )
        cogrouped = salted_df.groupBy("cell", "salt").cogroup(
            models_df.groupBy("fitted_cell", "salt")
        )
        candidates_df = cogrouped.applyInArrow(
            assign_to_cells, "node long, cell long, child long, cosine double"
        )
        rank_window = Window.partitionBy("node").orderBy(
            F.desc("cosine"), "cell", "child"
        )
        ranked_df = candidates_df.withColumn("rank", F.row_number().over(rank_window))
        return ranked_df.filter(F.col("rank") <= self.probes).select(
            "node",
            F.col("cell").alias("parent"),
            F.xxhash64("cell", "child").alias("cell"),
        )

    def _divide(
        self, vectors_df: DataFrame, threshold: float, scratch: Scratch
    ) -> DataFrame:
        members_df, leaf_dfs = vectors_df, []
        for level in itertools.count():
            agg_exprs = F.count("*").alias("size"), F.min(F.xxhash64("key")).alias(
                "least_hash"
            )
            sizes_df = scratch.store(members_df.groupBy("cell").agg(*agg_exprs))
            members_df = scratch.store(members_df.join(sizes_df, "cell"))
            centroids_df = scratch.store(
                self._fit(members_df, level, threshold).join(sizes_df, "cell")
            )
            assignments_df = scratch.store(
                self._place(members_df, centroids_df, threshold)
            )
            parents_df = sizes_df.selectExpr(
                "cell AS parent", f"size * {_SPLIT_PROGRESS_THRESHOLD} AS most"
            )
            children_df = (
                assignments_df.groupBy("parent", "cell")
                .count()
                .join(parents_df, "parent")
            )
            needs_split = F.col("count").between(
                self.probes * self.cell_size * 2, F.col("most")
            )
            to_split_df = scratch.store(children_df.filter(needs_split).select("cell"))
            leaf_dfs.append(
                assignments_df.join(to_split_df, "cell", "left_anti").select(
                    "node", "cell"
                )
            )
            if to_split_df.isEmpty():
                return functools.reduce(DataFrame.union, leaf_dfs)
            members_df = (
                assignments_df.join(to_split_df, "cell")
                .drop("parent")
                .join(vectors_df.drop("cell"), "node")
            )

    def assign(
        self, vectors_df: DataFrame, threshold: float, scratch: Scratch
    ) -> DataFrame:
        """Return (``node``, ``cell``) assignments for matching vectors at cosine ``threshold``.

        ``vectors_df`` must have a non-negative ``node``, a content-derived binary ``key``, a
        ``vector`` and an initial ``cell``.
        """
        ship_library(vectors_df.sparkSession)
        # Cells of up to cell_size vectors have no more children than probes, so no pair is missed.
        counts_df = vectors_df.groupBy("cell").agg(F.count("*").alias("size"))
        sizes_df = scratch.store(counts_df.filter(F.col("size") > self.cell_size))
        synthetic_df = scratch.store(
            _generate_probe_vectors(vectors_df.join(sizes_df, "cell"), threshold)
        )
        index = self
        pending_df = vectors_df.unionByName(synthetic_df)
        completed_dfs = []
        while True:
            assignments_df = scratch.store(
                index._divide(pending_df, threshold, scratch)
            )
            recall_df = _estimate_recall(synthetic_df, assignments_df).join(
                sizes_df, "cell"
            )
            needs_more_probes = (F.col("recall") < self.recall) & (
                F.col("size") > index.probes
            )
            low_recall_df = scratch.store(
                recall_df.filter(needs_more_probes).select("cell")
            )
            input_assignments_df = assignments_df.filter(F.col("node") >= 0)
            if low_recall_df.isEmpty():
                return functools.reduce(
                    DataFrame.union, completed_dfs, input_assignments_df
                )
            index = replace(index, probes=2 * index.probes)
            pending_df = pending_df.join(low_recall_df, "cell")
            completed_dfs.append(
                input_assignments_df.join(
                    pending_df.select("node"), "node", "left_anti"
                )
            )
