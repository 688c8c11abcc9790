"""Find near-duplicate vectors by blockwise cosine similarity within spherical k-means cells."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.cells import CellIndex, normalize_rows
from farelane.llm.columns import digest, join_derived_columns
from farelane.llm.copies import build_distinct_nodes, build_duplicate_clusters
from farelane.llm.tiles import compare_in_tiles, intersection_sizes
from farelane.scratch import Scratch

COSINE_THRESHOLD = 0.93
VECTORS_PER_BLOCK = 1024


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    return is_finite & F.exists(vector, lambda value: value != 0)


def _dedup_key(group: Column, vector: Column) -> Column:
    return digest(F.to_json(F.struct(group.alias("group"), vector.alias("vector"))))


def deduplicate_embeddings(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    within: str | None = None,
    threshold: float = COSINE_THRESHOLD,
    index: CellIndex = CellIndex(),
) -> DataFrame:
    """Link vectors that share a cell and have a cosine similarity of at least ``threshold``.

    Similarity is computed in double precision. If ``within`` is set, only rows with equal values in
    that column are compared. Adds ``n_links``, the number of other directly linked rows;
    ``component_id``, the smallest id in the connected component; and ``kept``, true for the row
    with that id. There are no false positives, but pairs that share no cell are missed; each
    group's index is widened until it reaches ``index.recall`` on test pairs right at the threshold.

    A row is never linked if its ``within`` value is null, or if its vector is null, empty, all
    zeros, or contains a null, infinity or NaN. Vectors of different lengths are never linked.
    Duplicate rows link to each other and are kept or dropped together. A row with a null id is kept
    only if every id in its component is null.
    """

    def are_linked(left: pa.Table, right: pa.Table) -> np.ndarray:
        is_similar = (
            normalize_rows(left["vector"]) @ normalize_rows(right["vector"]).T
            >= threshold
        )
        # Count a pair that shares several cells only in the first of them.
        return is_similar & (intersection_sizes(left["earlier"], right["earlier"]) == 0)

    group = F.col(within) if within else F.lit(0)
    vectors = embeddings.select(
        F.col(id_column).alias("id"),
        group.alias("label"),
        F.col(vector_column).alias("vector"),
    )
    valid_vectors = vectors.filter(
        F.col("label").isNotNull() & _is_valid_vector(F.col("vector"))
    )
    with Scratch(embeddings.sparkSession) as scratch:
        nodes = build_distinct_nodes(
            valid_vectors, _dedup_key(F.col("label"), F.col("vector")), scratch
        )
        root_assignments = nodes.select(
            "node", "key", "vector", F.xxhash64("label", F.size("vector")).alias("cell")
        )
        assignments = scratch.store(index.assign(root_assignments, threshold, scratch))
        block_counts = assignments.groupBy(F.col("cell").alias("group")).agg(
            F.ceil(F.count("*") / VECTORS_PER_BLOCK).alias("blocks")
        )
        node_cells = assignments.groupBy("node").agg(
            F.sort_array(F.collect_list("cell")).alias("cells")
        )
        exploded = nodes.join(node_cells, "node").select(
            "*", F.posexplode("cells").alias("place", "group")
        )
        earlier_cells = F.slice("cells", 1, F.col("place")).alias("earlier")
        members = exploded.select("group", "node", "copies", "vector", earlier_cells)
        comparisons = compare_in_tiles(
            members.join(scratch.store(block_counts), "group"), are_linked
        )
        clusters = build_duplicate_clusters(nodes, comparisons, scratch)

    def derive_columns(cluster: Column) -> dict[str, Column]:
        component_id = F.coalesce(cluster["component_id"], F.col(id_column))
        return {
            "n_links": F.zeroifnull(cluster["n_links"]),
            "component_id": component_id,
            "kept": F.col(id_column).eqNullSafe(component_id),
        }

    return join_derived_columns(
        embeddings, _dedup_key(group, F.col(vector_column)), clusters, derive_columns
    )
