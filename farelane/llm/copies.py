"""Collapse exact duplicates into one node so that each distinct content is compared only once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.components import connected_components
from farelane.scratch import Scratch, keep


def build_distinct_nodes(df: DataFrame, key: Column, scratch: Scratch) -> DataFrame:
    """Deduplicate by content and materialize with ``key``, ``copies``, ``first_id`` and ``node``.

    The content is every column of ``df`` except ``id``. Duplicates are aggregated before the
    shuffle, so even a value that makes up a third of the table shuffles only one row per task.
    """
    grouped = df.groupBy(
        key.alias("key"), *(name for name in df.columns if name != "id")
    )
    deduplicated = grouped.agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id")
    )
    return scratch.store(
        deduplicated.withColumn("node", F.monotonically_increasing_id())
    )


def build_duplicate_clusters(
    nodes: DataFrame, comparisons: DataFrame, scratch: Scratch
) -> DataFrame:
    """Aggregate ``compare_in_tiles`` output into a materialized table, one row per node ``key``.

    ``n_links`` counts linked rows, including the node's other exact duplicates. ``component_id`` is
    the smallest id in the connected component, and ``is_first`` flags one node per component that
    has that id.
    """
    comparisons = scratch.store(comparisons)
    link_counts = comparisons.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = connected_components(comparisons.select("node", "root"), scratch)
    nodes = nodes.select("node", "key", "copies", "first_id")
    linked_nodes = scratch.store(
        nodes.join(components, "node").join(link_counts, "node")
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "key")
    representatives = linked_nodes.groupBy("component").agg(
        F.min("first_id").alias("head_id"), F.min_by("node", sort_key).alias("head")
    )
    assignments = linked_nodes.join(scratch.store(representatives), "component").drop(
        "key", "copies", "first_id"
    )
    return keep(
        nodes.join(assignments, "node", "left").select(
            "key",
            "copies",
            (F.zeroifnull("n_links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("head_id", "first_id").alias("component_id"),
            (F.coalesce("head", "node") == F.col("node")).alias("is_first"),
        )
    )
