"""Cluster near-duplicate texts with an exact Jaccard similarity join on word shingle sets.

Exact duplicates collapse into one node, ``shingles.find_candidate_components`` prunes texts that
cannot have a match, and ``voronoi.join_sets`` finds every link among the remaining candidates.
"""

from __future__ import annotations

from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, list_array, map_chunks, make_struct_udf
from farelane.llm.columns import (
    digest,
    join_derived_columns,
    text_or_empty,
    temp_column_name,
)
from farelane.llm.copies import build_distinct_nodes, build_duplicate_clusters
from farelane.llm.shingles import find_candidate_components, shingle_sets
from farelane.llm.voronoi import join_sets
from farelane.scratch import Scratch

SHINGLE_WORDS = 5
JACCARD_THRESHOLD = 0.8
LEAF_SIZE = 256

_WORD_CHARACTER = r"[^\x20\x09-\x0D]"


def _cluster_documents(
    documents: DataFrame,
    id_column: str,
    text: str,
    words: int,
    similarity: float,
    leaf_size: int,
) -> DataFrame:
    if words < 1 or not 0 < similarity <= 1:
        raise ValueError(
            "a shingle needs a word, and the similarity must be above 0 and at most 1"
        )
    threshold = Fraction(similarity).limit_denominator(1_000_000)

    def with_shingles(batch: pa.RecordBatch) -> Columns:
        passthrough = {name: batch[name] for name in ("region", "node", "copies")}
        return passthrough | {
            "shingles": list_array(shingle_sets(batch["text"], words))
        }

    texts = documents.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    non_blank_texts = texts.filter(F.col("text").rlike(_WORD_CHARACTER))
    with Scratch(documents.sparkSession) as scratch:
        nodes = build_distinct_nodes(non_blank_texts, digest(F.col("text")), scratch)
        candidates = nodes.join(
            find_candidate_components(nodes, words, threshold, scratch), "node"
        )
        candidate_texts = candidates.selectExpr(
            "string(component) AS region", "node", "copies", "text"
        )
        schema = "region string, node long, copies long, shingles array<long>"
        candidate_sets = scratch.store(
            map_chunks(candidate_texts, with_shingles, schema)
        )
        return build_duplicate_clusters(
            nodes, join_sets(candidate_sets, threshold, leaf_size, scratch), scratch
        )


def jaccard_join(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = JACCARD_THRESHOLD,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``similarity``.

    Adds ``n_shingles``, the size of the set; ``n_links``, the number of other directly linked rows;
    and ``component_id``, the smallest id in the connected component, including the row's own.
    ``words`` is the shingle length. ``leaf_size`` only affects how the work is partitioned.

    A text shorter than ``words`` is a single shingle. Null or blank text has no shingles and is
    never linked. Duplicate rows link to each other. ``component_id`` ignores null ids and is null
    only if every id in the cluster is null. Texts are never truncated.
    """
    clusters = _cluster_documents(
        documents, id_column, text, words, similarity, leaf_size
    )

    def count_shingles(texts: pa.Array) -> Columns:
        return {"size": list(map(len, shingle_sets(texts, words)))}

    count_column = temp_column_name()
    count_shingles_udf = make_struct_udf(
        documents.sparkSession, count_shingles, "size long"
    )
    with_counts = documents.withColumn(
        count_column, count_shingles_udf(text_or_empty(text))["size"]
    )

    def derive_columns(cluster: Column) -> dict[str, Column]:
        return {
            "n_shingles": F.col(count_column),
            "component_id": F.coalesce(cluster["component_id"], F.col(id_column)),
            "n_links": F.zeroifnull(cluster["n_links"]),
        }

    return join_derived_columns(
        with_counts, digest(text_or_empty(text)), clusters, derive_columns
    ).drop(count_column)


def drop_near_duplicates(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    similarity: float = JACCARD_THRESHOLD,
) -> DataFrame:
    """Keep exactly one row per ``jaccard_join`` cluster, choosing one with the smallest id.

    Rows with null or blank text are singleton clusters, so they are all kept.
    """
    clusters = _cluster_documents(
        documents, id_column, text, words, similarity, LEAF_SIZE
    )
    cluster_column = temp_column_name()
    cluster = F.col(cluster_column)
    joined = join_derived_columns(
        documents,
        digest(text_or_empty(text)),
        clusters,
        lambda row: {cluster_column: row},
    )
    is_representative = cluster["is_first"] & F.col(id_column).eqNullSafe(
        cluster["component_id"]
    )
    # Only exact duplicates can tie for the representative row, so only those are shuffled again.
    tie_count = (
        F.when(cluster.isNull(), 1)
        .when(is_representative, cluster["copies"])
        .otherwise(0)
    )
    deduplicated_ties = joined.filter(tie_count > 1).dropDuplicates([text])
    return joined.filter(tie_count == 1).union(deduplicated_ties).drop(cluster_column)
