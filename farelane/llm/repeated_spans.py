"""Remove every byte that belongs to a long substring occurring more than once in the corpus.

Prefix doubling (``suffixes``) finds repeats from anchor to anchor. A repeat's boundaries fall
between anchors, so they are resolved by comparing the windows around anchors of equal rank.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, map_chunks, iter_chunks, make_struct_udf
from farelane.llm.columns import (
    digest,
    join_derived_columns,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from farelane.llm.copies import build_distinct_nodes
from farelane.llm.suffixes import AnchorStrategy, double_prefixes, rank_cores
from farelane.operators.sizing import get_shuffle_partitions
from farelane.scratch import Scratch, keep

MIN_BYTES = 200
# A rank with more anchors than this, or than one task's share, is treated as skewed and its
# windows are partitioned by digest.
ANCHORS_PER_RANK = 20_000

_SPAN_SCHEMA = "node long, start int, end int"
_SPAN_ARROW_SCHEMA = pa.schema(
    {"node": pa.int64(), "start": pa.int32(), "end": pa.int32()}
)
_SPANS_PER_BATCH = 100_000


def _merged(spans: DataFrame) -> DataFrame:
    """Merge each node's overlapping or adjacent spans."""
    node_window = Window.partitionBy("node").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        node_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_start = F.when(F.col("start") <= prev_max_end, None).otherwise(F.col("start"))
    runs = spans.withColumn("opening", run_start).withColumn(
        "run", F.max("opening").over(node_window)
    )
    return runs.groupBy("node", F.col("run").alias("start")).agg(
        F.max("end").alias("end")
    )


def _find_unresolved_ranks(
    cores: DataFrame, repeats: DataFrame, strategy: AnchorStrategy
) -> DataFrame:
    """Return ``rank`` and the ``anchors`` count for ranks with a window no repeat covers yet."""
    anchor_spans = cores.select(
        "node",
        F.greatest(F.col("start") - strategy.choices + 1, F.lit(0)).alias("start"),
        (F.col("start") + strategy.window).alias("end"),
        "rank",
    )
    is_repeat = F.col("rank").isNull()
    covered_end = F.max(F.when(is_repeat, F.col("end")).otherwise(0))
    is_unresolved = F.col("end") > covered_end.over(
        Window.partitionBy("node").orderBy("start")
    )
    flagged = anchor_spans.unionByName(repeats, allowMissingColumns=True).withColumn(
        "open", is_unresolved
    )
    by_rank = flagged.filter(~is_repeat).groupBy("rank")
    rank_stats = by_rank.agg(
        F.count("*").alias("anchors"), F.bool_or("open").alias("open")
    )
    return rank_stats.filter("open").drop("open")


def _extract_anchor_contexts(
    anchors: DataFrame, texts: DataFrame, strategy: AnchorStrategy
) -> DataFrame:
    """Return each anchor's ``context`` (the bytes its windows cover) and the context's ``start``."""
    schema = "rank long, anchors long, node long, start int, context binary"

    def extract_contexts(chunk: pa.RecordBatch) -> Columns:
        flat_anchors = chunk["places"].flatten()
        counts = chunk["places"].value_lengths().to_numpy()
        positions = iter(flat_anchors.field("start").to_pylist())
        starts, contexts = [], []
        for body, count in zip(chunk["body"].to_pylist(), counts, strict=True):
            window_anchors = strategy.anchor_by_start(body)[
                : len(body) - strategy.window + 1
            ]
            doc_anchors = list(itertools.islice(positions, count))
            lows, highs = (
                window_anchors.searchsorted(doc_anchors, side).tolist()
                for side in ("left", "right")
            )
            starts += lows
            contexts += [body[a : b - 1 + strategy.window] for a, b in zip(lows, highs)]
        return {
            "rank": flat_anchors.field("rank"),
            "anchors": flat_anchors.field("anchors"),
            "node": chunk["node"].to_numpy().repeat(counts),
            "start": starts,
            "context": contexts,
        }

    anchor_list = F.collect_list(F.struct("start", "rank", "anchors")).alias("places")
    with_anchors = texts.select("node", "body").join(
        anchors.groupBy("node").agg(anchor_list), "node"
    )
    return map_chunks(with_anchors, extract_contexts, schema)


def _find_repeated_spans_in_rank(
    rank_rows: list[tuple], window_size: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the spans covered by repeated windows in the contexts of one rank.

    All windows of a context overlap in the core, so the first and last repeated one give the span.
    """
    context_counts = Counter(context for *_, context in rank_rows)

    def get_windows(context: bytes) -> list[bytes]:
        return [
            context[i : i + window_size] for i in range(len(context) - window_size + 1)
        ]

    seen, repeated = set(), set()
    for context, count in context_counts.items():
        windows = get_windows(context)
        repeated.update(windows if count > 1 else seen.intersection(windows))
        seen.update(windows)
    repeated_offsets = {
        context: [
            i for i, window in enumerate(get_windows(context)) if window in repeated
        ]
        for context in context_counts
    }
    for _, node, start, context in rank_rows:
        if offsets := repeated_offsets[context]:
            yield node, start + offsets[0], start + offsets[-1] + window_size


def _compare_by_rank(contexts: DataFrame, window_size: int) -> DataFrame:
    """Find repeated spans for ranks small enough to compare in a single task."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for chunk in iter_chunks(batches)
            for row in zip(*chunk.to_pydict().values())
        )
        rank_groups = itertools.groupby(rows, key=lambda row: row[0])
        spans = (
            span
            for _, group in rank_groups
            for span in _find_repeated_spans_in_rank(list(group), window_size)
        )
        while span_batch := list(itertools.islice(spans, _SPANS_PER_BATCH)):
            yield pa.record_batch(list(zip(*span_batch)), schema=_SPAN_ARROW_SCHEMA)

    by_rank = contexts.select("rank", "node", "start", "context").repartition("rank")
    return by_rank.sortWithinPartitions("rank").mapInArrow(
        compare_partition, _SPAN_SCHEMA
    )


def _compare_by_digest(
    contexts: DataFrame, window_size: int, scratch: Scratch
) -> DataFrame:
    """Find repeated spans for ranks of any size, counting windows by digest before the shuffle."""
    contexts = contexts.filter(F.length("context") >= window_size)
    contexts = contexts.withColumn("key", digest(F.col("context")))
    context_counts = contexts.groupBy("key", "context").count()
    offsets = F.explode(F.sequence(F.lit(0), F.length("context") - window_size)).alias(
        "offset"
    )
    window_digest = digest(
        F.substring("context", F.col("offset") + 1, window_size)
    ).alias("part")
    windows = context_counts.select("*", offsets).select(
        "key", "count", "offset", window_digest
    )
    windows = scratch.store(windows)
    totals = windows.groupBy("part").agg(F.sum("count").alias("total"))
    repeats_by_key = windows.join(
        scratch.store(totals.filter("total > 1")), "part"
    ).groupBy("key")
    extents = repeats_by_key.agg(
        F.min("offset").alias("first"), F.max("offset").alias("last")
    )
    return contexts.join(scratch.store(extents), "key").selectExpr(
        "node", "start + first AS start", f"start + last + {window_size} AS end"
    )


def _spans_by_text(
    bodies: DataFrame, min_bytes: int, anchors_per_rank: int
) -> DataFrame:
    """Materialize the sorted ``spans`` to remove, keyed by the digest of each affected text."""
    strategy = AnchorStrategy(min_bytes)
    with Scratch(bodies.sparkSession) as scratch:
        eligible = bodies.filter(F.length("body") >= min_bytes).withColumn(
            "id", F.lit(0)
        )
        texts = build_distinct_nodes(eligible, digest(F.col("body")), scratch)
        cores = rank_cores(texts, strategy, scratch)
        duplicates = texts.filter("copies > 1").selectExpr(
            "node", "0 AS start", "length(body) AS end"
        )
        repeats = scratch.store(
            _merged(double_prefixes(cores, strategy, scratch).union(duplicates))
        )

        ranks = scratch.store(_find_unresolved_ranks(cores, repeats, strategy))
        contexts = scratch.store(
            _extract_anchor_contexts(cores.join(ranks, "rank"), texts, strategy)
        )
        anchors_per_task = max(
            contexts.count() // get_shuffle_partitions(contexts),
            anchors_per_rank // 100,
        )
        is_small = F.col("anchors") <= min(anchors_per_task, anchors_per_rank)
        boundary_spans = _compare_by_rank(contexts.filter(is_small), min_bytes).union(
            _compare_by_digest(contexts.filter(~is_small), min_bytes, scratch)
        )

        spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
        spans_by_node = (
            _merged(repeats.union(boundary_spans)).groupBy("node").agg(spans)
        )
        return keep(
            texts.select("node", "key").join(spans_by_node, "node").drop("node")
        )


def _remove_spans(rows: pa.StructArray) -> Columns:
    cleaned_bodies = []
    for body, spans in zip(
        rows.field("body").to_pylist(), rows.field("spans").to_pylist()
    ):
        starts = [0, *(span["end"] for span in spans)]
        ends = [*(span["start"] for span in spans), len(body)]
        cleaned_bodies.append(
            b"".join(body[start:end] for start, end in zip(starts, ends))
        )
    return {"kept": cleaned_bodies}


def remove_repeated_spans(
    documents: DataFrame,
    text_column: str = "text",
    min_bytes: int = MIN_BYTES,
    anchors_per_rank: int = ANCHORS_PER_RANK,
) -> DataFrame:
    """Remove all substrings of ``min_bytes`` UTF-8 bytes that occur more than once in the corpus.

    Adds ``removed_spans``, the maximal spans as ``start`` and exclusive ``end``, and
    ``kept_bytes``, which is binary because a span may split a multi-byte character.
    ``anchors_per_rank`` only affects how the work is partitioned.

    Every occurrence is removed, including overlapping ones within a text, so duplicate rows lose
    their whole text if it is long enough. Matches never cross document boundaries. Null text is
    treated as empty, and text shorter than ``min_bytes`` is unchanged.
    """
    if min_bytes < 1:
        raise ValueError("a repeated string has at least one byte")
    body = text_or_empty(text_column).cast("binary")
    spans_df = _spans_by_text(
        documents.select(body.alias("body")), min_bytes, anchors_per_rank
    )
    spans_column = temp_column_name()
    empty_spans = F.array().cast(spans_df.schema["spans"].dataType)

    def coalesce_spans(matched: Column) -> dict[str, Column]:
        return {spans_column: F.coalesce(matched["spans"], empty_spans)}

    def build_output_columns(cleaned: Column) -> dict[str, Column]:
        return {"removed_spans": F.col(spans_column), "kept_bytes": cleaned["kept"]}

    remove_spans_udf = make_struct_udf(
        documents.sparkSession, _remove_spans, "kept binary"
    )
    with_spans = join_derived_columns(documents, digest(body), spans_df, coalesce_spans)
    cleaned = remove_spans_udf(
        F.struct(body.alias("body"), F.col(spans_column).alias("spans"))
    )
    return with_derived_columns(with_spans, cleaned, build_output_columns).drop(
        spans_column
    )
