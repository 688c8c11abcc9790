"""Remove boilerplate lines that many documents share, such as menus, notices and licences.

Lines are compared after trimming ASCII whitespace and lowercasing A to Z. Blank lines are never
removed. The implementation uses only DataFrame operations.

Use ``drop_frequent_lines`` to deduplicate a single table. For incremental loads, maintain a
``LineIndex``, add each batch with ``index_lines``, and clean it with ``strip_indexed_lines``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import (
    ascii_lower,
    digest,
    join_derived_columns,
    let,
    row_key,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from farelane.llm.line_index import LineIndex
from farelane.operators.sizing import get_shuffle_partitions
from farelane.scratch import Scratch, keep

MIN_DOCUMENTS = 10
BATCHES = 3

_WHITE_SPACE = " \t\n\v\f\r"


def _split_lines(text: str) -> Column:
    return F.split(text_or_empty(text), "\n")


def _line_hashes(text: str) -> Column:
    """Return the hash of each normalized line, or null for a blank line."""

    def hash_line(stripped: Column) -> Column:
        return F.when(stripped != "", digest(ascii_lower(stripped)))

    stripped = F.transform(
        _split_lines(text), lambda line: F.btrim(line, F.lit(_WHITE_SPACE))
    )
    return F.transform(stripped, hash_line)


def _hash_document_lines(documents: DataFrame, id_column: str, text: str) -> DataFrame:
    return documents.select(
        row_key(id_column, text).alias("key"), _line_hashes(text).alias("hashes")
    )


def _add_to_index(index: LineIndex, df: DataFrame, hashes: Column) -> None:
    # Hex-encode first: array_distinct uses a hash set for strings but compares binaries pairwise.
    hex_hashes = F.transform(
        F.array_compact(hashes), lambda line_hash: F.hex(line_hash)
    )
    distinct_hashes = df.select(
        F.explode(F.array_distinct(hex_hashes)).alias("spelled")
    )
    index.add(distinct_hashes.select(F.unhex("spelled").alias("hash")))


def _strip_lines(
    documents: DataFrame,
    hashed: DataFrame,
    frequent_hashes: DataFrame,
    id_column: str,
    text: str,
) -> DataFrame:
    lines = hashed.select("key", F.posexplode("hashes").alias("number", "hash"))
    frequent_lines = lines.join(frequent_hashes, "hash", "left_semi")
    lines_to_drop = keep(
        frequent_lines.groupBy("key").agg(F.collect_set("number").alias("numbers"))
    )
    temp_column = temp_column_name()
    drop_indices = F.coalesce(F.col(temp_column), F.array())

    def remove_lines(document_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(document_lines) - 1), drop_indices
        )
        cleaned_text = F.array_join(
            F.transform(keep_indices, lambda i: document_lines[i]), "\n"
        )
        return F.struct(
            cleaned_text.alias("text"), F.size(document_lines).alias("lines")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        return {
            text: F.when(F.col(text).isNotNull(), result["text"]),
            "n_lines": result["lines"].cast("long"),
            "n_dropped": F.size(drop_indices).cast("long"),
        }

    join_key = row_key(id_column, text)
    joined = join_derived_columns(
        documents,
        join_key,
        lines_to_drop,
        lambda match: {temp_column: match["numbers"]},
    )
    return with_derived_columns(
        joined, let(_split_lines(text), remove_lines), build_output_columns
    ).drop(temp_column)


def index_lines(index: LineIndex, documents: DataFrame, text: str = "text") -> None:
    """Add the documents to the index as one batch."""
    _add_to_index(index, documents, _line_hashes(text))


def strip_indexed_lines(
    index: LineIndex,
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Like ``drop_frequent_lines``, but remove the lines currently frequent in ``index``."""
    with Scratch(documents.sparkSession) as scratch:
        hashed = scratch.store(_hash_document_lines(documents, id_column, text))
        return _strip_lines(
            documents, hashed, scratch.store(index.frequent()), id_column, text
        )


def drop_frequent_lines(
    documents: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    min_documents: int = MIN_DOCUMENTS,
    batches: int = BATCHES,
) -> DataFrame:
    """Remove lines that occur in at least ``min_documents`` documents from the ``text`` column.

    Adds ``n_lines`` (the original line count) and ``n_dropped``. The input is loaded into a new
    index in ``batches`` batches; their number bounds shuffle size and doesn't affect the result.

    A null or empty text counts as one blank line and is left unchanged. A line counts once per
    document however often it occurs there, and duplicate rows count as separate documents.
    """
    spark = documents.sparkSession
    with Scratch(spark) as scratch:
        index = LineIndex(
            spark,
            scratch.new_folder(),
            min_documents,
            get_shuffle_partitions(documents),
        )
        hashed = scratch.store(_hash_document_lines(documents, id_column, text))
        for batch_id in range(batches):
            _add_to_index(
                index,
                hashed.filter(F.pmod(F.xxhash64("key"), batches) == batch_id),
                F.col("hashes"),
            )
        return _strip_lines(
            documents, hashed, scratch.store(index.frequent()), id_column, text
        )
