"""Extract the main text of web pages using per-host wrapper induction.

Each host's most frequent DOM tree shape is its template, and pages are aligned to it by simple tree
matching. Text that is constant within a slot is boilerplate. The content slot is the innermost slot
that holds most of the host's variable text. Ads and comments also vary between pages, so markup
that identifies boilerplate or article content is taken into account as well.

Pages are re-parsed in each of the three passes, which is cheaper than storing their DOM trees.
All per-host statistics come from aggregations, so no task has to hold all of a host's pages.
"""

from __future__ import annotations

import functools
from collections import Counter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, map_chunks, make_struct_udf
from farelane.llm.columns import (
    extract_fields,
    join_derived_columns,
    text_or_empty,
    temp_column_name,
    with_derived_columns,
)
from farelane.llm.dom import CONTAINER_TAGS, Block, parse, get_tag
from farelane.llm.tree_matching import (
    Shape,
    compute_shape,
    assign_slots,
    template_shape,
    template_text,
)
from farelane.scratch import Scratch, keep

# Text is constant if it is on more than this fraction, and at least this many, of a host's distinct pages.
CONSTANT_SHARE, CONSTANT_PAGES = 0.5, 2
# Versions of the same article also share paragraphs, so marked-up articles use stricter thresholds.
ARTICLE_CONSTANT_SHARE = 0.9
ARTICLE_CONSTANT_PAGES = 5
# Minimum fraction of a host's variable text that the content slot must hold.
MIN_CONTENT_RATIO = 0.7
# Outside a marked-up article, blocks above this link density are treated as navigation.
MAX_LINK_DENSITY = 0.6

_HOST_PATTERN = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_ALIGNED_PREFIX_PATTERN = r"^(/(?:\d+/)*)"


def _extract_host(url_column: str, html_column: str) -> Column:
    """Extract the host from the URL, falling back to a hash of the HTML if there is none."""
    host = F.nullif(F.regexp_extract(F.lower(url_column), _HOST_PATTERN, 1), F.lit(""))
    return F.coalesce(host, F.concat(F.lit("#"), F.md5(text_or_empty(html_column))))


def _align_blocks(html: str, template: str) -> list[tuple[str, Block]]:
    root, blocks = parse(html)
    slots = assign_slots(root, template_shape(template))
    return [(slots[block.node], block) for block in blocks]


def _hash_slot_text(slot: str, block: Block) -> int:
    """Hash a block's text together with its slot."""
    return xxhash.xxh3_64_intdigest(f"{slot}\n{block.text}".encode()) >> 1


def _select_templates(pages: DataFrame) -> DataFrame:
    """Select each host's most frequent page shape as ``template``, preferring the largest on ties."""

    def compute_shapes(piece: pa.RecordBatch) -> Columns:
        roots = (parse(html)[0] for html in piece["html"].to_pylist())
        return {
            "key": piece["key"],
            "shape": [template_text(compute_shape(root, {})) for root in roots],
        }

    shape_counts = (
        map_chunks(pages, compute_shapes, "key string, shape string")
        .groupBy("key", "shape")
        .count()
    )
    top_shape = F.max(F.struct("count", F.length("shape"), "shape"))["shape"]
    return shape_counts.groupBy("key").agg(top_shape.alias("template"))


def _extract_slot_contents(piece: pa.RecordBatch) -> Columns:
    page_blocks = []
    for html, template in zip(piece["html"].to_pylist(), piece["template"].to_pylist()):
        stats_by_hash = {
            _hash_slot_text(slot, block): (
                slot,
                len(block.text) - block.linked_chars,
                bool(block.article),
            )
            for slot, block in _align_blocks(html, template)
        }
        page_blocks.append(
            [(text_hash, *stats) for text_hash, stats in stats_by_hash.items()]
        )
    return {"key": piece["key"], "blocks": page_blocks}


def induce_wrappers(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Return a materialized table with one wrapper per host, identified by ``key``.

    Each row holds the ``template``, the hashes of its constant text (``constants``) and the amount
    of variable text per slot (``sizes``).
    """
    keyed_pages = pages.select(
        _extract_host(url_column, html_column).alias("key"),
        text_or_empty(html_column).alias("html"),
    )
    block_schema = "struct<filling long, slot string, chars long, in_article boolean>"
    with Scratch(pages.sparkSession) as scratch:
        templates = scratch.store(_select_templates(keyed_pages))
        page_blocks = map_chunks(
            keyed_pages.join(templates, "key"),
            _extract_slot_contents,
            f"key string, blocks array<{block_schema}>",
        )
        distinct_pages = scratch.store(
            page_blocks.filter(F.size("blocks") > 0).distinct()
        )
        page_counts = scratch.store(
            distinct_pages.groupBy("key").agg(F.count("*").alias("pages"))
        )
        blocks = distinct_pages.select("key", F.inline("blocks"))
        block_counts = blocks.groupBy(blocks.columns).count().join(page_counts, "key")

        def is_frequent(fraction: float, min_pages: int) -> Column:
            return (F.col("count") > fraction * F.col("pages")) & (
                F.col("count") >= min_pages
            )

        is_constant = F.when(
            F.col("in_article"),
            is_frequent(ARTICLE_CONSTANT_SHARE, ARTICLE_CONSTANT_PAGES),
        ).otherwise(is_frequent(CONSTANT_SHARE, CONSTANT_PAGES))
        template_slot = F.regexp_extract("slot", _ALIGNED_PREFIX_PATTERN, 1).alias(
            "slot"
        )
        slot_stats = block_counts.groupBy("key", template_slot).agg(
            F.collect_list(F.when(is_constant, F.col("filling"))).alias("constants"),
            F.sum(
                F.when(is_constant, 0).otherwise(F.col("chars") * F.col("count"))
            ).alias("chars"),
        )
        host_stats = slot_stats.groupBy("key").agg(
            F.flatten(F.collect_list("constants")).alias("constants"),
            F.map_from_entries(F.collect_list(F.struct("slot", "chars"))).alias(
                "sizes"
            ),
        )
        return keep(templates.join(host_stats, "key", "left"))


@functools.lru_cache(maxsize=256)
def _find_content_slot(
    template: Shape, sizes: tuple[tuple[str, int], ...], slot: str = "/"
) -> str:
    """Return the innermost container at or below ``slot`` that holds enough of the variable text."""
    min_chars = MIN_CONTENT_RATIO * sum(chars for _, chars in sizes)
    chars_by_child: Counter[str] = Counter()
    for path, chars in sizes:
        if path.startswith(slot):
            chars_by_child[path.removeprefix(slot).partition("/")[0]] += chars
    for index, child in enumerate(template[1]):
        if (
            get_tag(child[0]) in CONTAINER_TAGS
            and chars_by_child[str(index)] >= min_chars > 0
        ):
            return _find_content_slot(child, sizes, f"{slot}{index}/")
    return slot


def _extract_page_text(html: str, wrapper: dict) -> str:
    constants = set(wrapper["constants"] or ())
    aligned = _align_blocks(html, wrapper["template"])
    non_constant = [
        pair
        for pair in aligned
        if not constants or _hash_slot_text(*pair) not in constants
    ]
    content_slot = _find_content_slot(
        template_shape(wrapper["template"]), tuple(wrapper["sizes"] or ())
    )
    blocks = [block for _, block in non_constant]
    content_blocks = [
        block for slot, block in non_constant if slot.startswith(content_slot)
    ] or blocks
    article_candidates = {block.article for block in content_blocks} - {None} or {
        b.article for b in blocks
    } - {None}
    if article_candidates:
        articles = {
            node for node in article_candidates if get_tag(node.label) == "article"
        } or article_candidates
        return "\n".join(block.text for block in blocks if block.article in articles)
    content_nodes = {block.node for block in content_blocks}
    selected = (
        block
        for block in blocks
        if block.node in content_nodes or get_tag(block.node.label) == "h1"
    )
    return "\n".join(
        block.text
        for block in selected
        if block.linked_chars <= MAX_LINK_DENSITY * len(block.text)
    )


def _extract_text_batch(rows: pa.StructArray) -> Columns:
    return {
        "text": [
            _extract_page_text(row["html"], row["wrapper"]) for row in rows.to_pylist()
        ]
    }


def extract_main_text(
    pages: DataFrame, url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column with each page's article blocks in document order, joined by newlines.

    Null or empty HTML yields an empty string, and malformed or very long HTML is parsed in full. A
    page with a null URL, like a host's only page, is its own template and has no constant text.
    Duplicate pages count once, so they never cause an article to be classified as boilerplate.
    """
    wrapper_column = temp_column_name()
    wrappers = induce_wrappers(pages, url_column, html_column)
    with_wrappers = join_derived_columns(
        pages,
        _extract_host(url_column, html_column),
        wrappers,
        lambda wrapper: {wrapper_column: wrapper},
    )
    extract_udf = make_struct_udf(
        pages.sparkSession, _extract_text_batch, "text string"
    )
    page = F.struct(
        text_or_empty(html_column).alias("html"), F.col(wrapper_column).alias("wrapper")
    )
    return with_derived_columns(
        with_wrappers, extract_udf(page), extract_fields("text")
    ).drop(wrapper_column)
