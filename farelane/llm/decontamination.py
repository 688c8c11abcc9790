"""Find benchmark passages in training documents by winnowing (Schleimer et al., 2003).

A window's fingerprint is the minimum hash of its word k-grams. Identical windows have identical
fingerprints, so joining the two tables on fingerprints finds every shared window while using less
than a third of the documents' k-grams. Each hit is then extended to its surrounding windows,
which are compared word for word. Only DataFrame operations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.columns import (
    ascii_lower,
    join_derived_columns,
    let,
    row_key,
    text_or_empty,
    temp_column_name,
)
from farelane.scratch import Scratch, keep

WINDOW_WORDS = 10
# Broadcast up to this many benchmark fingerprints (12 bytes each); use a shuffle join above that.
BROADCAST_FINGERPRINTS = 2_000_000

# Matches all non-alphanumeric ASCII characters, assuming A-Z has already been lowercased.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A fingerprint is packed into a long: k-gram hash in the high bits, position in these low bits.
_POSITION_BITS = 30
_POSITION_MASK = (1 << _POSITION_BITS) - 1


def _words(text: str) -> Column:
    return F.array_remove(F.split(ascii_lower(text_or_empty(text)), _SEPARATORS), "")


def _gram_length(window: Column) -> Column:
    return F.least(window, F.greatest(F.shiftright(window, 1), F.lit(4)))


def _fingerprints(words: Column, window: Column) -> Column:
    """Return the distinct minimum k-gram hashes, with positions, of all ``window``-word spans."""
    gram_length = _gram_length(window)

    def start_positions(span: Column) -> Column:
        return F.sequence(F.lit(0), F.size(words) - span)

    def hash_with_position(pos: Column) -> Column:
        return (
            F.xxhash64(F.slice(words, pos + 1, gram_length))
            .bitwiseAND(~_POSITION_MASK)
            .bitwiseOR(pos)
        )

    def winnow(hashes: Column) -> Column:
        grams_per_window = window - gram_length + 1
        min_hashes = F.transform(
            start_positions(window),
            lambda pos: F.array_min(F.slice(hashes, pos + 1, grams_per_window)),
        )
        return F.array_distinct(min_hashes)

    return F.when(
        F.size(words) >= window,
        let(F.transform(start_positions(gram_length), hash_with_position), winnow),
    )


def _benchmark_windows(
    benchmark: DataFrame, item_id: str, text: str, window: int
) -> DataFrame:
    """Return the ``item``, ``length`` and space-separated ``passage`` of each benchmark window."""

    def sliding_windows(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(words) - window + 1, F.lit(1)))
        return F.transform(starts, lambda pos: F.slice(words, pos, window))

    window_words = F.explode(let(_words(text), sliding_windows)).alias("run")
    windows = benchmark.select(F.col(item_id).alias("item"), window_words).filter(
        F.size("run") > 0
    )
    return windows.selectExpr(
        "item", "size(run) AS length", "array_join(run, ' ') AS passage"
    ).distinct()


def _find_seeds(texts: DataFrame, windows: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``seeds`` (fingerprints shared with the benchmark) for each document ``key``."""
    fingerprint = _fingerprints(F.split("passage", " "), F.col("length"))[0]
    benchmark_hashes = windows.select(
        "length", F.shiftright(fingerprint, _POSITION_BITS).alias("hash")
    )
    benchmark_hashes = scratch.store(benchmark_hashes.distinct())
    counts = dict(benchmark_hashes.groupBy("length").count().collect())
    if sum(counts.values()) <= BROADCAST_FINGERPRINTS:
        benchmark_hashes = F.broadcast(benchmark_hashes)

    def fingerprints_by_length(words: Column) -> Column:
        lengths = map(F.lit, sorted(counts) or [1])
        return F.array(
            *(
                F.struct(n.alias("length"), _fingerprints(words, n).alias("marks"))
                for n in lengths
            )
        )

    winnowed = texts.select(
        "key", F.inline(let(_words("text"), fingerprints_by_length))
    )
    fingerprints = winnowed.select("key", "length", F.explode("marks").alias("mark"))
    document_hashes = fingerprints.withColumn(
        "hash", F.shiftright("mark", _POSITION_BITS)
    )
    seed = F.struct(
        F.col("mark").bitwiseAND(_POSITION_MASK).cast("int").alias("at"), "length"
    )
    hits = document_hashes.join(benchmark_hashes, ["length", "hash"], "left_semi")
    return hits.groupBy("key").agg(F.collect_set(seed).alias("seeds"))


def _windows_around(seeds: Column, words: Column) -> Column:
    """Return the ``start``, ``end`` and ``passage`` of each window containing a seed's k-gram."""

    def extend_seed(seed: Column) -> Column:
        length = seed["length"]
        first_start = F.greatest(seed["at"] + _gram_length(length) - length, F.lit(0))

        def build_window(start: Column) -> Column:
            passage = F.array_join(F.slice(words, start + 1, length), " ").alias(
                "passage"
            )
            return F.struct(
                start.alias("start"), (start + length).alias("end"), passage
            )

        return F.transform(
            F.sequence(first_start, F.least(seed["at"], F.size(words) - length)),
            build_window,
        )

    return F.flatten(F.transform(seeds, extend_seed))


def _hits_by_row(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str,
    item_id: str,
    text: str,
    window: int,
) -> DataFrame:
    """Materialize ``hit_words`` and ``items`` for contaminated documents, keyed by ``row_key``."""
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = documents.select(
        row_key(id_column, text).alias("key"), F.col(text).alias("text")
    )
    with Scratch(documents.sparkSession) as scratch:
        windows = scratch.store(_benchmark_windows(benchmark, item_id, text, window))
        candidates = texts.join(
            scratch.store(_find_seeds(texts, windows, scratch)), "key"
        )
        candidate_windows = let(
            _words("text"), lambda words: _windows_around(F.col("seeds"), words)
        )
        matches = candidates.select("key", F.inline(candidate_windows)).join(
            windows, "passage"
        )
        spans = F.collect_set(F.struct("start", "end"))
        hit_positions = F.flatten(
            F.transform(spans, lambda span: F.sequence(span["start"], span["end"] - 1))
        )
        return keep(
            matches.groupBy("key").agg(
                F.sort_array(F.array_distinct(hit_positions)).alias("hit_words"),
                F.sort_array(F.collect_set("item")).alias("items"),
            )
        )


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Find where the documents contain ``window`` consecutive words of a benchmark item.

    Words are sequences of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. An item
    shorter than ``window`` must match in full. Adds ``n_words``; ``hit_words``, the zero-based
    positions of the words inside any match; and ``items``, the ids of the matching items.

    Null or empty text has no words, so such an item matches nothing. An item with a null id counts
    towards ``hit_words`` but is omitted from ``items``. Duplicate item ids are listed once. Texts
    are never truncated.
    """
    hits = _hits_by_row(documents, benchmark, id_column, item_id, text, window)

    def derive_columns(hit: Column) -> dict[str, Column]:
        array_columns = {
            name: F.coalesce(hit[name], F.array()) for name in ("hit_words", "items")
        }
        return {"n_words": F.size(_words(text))} | array_columns

    return join_derived_columns(
        documents, row_key(id_column, text), hits, derive_columns
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    item_id: str = "item_id",
    text: str = "text",
    window: int = WINDOW_WORDS,
) -> DataFrame:
    """Drop documents in which ``find_contamination`` finds a match, preserving the input schema."""
    hits = _hits_by_row(documents, benchmark, id_column, item_id, text, window)
    key_column = temp_column_name()
    contaminated_keys = hits.select(F.col("key").alias(key_column))
    keyed_documents = documents.withColumn(key_column, row_key(id_column, text))
    return keyed_documents.join(contaminated_keys, key_column, "left_anti").drop(
        key_column
    )
