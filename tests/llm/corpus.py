"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from farelane.sources.literal import from_rows

# Names that the operators use for intermediate columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "key",
    "node",
    "id",
    "hash",
    "count",
    "label",
    "cell",
    "rank",
    "size",
    "a.b",
)
# Edge-case (id, text) rows that every operator must handle.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \n\t "),
    (None, None),
    (None, "a text without an id"),
    (9004, "one of two texts with one id"),
    (9004, "the other text, ÄÖ İ ΣΑΣ 😀 \x00"),
    (9005, "a repeated row"),
    (9005, "a repeated row"),
]


def generate_text(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi ne su ta ri vo"
) -> str:
    """Generate space-separated random words from the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = generate_text(rng, 1, "xa xe xi xo xu")
    return " ".join(words)


def table(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Build a DataFrame with a ``row`` index and extra columns that test for name collisions."""
    indexed_df = from_rows(
        spark, [(*row, i) for i, row in enumerate(rows)], f"{schema}, row int"
    )
    return indexed_df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS)
    ).repartition(3)


def collect_in_input_order(df: DataFrame) -> list[Row]:
    """Collect rows in input order, checking for duplicate, leaked or overwritten columns."""
    rows = sorted(df.collect(), key=lambda row: row["row"])
    assert len(set(df.columns)) == len(df.columns)
    assert not any(name.startswith("_") for name in df.columns)
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    return rows
