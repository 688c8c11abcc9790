"""Tests comparing repeated-span removal by prefix doubling with brute-force window counts."""

import random

import pytest

from farelane.llm.repeated_spans import remove_repeated_spans
from farelane.llm.suffixes import AnchorStrategy, double_prefixes, rank_cores
from farelane.scratch import Scratch
from farelane.sources.literal import from_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    collect_in_input_order,
    generate_text,
    table,
)


def corpus(length: int) -> list[tuple]:
    rng = random.Random(length)
    article = generate_text(rng, 400)
    passage = generate_text(rng, 60, "é 😀 ka lo mi")

    def make_shared_span_pair(size: int) -> list[str]:
        shared_span = "".join(rng.choices("0123456789", k=size))
        return [
            f"{generate_text(rng, size % 9)}<{shared_span}>",
            f"[{shared_span}]{generate_text(rng, size % 5)}",
        ]

    texts = [
        *(
            text
            for delta in (-1, 0, 0, 0, 1, 2, 17, 80)
            for text in make_shared_span_pair(length + delta)
        ),
        *(
            replace_random_words(rng, article, num_edits)
            for num_edits in (0, 0, 1, 5, 12, 30)
        ),
        *(
            f"{generate_text(rng, n)}{passage[n % 7 :]}{generate_text(rng, n % 11)}"
            for n in range(40)
        ),
        *(
            "".join(make_shared_span_pair(length + 3)),
            "z" * length,
            "y" * (length + 1),
            "ab" * 3_000,
        ),
        *["q" * (length - 1)] * 2,
        f"{generate_text(rng, 40_000)} {passage}",
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


@pytest.mark.parametrize(("length", "anchors_per_rank"), [(200, 20_000), (23, 3)])
def test_removes_only_repeated_spans(spark, request, length, anchors_per_rank):
    if anchors_per_rank < 100:
        request.getfixturevalue("as_if_large")
    rows = corpus(length)
    result_df = remove_repeated_spans(
        table(spark, rows), "text", length, anchors_per_rank
    )
    actual = [
        (list(map(tuple, row.removed_spans)), row.kept_bytes)
        for row in collect_in_input_order(result_df)
    ]
    assert actual == brute_force.repeated_spans([text for _, text in rows], length)


def test_prefix_doubling_alone_covers_interior_of_repeated_span(spark):
    rng = random.Random(13)
    strategy = AnchorStrategy(200)
    shared_span = generate_text(rng, 600).encode()
    texts_df = from_rows(
        spark,
        [(0, shared_span), (1, b"#" + shared_span + b"#")],
        "node long, body binary",
    )
    with Scratch(spark) as scratch:
        spans = double_prefixes(
            rank_cores(texts_df, strategy, scratch), strategy, scratch
        ).collect()
    covered_offsets = {
        offset
        for node, start, end in spans
        if node == 0
        for offset in range(start, end)
    }
    assert all(end - start >= 200 for _, start, end in spans)
    assert covered_offsets >= set(range(strategy.choices, len(shared_span) - 200))


def test_empty_input_returns_no_rows(spark):
    assert collect_in_input_order(remove_repeated_spans(table(spark, []))) == []
