"""Tests comparing winnowing-based decontamination with a brute-force n-gram lookup."""

import random

import pytest

from farelane.llm import decontamination
from farelane.llm.decontamination import drop_contaminated, find_contamination
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    collect_in_input_order,
    generate_text,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"


def make_contaminated_corpus() -> tuple[list[tuple], list[tuple]]:
    rng = random.Random(11)
    texts = [generate_text(rng, 40) for _ in range(6)]
    short_texts = [
        "Other-TEXT",
        "äö",
        "repeated",
        generate_text(rng, 7),
        generate_text(rng, 9),
        "la " * 12,
    ]
    items = [
        *enumerate(texts + short_texts),
        (0, texts[0]),
        (40, texts[1]),
        (None, texts[2] + " more"),
    ]
    items += [(41, None), (42, ""), (43, "?!")]

    def sample_excerpt(length: int) -> str:
        start = rng.randrange(40 - length)
        return rng.choice([" ", ",\n", "_"]).join(
            rng.choice(texts).split()[start : start + length]
        )

    documents = [
        *(
            f"{generate_text(rng, n % 7)} {sample_excerpt(8 + n % 5).upper()} {generate_text(rng, n % 3)}"
            for n in range(90)
        ),
        *(replace_random_words(rng, text, 2) for text in texts),
        *(f"{generate_text(rng, 3)} {text}" for text in short_texts),
        *("la " * count for count in (9, 10, 500)),
        f"{generate_text(rng, 100_000)} {texts[3]}",
    ]
    return [*enumerate(documents), *EDGE_CASE_ROWS], items


@pytest.mark.parametrize(("window", "broadcast"), [(10, True), (13, False)])
def test_finds_every_shared_ngram(spark, request, monkeypatch, window, broadcast):
    if not broadcast:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(decontamination, "BROADCAST_FINGERPRINTS", 0)
    rows, items = make_contaminated_corpus()
    result_df = find_contamination(
        table(spark, rows), table(spark, items, ITEMS_SCHEMA), window=window
    )
    expected = brute_force.contamination([text for _, text in rows], items, window)
    assert [
        (row.n_words, row.hit_words, row["items"])
        for row in collect_in_input_order(result_df)
    ] == expected


def test_drops_only_contaminated_documents(spark):
    items = [(1, "the other text"), (2, "repeated row")]
    clean_rows = collect_in_input_order(
        drop_contaminated(
            table(spark, EDGE_CASE_ROWS), table(spark, items, ITEMS_SCHEMA)
        )
    )
    assert [(row.doc_id, row.text) for row in clean_rows] == EDGE_CASE_ROWS[:6]


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        collect_in_input_order(
            find_contamination(
                table(spark, []), table(spark, [(1, "a b")], ITEMS_SCHEMA)
            )
        )
        == []
    )
    rows = collect_in_input_order(
        find_contamination(table(spark, EDGE_CASE_ROWS), table(spark, [], ITEMS_SCHEMA))
    )
    assert [row.hit_words for row in rows] == [[]] * len(EDGE_CASE_ROWS)
