"""Tests comparing single-batch and incremental frequent-line removal with a Python reference."""

import random

import pytest

from farelane.llm.line_dedup import (
    drop_frequent_lines,
    index_lines,
    strip_indexed_lines,
)
from farelane.llm.line_index import LineIndex
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_in_input_order,
    generate_text,
    table,
)


def corpus() -> list[tuple]:
    rng = random.Random(12)
    line_pool = [
        "Menu",
        " menu\t",
        "MENU\r",
        "Été",
        "été",
        "ÉTé",
        "\xa0menu",
        "",
        " ",
        "x",
    ]
    line_pool += [generate_text(rng, 4) for _ in range(70)]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randint(1, 9))) for _ in range(60)]
    long_text = "\n".join(f"line {i % 20_000}\nmenu" for i in range(30_000))
    return [
        *enumerate([*texts, "own line\n" * 50, long_text]),
        *EDGE_CASE_ROWS,
        *[(7, "same\nrow")] * 4,
    ]


def assert_stripped(result_df, input_rows: list[tuple], expected: list[tuple]) -> None:
    actual = collect_in_input_order(result_df)
    assert [(row.text or "", row.n_lines, row.n_dropped) for row in actual] == expected
    assert [row.text is None for row in actual] == [
        text is None for _, text in input_rows
    ]


@pytest.mark.parametrize("batches", [1, 5])
def test_result_is_independent_of_batch_count(spark, as_if_large, batches):
    rows = corpus()
    expected = brute_force.remove_frequent_lines([text for _, text in rows], 4)
    cleaned_df = drop_frequent_lines(
        table(spark, rows), min_documents=4, batches=batches
    )
    assert_stripped(cleaned_df, rows, expected)


def test_reopened_index_compacts_runs_and_ignores_incomplete_run(spark, tmp_path):
    rows = corpus()
    tables_before = spark.catalog.listTables()
    # Simulate an interrupted compaction.
    (tmp_path / "level1-batches0to1-buckets2-unfinished").mkdir()
    for batch, expected_levels in enumerate([[0], [1], [1, 0]]):
        index = LineIndex(spark, str(tmp_path), min_documents=4, buckets=2 + batch)
        index_lines(index, table(spark, rows[batch::3]))
        assert [run.level for run in index.runs()] == expected_levels

    expected = brute_force.remove_frequent_lines([text for _, text in rows], 4)[2::3]
    assert_stripped(
        strip_indexed_lines(index, table(spark, rows[2::3])), rows[2::3], expected
    )
    older_run_df, latest_run_df = (
        spark.read.parquet(str(tmp_path / run.name)) for run in index.runs()
    )
    assert latest_run_df.join(older_run_df.filter("documents >= 4"), "hash").isEmpty()
    assert spark.catalog.listTables() == tables_before


def test_empty_input_returns_no_rows(spark):
    assert collect_in_input_order(drop_frequent_lines(table(spark, []))) == []
