"""End-to-end tests for the corpus pipeline, and checks of jobs against their reference SQL."""

import random

import pytest

import corpus_pipeline
from farelane.jobs import stated_sql
from farelane.llm import queries
from farelane.sources.literal import from_rows
from tests.llm.corpus import (
    replace_random_words,
    collect_in_input_order,
    generate_text,
    table,
)
from tests.support.compare import assert_matches_sql

DOCUMENTS_SCHEMA = (
    "doc_id long, text string, lang string, n_chars long, n_lines string, score string"
)


def write_corpus(spark, data_dir, rows: list[tuple], benchmark_items: list[str]) -> str:
    documents_df = table(
        spark, [(*row, None, "own", "own") for row in rows], DOCUMENTS_SCHEMA
    )
    documents_df.write.parquet(str(data_dir / "documents.parquet"))
    benchmark_df = from_rows(
        spark, enumerate(benchmark_items), "item_id long, text string"
    )
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    rng = random.Random(17)
    footer = generate_text(rng, 8)
    benchmark_item = generate_text(rng, 25)
    clean_texts = {
        doc_id: generate_text(rng, 50_000 if doc_id == 0 else 120)
        for doc_id in range(60)
    }
    rows = [
        (doc_id, f"{text}\n{footer}", "soft") for doc_id, text in clean_texts.items()
    ]
    clean_texts[None] = generate_text(rng, 120)
    rows += [
        *[
            (100, generate_text(rng, 100, "wy qj xx zd"), None),
            (101, None, "soft"),
            (102, "", None),
        ],
        *[
            (103, replace_random_words(rng, clean_texts[1], 1), "soft"),
            (104, clean_texts[2], None),
            rows[3],
        ],
        *[
            (105, f"{generate_text(rng, 90)} {benchmark_item}", "soft"),
            (None, clean_texts[None], None),
        ],
    ]
    data_dir = write_corpus(spark, tmp_path, rows, [benchmark_item, None])
    tokenized_rows = corpus_pipeline.run(
        spark, data_dir, str(tmp_path / "out")
    ).collect()

    stage_dfs = [
        spark.read.parquet(str(tmp_path / "out" / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.dtypes == queries.read_corpus_table(spark, data_dir, "documents").dtypes
        for df in stage_dfs
    )
    remaining_bad_ids = [
        [
            row.doc_id
            for row in collect_in_input_order(df)
            if row.doc_id not in clean_texts
        ]
        for df in stage_dfs
    ]
    assert remaining_bad_ids == [[103, 104, 105], [103, 104, 105], [105], []]
    final_documents = {
        row.doc_id: (row.text, row.n_chars, row.n_lines)
        for row in stage_dfs[-1].collect()
    }
    assert final_documents == {
        doc_id: (text, len(text), "own") for doc_id, text in clean_texts.items()
    }
    assert len(tokenized_rows) == len(clean_texts)
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in tokenized_rows
    )


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )


@pytest.mark.parametrize(
    "job",
    [
        queries.benchmark_overlap,
        queries.frequent_line_removal,
        queries.near_duplicate_classes,
    ],
)
def test_jobs_match_reference_sql(spark, sample_dir, job):
    assert_matches_sql(job(spark, sample_dir), sample_dir, stated_sql(job))
