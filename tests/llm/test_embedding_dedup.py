"""Tests comparing embedding deduplication with brute-force pairwise cosine similarity."""

import numpy as np

from farelane.llm import embedding_dedup
from farelane.llm.cells import CellIndex
from farelane.llm.embedding_dedup import COSINE_THRESHOLD, deduplicate_embeddings
from tests.llm import brute_force
from tests.llm.corpus import collect_in_input_order, table

VECTORS_SCHEMA = "vec_id long, embedding array<double>, kind int"


def actual_and_expected(spark, rows: list[tuple], **options) -> tuple[list, list]:
    ids, vectors, kinds = map(list, zip(*rows))
    result = collect_in_input_order(
        deduplicate_embeddings(
            table(spark, rows, VECTORS_SCHEMA), within="kind", **options
        )
    )
    assert all(row.kept == (row.vec_id == row.component_id) for row in result)
    expected = brute_force.classes(
        ids, brute_force.cosine_edges(vectors, kinds, COSINE_THRESHOLD)
    )
    return [(row.n_links, row.component_id) for row in result], expected


def test_handles_transitive_matches_duplicates_and_invalid_vectors(spark):
    chain = [[np.cos(angle), np.sin(angle), 0.0] for angle in np.arange(12) * 0.3]
    invalid_vectors = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 0.0],
        [np.nan, 1.0, 0.0],
        [np.inf, 1.0, 0.0],
    ]
    rows = [
        *((50 - 7 * i % 12, vector, 1) for i, vector in enumerate(chain)),
        *((100 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)),
        *[
            (1, chain[0], 2),
            (2, chain[0], None),
            (3, chain[0], None),
            (4, [1.0, 0.0], 1),
        ],
        *[(5, [0.0, 0.0, 2.0], 1)] * 2,
        *[
            (None, [0.0, -0.0, 9.0], 1),
            (None, [0.0, 0.0, -1.0], 1),
            (5, [0.0, -1.0, -1.0], 1),
        ],
    ]
    actual, expected = actual_and_expected(spark, rows)
    assert actual == expected


def test_multilevel_index_reaches_90_percent_recall_just_above_threshold(
    spark, as_if_large
):
    rng = np.random.default_rng(7)
    base, noise = rng.normal(size=(2, 2_000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    noise -= base * (noise * base).sum(axis=1, keepdims=True)
    near_duplicates = 0.935 * base + np.sqrt(1 - 0.935**2) * noise / np.linalg.norm(
        noise, axis=1, keepdims=True
    )
    rows = [
        (vec_id, vector, 0)
        for vec_id, vector in enumerate(np.vstack([base, near_duplicates]).tolist())
    ]
    actual, expected = actual_and_expected(
        spark, rows, index=CellIndex(cell_size=32, branches=32)
    )
    assert all(
        n_links <= max_links for (n_links, _), (max_links, _) in zip(actual, expected)
    )
    assert (
        sum(n_links for n_links, _ in actual)
        >= 0.9 * sum(n_links for n_links, _ in expected)
        > 0
    )


def test_probe_count_scales_up_for_groups_with_many_cells(spark):
    rng = np.random.default_rng(9)
    bases = np.linalg.qr(rng.normal(size=(1_600, 64, 2)))[0]
    paired_vectors = [bases @ [1, 0], bases @ [0.931, np.sqrt(1 - 0.931**2)]]
    rows = [
        (vec_id, vector, int(vec_id % 1_600 < 10))
        for vec_id, vector in enumerate(np.vstack(paired_vectors).tolist())
    ]
    low_probe_index = CellIndex(cell_size=32, probes=2, branches=32, sample_size=64)
    actual, expected = actual_and_expected(spark, rows, index=low_probe_index)
    assert all(
        approx in (exact, (0, row[0]))
        for row, approx, exact in zip(rows, actual, expected)
    )
    assert all(
        approx == exact for row, approx, exact in zip(rows, actual, expected) if row[2]
    )
    assert (
        sum(n_links for n_links, _ in actual)
        >= 0.95 * sum(n_links for n_links, _ in expected)
        > 0
    )


def test_large_near_duplicate_cluster_is_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "VECTORS_PER_BLOCK", 64)
    rng = np.random.default_rng(8)
    vectors = np.vstack(
        [rng.normal(size=(600, 32)), rng.normal(1, 0.05, size=(300, 32))]
    )
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(vectors.tolist())]
    actual, expected = actual_and_expected(spark, rows)
    assert actual == expected


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_in_input_order(deduplicate_embeddings(table(spark, [], VECTORS_SCHEMA)))
        == []
    )
