"""Tests comparing the Jaccard join and its steps with brute-force pairwise comparison."""

import itertools
import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from farelane.llm import voronoi
from farelane.llm.components import connected_components
from farelane.llm.jaccard_join import drop_near_duplicates, jaccard_join
from farelane.scratch import Scratch
from farelane.session import overridden
from farelane.sources.literal import from_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    replace_random_words,
    collect_in_input_order,
    generate_text,
    table,
)


def corpus() -> list[tuple]:
    rng = random.Random(14)
    article, long_text, passage = (
        generate_text(rng, num_words) for num_words in (150, 30_000, 60)
    )
    words = [f"w{i}" for i in range(700)]
    texts = [
        *(replace_random_words(rng, article, rng.randrange(6)) for _ in range(70)),
        *(" ".join(words[start : start + 100]) for start in range(0, 600, 4)),
        *(f"{passage} {generate_text(rng, 40)}" for _ in range(20)),
        *(
            " ".join(f"t{i}" for i in range(count))
            for count in (10, 11, 12, 14, 19, 22)
        ),
        *(
            "two words",
            "TWO\t\nwords ",
            "two",
            "Été",
            "été",
            long_text,
            replace_random_words(rng, long_text, 300),
        ),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, article)]


def expected_components(
    rows: list[tuple], shingle_size: int, threshold: str
) -> list[tuple]:
    shingle_sets = [brute_force.shingles(text, shingle_size) for _, text in rows]
    edges = brute_force.jaccard_edges(shingle_sets, Fraction(threshold))
    components = brute_force.classes([doc_id for doc_id, _ in rows], edges)
    return [
        (len(shingles), *component)
        for shingles, component in zip(shingle_sets, components)
    ]


@pytest.mark.parametrize(
    ("words", "similarity", "leaf_size"), [(3, "0.9", 8), (5, "0.8", 256)]
)
def test_finds_each_similar_pair_exactly_once(
    spark, monkeypatch, words, similarity, leaf_size
):
    monkeypatch.setattr(voronoi, "SETS_PER_BLOCK", 16)
    rows = corpus()
    joined_df = jaccard_join(
        table(spark, rows),
        words=words,
        similarity=float(similarity),
        leaf_size=leaf_size,
    )
    actual = [
        (row.n_shingles, row.n_links, row.component_id)
        for row in collect_in_input_order(joined_df)
    ]
    assert actual == expected_components(rows, words, similarity)


def test_partitioning_bounds_region_size_and_assigns_each_similar_pair_once(spark):
    shingle_sets = [set(range(start, start + 100)) for start in range(0, 900, 3)]
    rows = [
        ("all", node, sorted(shingles)) for node, shingles in enumerate(shingle_sets)
    ]
    with Scratch(spark) as scratch:
        df = from_rows(spark, rows, "region string, node long, shingles array<long>")
        assignments = (
            voronoi.voronoi_regions(df, 0.1, 20, scratch).orderBy("node").collect()
        )
    regions = defaultdict(list)
    for row in assignments:
        regions[row.region].append(row)
    pairs = (
        pair
        for members in regions.values()
        for pair in itertools.combinations(members, 2)
    )
    pair_counts = Counter(
        (left.node, right.node) for left, right in pairs if not left.guest & right.guest
    )

    assert set(pair_counts.values()) == {1}
    assert set(pair_counts) >= brute_force.jaccard_edges(shingle_sets, Fraction(9, 10))
    assert max(map(len, regions.values())) <= 20


def test_keeps_one_row_per_near_duplicate_cluster(spark):
    rng = random.Random(15)
    article = generate_text(rng, 200)
    rows = [
        (5, article),
        (3, replace_random_words(rng, article, 1)),
        (3, replace_random_words(rng, article, 1)),
        (None, article),
    ]
    rows += [*[(None, "no id twice")] * 2, *EDGE_CASE_ROWS]
    deduplicated = collect_in_input_order(drop_near_duplicates(table(spark, rows)))
    assert [row.doc_id for row in deduplicated] == [
        3,
        None,
        *(doc_id for doc_id, _ in EDGE_CASE_ROWS[:-1]),
    ]


def test_connected_components_merges_chains_across_arrow_batches(spark):
    nodes = random.Random(16).sample(range(1_000), 90)
    chains = nodes[:60], nodes[60:]
    edges = [edge for chain in chains for edge in itertools.pairwise(chain)]
    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "4"}
    with Scratch(spark) as scratch, overridden(spark, small_batch_conf):
        components_df = connected_components(
            from_rows(spark, sorted(edges), "a long, b long"), scratch
        )
        assert dict(components_df.collect()) == {
            node: min(chain) for chain in chains for node in chain
        }


def test_empty_input_returns_no_rows(spark):
    assert collect_in_input_order(jaccard_join(table(spark, []))) == []
