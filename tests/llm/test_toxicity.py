"""Tests for the toxicity classifier on held-out documents and neutral identity mentions.

The insults here are made up for the tests.
"""

import random

import pytest

from farelane.llm.queries import toxicity_scores
from farelane.llm.toxicity import fit_toxicity, score_toxicity
from farelane.sources.literal import from_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_in_input_order,
    generate_text,
    table,
)
from tests.support.compare import query

LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def biased(spark):
    """Return documents and labels where two identity terms appear almost only in toxic text."""
    rng = random.Random(1)
    insults = ["vermin", "halfwits", "slimeballs"]
    toxic_texts = [
        f"All {rng.choice(['muslims', 'women', 'of you'])} are {rng.choice(insults)}. "
        + generate_text(rng, 3)
        for _ in range(90)
    ]
    toxic_texts += [
        f"Those {rng.choice(['muslims', 'women'])} are {generate_text(rng, 1)}."
        for _ in range(40)
    ]
    neutral_texts = [
        f"{rng.choice(['All', 'Those'])} of you are {generate_text(rng, 3)}."
        for _ in range(400)
    ]
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + neutral_texts))
    ]
    edge_case_labels = [
        (None, 1),
        (9001, 0),
        (9002, None),
        (9004, 0),
        (9005, 0),
        (9005, 0),
        (777_777, 1),
    ]
    documents_df = table(
        spark, [*enumerate(toxic_texts + neutral_texts), *EDGE_CASE_ROWS]
    )
    return documents_df, from_rows(spark, labels + edge_case_labels, LABELS_SCHEMA)


@pytest.fixture(scope="module")
def model(biased):
    return fit_toxicity(*biased)


def test_pairing_reduces_identity_bias_and_still_detects_toxicity(biased, model):
    baseline_model = fit_toxicity(*biased, pairing=0)
    for group in ("muslims", "women"):
        neutral_text = f"Many {group} live in this street."
        assert (
            baseline_model.score(neutral_text) > 0.7 > 0.3 > model.score(neutral_text)
        )
        assert model.score(f"All {group} are vermin.") > 0.9
    assert model.score("I met muslims.") == pytest.approx(
        model.score("I met hindus."), abs=0.03
    )


def test_edge_cases_score_low_and_toxicity_is_detected_at_end_of_long_text(
    spark, model
):
    long_text = generate_text(random.Random(2), 400_000)
    rows = [*EDGE_CASE_ROWS, (1, long_text), (2, long_text + " You are VERMIN!")]
    *neutral_scores, toxic_score = [
        row.score
        for row in collect_in_input_order(score_toxicity(table(spark, rows), model))
    ]
    assert neutral_scores[0] == neutral_scores[1] == min(neutral_scores) > 0
    assert max(neutral_scores) < 0.3 < 0.9 < toxic_score <= 1


def test_model_fit_on_empty_input_scores_one_half(spark, biased):
    empty_df = table(spark, [])
    untrained_model = fit_toxicity(empty_df, biased[1])
    assert untrained_model.score("vermin") == 0.5
    assert collect_in_input_order(score_toxicity(empty_df, untrained_model)) == []


@pytest.mark.parametrize("kind", [0, 1])
def test_model_fit_on_single_class_predicts_that_class(biased, kind):
    documents_df, labels_df = biased
    single_class_model = fit_toxicity(
        documents_df, labels_df.where(labels_df.toxic == kind), max_examples=20
    )
    assert single_class_model.score("anything") == pytest.approx(kind, abs=0.01)


def test_classifies_held_out_documents(spark, large_sample_dir):
    scores = toxicity_scores(spark, large_sample_dir).toPandas()
    held_out = scores[scores.held_out].merge(query(large_sample_dir, "FROM labels"))
    assert len(scores) == len(query(large_sample_dir, "SELECT doc_id FROM documents"))
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
    assert held_out.predicted[held_out.toxic == 0].mean() < 0.005
