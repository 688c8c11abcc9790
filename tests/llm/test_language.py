"""Tests for language identification on held-out documents and for Kneser-Ney probabilities."""

import random

import numpy as np
import pytest

from farelane.llm.kneser_ney import KneserNey, grams_of
from farelane.llm.language import drop_rejected, fit_languages, identify_language
from farelane.llm.queries import read_corpus_table, document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_in_input_order,
    generate_text,
    table,
)
from tests.support.compare import query

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {
    "soft": "ka lo mi ne su ta",
    "hard": "brr tsk grz pfl ück",
    "greek": "κα λο μι νε",
}
UNKNOWN_SYLLABLES = "wy qj xx zd hh"


@pytest.fixture(scope="module")
def identifier(spark):
    rng = random.Random(4)
    rows = [
        (lang, generate_text(rng, 80, syllables))
        for lang, syllables in SYLLABLES.items()
        for _ in range(60)
    ]
    edge_cases = [
        (None, generate_text(rng, 500, UNKNOWN_SYLLABLES)),
        ("soft", None),
        ("mute", "123"),
        rows[0],
    ]
    return fit_languages(table(spark, rows + edge_cases, LABELLED_SCHEMA))


@pytest.mark.parametrize("context", ["kal", " mi", "zzk", "qqq"])
def test_conditional_probabilities_sum_to_one(context):
    model = KneserNey.estimate(
        *np.unique(grams_of(generate_text(random.Random(5), 500)), return_counts=True)
    )
    packed_context = int.from_bytes(context.encode("utf-16-le"), "little")
    ngrams = np.arange(1 << 16, dtype=np.uint64) << 48 | np.uint64(packed_context)
    assert np.exp2(-model.bits(ngrams)).sum() == pytest.approx(1, abs=1e-5)


def test_lower_orders_favour_letters_with_high_continuation_counts():
    text = "abcx " * 200 + "dy ey fy gy hy"
    model = KneserNey.estimate(*np.unique(grams_of(text), return_counts=True))
    backoff_bits = [model.bits(grams_of(f"qqq{letter}"))[3] for letter in "yx"]
    assert backoff_bits[0] < backoff_bits[1]


def test_identifies_known_languages_and_rejects_others(spark, identifier):
    rng = random.Random(6)
    known_texts = [
        generate_text(rng, 30, syllables).upper() for syllables in SYLLABLES.values()
    ]
    mostly_hard_text = (
        generate_text(rng, 2_000, SYLLABLES["soft"])
        + " "
        + generate_text(rng, 300_000, SYLLABLES["hard"])
    )
    texts = [
        *known_texts,
        mostly_hard_text,
        generate_text(rng, 30, UNKNOWN_SYLLABLES),
        "привет мир",
        None,
        "",
        "12 + 3 😀",
    ]
    documents_df = table(spark, list(enumerate(texts)))
    rows = collect_in_input_order(identify_language(documents_df, identifier))

    assert [row.lang_pred for row in rows[:4]] == [*SYLLABLES, "hard"]
    assert all(row.score > 0.99 for row in rows[:4])
    assert {row.lang_pred for row in rows[4:6]} <= set(SYLLABLES)
    assert [(row.lang_pred, row.score, row.bits) for row in rows[6:]] == [
        ("und", 0, None)
    ] * 3
    assert [row.rejected for row in rows] == [False] * 4 + [True] * 5
    assert [
        row.doc_id
        for row in collect_in_input_order(drop_rejected(documents_df, identifier))
    ] == [0, 1, 2, 3]


@pytest.mark.parametrize("max_grams", [0, 60, 100_000])
def test_pruning_preserves_counts_and_moves_probability_mass_to_lower_orders(
    spark, max_grams
):
    text = generate_text(random.Random(7), 500, "ka lo mi ne su ta 語言")
    ngrams, counts = np.unique(grams_of(text), return_counts=True)
    full_model = KneserNey.estimate(ngrams, counts)
    fitted = fit_languages(
        table(spark, [("soft", text)], LABELLED_SCHEMA), max_grams=max_grams
    )
    pruned_model = fitted.models["soft"]

    stored = ngrams[pruned_model.shares[-1].get(ngrams, 0.0) > 0]
    assert min(max_grams // 2, len(ngrams)) <= len(stored) <= max_grams
    assert pruned_model.shares[-1].get(stored, 0.0) == pytest.approx(
        full_model.shares[-1].get(stored, 0.0)
    )
    lower_order, expected = (
        KneserNey(model.shares[:-1], model.leftovers[:-1])
        for model in (pruned_model, full_model)
    )
    assert lower_order.bits(ngrams) == pytest.approx(expected.bits(ngrams))
    for context in ngrams[np.argsort(-counts)[::40]] << 16 >> 16:
        continuations = np.arange(1 << 16, dtype=np.uint64) << 48 | context
        assert np.exp2(-pruned_model.bits(continuations)).sum() == pytest.approx(
            1, abs=1e-5
        )


def test_ties_are_broken_by_language_name(spark):
    tied_identifier = fit_languages(
        table(spark, [("b", "same words"), ("a", "same words")], LABELLED_SCHEMA)
    )
    predictions = tied_identifier.judge(["same"])
    assert (predictions["lang_pred"][0], predictions["score"][0]) == ("a", 0.5)


def test_empty_training_set_predicts_undetermined_and_rejects_nothing(spark):
    empty_identifier = fit_languages(table(spark, [], LABELLED_SCHEMA))
    rows = collect_in_input_order(
        identify_language(table(spark, EDGE_CASE_ROWS), empty_identifier)
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [("und", False)] * len(
        EDGE_CASE_ROWS
    )
    assert (
        collect_in_input_order(identify_language(table(spark, []), empty_identifier))
        == []
    )


def test_identifies_language_of_held_out_documents(spark, sample_dir):
    predictions = document_languages(spark, sample_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        query(sample_dir, "SELECT doc_id, lang FROM documents")
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.99
    assert held_out.rejected.mean() < 0.01


def test_rejects_unseen_language_with_same_script(spark, large_sample_dir):
    documents_df = read_corpus_table(spark, large_sample_dir, "documents")
    predictions_df = identify_language(
        documents_df, fit_languages(documents_df.where("lang != 'en'"))
    )
    flags_df = predictions_df.selectExpr("lang", "int(rejected) AS rejected")
    rejection_rates = dict(flags_df.groupBy("lang").avg("rejected").collect())
    assert rejection_rates["en"] > 0.95
    assert max(rejection_rates[lang] for lang in ("de", "es", "fr")) < 0.01
