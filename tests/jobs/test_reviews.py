"""Compare text jobs with plain Python references, and topic models with a unigram baseline."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.ml.clustering import LDA

from farelane.functions.text import stop_words
from farelane.ml.topics import WORD_COUNTS_COLUMN, ITERATIONS, TopicModel, Vocabulary
from farelane.plans import reviews
from farelane.workspace import materialize
from tests.support import brute_force
from tests.support.compare import assert_rows_equal, query_rows


def review_rows(data_dir):
    return query_rows(data_dir, "SELECT ride_id, review FROM ride_reviews")


def log_likelihood_gain_per_word(counts, doc_topics, topics):
    """Return the topic model's per-word log-likelihood gain over a unigram baseline."""
    ratio = (doc_topics @ topics) / (counts.sum(axis=0) / counts.sum())
    return (counts * np.log(np.where(counts > 0, ratio, 1))).sum() / counts.sum()


def test_reviews_are_split_into_tokens_words_and_bigrams(spark, any_dir):
    def tokenize(text):
        if text is None:
            return [None] * 4
        words = brute_force.words(text)
        filtered_words = [word for word in words if word not in stop_words()]
        bigrams = [" ".join(pair) for pair in zip(words, words[1:])]
        return [
            re.findall(r"\S+", text.lower(), re.ASCII),
            words,
            filtered_words,
            bigrams,
        ]

    expected = [(ride_id, *tokenize(text)) for ride_id, text in review_rows(any_dir)]
    assert_rows_equal(reviews.tokenize_reviews(spark, any_dir), expected)


def test_every_word_is_counted(spark, any_dir):
    counts = Counter(
        word for _, text in review_rows(any_dir) for word in brute_force.words(text)
    )
    expected = [(word, count, word in stop_words()) for word, count in counts.items()]
    assert len(stop_words()) == 181
    assert_rows_equal(reviews.review_word_counts(spark, any_dir), expected)


def test_term_vectors_count_most_frequent_words(spark, any_dir, reports):
    rows = review_rows(any_dir)
    terms = brute_force.vocabulary(text for _, text in rows)

    def vectorize(text):
        counts = Counter(brute_force.words(text))
        matched = [term for term in terms if term in counts]
        return (
            [terms.index(term) for term in matched],
            matched,
            [counts[term] for term in matched],
        )

    expected = [(ride_id, *vectorize(text)) for ride_id, text in rows]
    assert_rows_equal(reviews.review_term_vectors(spark, any_dir), expected)
    assert reports()["vocabulary"] == [{"terms": terms}]


def test_topics_outperform_unigram_baseline(spark, sample_dir, reports):
    texts = [text for _, text in review_rows(sample_dir)]
    terms = brute_force.vocabulary(texts)
    counts = brute_force.term_counts(texts, terms)
    counts = counts[counts.any(axis=1)]
    result = reviews.review_topics(spark, sample_dir)

    for k in (2, 3):
        weights = result.where(result.k == k).toPandas()
        topics = weights.pivot(index="topic", columns="term", values="weight")[
            terms
        ].to_numpy()
        doc_topics = np.full((len(counts), k), 1 / k)
        for _ in range(100):
            doc_topics *= (
                (counts / (doc_topics @ topics))
                @ topics.T
                / counts.sum(axis=1, keepdims=True)
            )
        ranked = weights.sort_values(
            ["topic", "weight", "term"], ascending=[True, False, True]
        )
        assert list(ranked["rank"]) == list(range(1, 101)) * k
        assert np.allclose(topics.sum(axis=1), 1)
        assert log_likelihood_gain_per_word(counts, doc_topics, topics) > 0.2
    assert sorted(len(report["leading_terms"]) for report in reports()["topics"]) == [
        2,
        3,
    ]


def test_topic_distributions_outperform_uniform_baseline(spark, sample_dir):
    mixtures = reviews.review_topic_mixtures(spark, sample_dir).toPandas()
    counts = brute_force.term_counts(
        mixtures.review, brute_force.vocabulary(mixtures.review)
    )
    doc_topics = np.stack(mixtures.topic_shares)
    topics = doc_topics.T @ counts
    assert (
        log_likelihood_gain_per_word(
            counts, doc_topics, topics / topics.sum(axis=1, keepdims=True)
        )
        > 0.2
    )


def test_topic_distribution_is_zero_only_without_vocabulary_terms(spark, awkward_dir):
    mixtures = reviews.review_topic_mixtures(spark, awkward_dir)
    terms = set(brute_force.vocabulary(text for _, text in review_rows(awkward_dir)))
    assert_rows_equal(mixtures.drop("topic_shares"), review_rows(awkward_dir))
    for _, text, distribution in mixtures.collect():
        assert sum(distribution) == pytest.approx(
            0 if terms.isdisjoint(brute_force.words(text)) else 1
        )


def test_all_rare_words_in_large_corpus_contribute_to_topics(spark):
    rare_words = [f"rare{first}{second}" for first in "abcdef" for second in "abcdef"]
    df = spark.createDataFrame(
        [(text,) for text in ["usual"] * 21_000 + rare_words], "review string"
    )
    vocabulary = Vocabulary.of(df, "review", 100)
    corpus = vocabulary.corpus(df)
    expected_counts = (
        TopicModel.fit(corpus, vocabulary, 2, seed=1).model.topicsMatrix().toArray()
    )
    assert corpus.count() == 21_036
    # Each word has a prior of 0.5 in both topics, and each rare word occurs once.
    assert np.allclose(expected_counts.sum(axis=1)[1:], 2, atol=0.95)


def test_batched_lda_matches_mllib_per_document_fit(spark, monkeypatch):
    # Synthetic reviews on two themes, including duplicates and empty or null text.
    rng = np.random.default_rng(3)
    themes = [["seat", "door", "clean"], ["late", "slow", "clean"]]
    texts = [
        " ".join(rng.choice(themes[i % 2], rng.integers(1, 6))) for i in range(200)
    ]
    df = spark.createDataFrame(
        list(enumerate([*texts, "", None])), "id int, review string"
    )
    vocabulary = Vocabulary.of(df, "review", 100)
    corpus = materialize(
        vocabulary.corpus(df).repartition(3).sortWithinPartitions(WORD_COUNTS_COLUMN)
    )
    lda_params = {"maxIter": ITERATIONS, "subsamplingRate": 1.0, "learningOffset": 1.0}
    mllib_model = LDA(featuresCol=WORD_COUNTS_COLUMN, k=3, seed=7, **lda_params).fit(
        corpus
    )
    expected = mllib_model.transform(vocabulary.count(df)).orderBy("id").collect()

    monkeypatch.setattr(LDA, "fit", lambda *_: pytest.fail("fitted text by text"))
    topic_model = TopicModel.fit(corpus, vocabulary, 3, seed=7)
    metrics = topic_model.quality(corpus)
    actual = topic_model.mix(df, "shares").orderBy("id").collect()
    assert np.allclose(
        topic_model.model.topics, mllib_model.topicsMatrix().toArray(), rtol=1e-8
    )
    assert metrics["topic_prior"] == pytest.approx(
        list(mllib_model.estimatedDocConcentration())
    )
    assert metrics["log_likelihood"] == pytest.approx(mllib_model.logLikelihood(corpus))
    assert np.allclose(
        [row.shares for row in actual], [row.topicDistribution for row in expected]
    )
