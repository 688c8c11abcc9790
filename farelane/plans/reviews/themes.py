"""Topic modelling of rider reviews."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.concurrency import map_concurrently
from farelane.ml.topics import TopicModel, Vocabulary
from farelane.reporting import write_report_records
from farelane.sources.literal import from_rows
from farelane.sources.tables import raw_table
from farelane.workspace import cached, job_folder

SEED = 23456
NUM_TOP_TERMS = 5


def review_topics(
    spark: SparkSession,
    data_dir: str,
    topic_counts: Sequence[int] = (2, 3),
    vocabulary_size: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Fit a topic model for each value in ``topic_counts`` and rank each topic's terms by weight.

    A term's weight is its probability within the topic. Also reports each model's likelihood and
    top terms to help choose the number of topics.
    """
    reviews = raw_table(spark, data_dir, "ride_reviews")
    vocabulary = Vocabulary.of(reviews, "review", vocabulary_size)
    corpus = vocabulary.corpus(reviews)

    def fit_and_summarize(k: int) -> tuple[list[tuple], dict]:
        model = TopicModel.fit(corpus, vocabulary, k, SEED)
        term_weights = model.term_weights()
        top_terms = [
            [term for term, _ in topic[:NUM_TOP_TERMS]] for topic in term_weights
        ]
        term_rows = [
            (k, topic_id, term, weight, rank)
            for topic_id, topic in enumerate(term_weights)
            for rank, (term, weight) in enumerate(topic, 1)
        ]
        return term_rows, {"k": k, "leading_terms": top_terms, **model.quality(corpus)}

    with cached(corpus):
        results = map_concurrently(
            spark, fit_and_summarize, topic_counts if vocabulary.terms else ()
        )
    output_dir = output or job_folder(spark, "review_topics", data_dir)
    write_report_records(
        spark, output_dir, "topics", [summary for _, summary in results]
    )
    rows = [row for term_rows, _ in results for row in term_rows]
    return from_rows(
        spark, rows, "k int, topic int, term string, weight double, rank int"
    )


def review_topic_mixtures(
    spark: SparkSession, data_dir: str, k: int = 2, vocabulary_size: int = 100
) -> DataFrame:
    """Return each review's distribution over ``k`` topics; zeros if it has no vocabulary terms."""
    reviews = raw_table(spark, data_dir, "ride_reviews")
    vocabulary = Vocabulary.of(reviews, "review", vocabulary_size)
    if not vocabulary.terms:
        return reviews.withColumn("topic_shares", F.lit([0.0] * k))
    with cached(vocabulary.corpus(reviews)) as corpus:
        return TopicModel.fit(corpus, vocabulary, k, SEED).mix(reviews, "topic_shares")
