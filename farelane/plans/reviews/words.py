"""Text analysis of ride reviews: ride enrichment, tokenization and term frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.functions.text import (
    bigrams,
    is_stop_word,
    tokens,
    remove_stop_words,
    words,
)
from farelane.ml.topics import Vocabulary, occurrences
from farelane.operators.joins import join_dimensions
from farelane.reporting import write_report
from farelane.sources.literal import array_literal
from farelane.sources.tables import clean_table, raw_table
from farelane.workspace import job_folder


def reviewed_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join reviews to their rides.

    Orphan reviews, which have no matching ride, are kept with ``ride_found`` set to false.
    """
    rides = clean_table(spark, data_dir, "rides").select(
        F.col("id").alias("ride_id"),
        F.lit(True).alias("ride_found"),
        "driver_id",
        "rider_id",
        "service",
        "distance",
        "star_rating",
    )
    reviews = raw_table(spark, data_dir, "ride_reviews")
    return join_dimensions(reviews, {"ride_id": rides}, spread_by=["review"]).fillna(
        {"ride_found": False}
    )


def _load_tokenized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_table(spark, data_dir, "ride_reviews").withColumn(
        "words", words(F.col("review"))
    )


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each review into tokens, words, words excluding stop words, and bigrams.

    All arrays are lowercase and preserve order and duplicates. A null review yields null arrays.
    """
    return _load_tokenized_reviews(spark, data_dir).select(
        "ride_id",
        tokens(F.col("review")).alias("tokens"),
        "words",
        remove_stop_words(F.col("words")).alias("relevant_words"),
        bigrams(F.col("words")).alias("bigrams"),
    )


def review_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count word occurrences across reviews and flag stop words, for word clouds."""
    counts = occurrences(
        raw_table(spark, data_dir, "ride_reviews"), words(F.col("review")), "word"
    )
    return counts.withColumn("is_stop_word", is_stop_word(F.col("word")))


def review_bigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bigram occurrences across reviews to find phrases that word counts miss."""
    return occurrences(
        _load_tokenized_reviews(spark, data_dir), bigrams(F.col("words")), "bigram"
    )


def review_term_vectors(
    spark: SparkSession,
    data_dir: str,
    vocabulary_size: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Build a vocabulary of the most frequent words and compute term counts for each review.

    Stop words are excluded and terms are indexed by descending frequency. The vectors are sparse:
    each review lists only the terms it contains.
    """
    reviews = raw_table(spark, data_dir, "ride_reviews")
    vocabulary = Vocabulary.of(reviews, "review", vocabulary_size)
    output_dir = output or job_folder(spark, "review_term_vectors", data_dir)
    write_report(spark, output_dir, "vocabulary", terms=vocabulary.terms)
    terms = array_literal(vocabulary.terms, "string")
    return vocabulary.count(reviews).select(
        "ride_id",
        "term_indices",
        F.transform("term_indices", lambda index: terms[index]).alias("terms"),
        "term_counts",
    )
