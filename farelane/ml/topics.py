"""Vocabulary building, count vectors and topic modelling with latent Dirichlet allocation (LDA)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.functions.text import is_stop_word, words
from farelane.ml.allocation import LdaModel
from farelane.ml.cases import checkpoint_unweighted_deterministically
from farelane.operators.columns import select_without_pushdown

WORD_COUNTS_COLUMN = "word_counts"

ITERATIONS = 20


def occurrences(df: DataFrame, array_col: Column, output_col: str) -> DataFrame:
    """Count the occurrences of each element of an array column across all rows."""
    exploded_df = df.select(F.explode(array_col).alias(output_col))
    return exploded_df.groupBy(output_col).agg(F.count("*").alias("occurrences"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words in a text column, excluding stop words, and their total count."""

    column: str
    terms: list[str]
    total: int

    @classmethod
    def of(cls, df: DataFrame, column: str, vocab_size: int) -> Vocabulary:
        """Build the vocabulary. Unlike ``CountVectorizer``, break ties lexicographically."""
        counts_df = occurrences(df, words(F.col(column)), "word")
        filtered_df = counts_df.filter(~is_stop_word(F.col("word")))
        top_rows = filtered_df.orderBy(F.desc("occurrences"), "word").take(vocab_size)
        return cls(
            column,
            [row.word for row in top_rows],
            sum(row.occurrences for row in top_rows),
        )

    def count(self, df: DataFrame) -> DataFrame:
        """Add the sparse vector ``WORD_COUNTS_COLUMN``, ``term_indices`` and ``term_counts``."""
        # The vectorizer requires at least one term; the empty placeholder never matches a word.
        vectorizer = CountVectorizerModel.from_vocabulary(
            self.terms or [""], "_words", WORD_COUNTS_COLUMN
        )
        words_df = df.withColumn("_words", words(F.coalesce(self.column, F.lit(""))))
        sparse_vector = F.unwrap_udt(F.col(WORD_COUNTS_COLUMN))
        return vectorizer.transform(words_df).select(
            *df.columns,
            WORD_COUNTS_COLUMN,
            sparse_vector["indices"].alias("term_indices"),
            sparse_vector["values"].cast("array<int>").alias("term_counts"),
        )

    def corpus(self, df: DataFrame) -> DataFrame:
        """Return the nonzero count vectors, checkpointed with a deterministic layout."""
        vectors_df = select_without_pushdown(self.count(df), WORD_COUNTS_COLUMN)
        has_words = F.size(F.unwrap_udt(F.col(WORD_COUNTS_COLUMN))["indices"]) > 0
        return checkpoint_unweighted_deterministically(vectors_df.filter(has_words))


@dataclass(frozen=True)
class TopicModel:
    """An LDA topic model and its vocabulary."""

    vocabulary: Vocabulary
    model: LdaModel

    @classmethod
    def fit(
        cls, corpus_df: DataFrame, vocabulary: Vocabulary, k: int, seed: int
    ) -> TopicModel:
        """Fit with batch variational Bayes, using the whole corpus in every iteration."""
        return cls(
            vocabulary, LdaModel.fit(corpus_df, WORD_COUNTS_COLUMN, k, seed, ITERATIONS)
        )

    def term_weights(self) -> list[list[tuple[str, float]]]:
        """Return all (term, probability) pairs for each topic, by descending probability."""
        matrix = self.model.topicsMatrix().toArray()
        return [
            sorted(
                zip(self.vocabulary.terms, weights),
                key=lambda pair: (-pair[1], pair[0]),
            )
            for weights in (matrix / matrix.sum(axis=0)).T.tolist()
        ]

    def quality(self, corpus_df: DataFrame) -> dict[str, object]:
        """Return the log-likelihood and log-perplexity bounds and the learned topic prior."""
        log_likelihood = self.model.log_likelihood(corpus_df, WORD_COUNTS_COLUMN)
        return {
            "log_likelihood": log_likelihood,
            "log_perplexity": -log_likelihood / self.vocabulary.total,
            "topic_prior": self.model.prior.tolist(),
        }

    def mix(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add each document's topic distribution, or all zeros if it has no vocabulary terms."""
        scored_df = self.model.with_shares(
            self.vocabulary.count(df), WORD_COUNTS_COLUMN, "_shares"
        )
        return scored_df.select(*df.columns, F.col("_shares").alias(output_col))
