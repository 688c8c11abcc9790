"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, NIPS 2010).

MLlib's ``LDA`` is dominated by per-document setup overhead in every iteration. Here each task
processes documents in vectorized batches, evaluating consecutive duplicates only once, and Spark
aggregates the partial sums. The updates and random draws match MLlib's, so the same seed produces
the same model.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelane.ml.dirichlet import (
    digamma,
    kl_divergence,
    dirichlet_expectation,
    update_prior,
)
from farelane.shipping import ship_library

# MLlib's offset of 1024 makes the learning rate so low that topics barely move from their initial values.
LEARNING_OFFSET = 1.0
LEARNING_DECAY = 0.51

# Inference initializes every document with the same values, regardless of the training seed.
_SCORING_SEED = 1421925485
_INIT_GAMMA_SHAPE = 100.0
_CONVERGENCE_TOLERANCE = 1e-3
_EPSILON = 1e-100


@dataclass(frozen=True)
class _TermCountBatch:
    """Flattened ``terms`` and ``counts`` for a batch, with the number of entries per document."""

    sizes: np.ndarray
    terms: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, terms: pa.ListArray, counts: pa.ListArray) -> _TermCountBatch:
        sizes, flat_terms = (
            array.to_numpy() for array in (terms.value_lengths(), terms.flatten())
        )
        return cls(
            sizes.astype(int), flat_terms.astype(int), counts.flatten().to_numpy()
        )

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def only(self, doc_mask: np.ndarray) -> _TermCountBatch:
        entry_mask = np.repeat(doc_mask, self.sizes)
        return _TermCountBatch(
            self.sizes[doc_mask], self.terms[entry_mask], self.counts[entry_mask]
        )

    def runs(self) -> tuple[_TermCountBatch, np.ndarray]:
        """Run-length encode the batch, returning each run's first document and the run lengths."""
        doc_indices = self.owners()
        previous = np.arange(len(doc_indices)) - self.sizes[doc_indices]
        differs = (self.terms != self.terms[previous]) | (
            self.counts != self.counts[previous]
        )
        is_run_start = np.diff(self.sizes, prepend=-1) != 0
        is_run_start[doc_indices[differs]] = True
        return self.only(is_run_start), np.diff(
            np.flatnonzero(is_run_start), append=len(is_run_start)
        )


@dataclass(frozen=True)
class LdaModel:
    """An LDA model: a terms-by-topics weight matrix and the document-topic prior."""

    topics: np.ndarray
    prior: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, column: str, k: int, seed: int, iterations: int
    ) -> LdaModel:
        """Fit on non-empty sparse count vectors, using a corpus-sized sample in each iteration."""
        spark = corpus.sparkSession
        vocab_size = corpus.first()[column].size
        partition_ids = range(corpus.rdd.getNumPartitions())
        next_seed = spark._jvm.java.util.Random(seed).nextLong
        initial_topics = (
            _random_init(spark, [next_seed()], k * vocab_size).reshape(k, vocab_size).T
        )
        model = cls(initial_topics, np.full(k, 1 / k))
        for iteration in range(1, iterations + 1):
            batch, base_seed = corpus.sample(True, 1.0, next_seed()), next_seed()
            initial_gammas = _random_init(
                spark, [base_seed + partition_id for partition_id in partition_ids], k
            )
            learning_rate = (LEARNING_OFFSET + iteration) ** -LEARNING_DECAY
            model = model._moved(batch, column, initial_gammas, learning_rate)
        return model

    def topicsMatrix(self) -> DenseMatrix:
        """Return the topics matrix in the same format as MLlib's ``LDAModel``."""
        return DenseMatrix(*self.topics.shape, self.topics.ravel("F"))

    def log_likelihood(self, corpus: DataFrame, column: str) -> float:
        """Return the variational lower bound on the log likelihood of the corpus."""
        (initial_gamma,) = _random_init(
            corpus.sparkSession, [_SCORING_SEED], len(self.prior)
        )

        def compute_bound(docs: _TermCountBatch, weights: np.ndarray) -> np.ndarray:
            posteriors = self._posteriors(docs, initial_gamma)
            term_probs = self._joint_chances(
                docs, dirichlet_expectation(posteriors)
            ).sum(axis=0)
            term_log_likelihood = (
                np.log(term_probs) * docs.counts * weights[docs.owners()]
            ).sum()
            return np.array(
                [
                    term_log_likelihood
                    - kl_divergence(posteriors.repeat(weights, axis=1), self.prior)
                ]
            )

        term_prior = np.full(len(self.topics), 1 / len(self.prior))
        return float(
            _sum_over_batches(corpus, column, compute_bound).sum()
        ) - kl_divergence(self.topics, term_prior)

    def with_shares(self, df: DataFrame, column: str, output_column: str) -> DataFrame:
        """Add the topic distribution of each count vector. Empty vectors get all zeros."""
        ship_library(df.sparkSession)
        (initial_gamma,) = _random_init(
            df.sparkSession, [_SCORING_SEED], len(self.prior)
        )

        @F.arrow_udf("array<double>")
        def infer_topics(terms: pa.Array, counts: pa.Array) -> pa.Array:
            docs = _TermCountBatch.of(terms, counts)
            posteriors = self._posteriors(docs, initial_gamma)
            distributions = posteriors / posteriors.sum(axis=0) * (docs.sizes > 0)
            return pa.array(distributions.T.tolist(), pa.list_(pa.float64()))

        return df.withColumn(output_column, infer_topics(*_parts(column)))

    def _moved(
        self,
        batch: DataFrame,
        column: str,
        initial_gammas: np.ndarray,
        learning_rate: float,
    ) -> LdaModel:
        """Return the model after one update. Each partition uses its own row of ``initial_gammas``."""
        k = len(self.prior)

        def compute_sufficient_stats(
            docs: _TermCountBatch, weights: np.ndarray
        ) -> np.ndarray:
            log_theta = dirichlet_expectation(
                self._posteriors(docs, initial_gammas[TaskContext.get().partitionId()])
            )
            joint = self._joint_chances(docs, log_theta)
            joint *= (
                docs.counts * weights[docs.owners()] / (joint.sum(axis=0) + _EPSILON)
            )
            expected_counts = [
                np.bincount(docs.terms, topic, len(self.topics)) for topic in joint
            ]
            return np.concatenate(
                [[weights.sum()], (log_theta * weights).sum(axis=1), *expected_counts]
            )

        num_docs, log_theta_sum, expected_counts = np.split(
            _sum_over_batches(batch, column, compute_sufficient_stats), [1, k + 1]
        )
        if not len(num_docs):
            return self
        topics = (1 - learning_rate) * self.topics + learning_rate * (
            expected_counts.reshape(k, -1).T + 1 / k
        )
        return LdaModel(
            topics, update_prior(self.prior, log_theta_sum / num_docs, learning_rate)
        )

    @cached_property
    def _term_chances(self) -> np.ndarray:
        return np.ascontiguousarray(np.exp(dirichlet_expectation(self.topics)).T)

    def _joint_chances(
        self, docs: _TermCountBatch, log_theta: np.ndarray
    ) -> np.ndarray:
        """Return the joint topic-term probability for each topic (row) and batch entry (column)."""
        joint = self._term_chances.take(docs.terms, axis=1)
        joint *= np.exp(log_theta).repeat(docs.sizes, axis=1)
        return joint

    def _posteriors(
        self, docs: _TermCountBatch, initial_gamma: np.ndarray
    ) -> np.ndarray:
        """Iterate each document's Dirichlet parameters (gamma) to convergence, one column each."""
        posteriors = initial_gamma[:, None].repeat(len(docs.sizes), axis=1)
        active = np.flatnonzero(docs.sizes)
        docs = docs.only(docs.sizes > 0)
        while len(active):
            previous = posteriors.take(active, axis=1)
            # Dirichlet expectation up to a term common to all topics, which normalization cancels.
            joint = self._joint_chances(docs, digamma(previous))
            joint *= docs.counts / (joint.sum(axis=0) + _EPSILON)
            topic_counts = np.add.reduceat(
                joint, docs.sizes.cumsum() - docs.sizes, axis=1
            )
            posteriors[:, active] = updated = topic_counts + self.prior[:, None]
            not_converged = (
                np.abs(updated - previous).mean(axis=0) > _CONVERGENCE_TOLERANCE
            )
            if not not_converged.all():
                active = active[not_converged]
                docs = docs.only(not_converged)
        return posteriors


def _random_init(spark: SparkSession, seeds: list[int], size: int) -> np.ndarray:
    """Draw one row of gamma-distributed values near 1 per seed, using the same RNG as MLlib."""
    mersenne_twister = spark._jvm.org.apache.commons.math3.random.MersenneTwister
    distributions = spark._jvm.breeze.stats.distributions
    gamma = distributions.Gamma
    rand_basis = distributions.RandBasis
    # Py4J would pass a small seed as an int, which produces a different random sequence.
    seed_words = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
    rows = []
    for seed in seeds:
        seed_words[0], seed_words[1] = np.array([seed], ">i8").view(">i4").tolist()
        draw = gamma(
            _INIT_GAMMA_SHAPE,
            1 / _INIT_GAMMA_SHAPE,
            rand_basis(mersenne_twister(seed_words)),
        ).draw
        rows.append([draw() for _ in range(size)])
    return np.array(rows)


def _parts(column: str) -> list[Column]:
    return [
        F.unwrap_udt(F.col(column))[field].alias(field)
        for field in ("indices", "values")
    ]


def _sum_over_batches(
    corpus: DataFrame,
    column: str,
    batch_fn: Callable[[_TermCountBatch, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum ``batch_fn`` over run-length encoded batches. Return an empty array for an empty corpus."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sums := [
            batch_fn(*_TermCountBatch.of(*batch.columns).runs()) for batch in batches
        ]:
            yield pa.record_batch(
                {"place": np.arange(len(sums[0])), "value": sum(sums)}
            )

    ship_library(corpus.sparkSession)
    partial_sums = corpus.select(_parts(column)).mapInArrow(
        sum_partition, "place long, value double"
    )
    totals = partial_sums.groupBy("place").sum("value").collect()
    return np.array([total for _, total in sorted(totals)])
