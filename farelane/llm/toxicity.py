"""A toxicity classifier regularized against identity-term bias.

Abuse often names a group, so a plain classifier learns that the name itself is toxic. Here every
labelled sentence with an identity term is paired with copies in which the term is swapped, and the
squared logit difference is added to the loss (counterfactual logit pairing, Garg et al., 2019).

The classifier is a logistic regression on the presence of words and word stems. Its weights are
non-negative, so no amount of harmless text can mask an abusive passage. They are regularized
towards each feature's log odds, so a rare insult counts even if it only co-occurred with others.
An identity term's log odds are the bias to be removed, so its weight is regularized towards 0.
"""

from __future__ import annotations

import functools
import math
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, map_chunks, make_struct_udf
from farelane.llm.columns import extract_fields, text_or_empty, with_derived_columns
from farelane.llm.identity_terms import (
    IDENTITY_TERMS,
    generate_counterfactuals,
    extract_words,
)
from farelane.scratch import Scratch

MAX_EXAMPLES = 30_000
MAX_FEATURES = 2_000
STEM_LENGTHS = (4, 5)

# Minimum log-likelihood ratio (G-test) statistic for a feature, corresponding to p = 0.001.
_MIN_FEATURE_SIGNIFICANCE = 10.8
_L2_PENALTY = 1.0
_STEPS, _SETTLED = 5_000, 1e-6


def extract_features(words: set[str]) -> set[str]:
    """Return the words and their hyphen-suffixed stems, which generalize to unseen inflections."""
    stems = {
        word[:length]
        for length in STEM_LENGTHS
        for word in words
        if len(word) >= length
    }
    return words | {f"{stem}-" for stem in stems}


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model: a text's logit is the intercept plus its features' weights."""

    weights: dict[str, float]
    intercept: float

    def score(self, text: str) -> float:
        """Return the probability that the text is toxic."""
        features = sorted(
            self.weights.keys() & extract_features(set(extract_words(text)))
        )
        return float(
            _sigmoid(self.intercept + sum(self.weights[name] for name in features))
        )


def _select_features(
    examples: DataFrame, n_toxic: int, n_clean: int, max_features: int
) -> dict[str, float]:
    """Return the features most significantly associated with toxicity, with shrunken log odds."""

    def count_features(chunk: pa.RecordBatch) -> Columns:
        doc_features = [
            list(extract_features(set(extract_words(text))))
            for text in chunk["text"].to_pylist()
        ]
        feature_lists = pa.array(doc_features, pa.list_(pa.string()))
        labels = chunk["label"].take(feature_lists.value_parent_indices())
        rows = pa.table({"feature": feature_lists.flatten(), "label": labels})
        sums = rows.group_by("feature", False).aggregate(
            [("label", "sum"), ("label", "count")]
        )
        return {name: sums[name].combine_chunks() for name in sums.column_names}

    def log_likelihood(*counts: Column) -> Column:
        return sum(
            F.when(n > 0, n * F.log(n / sum(counts))).otherwise(0) for n in counts
        )

    partial_counts = map_chunks(
        examples, count_features, "feature string, label_sum long, label_count long"
    )
    toxic_freq = F.sum("label_sum")
    clean_freq = F.sum("label_count") - F.sum("label_sum")
    split_loglik = log_likelihood(toxic_freq, clean_freq) + log_likelihood(
        n_toxic - toxic_freq, n_clean - clean_freq
    )
    g_statistic = 2 * (split_loglik - log_likelihood(F.lit(n_toxic), F.lit(n_clean)))
    smoothing = 1 / (n_toxic + n_clean)
    log_odds = F.log(
        (toxic_freq / n_toxic + smoothing) / (clean_freq / n_clean + smoothing)
    )
    scored = partial_counts.groupBy("feature").agg(
        g_statistic.alias("evidence"), log_odds.alias("log_odds")
    )
    significant = scored.filter(
        (F.col("evidence") >= _MIN_FEATURE_SIGNIFICANCE) & (F.col("log_odds") > 0)
    )
    top_features = significant.orderBy(F.desc("evidence"), "feature").take(max_features)
    return {
        row.feature: row.log_odds * (1 - _MIN_FEATURE_SIGNIFICANCE / row.evidence)
        for row in top_features
    }


def _build_training_rows(
    examples: DataFrame, vocabulary: list[str], terms: Sequence[Sequence[str]]
) -> DataFrame:
    """Return distinct rows of example features and counterfactual feature changes, with counts."""
    feature_index = {feature: index for index, feature in enumerate(vocabulary)}

    def get_feature_ids(words: set[str]) -> set[int]:
        return {
            feature_index[feature]
            for feature in feature_index.keys() & extract_features(words)
        }

    def featurize(chunk: pa.RecordBatch) -> Columns:
        rows = []
        for text, label in zip(
            chunk["text"].to_pylist(), chunk["label"].to_pylist(), strict=True
        ):
            words = set(extract_words(text))
            rows.append((label, sorted(get_feature_ids(words)), [], 1))
            if all(map(words.isdisjoint, terms)):
                continue
            swaps = (
                map(get_feature_ids, pair)
                for pair in generate_counterfactuals(text, terms)
            )
            diffs = Counter(
                (frozenset(a - b), frozenset(b - a)) for a, b in swaps if a != b
            )
            rows += [
                (None, sorted(removed), sorted(added), n)
                for (removed, added), n in diffs.items()
            ]
        return dict(zip(("label", "plus", "minus", "count"), zip(*rows), strict=True))

    schema = "label int, plus array<int>, minus array<int>, count long"
    featurized = map_chunks(examples, featurize, schema)
    return featurized.groupBy("label", "plus", "minus").agg(
        F.sum("count").alias("count")
    )


class _DesignMatrix:
    """A sparse matrix of +1/-1 entries for the training rows; the last column is the intercept."""

    def __init__(self, training_rows: pa.Table, n_features: int) -> None:
        plus, minus = (
            training_rows[name].combine_chunks() for name in ("plus", "minus")
        )
        example_rows = np.flatnonzero(training_rows["label"].is_valid())
        self.shape = len(training_rows), n_features + 1
        self.rows = np.r_[
            example_rows, plus.value_parent_indices(), minus.value_parent_indices()
        ]
        self.columns = np.r_[
            np.full(len(example_rows), n_features), plus.flatten(), minus.flatten()
        ]
        self.values = np.ones(len(self.rows))
        self.values[len(self.rows) - len(minus.flatten()) :] = -1

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, row_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.columns, self.values * row_values[self.rows], self.shape[1]
        )

    def curvature_bound(self, row_curvatures: np.ndarray) -> np.ndarray:
        """Return a diagonal upper bound on the Hessian of a loss with these per-row curvatures."""
        row_bounds = row_curvatures * np.bincount(self.rows, minlength=self.shape[0])
        return np.bincount(self.columns, row_bounds[self.rows], self.shape[1])


def _minimize_loss(
    training_rows: pa.Table, priors: list[float], pairing: float
) -> np.ndarray:
    """Minimize the penalized logistic loss with accelerated projected gradient descent."""
    design = _DesignMatrix(training_rows, len(priors))
    counts = training_rows["count"].to_numpy()
    labels = training_rows["label"].fill_null(-1).to_numpy()
    is_swap = labels < 0
    is_weight = np.arange(len(priors) + 1) < len(priors)
    ridge = _L2_PENALTY * is_weight
    step_size = 1 / (
        design.curvature_bound(counts * np.where(is_swap, pairing, 0.25)) + ridge
    )
    weights = lookahead = prior_mean = np.array([*priors, 0.0])
    for iteration in range(_STEPS):
        logits = design.times(lookahead)
        logit_grads = counts * np.where(
            is_swap, pairing * logits, _sigmoid(logits) - labels
        )
        updated = lookahead - step_size * (
            design.transposed_times(logit_grads) + ridge * (lookahead - prior_mean)
        )
        previous = weights
        weights = np.where(is_weight, np.maximum(updated, 0), updated)
        if np.abs(weights - previous).max() < _SETTLED:
            break
        lookahead = weights + iteration / (iteration + 3) * (weights - previous)
    return weights


def _sample_by_hash(
    df: DataFrame, key_columns: Iterable[str], max_rows: int
) -> DataFrame:
    return df.orderBy(F.xxhash64(*key_columns)).limit(max_rows)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
    pairing: float = 1.0,
    terms: Sequence[Sequence[str]] = IDENTITY_TERMS,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> ToxicityModel:
    """Fit a model on the documents of at most ``max_examples`` labelled ids, sampled by hash.

    ``pairing`` is the weight of the penalty on swaps of ``terms``; 0 gives a plain classifier.

    Labels with a null id or value are ignored, an id is toxic if any of its labels is, and
    examples are deduplicated. If rows share an id, the lexicographically smallest text is used.
    With no examples every score is 0.5; with only one class, the model always predicts that class.
    """
    valid_labels = labels.select(
        F.col(id_column).alias("id"), (F.col(label_column) != 0).alias("toxic")
    ).dropna()
    labels_by_id = valid_labels.groupBy("id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    sampled = F.broadcast(_sample_by_hash(labels_by_id, ["id"], max_examples))
    texts = documents.select(
        F.col(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    one_per_id = (
        texts.join(sampled, "id")
        .groupBy("id", "label")
        .agg(F.min("text").alias("text"))
    )
    with Scratch(documents.sparkSession) as scratch:
        examples = scratch.store(one_per_id.drop("id").distinct())
        n_toxic, n_clean = examples.selectExpr(
            "count_if(label = 1)", "count_if(label = 0)"
        ).first()
        if not (n_toxic and n_clean):
            return ToxicityModel({}, math.log((n_toxic + 0.1) / (n_clean + 0.1)))
        priors = _select_features(examples, n_toxic, n_clean, max_features)
        if pairing:
            identity_features = extract_features(
                {term for group in terms for term in group[:-1]}
            )
            priors |= dict.fromkeys(priors.keys() & identity_features, 0.0)
        training_rows = _build_training_rows(examples, list(priors), terms)
        training_rows = training_rows.withColumn(
            "order", F.xxhash64(F.to_json(F.struct("*")))
        ).toArrow()
    *weights, intercept = _minimize_loss(
        training_rows.sort_by("order"), [*priors.values()], pairing
    ).tolist()
    nonzero_weights = {
        name: weight for name, weight in zip(priors, weights, strict=True) if weight
    }
    return ToxicityModel(nonzero_weights, intercept)


def _score_batch(model: ToxicityModel, texts: pa.Array) -> Columns:
    return {"score": [model.score(text) for text in texts.to_pylist()]}


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability that the whole text is toxic.

    A null or empty text has no features, so it gets the model's lowest score.
    """
    score_udf = make_struct_udf(
        documents.sparkSession, functools.partial(_score_batch, model), "score double"
    )
    return with_derived_columns(
        documents, score_udf(text_or_empty(text_column)), extract_fields("score")
    )
