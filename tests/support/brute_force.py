"""Slow and obvious versions, on one machine, of what the jobs compute on a cluster."""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pandas as pd

from farelane.functions.text import stop_words
from tests.support.compare import query, query_rows

COMPLETED_RIDES_SQL = """
    SELECT id AS ride_id, distance, duration
    FROM rides
    WHERE cancelled = 0 AND distance IS NOT NULL AND duration IS NOT NULL
"""


def fit_isotonic(points: pd.DataFrame) -> Callable:
    """The non-decreasing fit of duration on distance, by pooling neighbours out of order."""
    groups = points.groupby("distance")["duration"].agg(["mean", "size"])
    pools = []
    for mean, weight in groups.itertuples(index=False):
        width = 1
        while pools and pools[-1][0] > mean:
            other_mean, other_weight, other_width = pools.pop()
            mean = (mean * weight + other_mean * other_weight) / (weight + other_weight)
            weight, width = weight + other_weight, width + other_width
        pools.append((mean, weight, width))
    knots = groups.index.to_numpy(float)
    values = np.array([mean for mean, _, width in pools for _ in range(width)])
    return lambda at: (
        float(np.interp(at, knots, values)) if pools and pd.notna(at) else None
    )


def replies(data_dir: str) -> list[tuple]:
    """Request id, status and duration for every delivery of a request."""
    curve = fit_isotonic(query(data_dir, COMPLETED_RIDES_SQL))

    def reply(body: str | None) -> tuple:
        try:
            distance = json.loads(body, parse_constant=str, parse_int=float)["distance"]
        except (ValueError, TypeError, KeyError):
            return "invalid", None
        return (
            ("ok", curve(distance))
            if isinstance(distance, float | None)
            else ("invalid", None)
        )

    requests = query_rows(data_dir, "SELECT request_id, body FROM score_requests")
    return [(request_id, *reply(body)) for request_id, body in requests]


def words(text: str | None) -> list[str]:
    return re.findall(r"[a-z'-]+", (text or "").lower())


def vocabulary(texts: Iterable[str | None], size: int = 100) -> list[str]:
    counts = Counter(
        word for text in texts for word in words(text) if word not in stop_words()
    )
    return sorted(counts, key=lambda word: (-counts[word], word))[:size]


def term_counts(texts: Iterable[str | None], terms: Sequence[str]) -> np.ndarray:
    counters = [Counter(words(text)) for text in texts]
    return np.array([[counter[term] for term in terms] for counter in counters], float)


def gaussian_density(
    points: np.ndarray, mean: Sequence, covariance: Sequence
) -> np.ndarray:
    offsets = points - mean
    exponent = np.sum(offsets @ np.linalg.inv(covariance) * offsets, axis=1)
    return np.exp(-exponent / 2) / (2 * np.pi * np.sqrt(np.linalg.det(covariance)))


def silhouette(points: np.ndarray, clusters: np.ndarray) -> float:
    """The mean silhouette by squared distance, from all pairs of points."""
    distances = ((points[:, None] - points[None]) ** 2).sum(axis=2)
    scores = []
    for row, own in zip(distances, clusters):
        mates = (clusters == own).sum() - 1
        inside = row[clusters == own].sum() / max(mates, 1)
        outside = min(row[clusters == other].mean() for other in set(clusters) - {own})
        scores.append((outside - inside) / max(inside, outside) if mates else 0)
    return float(np.mean(scores))


def log_loss(labels: np.ndarray, chances: np.ndarray) -> float:
    return float(-np.mean(np.log(np.where(labels == 1, chances, 1 - chances))))


def min_log_loss(features: np.ndarray, labels: np.ndarray) -> float:
    """The mean log loss of the best logistic regression, by Newton's method."""
    design = np.column_stack([np.ones(len(labels)), features - features.mean(axis=0)])
    weights = np.zeros(design.shape[1])
    for _ in range(25):
        chances = 1 / (1 + np.exp(-design @ weights))
        curvature = design.T @ (design * (chances * (1 - chances))[:, None])
        weights += np.linalg.pinv(curvature) @ design.T @ (labels - chances)
    return log_loss(labels, chances)


def elastic_net(
    features: np.ndarray, labels: np.ndarray, mix: float, penalty: float
) -> np.ndarray:
    """The fitted values of a penalised linear regression, by coordinate descent."""
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    gram = scaled.T @ scaled / len(labels)
    pull = scaled.T @ labels / len(labels)
    weights = np.zeros(len(pull))
    for _ in range(300):
        for at in range(len(weights)):
            slope = pull[at] - gram[at] @ weights + weights[at]
            shrunk = np.sign(slope) * max(abs(slope) - penalty * mix, 0)
            weights[at] = shrunk / (1 + penalty * (1 - mix))
    return labels.mean() + scaled @ weights


def rmse(predicted: Sequence, actual: Sequence) -> float:
    return float(
        np.sqrt(
            np.mean((np.asarray(predicted, float) - np.asarray(actual, float)) ** 2)
        )
    )
