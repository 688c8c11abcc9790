"""Test the recommender's matrix factorization and the post feed's schema report."""

import numpy as np
import pytest
from farelane.ml import factorization
from farelane.ml.factorization import REGULARIZATION
from farelane.operators.joins import join_dimensions
from farelane.plans import music
from farelane.sources.literal import from_rows
from tests.support.shuffles import measure_shuffle_bytes


def fraction_played(pairs, plays):
    return len(pairs.merge(plays[["user_id", "artist_id"]].drop_duplicates())) / len(
        pairs
    )


@pytest.fixture
def counts() -> np.ndarray:
    """User-artist play count matrix with five popular artists and a user who plays every artist."""
    rng = np.random.default_rng(5)
    play_probabilities = np.where(np.arange(100) < 5, 0.6, 0.002)
    is_played = rng.random((2000, 100)) < play_probabilities
    is_played[0] = is_played[:, 0] = True
    return is_played * rng.integers(1, 9, is_played.shape)


def make_play_counts(spark, counts):
    rows = [(*map(int, pair), int(counts[tuple(pair)])) for pair in np.argwhere(counts)]
    return from_rows(spark, rows, "user_id int, artist_id int, playcount long")


def factor_matrix(factors) -> np.ndarray:
    return np.stack(factors.toPandas().sort_values("id").features).astype(float)


def test_als_iteration_is_exact_with_small_shuffle_per_user(
    spark, counts, as_if_large, monkeypatch
):
    shuffle_bytes = []
    steps = []
    original_best_factors = factorization._best_factors

    def spy_best_factors(blocks, fixed_factors):
        solved_factors = original_best_factors(blocks, fixed_factors)
        shuffle_bytes.append(measure_shuffle_bytes(solved_factors))
        steps.append((factor_matrix(solved_factors), factor_matrix(fixed_factors)))
        return solved_factors

    monkeypatch.setattr(factorization, "_best_factors", spy_best_factors)
    monkeypatch.setattr(factorization, "ITERATIONS", 1)
    factorization.factorize(make_play_counts(spark, counts), seed=1)

    for (solved_factors, fixed_factors), rows in zip(
        steps, (counts.T, counts), strict=True
    ):
        for factors, row in zip(solved_factors, rows, strict=True):
            weighted = fixed_factors.T * (1 + row)
            ridge = REGULARIZATION * (row > 0).sum() * np.eye(len(factors))
            expected = np.linalg.solve(
                weighted @ fixed_factors + ridge, weighted @ (row > 0)
            )
            assert np.allclose(factors, expected)
    # Shuffling the 66 normal-equation sums would alone cost 528 bytes per user.
    assert 0 < sum(shuffle_bytes) / len(counts) < 250


def test_nested_feed_schema_is_reported(spark, sample_dir, reports):
    music.flatten_posts(spark, sample_dir)
    (report,) = reports()["post_feed"]
    assert "urls: ARRAY<OBJECT<position: BIGINT, url: STRING>>" in report["schema"]
