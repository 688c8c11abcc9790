"""Deterministic pseudorandom numbers derived from a hash of the row key.

``rand`` depends on a row's partition and its position within it. These values depend only on the
key and seed, so they are reproducible across task retries, clusters and file layouts.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_BITS = 53


def uniform(key: Sequence[str | Column], seed: int) -> Column:
    """Sample from the uniform distribution on [0, 1)."""
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _MANTISSA_BITS)
    return bits * 2.0**-_MANTISSA_BITS


def normal(
    key: Sequence[str | Column], seed: int, mean: float = 0, deviation: float = 1
) -> Column:
    """Sample from a normal distribution using the Box-Muller transform."""
    radius = F.sqrt(F.log1p(-uniform([F.lit("radius"), *key], seed)) * -2)
    angle = uniform([F.lit("angle"), *key], seed) * math.tau
    return radius * F.cos(angle) * deviation + mean


def choice(
    key: Sequence[str | Column], weights: Mapping[object, float], seed: int
) -> Column:
    """Sample a label from ``weights`` with probability proportional to its weight."""
    total = math.fsum(weights.values())
    if total <= 0 or min(weights.values()) < 0:
        raise ValueError("weights must not be negative and must have a positive sum")
    sample = uniform(key, seed)
    *labels, last_label = weights
    cdf = itertools.accumulate(weight / total for weight in weights.values())
    cases = [
        F.when(sample < round(bound, 12), label) for label, bound in zip(labels, cdf)
    ]
    return F.coalesce(*cases, F.lit(last_label))
