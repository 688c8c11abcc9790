"""Hashing of NumPy arrays."""

from __future__ import annotations

import numpy as np

# The two multipliers of the SplitMix64 finalizer.
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix(values: np.ndarray) -> np.ndarray:
    """Hash uint64 values with the SplitMix64 finalizer, which is bijective and never collides."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)
