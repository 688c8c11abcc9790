"""Character language models with interpolated Kneser-Ney smoothing, stored in sorted hash arrays.

An n-gram is packed into one integer at 16 bits per symbol, with the first symbol in the lowest
bits. Shifting right therefore drops the first symbol, and masking drops the last.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from dataclasses import dataclass

import numpy as np

from farelane.llm.hashing import mix

ORDER = 4
SYMBOL_BITS = 16

_SEPARATOR_SYMBOL = ord(" ")
# Letters that don't fit in 16 bits are mapped into the surrogate range, which never occurs in text.
_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


@functools.cache
def _build_alphabet() -> tuple[np.ndarray, np.ndarray]:
    """Build the ``(symbols, is_letter)`` lookup tables, indexed by code point.

    Everything except letters and marks maps to the separator symbol.
    """
    symbols = np.full(sys.maxunicode + 1, _SEPARATOR_SYMBOL, "<u2")
    characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
    is_letter = np.char.isalpha(characters)
    letter_codes = np.flatnonzero(is_letter)
    symbols[letter_codes] = _SURROGATE_CODE_POINTS.start + letter_codes % len(
        _SURROGATE_CODE_POINTS
    )
    for code_point in range(1 << SYMBOL_BITS):
        if unicodedata.category(chr(code_point))[0] in "LM":
            symbols[code_point] = ord(chr(code_point).lower()[0])
    return symbols, is_letter


def grams_of(text: str) -> np.ndarray:
    """Return the n-gram ending at each letter and word end, or none if the text has no letters."""
    symbols, is_letter = _build_alphabet()
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    if not is_letter.take(code_points).any():
        return np.empty(0, np.uint64)
    encoded = symbols.take(code_points)
    in_word = encoded != _SEPARATOR_SYMBOL
    padded = np.concatenate(
        [encoded[[0] * (ORDER - 1)], encoded[1:][in_word[1:] | in_word[:-1]]]
    )
    return np.ndarray(len(padded) - ORDER + 1, "<u8", padded, strides=padded.strides)


@dataclass(frozen=True)
class HashArray:
    """A map from n-grams to numeric values, using binary search over sorted hashes."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, values: np.ndarray) -> HashArray:
        """Build a map from distinct n-grams and their values."""
        hashes = mix(ngrams)
        sort_indices = np.argsort(hashes)
        return cls(hashes[sort_indices], values[sort_indices].astype(np.float32))

    def get(self, ngrams: np.ndarray, default: float) -> np.ndarray:
        """Return the value of each n-gram, or ``default`` if it is missing."""
        if not len(self.hashes):
            return np.full(len(ngrams), default)
        query_hashes = mix(ngrams)
        indices = self.hashes.searchsorted(query_hashes).clip(max=len(self.hashes) - 1)
        return np.where(
            self.hashes[indices] == query_hashes, self.values[indices], default
        )


def _contexts(ngrams: np.ndarray, order: int) -> np.ndarray:
    return ngrams & np.uint64((1 << SYMBOL_BITS * (order - 1)) - 1)


@dataclass(frozen=True)
class NgramStats:
    """Smoothing statistics for all n-grams of one order, including any pruned from the model.

    ``once`` and ``twice`` are the numbers of n-grams with counts 1 and 2. ``totals`` holds the
    total count for each of the sorted ``contexts``. ``continuations`` holds the continuation count
    (the number of distinct preceding symbols) for each suffix in ``endings``.
    """

    once: int
    twice: int
    contexts: np.ndarray
    totals: np.ndarray
    endings: np.ndarray
    continuations: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> NgramStats:
        """Compute the statistics from n-grams and their counts."""
        once = np.sum(counts == 1)
        twice = np.sum(counts == 2)
        contexts, context_indices = np.unique(
            _contexts(ngrams, order), return_inverse=True
        )
        suffixes, continuations = np.unique(ngrams >> SYMBOL_BITS, return_counts=True)
        return cls(
            once,
            twice,
            contexts,
            np.bincount(context_indices, counts),
            suffixes,
            continuations,
        )


@dataclass(frozen=True)
class KneserNey:
    """An interpolated Kneser-Ney model with lookup tables for each order, starting at 1.

    ``shares`` holds discounted n-gram probabilities, and ``leftovers`` context backoff weights.
    """

    shares: tuple[HashArray, ...]
    leftovers: tuple[HashArray, ...]

    @classmethod
    def estimate(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        full_stats: NgramStats | None = None,
    ) -> KneserNey:
        """Estimate a model from n-gram counts, using continuation counts for the lower orders.

        If the n-grams are a subset of those in ``full_stats``, the probability mass of the pruned
        n-grams goes to the lower orders.
        """
        discounted_probs, backoff_weights = [], []
        for order in range(ORDER, 0, -1):
            stats = (
                full_stats
                if full_stats and order == ORDER
                else NgramStats.of(ngrams, counts, order)
            )
            discount = (stats.once + 1) / (stats.once + 2 * stats.twice + 2)
            contexts, context_indices = np.unique(
                _contexts(ngrams, order), return_inverse=True
            )
            totals = stats.totals[stats.contexts.searchsorted(contexts)]
            pruned_counts = totals - np.bincount(context_indices, counts)
            type_counts = np.bincount(context_indices)
            discounted_probs.append(
                HashArray.of(ngrams, (counts - discount) / totals[context_indices])
            )
            backoff_weights.append(
                HashArray.of(
                    contexts, (discount * type_counts + pruned_counts) / totals
                )
            )
            ngrams = stats.endings
            counts = stats.continuations
        return cls(tuple(reversed(discounted_probs)), tuple(reversed(backoff_weights)))

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the surprisal in bits of each n-gram's last symbol, given its context."""
        probability = np.full(len(ngrams), 0.5**SYMBOL_BITS)
        for order, (discounted_probs, backoff_weights) in enumerate(
            zip(self.shares, self.leftovers), 1
        ):
            suffixes, indices = np.unique(
                ngrams >> SYMBOL_BITS * (ORDER - order), return_inverse=True
            )
            backoff = backoff_weights.get(_contexts(suffixes, order), 1.0)
            probability = (
                discounted_probs.get(suffixes, 0.0)[indices]
                + backoff[indices] * probability
            )
        return -np.log2(probability)
