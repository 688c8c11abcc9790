"""Split free text into tokens, words and bigrams."""

from __future__ import annotations

import functools

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column
from pyspark.sql import functions as F

# Tokens are delimited by ASCII whitespace; words are runs of letters, hyphens and apostrophes.
TOKEN_PATTERN = r"\S+"
WORD_PATTERN = r"[a-z'-]+"


def tokens(text: Column) -> Column:
    """Extract lowercased tokens in order, keeping punctuation."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def words(text: Column) -> Column:
    """Extract lowercased words in order."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


@functools.cache
def stop_words(language: str = "english") -> tuple[str, ...]:
    """Return Spark's default stop words for a language. Requires an active Spark session."""
    return tuple(StopWordsRemover.loadDefaultStopWords(language))


def is_stop_word(word: Column) -> Column:
    """Return whether a lowercase word is an English stop word."""
    return word.isin(*stop_words())


def remove_stop_words(word_list: Column) -> Column:
    """Remove stop words from an array, preserving order and duplicates."""
    return F.filter(word_list, lambda word: ~is_stop_word(word))


def bigrams(word_list: Column) -> Column:
    """Return each pair of adjacent words, joined by a space."""
    num_bigrams = F.greatest(F.size(word_list) - 1, F.lit(0))
    return F.zip_with(
        F.slice(word_list, 1, num_bigrams),
        F.slice(word_list, 2, num_bigrams),
        lambda first, second: F.concat(first, F.lit(" "), second),
    )
