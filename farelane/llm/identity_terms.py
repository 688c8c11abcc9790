"""Identity terms and counterfactual sentences generated by swapping one term for another."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

# Each tuple holds interchangeable terms. The last term is neutral and names no identity group.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
        "local",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "people",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "indian",
        "latino",
        "white",
        "ordinary",
    ),
    (
        "africans",
        "arabs",
        "asians",
        "immigrants",
        "latinos",
        "mexicans",
        "refugees",
        "persons",
    ),
    (
        "bisexual",
        "gay",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
        "adult",
    ),
    ("boy", "girl", "man", "woman", "person"),
    ("boys", "gays", "girls", "lesbians", "men", "women", "folks"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "other"),
)

_SENTENCE = re.compile(r"[^.!?\n]+")
_WORD = re.compile(r"\w+")


def extract_words(text: str) -> list[str]:
    """Split text into lowercase tokens of letters, digits and underscores."""
    return _WORD.findall(text.lower())


def generate_counterfactuals(
    text: str, terms: Sequence[Sequence[str]] = IDENTITY_TERMS
) -> Iterator[tuple[set[str], set[str]]]:
    """Yield each sentence's word set before and after every possible identity term swap."""
    substitutes = {term: group for group in terms for term in group[:-1]}
    for sentence in _SENTENCE.findall(text):
        words = set(extract_words(sentence))
        for term in words & substitutes.keys():
            for substitute in substitutes[term]:
                if substitute != term:
                    yield words, words - {term} | {substitute}
