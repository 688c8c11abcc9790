"""Brute-force Python reference implementations for verifying the distributed corpus operators."""

from __future__ import annotations

import hashlib
import itertools
import re
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def classes(ids: list, edges: set[tuple[int, int]]) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum non-null ID in its connected component."""
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for row in range(len(ids)):
        if row not in component_ids:
            visited, frontier = set(), {row}
            while frontier:
                visited |= frontier
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - visited
                )
            min_id = min(
                (ids[node] for node in visited if ids[node] is not None), default=None
            )
            component_ids |= dict.fromkeys(visited, min_id)
    return [(len(neighbours[row]), component_ids[row]) for row in range(len(ids))]


def shingles(text: str | None, length: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return {
        tuple(words[i : i + length]) for i in range(max(len(words) - length, 0) + 1)
    } - {()}


def jaccard_edges(sets: list[set], threshold: Fraction) -> set[tuple[int, int]]:
    return {
        (i, j)
        for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2)
        if (overlap := len(a & b))
        and Fraction(overlap, len(a) + len(b) - overlap) >= threshold
    }


def cosine_edges(vectors: list, labels: list, threshold: float) -> set[tuple[int, int]]:
    groups = defaultdict(list)
    for row, (vector, label) in enumerate(zip(vectors, labels, strict=True)):
        if label is not None and vector and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                groups[label, len(vector)].append(row)
    edges = set()
    for rows in groups.values():
        matrix = np.array([vectors[row] for row in rows], np.float64)
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= threshold, 1)
        edges |= {
            (rows[i], rows[j]) for i, j in zip(*np.nonzero(is_similar), strict=True)
        }
    return edges


def repeated_spans(
    texts: list[str | None], length: int
) -> list[tuple[list[tuple], bytes]]:
    """Return the removed spans and remaining bytes for each text."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        encoded[i : i + length]
        for encoded in encoded_texts
        for i in range(len(encoded) - length + 1)
    )
    results = []
    for encoded in encoded_texts:
        mask = bytearray(len(encoded))
        for i in range(len(encoded) - length + 1):
            if counts[encoded[i : i + length]] > 1:
                mask[i : i + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, removed in zip(encoded, mask, strict=True) if not removed
        )
        results.append(
            ([match.span() for match in re.finditer(b"x+", mask)], kept_bytes)
        )
    return results


def remove_frequent_lines(
    texts: list[str | None], min_documents: int
) -> list[tuple[str, int, int]]:
    """Return the cleaned text, original line count and dropped line count for each text."""

    def normalize(line: str) -> str:
        return ascii_lower(line).strip(" \t\n\v\f\r")

    documents = [(text or "").split("\n") for text in texts]
    doc_counts = Counter(
        key for lines in documents for key in set(map(normalize, lines)) - {""}
    )
    cleaned = [
        [line for line in lines if doc_counts[normalize(line)] < min_documents]
        for lines in documents
    ]
    return [
        ("\n".join(new), len(old), len(old) - len(new))
        for old, new in zip(documents, cleaned)
    ]


def contamination(
    texts: list[str | None], items: list[tuple], window: int
) -> list[tuple]:
    """Return the word count, matched word positions and matched benchmark item IDs for each text."""

    def extract_words(text: str | None) -> tuple:
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := extract_words(text):
            for i in range(max(len(words) - window, 0) + 1):
                items_by_ngram[words[i : i + window]].add(item_id)
    ngram_lengths = set(map(len, items_by_ngram))
    results = []
    for words in map(extract_words, texts):
        spans = [(i, i + n) for n in ngram_lengths for i in range(len(words) - n + 1)]
        matches = [
            (start, end) for start, end in spans if words[start:end] in items_by_ngram
        ]
        hit_positions = {position for span in matches for position in range(*span)}
        item_ids = {
            item_id
            for start, end in matches
            for item_id in items_by_ngram[words[start:end]]
        } - {None}
        results.append((len(words), sorted(hit_positions), sorted(item_ids)))
    return results
