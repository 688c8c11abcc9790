"""Vectorized byte-level BPE that splits its input at guaranteed token boundaries.

If two bytes are never adjacent in any vocabulary token, no merge can join them. Each word is split
at all such boundaries, and its segments are merged independently and concatenated. Because the
segments are independent, each merge step runs on the whole batch as operations on one array.
Because they are short, few steps are needed.
"""

from __future__ import annotations

import functools
import itertools
import json
import unicodedata

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers.pre_tokenizers import ByteLevel

# Pre-tokenization pattern that byte-level tokenizers use to split text into words before merging.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file; the rest map to code points starting at 256.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def _byte_by_code_point() -> dict[int, int]:
    non_printable = (byte for byte in range(256) if byte not in _PRINTABLE)
    return {byte: byte for byte in _PRINTABLE} | dict(enumerate(non_printable, 256))


def check_supported(definition: dict) -> None:
    """Raise ``ValueError`` if the tokenizer uses a feature that ``BytePairCodec`` would ignore."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or definition["normalizer"]
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in options)
        or any(token[flag] for token in definition["added_tokens"] for flag in flags)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")


def _offsets(lengths: np.ndarray) -> np.ndarray:
    return np.r_[0, np.cumsum(lengths)].astype(np.int32)


class BytePairCodec:
    """BPE encoder and decoder matching the ``tokenizers`` library for the same JSON definition."""

    def __init__(self, definition: dict) -> None:
        vocab = definition["model"]["vocab"]
        byte_decoder = _byte_by_code_point()
        tokens = {
            n: text.translate(byte_decoder).encode("latin-1")
            for text, n in vocab.items()
        }
        self._id_by_byte = np.array(
            [vocab[chr(n)] for n in sorted(byte_decoder, key=byte_decoder.get)]
        )
        self._is_forced_cut = np.ones((256, 256), bool)
        for pair in {
            pair for token in tokens.values() for pair in itertools.pairwise(token)
        }:
            self._is_forced_cut[pair] = False

        merges = [
            m.split(" ") if isinstance(m, str) else m
            for m in definition["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in merges]
        )
        self._merged = np.array([vocab[left + right] for left, right in merges])

        added = {token["content"]: token["id"] for token in definition["added_tokens"]}
        self._added = pa.array(added.keys(), pa.string()), pa.array(
            added.values(), pa.int64()
        )
        added_pattern = "|".join(
            map(regex.escape, sorted(added, key=len, reverse=True))
        )
        self._added_token = regex.compile(f"({added_pattern or '(?!)'})")
        self._word = regex.compile(WORD_PATTERN)
        tokens |= {token_id: text.encode() for text, token_id in added.items()}
        self.tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 1)]
        )

    def _split(self, text: str) -> list[str]:
        """Pre-tokenize text, falling back to ``tokenizers`` if it has unassigned code points.

        Whether a recently added character is a letter depends on each library's Unicode version.
        """
        if text.isascii() or "Cn" not in map(unicodedata.category, set(text)):
            return self._word.findall(text)
        spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in spans]

    def _words(self, text: str) -> list[str]:
        """Split text into words, keeping each added token (such as an EOS token) as one word."""
        words = []
        for i, part in enumerate(self._added_token.split(text)):
            words += [part] if i % 2 else self._split(part)
        return words

    def forced_cuts(self, byte_values: np.ndarray) -> np.ndarray:
        """Return a mask over adjacent byte pairs that is true where no token contains the pair."""
        return self._is_forced_cut[byte_values[:-1], byte_values[1:]]

    def _merge(self, byte_values: np.ndarray, is_end: np.ndarray) -> np.ndarray:
        """Return the ID of the token starting at each byte, or -1. ``is_end`` marks segment ends.

        Each iteration merges the occurrences of the lowest-ranked pair in every segment.
        """
        ids = self._id_by_byte[byte_values]
        positions = np.arange(len(byte_values))
        token_ids = np.full(len(byte_values), -1, np.int32)
        no_rank = len(self._pairs)
        while len(ids):
            ranks = self._pairs.get_indexer(ids << 32 | np.roll(ids, -1))
            ranks[is_end | (ranks < 0)] = no_rank
            starts = np.flatnonzero(np.roll(is_end, 1))
            min_ranks = np.minimum.reduceat(ranks, starts).repeat(
                np.diff(starts, append=len(ids))
            )
            is_done = min_ranks == no_rank
            token_ids[positions[is_done]] = ids[is_done]
            merge_idx = np.flatnonzero((ranks == min_ranks) & ~is_done)
            # For overlapping occurrences, as in "aaa", merge every other one from left to right.
            run_start = np.maximum.accumulate(
                np.where(np.diff(merge_idx, prepend=-2) > 1, merge_idx, 0)
            )
            merge_idx = merge_idx[(merge_idx - run_start) % 2 == 0]
            ids[merge_idx], is_end[merge_idx], is_done[merge_idx + 1] = (
                self._merged[ranks[merge_idx]],
                is_end[merge_idx + 1],
                True,
            )
            active_idx = np.flatnonzero(~is_done)
            ids = ids[active_idx]
            positions = positions[active_idx]
            is_end = is_end[active_idx]
        return token_ids

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        byte_values = np.frombuffer("".join(words.to_numpy(False)).encode(), np.uint8)
        offsets = _offsets(pc.binary_length(words))
        is_end = np.r_[self.forced_cuts(byte_values), True]
        is_end[offsets[1:] - 1] = True
        token_ids = self._merge(byte_values, is_end)
        added_tokens, added_ids = self._added
        matched_ids = added_ids.take(pc.index_in(words, added_tokens))
        for word_idx in np.flatnonzero(matched_ids.is_valid()):
            token_ids[offsets[word_idx] : offsets[word_idx + 1]] = -1
            token_ids[offsets[word_idx]] = matched_ids[word_idx].as_py()
        return pa.ListArray.from_arrays(
            _offsets(token_ids >= 0)[offsets], token_ids[token_ids >= 0]
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Return the token IDs for each text, encoding each distinct word only once."""
        word_lists = pa.array(map(self._words, texts), pa.list_(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        ids_by_word = self._encode_words(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids_by_word.offsets.take(word_lists.offsets), ids_by_word.values
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of token IDs to text, skipping null and unknown IDs."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = pa.array(
            flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self.tokens))
        )
        offsets = _offsets(ids.value_lengths().fill_null(0))
        tokens = pa.ListArray.from_arrays(
            offsets, self.tokens.take(valid_ids).fill_null(b"")
        )
        return [
            text.decode(errors="replace")
            for text in pc.binary_join(tokens, b"").to_pylist()
        ]


@functools.lru_cache(maxsize=1)
def codec_of(definition: str) -> BytePairCodec:
    """Return the codec for a JSON tokenizer definition, cached on each worker across tasks."""
    return BytePairCodec(json.loads(definition))
