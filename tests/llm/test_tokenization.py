"""Tests comparing BPE that uses forced token boundaries with the ``tokenizers`` library."""

import os
import random
import sys
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from farelane.llm.byte_pairs import codec_of
from farelane.llm.queries import token_digests, tokenizer_file
from farelane.llm.tokenization import decode, encode
from tests.llm.brute_force import sha256
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_in_input_order,
    generate_text,
    table,
)
from tests.support.compare import assert_rows_equal, query_rows


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_file())


@pytest.fixture(scope="module")
def codec():
    return codec_of(Path(tokenizer_file()).read_text(encoding="utf-8"))


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_are_split_only_at_byte_pairs_absent_from_all_tokens(codec):
    word = " informationqzé😀".encode()
    tokens = codec.tokens.to_pylist()
    unseen_pair_mask = [
        all(word[i : i + 2] not in token for token in tokens)
        for i in range(len(word) - 1)
    ]
    assert codec.forced_cuts(np.frombuffer(word, np.uint8)).tolist() == unseen_pair_mask
    assert any(unseen_pair_mask)


TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "aaa",
    "the",
    "12",
    "\x1c",
    "\x85",
]


@settings(deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text()).map("".join))
def test_token_ids_match_reference_for_arbitrary_text(library, codec, text):
    assert codec.encode([text]).to_pylist() == [reference_token_ids(library, text)]


def test_unicode_character_classes_match_reference(library, codec):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x34000),
        *range(0xE0000, 0xE0200),
        sys.maxunicode,
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert codec.encode([text]).to_pylist() == [reference_token_ids(library, text)]


def test_edge_case_and_long_texts_round_trip(spark, library):
    rng = random.Random(9)
    long_word = generate_text(rng, 20_000).replace(" ", "")
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(rng, 400_000)),
        (2, long_word),
        (3, "a <|endoftext|> b" + " " * 9_999),
    ]
    encoded_df = encode(table(spark, rows), tokenizer_file())
    result = collect_in_input_order(decode(encoded_df, tokenizer_file()))
    assert [row.ids for row in result] == [
        reference_token_ids(library, text) for _, text in rows
    ]
    assert [row.decoded for row in result] == [text or "" for _, text in rows]


def test_decoding_invalid_ids_matches_reference(spark, library):
    partial_char_ids = reference_token_ids(library, "😀")[:1]
    ids_df = table(
        spark,
        [(None,), ([None, -1, 64],), ([10**6, *partial_char_ids, 65],)],
        "ids array<int>",
    )
    decoded = [
        row.decoded for row in collect_in_input_order(decode(ids_df, tokenizer_file()))
    ]
    assert decoded == ["", "a", library.decode([10**6, *partial_char_ids, 65])]


def test_encode_handles_empty_input_and_rejects_non_byte_level_tokenizers(spark):
    assert collect_in_input_order(encode(table(spark, []), tokenizer_file())) == []
    with pytest.raises(ValueError, match="byte-level"):
        encode(
            table(spark, []),
            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        )


def test_token_digests_match_reference(spark, sample_dir, library):
    def compute_digests(doc_id: int, text: str) -> tuple:
        ids = reference_token_ids(library, text)
        return doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(text)

    expected = [
        compute_digests(*row)
        for row in query_rows(sample_dir, "SELECT doc_id, text FROM documents")
    ]
    assert_rows_equal(token_digests(spark, sample_dir), expected)
