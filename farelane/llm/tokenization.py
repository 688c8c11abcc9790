"""Encode text as token ids and decode it with a byte-level BPE vocabulary, without a shuffle."""

from __future__ import annotations

import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelane.llm.batches import Columns, make_struct_udf
from farelane.llm.byte_pairs import check_supported, codec_of
from farelane.llm.columns import extract_fields, text_or_empty, with_derived_columns


def _read_definition(tokenizer_file: str) -> str:
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    check_supported(json.loads(definition))
    return definition


def encode(
    documents: DataFrame,
    tokenizer_file: str,
    text_column: str = "text",
    and_decode: bool = False,
) -> DataFrame:
    """Add the token ``ids`` of the full text and, if ``and_decode``, their ``decoded`` text.

    ``tokenizer_file`` is a driver-local JSON file in the ``tokenizers`` library's format.
    No special tokens are added, and nothing is truncated or padded. A null or empty text has no
    tokens.
    """
    definition = _read_definition(tokenizer_file)
    field_types = {"ids": "array<int>"} | ({"decoded": "string"} if and_decode else {})

    def encode_batch(texts: pa.Array) -> Columns:
        codec = codec_of(definition)
        ids = codec.encode(texts.to_pylist())
        return {"ids": ids, "decoded": codec.decode(ids) if and_decode else None}

    encode_udf = make_struct_udf(
        documents.sparkSession,
        encode_batch,
        ", ".join(map(" ".join, field_types.items())),
    )
    return with_derived_columns(
        documents, encode_udf(text_or_empty(text_column)), extract_fields(*field_types)
    )


def decode(df: DataFrame, tokenizer_file: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text of a list of token ids, including special tokens.

    A null list is treated as empty, null and unknown ids are skipped, and invalid UTF-8 bytes
    become the replacement character.
    """
    definition = _read_definition(tokenizer_file)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {"decoded": codec_of(definition).decode(id_lists)}

    decode_udf = make_struct_udf(df.sparkSession, decode_batch, "decoded string")
    return with_derived_columns(
        df, decode_udf(F.col(ids_column)), extract_fields("decoded")
    )
