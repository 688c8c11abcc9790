"""Replace PII in text with keyed, format-preserving pseudonyms.

Pseudonyms are deterministic for a given secret, so records stay linkable across documents without
a lookup table. The implementation uses only column expressions and needs no shuffle.
"""

from __future__ import annotations

import functools
import hmac
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelane.llm import feistel
from farelane.llm.columns import let, with_derived_columns
from farelane.llm.pii_formats import PII_TYPES, PiiType

# A match must not be part of a word or of a longer dot-separated number.
_BEFORE = r"(?<!\w)(?<!\d\.)"
_AFTER = r"(?!\w|\.\d)"
# Every PII type contains a digit or an at sign, and most texts contain neither.
_PII_PREFILTER_PATTERN = r"[0-9@]"


def _pseudonymize_match(
    match: Column, pii_types: Sequence[PiiType], secret: str, restore: bool
) -> Column:
    """Return a struct of ``kind`` and ``pseudonym``; the pseudonym is null for an invalid match."""

    def try_rewrite(pii_type: PiiType) -> Column:
        key = F.lit(
            hmac.new(secret.encode(), pii_type.name.encode(), "sha256").hexdigest()
        )
        pseudonym = pii_type.rewrite(
            match, functools.partial(feistel.permute, key=key, inverse=restore)
        )
        replacement = F.struct(
            F.lit(pii_type.name).alias("kind"), pseudonym.alias("pseudonym")
        )
        return F.when(match.rlike(f"^(?:{pii_type.pattern})$"), replacement)

    return F.coalesce(*map(try_rewrite, pii_types))


def pseudonymize(
    documents: DataFrame,
    secret: str,
    text: str = "text",
    pii_types: Sequence[PiiType] = PII_TYPES,
    restore: bool = False,
) -> DataFrame:
    """Pseudonymize ``text`` and add ``replaced``, an ordered array of (``kind``, ``pseudonym``).

    Valid card numbers, IBANs, social security numbers, phone numbers, IPv4 addresses, dates and
    email addresses are replaced; invalid matches are left unchanged. Set ``restore`` with the same
    secret to recover the original values. Keys derived from the secret appear in the query plan,
    so treat Spark's event logs as being as sensitive as the secret itself.

    Null and empty texts are returned unchanged, with no replacements. Texts are searched in full,
    regardless of length.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    pattern = (
        f"{_BEFORE}(?:{'|'.join(pii_type.pattern for pii_type in pii_types)}){_AFTER}"
    )
    original = F.col(text)

    def rewrite_matches(matches: Column) -> Column:
        def apply_replacements(replacements: Column) -> Column:
            values = F.zip_with(
                replacements,
                matches,
                lambda new, old: F.coalesce(new["pseudonym"], old),
            )
            parts = F.zip_with(
                F.split(original, pattern),
                values,
                lambda segment, value: F.concat_ws("", segment, value),
            )
            new_text = F.when(F.size(matches) > 0, F.array_join(parts, "")).otherwise(
                original
            )
            replaced = F.filter(
                replacements, lambda replacement: replacement["pseudonym"].isNotNull()
            )
            return F.struct(new_text.alias("text"), replaced.alias("replaced"))

        replacements = F.transform(
            matches,
            lambda match: _pseudonymize_match(match, pii_types, secret, restore),
        )
        return let(replacements, apply_replacements)

    matches = F.when(
        original.rlike(_PII_PREFILTER_PATTERN),
        F.regexp_extract_all(original, F.lit(pattern), 0),
    )
    result = let(F.coalesce(matches, F.array()), rewrite_matches)
    return with_derived_columns(
        documents,
        result,
        lambda fields: {text: fields["text"], "replaced": fields["replaced"]},
    )
