"""Parse text that must be exactly one JSON object."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}


def parse_json_object(text: Column, fields: str) -> Column:
    """Parse one JSON object into a struct with ``fields`` (e.g. ``"id: bigint"``); null if invalid.

    ``from_json`` alone ignores trailing content and returns partial results for malformed input.
    To detect both, the text is wrapped in an array between two sentinels, which must parse without
    error as the first and third elements. A field type mismatch counts as an error. The sentinels
    contain a hash of the text, so the input cannot forge them.
    """
    checksum = F.md5(text)

    def extract_if_valid(parsed: Column) -> Column:
        items = parsed["items"]
        has_sentinels = (F.get(items, 0)["_seal"] == checksum) & (
            F.get(items, 2)["_seal"] == checksum
        )
        return F.when(
            parsed["broken"].isNull() & (F.size(items) == 3) & has_sentinels,
            F.get(items, 1),
        )

    wrapped = F.format_string(
        '{"items":[{"_seal":"%1$s"},%2$s,{"_seal":"%1$s"}]}', checksum, text
    )
    # Any JSON value can be read as a string, so a "_seal" key in the input is harmless.
    schema = f"items array<struct<_seal: string, {fields}>>, broken string"
    # Binding the result to a lambda argument parses the text once, however often it is referenced.
    return F.get(
        F.transform(F.array(F.from_json(wrapped, schema, _OPTIONS)), extract_if_valid),
        0,
    )


def parse_json_number(value: Column) -> Column:
    """Cast a variant to double if it is a JSON number. Quoted numbers and booleans become null."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(is_number, value.try_cast("double"))
