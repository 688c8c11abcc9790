"""Tests that pseudonyms are format-preserving, valid, consistent and reversible with the secret.

All numbers, addresses and secrets in this module are synthetic test data.
"""

import datetime
import ipaddress
import random
import re

import pytest
from pyspark.sql import functions as F

from farelane.llm.feistel import permute
from farelane.llm.pseudonyms import pseudonymize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_in_input_order,
    generate_text,
    table,
)

SECRET = "made-up secret"


def digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def passes_luhn(value: str) -> bool:
    indexed_digits = enumerate(map(int, reversed(digits(value))))
    return (
        sum(sum(divmod(digit * (1 + i % 2), 10)) for i, digit in indexed_digits) % 10
        == 0
    )


def passes_mod_97(value: str) -> bool:
    rearranged = (value[4:] + value[:4]).replace(" ", "")
    return int("".join(str(int(character, 36)) for character in rearranged)) % 97 == 1


VALID_EXAMPLES = {
    "card": (
        passes_luhn,
        ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    ),
    "iban": (passes_mod_97, ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"]),
    "ssn": (
        re.compile(r"(?!000|666|9)...-(?!00)..-(?!0000)").match,
        ["123-45-6789", "899-01-0001"],
    ),
    "ip_address": (ipaddress.IPv4Address, ["192.0.2.55", "10.255.100.9"]),
    "phone": (
        digits,
        ["+1 (212) 555-0142", "212-555-0142", "+12125550142", "+44 20 7946 0958"],
    ),
    "date": (
        digits,
        ["2016-02-29", "02/29/2016", "29.02.2016", "1900-01-01", "2099-12-31"],
    ),
    "email": (
        re.compile(r".+@.+\.(com|org)$").match,
        ["Jo.Doe7@mail.example.com", "a@example.org"],
    ),
}
VALID_VALUES = [value for _, values in VALID_EXAMPLES.values() for value in values]
SPELLED_DATES = ["29 February 2016", "February 29, 2016"]
NEAR_MISSES = """
    4111111111111112 DE88370400440532013000 666-45-6789 123-00-6789 192.0.2.256 1.2.3.4.5
    01.2.3.4 (012) 555-0142, 2017-02-29 13/01/2016 1899-12-31 0000-00-00 x4111111111111111
    a@b v2.0.
"""


def pseudonyms(spark, values: list[str], secret: str = SECRET) -> list[tuple[str, str]]:
    rows = collect_in_input_order(
        pseudonymize(table(spark, [(0, f"é ({value}).") for value in values]), secret)
    )
    assert all(row.text == f"é ({row.replaced[0].pseudonym})." for row in rows)
    return [tuple(row.replaced[0]) for row in rows]


@pytest.fixture(scope="module")
def replaced(spark) -> dict[str, tuple[str, str]]:
    return dict(
        zip(
            VALID_VALUES + SPELLED_DATES,
            pseudonyms(spark, VALID_VALUES + SPELLED_DATES),
        )
    )


def test_feistel_network_is_an_invertible_permutation(spark):
    mixed_radix_digits = F.expr("array(id % 7, id div 7 % 10, id div 70)")
    radices = F.lit([7, 10, 26])
    key = F.lit("k")
    permuted_df = spark.range(7 * 10 * 26).select(
        mixed_radix_digits.alias("old"),
        permute(mixed_radix_digits, radices, key).alias("new"),
    )
    rows = permuted_df.withColumn(
        "back", permute(F.col("new"), radices, key, inverse=True)
    ).collect()
    assert sorted(row.new for row in rows) == sorted(row.old for row in rows)
    assert all(row.back == row.old for row in rows)
    assert sum(row.new == row.old for row in rows) < 10


@pytest.mark.parametrize("kind", VALID_EXAMPLES)
def test_pseudonym_is_a_different_valid_value_with_same_format(replaced, kind):
    def get_format_mask(value: str) -> str:
        return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))

    is_valid, values = VALID_EXAMPLES[kind]
    for value in values:
        detected_kind, pseudonym = replaced[value]
        assert (detected_kind, get_format_mask(pseudonym)) == (
            kind,
            get_format_mask(value),
        )
        assert pseudonym != value and is_valid(pseudonym)


def test_pseudonym_is_consistent_across_formats(replaced):
    date_formats = ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d %B %Y", "%B %d, %Y"]
    dates_with_formats = zip(
        VALID_EXAMPLES["date"][1][:3] + SPELLED_DATES, date_formats, strict=True
    )
    assert (
        len(
            {
                datetime.datetime.strptime(replaced[value][1], fmt)
                for value, fmt in dates_with_formats
            }
        )
        == 1
    )
    assert (
        len({digits(replaced[value][1]) for value in VALID_EXAMPLES["card"][1][:2]})
        == 1
    )
    assert (
        len(
            {
                digits(replaced[value][1])[-10:]
                for value in VALID_EXAMPLES["phone"][1][:3]
            }
        )
        == 1
    )


def test_different_secret_produces_different_pseudonyms(spark, replaced):
    assert not set(pseudonyms(spark, VALID_VALUES, "another made-up secret")) & set(
        replaced.values()
    )


def test_pseudonymization_round_trips_and_leaves_non_pii_unchanged(spark):
    long_text = " ".join(
        [
            generate_text(random.Random(10), 200_000),
            *VALID_VALUES * 20,
            "7" * 9_999,
            "a" * 9_999,
        ]
    )
    rows = [*EDGE_CASE_ROWS, (1, NEAR_MISSES), (2, long_text)]
    pseudonymized = collect_in_input_order(pseudonymize(table(spark, rows), SECRET))
    assert [(row.text, row.replaced) for row in pseudonymized[:-1]] == [
        (text, []) for _, text in rows[:-1]
    ]
    assert len(pseudonymized[-1].replaced) == 20 * len(VALID_VALUES)
    assert not any(value in pseudonymized[-1].text for value in VALID_VALUES)
    (restored,) = collect_in_input_order(
        pseudonymize(table(spark, [(2, pseudonymized[-1].text)]), SECRET, restore=True)
    )
    assert restored.text == long_text


def test_empty_input_returns_no_rows(spark):
    assert collect_in_input_order(pseudonymize(table(spark, []), SECRET)) == []
