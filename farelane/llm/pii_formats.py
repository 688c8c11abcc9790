"""PII types and their detection, validation and format-preserving pseudonymization rules.

Each type's ``rewrite`` encodes a match as digits, permutes them, and renders the result in the
original format. It returns null for an invalid match. Valid values map one-to-one to valid values.
"""

from __future__ import annotations

import datetime
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from farelane.llm.columns import let

# Takes digits and their radices, and returns the permuted digits.
Permutation = Callable[[Column, Column], Column]

_FIRST_DAY = datetime.date(1900, 1, 1)
_END_DAY = datetime.date(2100, 1, 1)
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
# Maps each Spark date format to a regex that matches its output.
_DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "MM/dd/yyyy": r"\d\d/\d\d/\d{4}",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "d MMMM yyyy": rf"[1-9]\d? (?:{_MONTHS}) \d{{4}}",
    "MMMM d, yyyy": rf"(?:{_MONTHS}) [1-9]\d?, \d{{4}}",
}


@dataclass(frozen=True)
class PiiType:
    """A type of PII. Its ``pattern`` is a Java regular expression without capturing groups."""

    name: str
    pattern: str
    rewrite: Callable[[Column, Permutation], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<bigint>")


def _permute_decimal(digits: Column, permute: Permutation) -> Column:
    return let(
        digits,
        lambda values: permute(values, F.array_repeat(F.lit(10), F.size(values))),
    )


def _replace_digits(value: Column, digits: Column) -> Column:
    """Replace the digits in ``value``, in order, with the elements of ``digits``."""
    separators = F.split(value, r"\d")
    pairs = F.zip_with(
        separators, digits, lambda separator, digit: F.concat_ws("", separator, digit)
    )
    return F.array_join(pairs, "")


def _luhn_digit(payload: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return F.when(
            index % 2 == 0, digit * 2 - 9 * (digit > 4).cast("int")
        ).otherwise(digit)

    total = F.aggregate(
        F.transform(F.reverse(payload), apply_weight), F.lit(0).cast("long"), F.try_add
    )
    return F.pmod(-total, F.lit(10))


def _pseudonymize_card(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a card number, keeping the leading industry digit and a valid Luhn checksum."""

    def rewrite(digits: Column) -> Column:
        account = _permute_decimal(F.slice(digits, 2, F.size(digits) - 2), permute)
        payload = F.concat(F.slice(digits, 1, 1), account)
        card_digits = let(
            payload, lambda values: F.array_append(values, _luhn_digit(values))
        )
        is_valid = _luhn_digit(F.slice(digits, 1, F.size(digits) - 1)) == F.element_at(
            digits, -1
        )
        return F.when(is_valid, _replace_digits(value, card_digits))

    return let(_extract_digits(value), rewrite)


def _with_iban_check_digits(value: Column) -> Column:
    """Return ``value`` with its two check digits recomputed using ISO 7064 MOD 97-10."""
    rearranged = F.concat(
        F.substr(value, F.lit(5)), F.substring(value, 1, 2), F.lit("00")
    )

    def update_remainder(remainder: Column, character: Column) -> Column:
        return (
            F.concat(remainder.cast("string"), F.conv(character, 36, 10)).cast("int")
            % 97
        )

    remainder = F.aggregate(
        F.regexp_extract_all(rearranged, F.lit(r"\w"), 0), F.lit(0), update_remainder
    )
    return F.overlay(value, F.lpad((98 - remainder).cast("string"), 2, "0"), 3)


def _pseudonymize_iban(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IBAN, keeping the letters, which identify the country and often the bank."""
    account = _permute_decimal(_extract_digits(F.substr(value, F.lit(5))), permute)
    without_checksum = _replace_digits(
        value, F.concat(F.array(F.lit(0), F.lit(0)), account)
    )
    return F.when(
        _with_iban_check_digits(value) == value,
        let(without_checksum, _with_iban_check_digits),
    )


def _pseudonymize_ssn(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an SSN. Every part is nonzero, and the area is below 900 and never 666."""
    area, group, serial = (
        F.split(value, "-")[index].cast("long") for index in range(3)
    )
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    offsets = F.array(area - 1 - (area > 666).cast("long"), group - 1, serial - 1)

    def format_ssn(permuted: Column) -> Column:
        new_area = permuted[0] + 1 + (permuted[0] >= 665).cast("long")
        return F.format_string(
            "%03d-%02d-%04d", new_area, permuted[1] + 1, permuted[2] + 1
        )

    return F.when(is_valid, let(permute(offsets, F.lit([898, 99, 9999])), format_ssn))


def _permute_in_ranges(
    values: Column, lower_bounds: Column, upper_bounds: Column, permute: Permutation
) -> Column:
    """Permute values within per-element inclusive bounds; return null if any is out of range."""
    offsets = F.zip_with(values, lower_bounds, F.try_subtract)
    radices = F.zip_with(upper_bounds, lower_bounds, lambda high, low: high - low + 1)
    is_valid = F.forall(
        F.zip_with(
            offsets, radices, lambda offset, radix: offset.between(0, radix - 1)
        ),
        lambda in_range: in_range,
    )
    return F.when(
        is_valid, F.zip_with(permute(offsets, radices), lower_bounds, F.try_add)
    )


def _pseudonymize_ip_address(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an IPv4 address, keeping the number of digits in each octet."""

    def rewrite(octets: Column) -> Column:
        lower_bounds, upper_bounds = (
            F.transform(
                octets,
                lambda octet: F.element_at(F.lit(bounds_by_width), F.length(octet)),
            )
            for bounds_by_width in ([0, 10, 100], [9, 99, 255])
        )
        permuted = _permute_in_ranges(
            octets.cast("array<bigint>"), lower_bounds, upper_bounds, permute
        )
        return F.array_join(permuted.cast("array<string>"), ".")

    return let(F.split(value, r"\."), rewrite)


def _pseudonymize_north_american_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a North American phone number.

    The area code and exchange begin with 2 to 9. A leading 1 is kept and doesn't affect the rest.
    """

    def rewrite(digits: Column) -> Column:
        lower_bounds = F.lit([2, 0, 0, 2, 0, 0, 0, 0, 0, 0])
        upper_bounds = F.lit([9] * 10)
        national_number = _permute_in_ranges(
            F.slice(digits, -10, 10), lower_bounds, upper_bounds, permute
        )
        phone_digits = F.concat(
            F.slice(digits, 1, F.size(digits) - 10), national_number
        )
        return let(
            phone_digits,
            lambda new_digits: F.when(
                new_digits.isNotNull(), _replace_digits(value, new_digits)
            ),
        )

    return let(_extract_digits(value), rewrite)


def _pseudonymize_international_phone(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a phone number, keeping the first two digits (the country or world region)."""

    def rewrite(digits: Column) -> Column:
        permuted = _permute_decimal(F.slice(digits, 3, F.size(digits)), permute)
        return _replace_digits(value, F.concat(F.slice(digits, 1, 2), permuted))

    return let(_extract_digits(value), rewrite)


def _pseudonymize_date(value: Column, permute: Permutation) -> Column:
    """Pseudonymize a date within the years 1900 to 2099, consistently across date formats."""
    start_date = F.lit(_FIRST_DAY)
    num_days = (_END_DAY - _FIRST_DAY).days
    radix = next(factor for factor in range(2, num_days) if num_days % factor == 0)

    def apply_matching_format(build_expr: Callable[[str], Column]) -> Column:
        formats = _DATE_FORMATS.items()
        return F.coalesce(
            *(
                F.when(value.rlike(f"^{pattern}$"), build_expr(fmt))
                for fmt, pattern in formats
            )
        )

    def rewrite(day_offset: Column) -> Column:
        permuted = permute(
            F.array(day_offset % radix, F.floor(day_offset / radix)),
            F.lit([radix, num_days // radix]),
        )
        new_date = let(
            permuted,
            lambda digits: F.date_add(
                start_date, (digits[1] * radix + digits[0]).cast("int")
            ),
        )
        formatted = let(
            new_date,
            lambda date: apply_matching_format(lambda fmt: F.date_format(date, fmt)),
        )
        return F.when(day_offset.between(0, num_days - 1), formatted)

    return let(
        F.datediff(
            apply_matching_format(lambda fmt: F.try_to_date(value, fmt)), start_date
        ),
        rewrite,
    )


def _permute_characters(
    text: Column, alphabets: list[str], permute: Permutation
) -> Column:
    """Map each character to one in the same alphabet, leaving characters in none unchanged."""

    def rewrite(characters: Column) -> Column:
        def find_alphabet(character: Column) -> Column:
            candidates = (
                F.when(F.lit(alphabet).contains(character), alphabet)
                for alphabet in alphabets
            )
            return F.coalesce(*candidates, character)

        def substitute(char_alphabets: Column) -> Column:
            indices = F.zip_with(
                char_alphabets,
                characters,
                lambda alphabet, char: F.instr(alphabet, char) - 1,
            )
            permuted = permute(
                indices,
                F.transform(char_alphabets, lambda alphabet: F.length(alphabet)),
            )
            return F.zip_with(
                char_alphabets,
                permuted,
                lambda alphabet, index: F.substring(alphabet, index.cast("int") + 1, 1),
            )

        return F.array_join(let(F.transform(characters, find_alphabet), substitute), "")

    return let(F.split(text, ""), rewrite)


def _pseudonymize_email(value: Column, permute: Permutation) -> Column:
    """Pseudonymize an email address, keeping the top-level domain and punctuation."""
    alphabets = [string.ascii_lowercase, string.ascii_uppercase, string.digits]
    prefix = _permute_characters(
        F.regexp_replace(value, r"[^.]*$", ""), alphabets, permute
    )
    return F.concat(prefix, F.substring_index(value, ".", -1))


# If several patterns match at the same position, the first one listed takes precedence.
PII_TYPES = (
    PiiType(
        "email",
        r"[\w.%+-]{1,64}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){3,7}(?: \d{1,3})?)",
        _pseudonymize_iban,
    ),
    PiiType("date", "|".join(_DATE_FORMATS.values()), _pseudonymize_date),
    PiiType("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiType("ip_address", r"\d{1,3}(?:\.\d{1,3}){3}", _pseudonymize_ip_address),
    PiiType(
        "card",
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiType(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+1\d{10}",
        _pseudonymize_north_american_phone,
    ),
    PiiType("phone", r"\+[2-9](?:[ -]?\d){7,14}", _pseudonymize_international_phone),
)
