"""Checksum and range checks, as column expressions, that distinguish valid identifiers from arbitrary digits."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def digit_count(text: Column) -> Column:
    """Count the ASCII digits in `text`."""
    return F.length(_extract_digits(text))


def passes_luhn(text: Column) -> Column:
    """Validate the Luhn checksum of a payment card number (ISO/IEC 7812).

    Every second digit from the right is doubled, and the digits of the result are summed.
    """

    def luhn_term(digit: Column, position: Column) -> Column:
        return (
            F.when(position % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return _sum_terms_from_right(text, luhn_term) % 10 == 0


def passes_mod_11(text: Column) -> Column:
    """Validate the mod-11 checksum of an NHS number. Digits are weighted 1, 2, 3 and so on from the right."""
    return (
        _sum_terms_from_right(text, lambda digit, position: digit * (position + 1)) % 11
        == 0
    )


def passes_mod_97(text: Column) -> Column:
    """Validate an IBAN checksum (ISO 7064). The first four characters move to the end, and A-Z map to 10-35."""
    compact = F.replace(text, F.lit(" "))
    characters = F.split(
        F.concat(F.substr(compact, F.lit(5)), F.substring(compact, 1, 4)), ""
    )
    values = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )

    def update_remainder(remainder: Column, value: Column) -> Column:
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(values, F.lit(0), update_remainder) == 1


def has_byte_sized_parts(text: Column) -> Column:
    """Check that every dot-separated number is at most 255. Any number of leading zeros is allowed."""
    return F.forall(
        F.split(text, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]+", "")


def _sum_terms_from_right(
    text: Column, term_fn: Callable[[Column, Column], Column]
) -> Column:
    terms = F.transform(
        F.split(F.reverse(_extract_digits(text)), "").cast("array<int>"), term_fn
    )
    return F.aggregate(terms, F.lit(0), lambda acc, x: acc + x)
