"""Recognisers for personal data (PII), each with a regex pattern, a validator and context words.

Groups use possessive or bounded quantifiers, and no pattern is retried in the middle of a long run
where it has just failed. Matching therefore takes linear time and bounded stack space on any text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.checksums import (
    digit_count,
    has_byte_sized_parts,
    passes_luhn,
    passes_mod_11,
    passes_mod_97,
)


@dataclass(frozen=True)
class Recogniser:
    """A detection rule for one kind of personal data.

    `pattern` finds non-overlapping candidate spans from left to right, and `confirms` validates each.
    A span's score starts at `prior` and is adjusted by nearby `supporting` or `opposing` context words.
    The pattern must not match the empty string, and runs only on texts that match the cheaper `hint` prefilter.
    """

    kind: str
    pattern: str
    confirms: Callable[[Column], Column]
    prior: float
    supporting: str
    opposing: str
    hint: str = "[0-9]"


# European country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE LT LU XK",
    21: "CH HR LI LV",
    22: "BG DE GB GE IE ME RS VA",
    23: "GI",
    24: "AD CZ ES MD RO SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC SM",
    28: "AL AZ BY CY HU PL",
    29: "UA",
    31: "MT",
}
_CARD_WORDS = "card cards visa mastercard amex diners credit debit cvv expires karte kreditkarte carte tarjeta"
_PHONE_WORDS = "phone telephone tel mobile cell call fax whatsapp telefon handy téléphone portable teléfono móvil"
_PRODUCT_WORDS = "order invoice tracking serial isbn ean sku barcode timestamp bestellung commande pedido"


def _with_token_boundaries(pattern: str) -> str:
    """Wrap `pattern` so it cannot match inside a word or a longer number written in digit groups."""
    return rf"(?=[0-9(])(?<![\w+])(?<![0-9)][ .-])(?:{pattern})(?!\w|[ .-][0-9])"


def _iban_pattern() -> str:
    alternatives = [
        rf"(?:{'|'.join(countries.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in _IBAN_COUNTRIES.items()
    ]
    return rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{'|'.join(alternatives)})(?!\w)"


# High-confidence recognisers: context words never lower their score below 0.5.
BASE_RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirms=lambda _: F.lit(True),
        prior=0.85,
        supporting="email mail mailto contact write reply kontakt courriel correo",
        opposing="git ssh scp noreply placeholder",
        hint="@",
    ),
    Recogniser(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        confirms=has_byte_sized_parts,
        prior=0.8,
        supporting="ip address host client login adresse dirección",
        opposing="version release build section chapter firmware versión",
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){15,}+",
        confirms=lambda span: (digit_count(span) <= 19) & passes_luhn(span),
        prior=0.85,
        supporting=_CARD_WORDS,
        opposing=_PRODUCT_WORDS,
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        confirms=lambda span: digit_count(span).between(8, 15),
        prior=0.8,
        supporting=_PHONE_WORDS,
        opposing=_PRODUCT_WORDS,
    ),
)
# Except for IBAN, these are prone to false positives and need a supporting context word.
EXTENDED_RECOGNISERS = (
    Recogniser(
        "iban",
        _iban_pattern(),
        confirms=passes_mod_97,
        prior=0.9,
        supporting="iban account bank transfer bic konto compte cuenta",
        opposing="example sample beispiel exemple ejemplo",
    ),
    Recogniser(
        "short_card",
        _with_token_boundaries(r"[3-6](?:[ -]?[0-9]){12,14}"),
        confirms=passes_luhn,
        prior=0.4,
        supporting=_CARD_WORDS,
        opposing=_PRODUCT_WORDS,
    ),
    Recogniser(
        "national_phone",
        _with_token_boundaries(
            r"(?:\([0-9]{2,5}\) ?|0[0-9]{1,4}[ .-]?|[2-9][0-9]{2}[ .-])[0-9](?:[ .-]?[0-9]){5,8}"
        ),
        confirms=lambda span: digit_count(span).between(9, 12),
        prior=0.3,
        supporting=_PHONE_WORDS,
        opposing=_PRODUCT_WORDS,
    ),
    Recogniser(
        "nhs_number",
        _with_token_boundaries(r"[0-9]{3}[ -]?[0-9]{3}[ -]?[0-9]{4}"),
        confirms=passes_mod_11,
        prior=0.3,
        supporting="nhs patient hospital",
        opposing=_PRODUCT_WORDS,
    ),
    Recogniser(
        "ssn",
        _with_token_boundaries(r"[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        confirms=lambda span: ~span.rlike("^(000|666|9)|-00-|0000$"),
        prior=0.4,
        supporting="ssn social security taxpayer",
        opposing=_PRODUCT_WORDS,
    ),
)
RECOGNISERS = BASE_RECOGNISERS + EXTENDED_RECOGNISERS
