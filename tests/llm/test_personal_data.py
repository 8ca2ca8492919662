"""All addresses and numbers in these tests are synthetic or are published examples from the relevant standards."""

import random
import re
from hashlib import sha256

import pytest

from blotter.llm import queries
from blotter.llm.personal_data import find_personal_data, redact
from blotter.llm.recognisers import BASE_RECOGNISERS
from tests.llm.support import documents, make_documents, with_conflicting_columns
from tests.support import get_query_plan, rows_of


def extract_digits(text):
    return [int(character) for character in text if character.isdigit()]


def passes_luhn(text):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(extract_digits(text)[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda span: 16 <= len(extract_digits(span)) <= 19 and passes_luhn(span),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 8 <= len(extract_digits(span)) <= 15,
    ),
}


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def collect_findings(spark, texts, **options):
    rows = rows_of(find_personal_data(make_documents(spark, texts), **options))
    return {
        text: [(kind, text[start:end], score) for kind, start, end, score in spans]
        for _, text, spans in rows
    }


@pytest.fixture(scope="module")
def jumble():
    rng = random.Random(0)
    fragments = [
        *"0145 .-+@(_é\U0001f600\n\ufeff",
        "a@b.c",
        "4111",
        "1111 ",
        "4111111111111111",
        "255.",
        "256.",
        "007.",
    ]
    return ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(6000)]


def test_query_matches_reference_patterns(spark, large_corpus_dir):
    expected = []
    for doc_id, text in rows_of(
        queries.read_table(spark, large_corpus_dir, "documents"), "doc_id", "text"
    ):
        spans = plain_spans(text)
        formatted_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        expected.append(
            (
                doc_id,
                *counts,
                sha256(formatted_spans.encode()).hexdigest(),
                formatted_spans,
            )
        )
    assert all(any(row[column] for row in expected) for column in range(1, 5))
    result_df = queries.personal_data_spans(spark, large_corpus_dir)
    assert rows_of(result_df) == expected
    assert not re.search("Exchange|Python", get_query_plan(result_df))


def test_linear_time_patterns_match_reference_patterns(spark, jumble):
    rows = rows_of(find_personal_data(make_documents(spark, jumble), BASE_RECOGNISERS))
    assert [[span[:3] for span in spans] for _, _, spans in rows] == list(
        map(plain_spans, jumble)
    )
    assert {span.kind for _, _, spans in rows for span in spans} == set(REFERENCE_RULES)


def test_checksums_validate_pattern_matches(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 NOW": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "NO9386011117947.": [("iban", "NO9386011117947", 0.9)],
        "to GB83 WEST 1234 5698 7654 32": [],
        "Amex 3782 822463 10005": [("short_card", "3782 822463 10005", 0.75)],
        "Amex 3782 822463 10006": [],
        "NHS no. 943 476 5919": [("nhs_number", "943 476 5919", 0.65)],
        "NHS no. 943 476 5918": [],
        "SSN: 078-05-1120": [("ssn", "078-05-1120", 0.75)],
        "SSN: 666-05-1120": [],
        "4111 1111 1111 1112 or 1.2.3.256 or +1 234": [],
    }
    assert collect_findings(spark, expected) == expected


def test_context_words_adjust_score(spark):
    expected = {
        "10.0.0.1": [("ip", "10.0.0.1", 0.8)],
        "Login from 10.0.0.1": [("ip", "10.0.0.1", 1.0)],
        "firmware 10.0.0.1": [("ip", "10.0.0.1", 0.5)],
        "020 7946 0018": [],
        "TÉLÉPHONE : 01 99 00 12 34": [("national_phone", "01 99 00 12 34", 0.65)],
        "(020) 7946 0018 is my mobile": [("national_phone", "(020) 7946 0018", 0.65)],
        "hotel 020 7946 0018": [],
        "call about order 020 7946 0018": [],
        "call" + " and so on" * 5 + " 020 7946 0018": [],
        "call +1 (555) 555-0100": [("phone", "+1 (555) 555-0100", 1.0)],
    }
    assert collect_findings(spark, expected) == expected
    assert collect_findings(spark, ["firmware 10.0.0.1"], min_score=0.6) == {
        "firmware 10.0.0.1": []
    }


def test_redaction_replaces_exact_spans_and_merges_overlaps(spark, jumble):
    def reference_redact(text):
        segments, cursor = [], 0
        for start, end, kind in sorted(
            (start, end, kind) for kind, start, end in plain_spans(text)
        ):
            segments.append(
                f"{text[cursor:start]}<{kind.upper()}>" if start >= cursor else ""
            )
            cursor = max(cursor, end)
        return "".join(segments) + text[cursor:]

    texts = ["é root@10.0.0.1, +44 20 7946 0018", *jumble]
    redacted = [
        text
        for _, text in rows_of(redact(make_documents(spark, texts), BASE_RECOGNISERS))
    ]
    assert redacted[0] == "é <EMAIL>, <PHONE>" and redacted == list(
        map(reference_redact, texts)
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(None, None), (1, ""), (2, "a@b.c"), (2, "a@b.c")]),
        "spans kind power",
    )
    spans = [
        [tuple(span) for span in doc_spans]
        for _, doc_spans in rows_of(find_personal_data(docs_df), "doc_id", "spans")
    ]
    assert spans == [[], [], *[[("email", 0, 5, 0.85)]] * 2]
    assert rows_of(redact(docs_df), "text", "spans") == [
        (text, "extra") for text in (None, "", "<EMAIL>", "<EMAIL>")
    ]


def test_long_and_adversarial_texts_take_linear_time(spark):
    adversarial_texts = [
        "a" * 10**6 + "@",
        "1" * 10**6,
        "1 " * 10**6,
        "+1" + " " * 10**6,
        "a@" * 10**6,
    ]
    many_matches = "é a@b.c " * 100_000
    long_matches = ["a@b" + ".c" * 10**6, "0" * 10**6 + "1.2.3.4"]
    redacted = rows_of(
        redact(make_documents(spark, [*adversarial_texts, many_matches, *long_matches]))
    )
    assert [text for _, text in redacted] == [
        *adversarial_texts,
        "é <EMAIL> " * 100_000,
        "<EMAIL>",
        "<IP>",
    ]


def test_handles_empty_input(spark):
    assert (
        find_personal_data(make_documents(spark, [])).collect()
        == redact(make_documents(spark, [])).collect()
        == []
    )
