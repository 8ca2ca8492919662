import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from blotter.llm import plain_sql, queries
from blotter.llm.collocations import collocations, frequent_phrases, partition_suffixes
from blotter.llm.suffix_sort import Suffixes, find_frequent_prefixes
from blotter.session import settings
from tests.llm.support import prose, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, assert_same_rows, rows_of


def corpus(spark, rows):
    return spark.createDataFrame(list(rows), "lang string, text string")


def reference_counts(rows, min_count):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            ngrams = [
                words[i : i + size]
                for i in range(len(words))
                for size in range(min(5, len(words) - i) + 1)
            ]
            counts.update(("und" if lang is None else lang, *ngram) for ngram in ngrams)
    return {key: count for key, count in counts.items() if count >= min_count}


def reference_collocations(rows, min_count, top_k, absorb_percent):
    counts = reference_counts(rows, min_count)
    scored = []
    candidates = [
        (key[0], key[1:], f" {' '.join(key[1:])} ", count)
        for key, count in counts.items()
        if len(key) > 2
    ]
    for lang, words, phrase, phrase_count in candidates:
        superphrase_counts = [
            count
            for other_lang, _, other, count in candidates
            if other_lang == lang and phrase in other != phrase
        ]
        if all(
            100 * count < absorb_percent * phrase_count for count in superphrase_counts
        ):
            total_words = counts[(lang,)]
            splits = [
                (k, counts[(lang, *words[:k])], counts[(lang, *words[k:])])
                for k in range(1, len(words))
            ]
            score, _, left, right = min(
                (1000 * phrase_count * total_words // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append(
                (lang, phrase[1:-1], phrase_count, left, right, total_words, score)
            )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    by_lang = [
        [row for row in scored if row[0] == lang][:top_k]
        for lang in sorted({row[0] for row in scored})
    ]
    return [
        (row[0], rank, *row[1:])
        for lang_rows in by_lang
        for rank, row in enumerate(lang_rows, 1)
    ]


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(0)
    symbols = [
        "a ",
        "A ",
        "b  ",
        "c\t",
        "é ",
        "É ",
        "\U0001f600 ",
        "～ ",
        "x \x00 ",
        *".,;:!?\n\x0b\x0c\r",
    ]
    texts = [
        "".join(rng.choices(symbols, [20] * 9 + [1] * 10, k=rng.randrange(80)))
        for _ in range(300)
    ]
    rows = [(rng.choice(["en", "en", "", "und", None]), text) for text in texts]
    return [
        *rows,
        ("en", None),
        (None, ""),
        ("de", "..."),
        *[("fr", "Un deux trois quatre cinq six. ha ha ha")] * 9,
    ]


def test_query_matches_reference_sql(spark, corpus_dir, corpus_database):
    expected = corpus_database.sql(plain_sql.PHRASE_COLLOCATIONS).to_arrow_table()
    assert len(expected) > 50
    assert_same_rows(queries.phrase_collocations(spark, corpus_dir), expected)


@pytest.mark.parametrize("min_count", [1, 7, 10**6])
def test_frequent_prefix_counts_match_brute_force(min_count):
    rng = np.random.default_rng(min_count)
    lengths = rng.integers(1, 6, 3000)
    copies = rng.integers(1, 4, 3000)
    suffixes = Suffixes(
        rng.zipf(1.6, lengths.sum()), lengths, copies, shared=np.zeros(3000)
    )

    def get_prefix_key(suffix_idx, depth):
        return (
            suffix_idx < 1000,
            *suffixes.tokens[suffixes.pointers[suffix_idx] :][:depth],
        )

    expected = Counter()
    for suffix_idx in range(3000):
        expected.update(
            {
                get_prefix_key(suffix_idx, depth): copies[suffix_idx]
                for depth in range(lengths[suffix_idx] + 1)
            }
        )
    by_depth = enumerate(
        find_frequent_prefixes(suffixes, np.array([1000, 2000]), min_count)
    )
    actual = [
        (get_prefix_key(suffix_idx, depth), count)
        for depth, prefix_counts in by_depth
        for suffix_idx, count in zip(*prefix_counts)
    ]
    assert sorted(actual) == sorted(
        (key, count)
        for key, count in expected.items()
        if count >= min_count or len(key) == 1
    )


@pytest.mark.parametrize("route_size", [100, 2000, 10**6])
def test_counts_are_independent_of_partitioning(spark, odd_rows, route_size):
    actual = rows_of(
        frequent_phrases(corpus(spark, odd_rows), min_count=3, route_size=route_size)
    )
    assert actual == sorted(
        (key[0], " ".join(key[1:]), len(key) - 1, count)
        for key, count in reference_counts(odd_rows, 3).items()
    )


@pytest.mark.parametrize(
    ("absorb_percent", "session"), [(100, {}), (30, NO_BROADCAST_CONF)]
)
def test_scores_subphrase_pruning_and_tie_breaking_match_reference(
    spark, odd_rows, absorb_percent, session
):
    docs = with_conflicting_columns(
        corpus(spark, odd_rows), "phrase count rank score route words"
    )
    with settings(spark, session):
        actual = rows_of(
            collocations(docs, min_count=4, top=60, absorb_percent=absorb_percent)
        )
    assert actual == reference_collocations(odd_rows, 4, 60, absorb_percent)
    french_phrases = [row[2] for row in actual if row[0] == "fr"]
    assert french_phrases[:2] == [
        "deux trois quatre cinq six",
        "un deux trois quatre cinq",
    ]


def test_frequent_bigram_and_boilerplate_do_not_skew_partitions(spark):
    text_expr = "concat('of the w', id, '. Of the x', id, '. All rights reserved by the owner') AS text"
    docs = spark.range(0, 20_000, 1, 4).selectExpr("'en' AS lang", text_expr)
    partition_sizes = (
        partition_suffixes(docs, 5, route_size=4000)
        .groupBy("route")
        .agg(F.sum(F.length("lengths")))
    )
    assert max(size for _, size in partition_sizes.collect()) < 1.25 * 4000
    assert ("of the", 40_000) in rows_of(
        frequent_phrases(docs, route_size=4000), "phrase", "count"
    )


def test_long_text_and_long_word_are_not_truncated(spark):
    rows = [("en", prose(1, 600_000)), ("de", ("y" * 300_000 + " z,") * 3)]
    actual = frequent_phrases(corpus(spark, rows), min_count=3).collect()
    assert {
        (row.lang, *row.phrase.split()): row["count"] for row in actual
    } == reference_counts(rows, 3)


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    phrase_count = 10**12 + 7
    left = 3 * 10**12 + 1
    right = 7 * 10**12 + 3
    total_words = 10**15 + 37
    rows = [
        ("en", "", 0, total_words),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, phrase_count),
    ]
    counts = spark.createDataFrame(
        rows, "lang string, phrase string, words int, count long"
    )
    monkeypatch.setattr("blotter.llm.collocations.frequent_phrases", lambda *_: counts)
    assert rows_of(collocations(corpus(spark, [])), "score") == [
        (1000 * phrase_count * total_words // (left * right),)
    ]


@pytest.mark.parametrize("rows", [[], [(None, None), ("en", "")]])
def test_empty_input_returns_no_phrases(spark, rows):
    assert collocations(corpus(spark, rows)).collect() == []
