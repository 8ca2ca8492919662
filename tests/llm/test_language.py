import math
import random
from collections import Counter
from itertools import combinations
from zlib import crc32

import numpy as np
import pytest

from blotter.llm import language, queries
from blotter.llm.language import (
    LanguageIdentifier,
    OneVsOneSvm,
    OneVsRestSvm,
    features,
    fit_identifier,
)
from blotter.llm.training import SampleBound
from tests.llm.support import (
    assert_task_is_self_contained,
    documents,
    make_documents,
    with_conflicting_columns,
)
from tests.support import rows_of

# Vocabularies for generating synthetic texts. Danish and Norwegian share most of their words.
WORDS_BY_LANGUAGE = {
    "da": "og det er en som på med for ikke af hvad nu",
    "no": "og det er en som på med for ikke av hva nå",
    "es": "el la de que y los por una con pero",
    "el": "και το να της που με για δεν",
}


def make_labeled_texts(n_per_language, seed):
    rng = random.Random(seed)
    return [
        (" ".join(rng.choices(WORDS_BY_LANGUAGE[lang].split(), k=40)), lang)
        for lang in WORDS_BY_LANGUAGE
        for _ in range(n_per_language)
    ]


@pytest.fixture(scope="module")
def identifier():
    return LanguageIdentifier.train(*zip(*make_labeled_texts(40, seed=0)))


def test_query_is_accurate_on_held_out_documents(spark, corpus_dir):
    labels_df = queries.read_table(spark, corpus_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        queries.document_languages(spark, corpus_dir)
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) == labels_df.count()
    assert all(
        0 <= row.score <= 1
        and row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_distinguishes_similar_languages_within_family(identifier):
    langs_by_family = {
        family: svm.classes for family, svm in identifier.languages.items()
    }
    assert langs_by_family == {
        "Germanic": ["da", "no"],
        "Romance": ["es"],
        "el": ["el"],
    }
    assert all(
        identifier.identify(text)[0] == lang
        for text, lang in make_labeled_texts(25, seed=1)
    )


def reference_identification(identifier, text):
    padded, counts = f" {text.lower()} ", Counter()
    for start in range(len(padded)):
        ngram_hash = 0
        for character in padded[start : start + 4]:
            ngram_hash = (ngram_hash + ord(character)) * 0x9E3779B1 % 2**32
            counts[ngram_hash >> 17] += 1

    def compute_margins(svm):
        feature_values = {
            bucket: math.sqrt(count / counts.total())
            for bucket, count in counts.items()
        }
        return [
            sum(
                value * float(weights[bucket])
                for bucket, value in feature_values.items()
            )
            for weights in svm.weights.T
        ]

    (second_margin, _), (top_margin, family) = sorted(
        zip(compute_margins(identifier.families), identifier.families.classes)
    )[-2:]
    language_svm = identifier.languages[family]
    lang = language_svm.classes[0]
    score = 1 / (1 + math.exp(2 * (second_margin - top_margin)))
    for pair, margin in zip(
        combinations(language_svm.classes, 2), compute_margins(language_svm)
    ):
        lang = pair[margin < 0]
        score = score / (1 + math.exp(-4 * abs(margin)))
    return lang, pytest.approx(score, rel=1e-4), family


def test_scoring_matches_reference_with_same_weights(spark, identifier):
    texts = [
        text[:length]
        for text, _ in make_labeled_texts(3, seed=2)
        for length in (9, 200)
    ]
    actual = rows_of(identifier.transform(make_documents(spark, texts)))
    assert [row[2:] for row in actual] == [
        reference_identification(identifier, text) for text in texts
    ]


def test_breaks_ties_by_smallest_losing_margin_then_class_name():
    vector = (np.array([0]), np.array([1.0]))
    classes = ["a", "b", "c"]
    assert OneVsOneSvm(classes, np.array([[2.0, -3.0, 1.0]])).vote(vector)[0] == "c"
    assert OneVsOneSvm(classes, np.array([[1.0, -1.0, 1.0]])).vote(vector)[0] == "a"
    assert OneVsRestSvm(classes, np.array([[0.0, 1.0, 1.0]])).vote(vector) == ("b", 0.5)


def test_model_stays_small_with_100_families_and_size_limits_are_enforced(
    spark, monkeypatch
):
    texts = {
        f"l{lang_idx}": "".join(
            chr(0x4E00 + 3 * lang_idx + pos % 3) for pos in range(30)
        )
        for lang_idx in range(100)
    }
    identifier = LanguageIdentifier.train(list(texts.values()), list(texts))
    assert identifier.model_bytes < 13 * 2**20
    assert [identifier.identify(text[1:12])[0] for text in texts.values()] == list(
        texts
    )

    docs = make_documents(spark, texts.values()).selectExpr(
        "*", "string(doc_id) AS lang"
    )
    with pytest.raises(ValueError, match="100 different labels"):
        fit_identifier(docs, SampleBound(10, 1000, labels=99))
    monkeypatch.setattr(language, "MAX_MODEL_BYTES", 2**20)
    with pytest.raises(ValueError, match="too large to broadcast"):
        identifier.transform(docs)


def test_features_are_independent_of_chunk_size(monkeypatch):
    text = " ".join(WORDS_BY_LANGUAGE.values())
    expected = features(text)
    monkeypatch.setattr(language, "_CHARACTERS_AT_ONCE", 7)
    assert all(map(np.array_equal, features(text), expected))


def test_handles_nulls_duplicates_conflicting_columns_and_long_text(spark, identifier):
    mostly_spanish = (
        f"{WORDS_BY_LANGUAGE['da']} " * 100 + f"{WORDS_BY_LANGUAGE['es']} " * 50_000
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! ²"),
        (4, WORDS_BY_LANGUAGE["el"]),
        (4, WORDS_BY_LANGUAGE["el"]),
        (None, mostly_spanish),
    ]
    predictions_df = identifier.transform(
        with_conflicting_columns(documents(spark, rows), "lang lang_pred lang_score")
    )
    actual = rows_of(predictions_df, "doc_id", "lang_pred", "lang_family", "lang_score")
    assert actual[0][:3] == (None, "es", "Romance")
    assert actual[1:4] == [(doc_id, "und", None, 0) for doc_id in (1, 2, 3)]
    assert actual[4] == actual[5] and actual[4][1] == "el"


def test_handles_empty_tables(spark, identifier):
    assert identifier.transform(make_documents(spark, [])).collect() == []
    assert fit_identifier(
        with_conflicting_columns(make_documents(spark, []), "lang")
    ).identify("text") == ("und", 0, None)


def test_runs_on_executors_without_library_installed(identifier):
    assert_task_is_self_contained(lambda: identifier.identify("text"))
