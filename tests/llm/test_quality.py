import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.quality import QualityClassifier, fit_classifier
from tests.llm.support import (
    assert_holdout_split,
    assert_gradient,
    assert_task_is_self_contained,
    documents,
    make_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of

# Synthetic marker for low-quality text.
JUNK = "$#$"


@pytest.fixture(scope="module")
def classifier():
    texts = [
        f"{prose(seed)} {'' if seed % 2 else JUNK} {prose(-seed)}" for seed in range(60)
    ]
    return QualityClassifier.train(texts, [seed % 2 for seed in range(60)], steps=80)


def test_query_meets_recall_thresholds_on_holdout_set(spark, large_corpus_dir):
    labels_df = queries.read_table(spark, large_corpus_dir, "labels")
    rows = (
        queries.quality_scores(spark, large_corpus_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert_holdout_split(rows, queries.read_table(spark, large_corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.quality == label
                ]
            )
            > min_recall
        )


def reference_score(weights, text):
    """Score the padded text by looping over each five-byte window."""
    text_bytes = list(text.encode())
    padded = [256, *text_bytes] + [256] * (259 - len(text_bytes) % 256)
    activations = [
        weights["filters"] @ weights["bytes"][padded[i : i + 5]].ravel()
        for i in range(len(padded) - 4)
    ]
    hidden = np.tanh(
        (np.max(activations, axis=0) - weights["mean_peaks"]) @ weights["hidden"]
        + weights["hidden_bias"]
    )
    return 1 / (1 + np.exp(-hidden @ weights["output"] - weights["output_bias"][0]))


def test_scores_match_reference_implementation(spark, classifier):
    texts = [
        "",
        "é" + JUNK,
        *[
            prose(length, 400)[:length] + "$"
            for length in (1, 254, 255, 256, 511, 1500)
        ],
    ]
    scores = [
        score
        for _, _, score in rows_of(classifier.transform(make_documents(spark, texts)))
    ]
    assert scores == pytest.approx(
        [reference_score(classifier.weights, text) for text in texts], rel=1e-4
    )


def test_loss_gradients_match_finite_differences(classifier):
    network = QualityClassifier(
        {name: values.astype(float) for name, values in classifier.weights.items()}
    )
    texts = pa.array([prose(1, 200), "é" + JUNK, ""])
    targets = np.array([0.0, 1.0, 1.0])

    def compute_loss():
        return -np.log(abs(1 - targets - network.score(texts))).mean()

    for name, gradient in network.gradients(texts, targets)[0].items():
        assert_gradient(compute_loss, network.weights[name], gradient)


def test_detects_junk_at_any_position_including_chunk_boundaries(classifier):
    clean_text = prose(5, 200)
    junk_texts = [
        f"{clean_text[:i]} {JUNK} {clean_text[i:]}" for i in range(len(clean_text))
    ]
    assert (
        classifier.score(pa.array(junk_texts)).max()
        < 0.3
        < classifier.score(pa.array([clean_text]))[0]
    )


def test_handles_nulls_duplicates_conflicting_columns_and_long_texts(spark, classifier):
    long_text = prose(7, 600_000)
    rows = [
        (None, None),
        (1, ""),
        (2, prose(3)),
        (2, prose(3)),
        (3, long_text),
        (4, f"{long_text} {JUNK} a"),
    ]
    scored_df = classifier.transform(
        with_conflicting_columns(documents(spark, rows), "quality label")
    )
    (
        null_score,
        empty_score,
        original_score,
        duplicate_score,
        clean_score,
        junk_score,
    ) = (score for _, score in rows_of(scored_df, "doc_id", "quality"))
    assert (
        0 <= null_score == empty_score <= 1
        and original_score == duplicate_score
        and junk_score < 0.3 < clean_score
    )


def test_handles_empty_inputs(spark, classifier):
    empty_df = make_documents(spark, [])
    assert classifier.transform(empty_df).collect() == []
    untrained_classifier = fit_classifier(
        empty_df, empty_df.selectExpr("doc_id", "1 AS label")
    )
    assert untrained_classifier.score(pa.array(["text"])).tolist() == [0.5]


def test_scoring_does_not_require_package_on_executors(classifier):
    assert_task_is_self_contained(lambda: classifier.score(pa.array(["text"])))
