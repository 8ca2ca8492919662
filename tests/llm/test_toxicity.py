import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.recurrent import ForwardPass, init_weights
from blotter.llm.toxicity import (
    ToxicityClassifier,
    fit_classifier,
    noisy_label_gradient,
)
from blotter.llm.training import sigmoid
from blotter.llm.word_windows import STRIDE, WINDOW, WordWindows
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

# Synthetic insults that share a single stem.
INSULTS = ["grobnik", "grobniks", "grobnikish", "grobniker"]


@pytest.fixture(scope="module")
def classifier():
    texts = [
        f"{prose(seed)} {INSULTS[seed // 2 % 4] if seed % 2 else ''} {prose(-seed, seed)}"
        for seed in range(120)
    ]
    return ToxicityClassifier.train(texts, [seed % 2 for seed in range(120)], rounds=2)


def test_query_meets_recall_thresholds_on_holdout_set(spark, large_corpus_dir):
    labels_df = queries.read_table(spark, large_corpus_dir, "labels")
    rows = (
        queries.toxicity_scores(spark, large_corpus_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert_holdout_split(rows, queries.read_table(spark, large_corpus_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    for label, min_recall in ((0, 0.98), (1, 0.88)):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in rows
                    if row.held_out and row.toxic == label
                ]
            )
            > min_recall
        )


def reference_input(classifier, word):
    padded = f" {word} ".encode()
    ngrams = [
        padded[i : i + size]
        for size in (4, 6, 8)
        for i in range(len(padded) - size + 1)
    ]
    embedding_sums = []
    for embedding, keys in (
        (classifier.whole, [word.encode()]),
        (classifier.grams, map(little_endian, ngrams)),
    ):
        vectors_by_key = dict(zip(embedding.keys.to_pylist(), embedding.vectors))
        embedding_sums.append(
            sum(
                (vectors_by_key[key] for key in keys if key in vectors_by_key),
                np.zeros(4),
            )
        )
    return np.arcsinh(np.concatenate(embedding_sums))


def little_endian(gram):
    return int.from_bytes(gram, "little")


def reference_hidden_states(weights, direction, inputs):
    state = np.zeros(8)
    for vector in inputs:
        input_proj = np.split(
            weights["input"][direction] @ vector
            + weights["gate_bias"][direction, :, 0],
            3,
        )
        state_proj = np.split(weights["state"][direction] @ state, 3)
        reset = sigmoid(input_proj[1] + state_proj[1])
        update = sigmoid(input_proj[2] + state_proj[2])
        state = update * state + (1 - update) * np.tanh(
            input_proj[0] + reset * state_proj[0]
        )
        yield state


def reference_score(classifier, text):
    """Score the text by looping over each window, one word at a time."""
    weights = classifier.weights
    inputs = [reference_input(classifier, word) for word in text.lower().split()]
    logits = []
    last_start = max(len(inputs) - WINDOW, 0)
    for start in [*range(0, last_start, STRIDE), last_start]:
        window = (inputs[start : start + WINDOW] + [np.zeros(8)] * WINDOW)[:WINDOW]
        forward = list(reference_hidden_states(weights, 0, window))
        backward = list(reference_hidden_states(weights, 1, window[::-1]))
        outputs = np.hstack([forward, backward[::-1]])[: max(len(inputs), 1)]
        attention = np.exp(outputs @ weights["attention"])
        logits.append(
            attention / attention.sum() @ outputs @ weights["output"]
            + weights["output_bias"][0]
        )
    return sigmoid(max(logits))


def test_scores_match_reference_implementation(spark, classifier):
    texts = [
        "",
        "Grobnikdom",
        prose(1, 32),
        prose(2, 33),
        f"{prose(3, 70)} grobniks é {prose(4, 9)}",
    ]
    scores = [
        score
        for _, _, score in rows_of(classifier.transform(make_documents(spark, texts)))
    ]
    assert scores == pytest.approx(
        [reference_score(classifier, text) for text in texts], rel=1e-3
    )


def test_logit_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(rng, 3, 4).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    mask = np.arange(6)[:, None] <= np.arange(5)
    upstream_gradient = rng.normal(size=5)
    weight_gradients, input_gradient = ForwardPass(weights, inputs, mask).backward(
        upstream_gradient
    )
    for values, gradient in [
        (inputs, input_gradient),
        *[(weights[name], weight_gradients[name]) for name in weights],
    ]:
        assert_gradient(
            lambda: ForwardPass(weights, inputs, mask).logits @ upstream_gradient,
            values,
            gradient,
        )


def test_gradient_is_near_zero_for_clearly_mislabelled_examples():
    logits = np.array([-9.0, -1.0, 0.5, 2.0, 9.0])
    labels = np.array([1, 1, 0, 1, 0])
    gradient = noisy_label_gradient(logits, labels, noise=0.1)
    assert_gradient(
        lambda: -np.log(0.1 + 0.8 * sigmoid((2 * labels - 1) * logits)).sum(),
        logits,
        gradient,
    )
    assert abs(gradient[[0, -1]]).max() < 0.01 < abs(gradient[1:-1]).min()


def test_windows_overlap_and_cover_every_word():
    lengths = [0, 1, WINDOW, WINDOW + 1, 3 * STRIDE + WINDOW, 500]
    word_windows = WordWindows.of(
        pa.array([", ".join(map(str, range(length))) for length in lengths])
    )
    words = [*word_windows.words.to_pylist(), b"-1"]
    for length, start, stop in zip(
        lengths, word_windows.window_bounds, word_windows.window_bounds[1:]
    ):
        windows = [
            {int(words[index]) for index in window}
            for window in word_windows.grid(slice(start, stop))[0].T
        ]
        assert set.union(*windows) - {-1} == set(range(length))
        assert all(
            len(window & next_window) >= WINDOW - STRIDE
            for window, next_window in zip(windows, windows[1:])
        )


def test_detects_unseen_insult_variant_at_any_position(classifier):
    clean_words = prose(500, 100).split()
    toxic_texts = [
        " ".join([*clean_words[:i], "GROBNIKDOM!", *clean_words[i:]])
        for i in range(len(clean_words) + 1)
    ]
    assert (
        classifier.score(pa.array([" ".join(clean_words)]))[0]
        < 0.5
        < classifier.score(pa.array(toxic_texts)).min()
    )


def test_handles_nulls_duplicates_conflicting_columns_and_long_texts(spark, classifier):
    long_text = prose(7, 500_000)
    clean_rows = [
        (None, None),
        (1, ""),
        (2, "?!"),
        (3, long_text),
        (4, "語" * 200_000),
        (5, "a mill"),
        (5, "a mill"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*clean_rows, (6, f"{long_text} grobnik"), (7, "grobnik")]),
        "toxicity label",
    )
    scores = [
        score
        for _, score in rows_of(classifier.transform(docs_df), "doc_id", "toxicity")
    ]
    assert scores[:3] == pytest.approx([scores[0]] * 3) and scores[5] == pytest.approx(
        scores[6]
    )
    assert rows_of(classifier.drop_toxic(docs_df), "doc_id", "toxicity") == [
        (doc_id, "extra") for doc_id, _ in clean_rows
    ]


def test_handles_empty_inputs(spark, classifier):
    empty_df = make_documents(spark, [])
    assert classifier.transform(empty_df).collect() == []
    untrained_classifier = fit_classifier(
        empty_df, empty_df.selectExpr("doc_id", "1 AS label"), rounds=1
    )
    assert untrained_classifier.score(pa.array([prose(1), "grobnik", None])).max() < 0.5


def test_scoring_does_not_require_package_on_executors(classifier):
    assert_task_is_self_contained(lambda: classifier.score(pa.array(["text"])))
