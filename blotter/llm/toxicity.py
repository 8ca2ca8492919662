"""Toxicity scoring with a recurrent network over word and character n-gram embeddings.

A text's score is the maximum over its overlapping windows, so a single abusive passage is detected
regardless of text length. Labels exist only for whole texts (multiple-instance learning), so training
alternates between selecting each text's highest-scoring window and fitting it to the text's label.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from blotter.llm.recurrent import ForwardPass, init_weights
from blotter.llm.training import (
    Adam,
    SampleBound,
    Weights,
    sample_labelled_texts,
    minibatches,
    sigmoid,
    make_scoring_udf,
)
from blotter.llm.word_windows import WordWindows, extract_char_ngrams

SAMPLE_BOUND = SampleBound(documents=2000, text_bytes=5 * 2**20)
THRESHOLD = 0.5
ROUNDS = 3

_VOCABULARY_SIZE = 2**14
_EMBEDDING_DIM = 4
_HIDDEN_UNITS = 8
_STEPS_PER_ROUND = 100
_BATCH_SIZE = 64
_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.3
_WORDS_PER_BATCH = 2**15
_WINDOWS_PER_BATCH = 512
# Number of standard errors subtracted from a feature's toxic-to-clean log-count ratio.
_DOUBT = 3.5
# Probability that a window's label is wrong, because its text is mislabelled or the abuse is in another window.
_LABEL_NOISE = 0.1


@dataclass(frozen=True)
class Embedding:
    """An embedding table for words or n-grams. A word's input is the sum of its features' vectors."""

    keys: pa.Array
    vectors: np.ndarray

    @classmethod
    def from_counts(
        cls, keys: pa.Array, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> Embedding:
        """Build an embedding from the features whose toxic and clean counts differ most significantly.

        The first dimension is initialised to a conservative log-count ratio (Wang and Manning, "Baselines
        and bigrams", 2012). This keeps the network from overfitting when there are few labels.
        """
        prior_odds = (toxic_counts.sum() + 1) / (clean_counts.sum() + 1)
        log_ratio = np.log((toxic_counts + 0.5) / (clean_counts + 0.5) / prior_odds)
        std_error = np.sqrt(1 / (toxic_counts + 0.5) + 1 / (clean_counts + 1.5))
        significance = (toxic_counts - prior_odds * clean_counts) ** 2 / (
            toxic_counts + clean_counts + 10
        )
        top_indices = np.argsort(-significance, kind="stable")[:_VOCABULARY_SIZE]
        vectors = np.zeros((len(top_indices), _EMBEDDING_DIM), np.float32)
        vectors[:, 0] = np.maximum(log_ratio - _DOUBT * std_error, 0)[top_indices]
        return cls(keys.take(top_indices), vectors)

    def find(
        self, word_indices: np.ndarray, features: pa.Array
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and the row in `vectors` of each in-vocabulary feature."""
        rows = pc.index_in(features, self.keys).fill_null(-1).to_numpy()
        return word_indices[rows >= 0], rows[rows >= 0]


class WordInputs:
    """The network's input `vectors` for a set of distinct words, followed by a zero vector for padding."""

    def __init__(self, whole: Embedding, ngram_embedding: Embedding, words: pa.Array):
        word_indices, ngram_ids = extract_char_ngrams(words)
        self._uses = [
            (whole, *whole.find(np.arange(len(words)), words)),
            (ngram_embedding, *ngram_embedding.find(word_indices, pa.array(ngram_ids))),
        ]
        sums = [
            np.bincount(word_indices, dimension[rows], len(words) + 1)
            for embedding, word_indices, rows in self._uses
            for dimension in embedding.vectors.T
        ]
        self.vectors = np.arcsinh(np.array(sums, np.float32).T)

    def descend(self, gradient: np.ndarray, learning_rate: float) -> None:
        """Update the embeddings given the gradient with respect to `vectors`.

        Plain SGD keeps rare features close to their initial values.
        """
        embedding_grads = np.split(gradient / np.cosh(self.vectors), 2, axis=1)
        for (embedding, word_indices, rows), grad in zip(self._uses, embedding_grads):
            np.subtract.at(embedding.vectors, rows, learning_rate * grad[word_indices])


@dataclass(frozen=True)
class ToxicityClassifier:
    """A classifier made up of whole-word embeddings, character n-gram embeddings and recurrent network weights."""

    whole: Embedding
    grams: Embedding
    weights: Weights

    @classmethod
    def train(
        cls, texts: Sequence[str], labels: Sequence[int], rounds: int = ROUNDS
    ) -> ToxicityClassifier:
        """Train on text-level labels. The empty text is always added as clean, so without labels nothing is toxic."""
        rng = np.random.default_rng(0)
        windows = WordWindows.of(pa.array(["", *texts]))
        targets = np.array([0, *labels], np.float32)
        model = cls(
            *_initial_embeddings(windows, targets),
            init_weights(rng, 2 * _EMBEDDING_DIM, _HIDDEN_UNITS),
        )
        optimiser = Adam(model.weights)
        is_toxic = np.repeat(targets, np.diff(windows.window_bounds))
        train_indices = np.empty(0, int)
        for round_no in range(rounds):
            window_scores = (
                model._window_logits(windows)
                if round_no
                else model._window_leans(windows)
            )
            scores_by_text = np.split(window_scores, windows.window_bounds[1:-1])
            top_indices = windows.window_bounds[:-1] + [
                scores.argmax() for scores in scores_by_text
            ]
            # Every window of a clean text is clean, so keep the hard negatives from earlier rounds.
            train_indices = np.union1d(
                top_indices, train_indices[is_toxic[train_indices] == 0]
            )
            for step, batch in enumerate(
                minibatches(train_indices, _BATCH_SIZE, _STEPS_PER_ROUND, rng)
            ):
                lr_scale = 1 - (round_no + step / _STEPS_PER_ROUND) / rounds
                model._learn(windows, batch, is_toxic[batch], optimiser, lr_scale)
        return model

    def transform(self, docs: DataFrame, output_col: str = "toxicity") -> DataFrame:
        """Add or replace `output_col` with the probability that each row's `text` is toxic.

        The score depends only on the text, so duplicates score the same. Null texts and texts without
        words score the same as the empty string.
        """
        return docs.withColumn(output_col, self._score_column())

    def drop_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return docs.filter(self._score_column() < threshold)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic (label 1)."""
        windows = WordWindows.of(texts)
        return sigmoid(
            np.maximum.reduceat(
                self._window_logits(windows), windows.window_bounds[:-1]
            ).astype(np.float64)
        )

    def _score_column(self) -> Column:
        return make_scoring_udf(lambda texts: pa.array(self.score(texts)), "double")(
            "text"
        )

    def _word_vectors(self, words: pa.Array) -> np.ndarray:
        vectors = np.zeros((len(words) + 1, 2 * _EMBEDDING_DIM), np.float32)
        for start in range(0, len(words), _WORDS_PER_BATCH):
            batch = words[start : start + _WORDS_PER_BATCH]
            vectors[start : start + len(batch) + 1] = WordInputs(
                self.whole, self.grams, batch
            ).vectors
        return vectors

    def _run(
        self, vectors: np.ndarray, indices: np.ndarray, mask: np.ndarray
    ) -> ForwardPass:
        return ForwardPass(
            self.weights, vectors.take(indices, axis=0).swapaxes(1, 2), mask
        )

    def _window_logits(self, windows: WordWindows) -> np.ndarray:
        vectors = self._word_vectors(windows.words)
        batches = [
            slice(i, i + _WINDOWS_PER_BATCH)
            for i in range(0, len(windows.starts), _WINDOWS_PER_BATCH)
        ]
        return np.concatenate(
            [self._run(vectors, *windows.grid(batch)).logits for batch in batches]
        )

    def _window_leans(self, windows: WordWindows) -> np.ndarray:
        """Score each window from the initial embeddings of its words, for use before the network is trained."""
        word_scores = self._word_vectors(windows.words).sum(axis=1) ** 2
        prefix_sums = np.concatenate(
            [[0], np.cumsum(word_scores[windows.tokens], dtype=float)]
        )
        return prefix_sums[windows.stops] - prefix_sums[windows.starts]

    def _learn(
        self,
        windows: WordWindows,
        batch: np.ndarray,
        targets: np.ndarray,
        optimiser: Adam,
        lr_scale: float,
    ) -> None:
        """Take one gradient step on the mean cross-entropy of a batch of windows, allowing for label noise."""
        indices, mask = windows.grid(batch)
        vocab = np.unique(indices[indices < len(windows.words)])
        inputs, indices = WordInputs(
            self.whole, self.grams, windows.words.take(vocab)
        ), np.searchsorted(vocab, indices)
        forward = self._run(inputs.vectors, indices, mask)
        weight_grads, step_grads = forward.backward(
            noisy_label_gradient(forward.logits, targets) / len(targets)
        )
        word_grads = [
            np.bincount(indices.ravel(), grad.ravel(), len(vocab) + 1)
            for grad in step_grads.swapaxes(0, 1)
        ]
        optimiser.step(weight_grads, _LEARNING_RATE * lr_scale)
        inputs.descend(
            np.array(word_grads, np.float32).T, _EMBEDDING_LEARNING_RATE * lr_scale
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleBound = SAMPLE_BOUND,
    rounds: int = ROUNDS,
) -> ToxicityClassifier:
    """Train on a sample, capped by `limits`, of the `docs` that have `labels` (`doc_id`, `label` 0 or 1)."""
    return ToxicityClassifier.train(
        *sample_labelled_texts(docs, labels.filter("label IN (0, 1)"), limits), rounds
    )


def noisy_label_gradient(
    logits: np.ndarray, labels: np.ndarray, noise: float = _LABEL_NOISE
) -> np.ndarray:
    """Return the cross-entropy gradient with respect to the logits, for labels flipped with probability `noise`.

    The gradient vanishes where the network is confident that a label is wrong, so it does not overfit
    to mislabelled texts.
    """
    log_likelihood_ratio = (2 * labels - 1) * math.log((1 - noise) / noise)
    return sigmoid(logits) - sigmoid(logits + log_likelihood_ratio)


def _initial_embeddings(
    windows: WordWindows, targets: np.ndarray
) -> tuple[Embedding, Embedding]:
    """Initialise embeddings from per-class document frequencies. An n-gram sums those of the words containing it."""
    doc_freqs = np.zeros((2, len(windows.words)))
    for target, start, stop in zip(
        targets.astype(int), windows.token_bounds, windows.token_bounds[1:]
    ):
        doc_freqs[target, windows.tokens[start:stop]] += 1
    clean, toxic = doc_freqs
    word_indices, ngram_ids = extract_char_ngrams(windows.words)
    ngrams = pa.array(ngram_ids).dictionary_encode()
    ngram_counts = [
        np.bincount(ngrams.indices.to_numpy(), counts[word_indices])
        for counts in (toxic, clean)
    ]
    return Embedding.from_counts(windows.words, toxic, clean), Embedding.from_counts(
        ngrams.dictionary, *ngram_counts
    )
