"""Document quality scoring with a small byte-level convolutional network.

Each text is split into chunks that overlap by the filter width minus one byte, so every convolution
window fits within one chunk. Filter activations are max-pooled over the whole text, and a head with
one hidden layer maps them to a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from blotter.llm.batches import to_flat_bytes, sizes_to_offsets, run_ids_and_positions
from blotter.llm.training import (
    Adam,
    SampleBound,
    Weights,
    sample_labelled_texts,
    minibatches,
    random_weights,
    sigmoid,
    make_scoring_udf,
)

SAMPLE_BOUND = SampleBound(documents=3000, text_bytes=10 * 2**20)
THRESHOLD = 0.3
STEPS = 400

_PADDING_ID = 256
_EMBEDDING_DIM = 10
_FILTER_WIDTH = 5
_NUM_FILTERS = 40
_HIDDEN_UNITS = 16
_STRIDE = 256
_CHUNKS_PER_BATCH = 16
_BATCH_PER_LABEL = 12
_LEARNING_RATE = 0.015
_CENTRING_RATE = 0.1


@dataclass(frozen=True)
class QualityClassifier:
    """A byte-level CNN with a `bytes` embedding, `filters` and their `mean_peaks`, and `hidden` and `output` layers."""

    weights: Weights

    @classmethod
    def train(
        cls, texts: Sequence[str], labels: Sequence[int], steps: int = STEPS
    ) -> QualityClassifier:
        """Minimise class-balanced cross-entropy over full texts. With no training data, every text scores 0.5."""
        rng = np.random.default_rng(0)
        model = cls(
            {
                "bytes": random_weights(rng, 0.05, _PADDING_ID + 1, _EMBEDDING_DIM),
                "filters": random_weights(
                    rng, 0.15, _NUM_FILTERS, _FILTER_WIDTH * _EMBEDDING_DIM
                ),
                "mean_peaks": np.zeros(_NUM_FILTERS, np.float32),
                "hidden": random_weights(rng, 0.15, _NUM_FILTERS, _HIDDEN_UNITS),
                "hidden_bias": np.zeros(_HIDDEN_UNITS, np.float32),
                "output": np.zeros(_HIDDEN_UNITS, np.float32),
                "output_bias": np.zeros(1, np.float32),
            }
        )
        optimiser = Adam(model.weights)
        examples = pa.array(texts)
        targets = np.array(labels, np.float32)
        indices_by_label = [
            np.flatnonzero(targets == label) for label in np.unique(targets)
        ]
        for step, label_batches in enumerate(
            zip(
                *[
                    minibatches(indices, _BATCH_PER_LABEL, steps, rng)
                    for indices in indices_by_label
                ]
            )
        ):
            batch = np.concatenate(label_batches)
            decay = 1 - step / steps
            gradients, mean_delta = model.gradients(
                examples.take(batch), targets[batch]
            )
            optimiser.step(gradients, _LEARNING_RATE * decay)
            model.weights["mean_peaks"] += mean_delta * max(
                _CENTRING_RATE * decay, 1 / (step + 1)
            )
        return model

    def transform(self, docs: DataFrame, output_col: str = "quality") -> DataFrame:
        """Add or replace `output_col` with the probability that each row's `text` is high quality.

        The score depends only on the text, so duplicates get equal scores. Null text is treated as empty.
        """
        return docs.withColumn(
            output_col,
            make_scoring_udf(lambda texts: pa.array(self.score(texts)), "double")(
                "text"
            ),
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text, without truncation."""
        chunks, chunk_offsets = _chunk_texts(texts)
        chunk_maxima = np.concatenate(
            [self._responses(batch).max(axis=2).T for batch in _batch_chunks(chunks)]
        )
        pooled = np.maximum.reduceat(chunk_maxima, chunk_offsets[:-1]).astype(
            np.float64
        )
        return self._head(pooled - self.weights["mean_peaks"])[1]

    def gradients(
        self, texts: pa.Array, targets: np.ndarray
    ) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the mean cross-entropy and the batch mean of the centred, pooled activations.

        Gradients flow only to the bytes selected by max pooling. Pooled activations are large for every
        text and would saturate the hidden layer, so they are centred on their running mean.
        """
        peak_bytes = self._peak_bytes(texts)
        inputs = self.weights["bytes"][peak_bytes].reshape(len(texts), _NUM_FILTERS, -1)
        pooled = (inputs * self.weights["filters"]).sum(axis=2) - self.weights[
            "mean_peaks"
        ]
        hidden, probability = self._head(pooled)

        grad_logits = (probability - targets) / len(targets)
        grad_hidden = np.outer(grad_logits, self.weights["output"]) * (1 - hidden**2)
        grad_pooled = (grad_hidden @ self.weights["hidden"].T)[:, :, None]
        grad_embeddings = np.zeros_like(self.weights["bytes"])
        np.add.at(
            grad_embeddings,
            peak_bytes.ravel(),
            (grad_pooled * self.weights["filters"]).reshape(-1, _EMBEDDING_DIM),
        )
        gradients = {
            "bytes": grad_embeddings,
            "filters": (grad_pooled * inputs).sum(axis=0),
            "hidden": pooled.T @ grad_hidden,
            "hidden_bias": grad_hidden.sum(axis=0),
            "output": grad_logits @ hidden,
            "output_bias": grad_logits.sum(keepdims=True),
        }
        return gradients, pooled.mean(axis=0)

    def _responses(self, chunks: np.ndarray) -> np.ndarray:
        """Return convolution activations with shape (filter, chunk, position)."""
        embedded = self.weights["bytes"].take(chunks, axis=0).reshape(len(chunks), -1)
        windows = sliding_window_view(embedded, _FILTER_WIDTH * _EMBEDDING_DIM, axis=1)[
            :, ::_EMBEDDING_DIM
        ]
        activations = (
            self.weights["filters"]
            @ np.ascontiguousarray(windows).reshape(len(chunks) * _STRIDE, -1).T
        )
        return activations.reshape(_NUM_FILTERS, len(chunks), _STRIDE)

    def _peak_bytes(self, texts: pa.Array) -> np.ndarray:
        """Return the byte window with the highest activation for each text and filter."""
        chunks, chunk_offsets = _chunk_texts(texts)
        argmax_positions, chunk_maxima = [], []
        for activations in map(self._responses, _batch_chunks(chunks)):
            argmax_positions.append(activations.argmax(axis=2).T)
            chunk_maxima.append(activations.max(axis=2).T)
        maxima_by_text = np.split(np.concatenate(chunk_maxima), chunk_offsets[1:-1])
        best_chunks = chunk_offsets[:-1, None] + np.array(
            [maxima.argmax(axis=0) for maxima in maxima_by_text]
        )
        best_positions = np.concatenate(argmax_positions)[
            best_chunks, np.arange(_NUM_FILTERS)
        ]
        return sliding_window_view(chunks, _FILTER_WIDTH, axis=1)[
            best_chunks, best_positions
        ]

    def _head(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.tanh(pooled @ self.weights["hidden"] + self.weights["hidden_bias"])
        return hidden, sigmoid(
            hidden @ self.weights["output"] + self.weights["output_bias"]
        )


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_bound: SampleBound = SAMPLE_BOUND,
    steps: int = STEPS,
) -> QualityClassifier:
    """Train on a sample of the `docs` that have `labels` (`doc_id`, `label` 0 or 1), capped by `sample_bound`."""
    return QualityClassifier.train(
        *sample_labelled_texts(docs, labels.filter("label IN (0, 1)"), sample_bound),
        steps,
    )


def _chunk_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the overlapping chunks of all texts and per-text chunk offsets. Padding marks both ends of each text."""
    data, offsets = to_flat_bytes(texts)
    chunk_counts = np.diff(offsets) // _STRIDE + 1
    padded_offsets = sizes_to_offsets(chunk_counts * _STRIDE + _FILTER_WIDTH)
    padded = np.full(padded_offsets[-1], _PADDING_ID, np.uint16)
    for dst_start, src_start, src_stop in zip(padded_offsets + 1, offsets, offsets[1:]):
        padded[dst_start : dst_start + src_stop - src_start] = data[src_start:src_stop]
    text_idx, chunk_idx = run_ids_and_positions(chunk_counts)
    return sliding_window_view(padded, _STRIDE + _FILTER_WIDTH - 1)[
        padded_offsets[text_idx] + chunk_idx * _STRIDE
    ], sizes_to_offsets(chunk_counts)


def _batch_chunks(chunks: np.ndarray) -> list[np.ndarray]:
    return [
        chunks[start : start + _CHUNKS_PER_BATCH]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH)
    ]
