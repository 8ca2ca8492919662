"""Shared classifier utilities: fold assignment, bounded sampling, an optimiser and scoring UDFs."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from blotter.llm.batches import release_memory, text_slices
from blotter.llm.text import null_to_empty
from blotter.operators.joins import lookup_join
from blotter.sources.scratch import materialise

Weights = dict[str, np.ndarray]

SLICE_BYTES = 2**21


@dataclass(frozen=True)
class SampleBound:
    """Per-label limits on sampled documents and text bytes. More than `labels` distinct labels is an error."""

    documents: int
    text_bytes: int
    labels: int = 256


def fold(num_folds: int) -> Column:
    """Assign each `doc_id` to a zero-based fold. The result is reproducible in any engine with CRC-32."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, limits: SampleBound
) -> tuple[list[str], list[Any]]:
    """Randomly sample distinct, untruncated texts of `docs` and their labels (`doc_id`, `label`) within `limits`.

    Sampling depends only on the ids, not on how the tables are partitioned. Null labels and ids are
    dropped, null texts are treated as empty, and rows that share an id contribute one text. Texts are
    selected by size before being collected, so those that exceed the limits never reach the driver.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    label_counts = materialise(valid_labels.groupBy("label").count())
    if (num_labels := label_counts.count()) > limits.labels:
        raise ValueError(
            f"there are {num_labels} different labels, and the sample's bound allows {limits.labels}"
        )
    with_counts = lookup_join(
        valid_labels.withColumn("draw", sample_key), label_counts, ["label"], "inner"
    )
    sampled = materialise(
        with_counts.filter(F.col("draw") * F.col("count") < limits.documents).drop(
            "count"
        )
    )
    candidates = lookup_join(
        docs.select("doc_id", null_to_empty("text").alias("text")),
        sampled,
        ["doc_id"],
        "inner",
    )
    candidates = materialise(
        candidates.withColumns(
            {"digest": F.xxhash64("text"), "size": F.octet_length("text")}
        )
    )

    metadata = candidates.groupBy("draw", "label").agg(
        F.min(F.struct("digest", "size")).alias("offer")
    )
    selected = _take_within_bound(
        sorted(metadata.select("draw", "label", "offer.*").collect()), limits
    )
    if not selected:
        return [], []
    digests = ", ".join(f"{digest}L" for digest, _ in selected)
    texts = dict(
        candidates.filter(f"digest IN ({digests})")
        .select("digest", "text")
        .distinct()
        .collect()
    )
    return [texts[digest] for digest, _ in selected], [label for _, label in selected]


def _take_within_bound(
    candidates: Iterable[Row], limits: SampleBound
) -> list[tuple[int, Any]]:
    """Select distinct (digest, label) pairs in order, skipping any that would exceed the per-label limits."""
    selected = {}
    doc_counts = Counter()
    text_bytes = Counter()
    for _, label, digest, size in candidates:
        within_limits = (
            doc_counts[label] < limits.documents
            and text_bytes[label] + size <= limits.text_bytes
        )
        if within_limits and (digest, label) not in selected:
            selected[digest, label] = size
            doc_counts[label] += 1
            text_bytes[label] += size
    return list(selected)


def make_scoring_udf(
    score_fn: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Wrap `score_fn` in an Arrow UDF that calls it on a few megabytes of text at a time."""

    def score_in_slices(texts: pa.Array) -> pa.Array:
        scores = pa.concat_arrays(
            [score_fn(chunk) for chunk in text_slices(texts, SLICE_BYTES)]
        )
        release_memory()
        return scores

    return F.arrow_udf(score_in_slices, return_type)


def minibatches(
    indices: np.ndarray, batch_size: int, num_steps: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Yield `num_steps` batches of example indices, reshuffling for each epoch."""
    pending = np.empty(0, int)
    for _ in range(num_steps):
        if len(pending) < batch_size:
            pending = np.concatenate([pending, rng.permutation(indices)])
        yield pending[:batch_size]
        pending = pending[batch_size:]


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def random_weights(rng: np.random.Generator, scale: float, *shape: int) -> np.ndarray:
    return rng.normal(0, scale, shape).astype(np.float32)


class Adam:
    """Updates weights in place (Kingma and Ba, "Adam: a method for stochastic optimization", 2015)."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._moments: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        self._steps = 0

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        bias_corrected_rate = (
            learning_rate * (1 - 0.999**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            mean, mean_square = self._moments.get(name, (0, 0))
            mean = 0.9 * mean + 0.1 * gradient
            mean_square = 0.999 * mean_square + 0.001 * gradient**2
            self._moments[name] = mean, mean_square
            self._weights[name] -= (
                bias_corrected_rate * mean / (np.sqrt(mean_square) + 1e-8)
            )
