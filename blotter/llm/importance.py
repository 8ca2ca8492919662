"""Sample documents that resemble a target (Xie et al., "Data selection via importance resampling", 2023).

The corpus and the target are each summarised as counts of hashed word n-grams. A document's weight is the
mean log-likelihood ratio of its n-grams. Adding Gumbel noise and taking the top scores samples without
replacement by those weights. Values are fixed-point thousandths, so sums are order-independent.

The corpus is scanned twice, once to count n-grams and once to compute weights. Texts are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import sizes_to_offsets, release_memory, row_slices
from blotter.llm.byte_words import split_words, build_ngrams, count_remaining_words
from blotter.llm.crc import crc32
from blotter.llm.documents import pack_documents, unpack_documents
from blotter.llm.training import SLICE_BYTES, make_scoring_udf
from blotter.operators.joins import lookup_join
from blotter.operators.keys import with_dense_id, with_id
from blotter.sources.scratch import materialise

PERCENT = 10
MIN_WORDS = 20
SEED = 2024
# Counts are collected to the driver and log ratios are sent to every task, at most 32 MiB each.
MAX_BUCKETS = 2**22

_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_FIXED_POINT_SCALE = 1000
_METRIC_COLUMNS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that maps n-grams of 1 to `max_words` words to buckets by CRC-32.

    A word is a sequence of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased.
    """

    max_words: int = 1
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if not (self.max_words >= 1 and 1 <= self.buckets <= MAX_BUCKETS):
            raise ValueError(
                f"max_words must be at least 1, and buckets from 1 to {MAX_BUCKETS}"
            )

    def of(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each n-gram length from 1 up, yield the bucket of every n-gram and the n-gram count per text."""
        words, offsets = split_words(texts, _SEPARATORS)
        for length in range(1, self.max_words + 1):
            ngrams = (
                build_ngrams(
                    words,
                    np.flatnonzero(count_remaining_words(offsets) >= length),
                    length,
                )
                if length > 1
                else words
            )
            yield crc32(ngrams) % self.buckets, np.maximum(
                np.diff(offsets) - length + 1, 0
            )

    def count(self, docs: DataFrame) -> np.ndarray:
        """Count features per bucket over all texts. Each task pre-aggregates, so it emits even a hot bucket once."""

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            counts = np.zeros(self.buckets, np.int64)
            for rows in row_slices(batches, "text", SLICE_BYTES):
                for buckets, _ in self.of(rows["text"]):
                    counts += np.bincount(buckets, minlength=self.buckets)
            release_memory()
            yield pa.record_batch(
                {"bucket": np.flatnonzero(counts), "features": counts[counts > 0]}
            )

        partial_counts = docs.select("text").mapInArrow(
            count_partition, "bucket long, features long"
        )
        buckets, totals = (
            partial_counts.groupBy("bucket").sum("features").toArrow().columns
        )
        counts = np.zeros(self.buckets, np.int64)
        counts[buckets.to_numpy()] = totals.to_numpy()
        return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (`gains`) of the target against the corpus."""

    grams: HashedNgrams
    gains: np.ndarray

    @classmethod
    def fit(
        cls, corpus: DataFrame, target: DataFrame, hasher: HashedNgrams = HashedNgrams()
    ) -> ImportanceModel:
        """Fit on every `text` of both tables, including duplicates. Add-one smoothing allows either to be empty."""
        corpus_counts, target_counts = (hasher.count(df) + 1 for df in (corpus, target))
        ratios = (
            target_counts
            * float(corpus_counts.sum())
            / (corpus_counts * float(target_counts.sum()))
        )
        return cls(
            hasher,
            np.array(
                [math.floor(_FIXED_POINT_SCALE * math.log(ratio)) for ratio in ratios]
            ),
        )

    def weigh(self, texts: pa.Array) -> pa.Array:
        """Compute `n_words`, `n_features` and `weight` for each text, without truncation."""
        counts, log_ratio_sums = [], 0
        for buckets, ngram_counts in self.grams.of(texts):
            counts.append(ngram_counts)
            log_ratio_sums += np.diff(
                sizes_to_offsets(self.gains[buckets])[sizes_to_offsets(ngram_counts)]
            )
        return pa.StructArray.from_arrays(
            [counts[0], sum(counts), log_ratio_sums // np.maximum(sum(counts), 1)],
            _METRIC_COLUMNS,
        )

    def transform(self, docs: DataFrame) -> DataFrame:
        """Add `n_words`, `n_features` and `weight` (the mean log ratio, rounded down) from each row's full `text`.

        Existing columns with those names are replaced and others are preserved. Null and wordless texts get weight 0.
        """
        metrics = make_scoring_udf(
            self.weigh, ", ".join(f"{name} long" for name in _METRIC_COLUMNS)
        )("text")
        return docs.withColumns({name: metrics[name] for name in _METRIC_COLUMNS})


def gumbel_top_k(
    weighted: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Return each row of `ImportanceModel.transform` with its noisy `score` and, if sampled, its 1-based `rank`.

    Samples `percent` per cent, rounded down, of the rows with an id and at least `min_words` words.
    Ties are broken by id. The noise is derived from `seed` and the id, so a null id gives a null score,
    and duplicate rows get consecutive ranks. Other columns are dropped. Empty input gives empty output.
    """
    scored = weighted.select(
        "doc_id",
        *_METRIC_COLUMNS,
        (F.col("weight") + _gumbel_noise(seed)).alias("score"),
    )
    scored = materialise(with_id(scored, "row_no"))
    is_eligible = F.isnotnull("doc_id") & (F.col("n_words") >= min_words)
    eligible = scored.filter(is_eligible)
    sample_size = eligible.count() * percent // 100
    # The row number lets the range partitioner split even a large group of identical rows.
    ranked = with_dense_id(
        eligible.orderBy(F.desc("score"), "doc_id", "row_no"), "rank"
    )
    all_rows = ranked.unionByName(scored.filter(~is_eligible), allowMissingColumns=True)
    return all_rows.select(
        "doc_id",
        *_METRIC_COLUMNS,
        "score",
        F.when(F.col("rank") <= sample_size, F.col("rank")).alias("rank"),
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    seed: int = SEED,
    hasher: HashedNgrams = HashedNgrams(),
) -> DataFrame:
    """Return the rows of `docs` that `gumbel_top_k` samples for resembling `target`, with all columns unchanged.

    Texts are never truncated. Rows that share an id are one document, and all are kept if one is sampled.
    """
    ranked = gumbel_top_k(
        ImportanceModel.fit(docs, target, hasher).transform(docs),
        percent,
        min_words,
        seed,
    )
    sampled_ids = materialise(ranked.dropna(subset="rank").select("doc_id"))
    return unpack_documents(
        lookup_join(pack_documents(docs), sampled_ids, ["doc_id"], "left_semi")
    )


def _gumbel_noise(seed: int) -> Column:
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 2**32
    return F.floor(-_FIXED_POINT_SCALE * F.log(-F.log(uniform)))
