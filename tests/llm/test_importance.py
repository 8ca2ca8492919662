import math
import random
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from blotter.llm import queries
from blotter.llm.crc import crc32
from blotter.llm.importance import HashedNgrams, ImportanceModel, gumbel_top_k, resample
from blotter.session import settings
from tests.llm.support import (
    assert_task_is_self_contained,
    documents,
    make_documents,
    reference_tokenize,
    prose,
    with_conflicting_columns,
)
from tests.support import rows_of


def reference_importance_sample(
    rows, target_texts, max_words=1, n_buckets=10_000, percent=10
):
    """Compute each row's ID, feature count, weight, score and rank in plain Python, without vectorisation."""

    def hash_ngrams(text):
        words = reference_tokenize(text)
        ngrams = [
            words[i : i + size]
            for size in range(1, max_words + 1)
            for i in range(len(words) - size + 1)
        ]
        return [zlib.crc32(b" ".join(ngram)) % n_buckets for ngram in ngrams]

    def sample_gumbel_noise(doc_id):
        uniform = (
            int(sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5
        ) / 2**32
        return math.floor(-1000 * math.log(-math.log(uniform)))

    source_counts = Counter(bucket for _, text in rows for bucket in hash_ngrams(text))
    target_counts = Counter(
        bucket for text in target_texts for bucket in hash_ngrams(text)
    )
    source_total = source_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = [
        (target_counts[bucket] + 1)
        * source_total
        / ((source_counts[bucket] + 1) * target_total)
        for bucket in range(n_buckets)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    results, candidates = [], []
    for doc_id, text in rows:
        features = hash_ngrams(text)
        weight = sum(log_ratios[bucket] for bucket in features) // max(len(features), 1)
        results.append(
            [
                doc_id,
                len(features),
                weight,
                None if doc_id is None else weight + sample_gumbel_noise(doc_id),
                None,
            ]
        )
        if doc_id is not None and len(reference_tokenize(text)) >= 20:
            candidates.append(results[-1])
    candidates.sort(key=lambda row: (-row[3], row[0]))
    for rank, result in enumerate(candidates[: len(candidates) * percent // 100], 1):
        result[-1] = rank
    return Counter(map(tuple, results))


def test_crc32_matches_zlib_across_input_lengths():
    rng = random.Random(0)
    values = [
        rng.randbytes(length) for length in [*range(200), *range(200), 100_000]
    ] + [b"twice"] * 2
    for batch in (values, [b""], [b"x" * 64], []):
        assert crc32(pa.array(batch, pa.binary())).tolist() == list(
            map(zlib.crc32, batch)
        )


def test_query_matches_reference(spark, corpus_dir):
    rows = rows_of(queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text")
    target_texts = [
        text
        for (text,) in rows_of(
            queries.read_table(spark, corpus_dir, "benchmark"), "text"
        )
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = queries.importance_draw(spark, corpus_dir)
    assert ranked_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_features", "weight", "score", "rank")
    ]
    assert Counter(rows_of(ranked_df)) == reference_importance_sample(
        rows, target_texts
    )


def test_handles_trigrams_nulls_ties_conflicting_columns_and_long_texts(spark):
    edge_cases = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, "É é_A1\x00b"),
        (None, prose(1)),
        (5, "x" * 10**6),
    ]
    rows = [
        *edge_cases,
        (6, prose(2, 10**6)),
        (7, prose(3, 19)),
        (8, prose(3, 20)),
        *[(9, prose(4))] * 30,
    ]
    target_texts = [prose(5), None, "The mill", "The mill"]
    hasher = HashedNgrams(max_words=3, buckets=97)
    docs = with_conflicting_columns(
        documents(spark, rows), "weight score rank row_no n_words"
    )
    ranked_df = gumbel_top_k(
        ImportanceModel.fit(
            docs, make_documents(spark, target_texts), hasher
        ).transform(docs),
        percent=50,
    )
    assert Counter(rows_of(ranked_df.drop("n_words"))) == reference_importance_sample(
        rows, target_texts, 3, 97, percent=50
    )


def test_resampling_favours_target_distribution_and_preserves_columns(spark):
    def make_legal_text(seed):
        return " ".join(
            random.Random(seed).choices(
                "the court holds that this appeal must fail".split(), k=40
            )
        )

    docs = with_conflicting_columns(
        make_documents(
            spark, [*map(make_legal_text, range(40)), *map(prose, range(160))]
        ),
        "doc rank",
    )
    sampled_df = resample(
        docs, make_documents(spark, map(make_legal_text, range(100, 600)))
    )
    assert sampled_df.columns == docs.columns
    assert len(rows_of(sampled_df)) == 20 and set(rows_of(sampled_df)) <= set(
        rows_of(docs.filter("doc_id < 40"))
    )


def test_handles_empty_tables(spark):
    empty_df = make_documents(spark, [])
    docs = make_documents(spark, map(prose, range(10)))
    assert resample(empty_df, docs).collect() == []
    assert resample(docs, empty_df).count() == 1


def test_rejects_too_many_buckets():
    with pytest.raises(ValueError, match="buckets"):
        HashedNgrams(buckets=2**30)


def test_runs_on_executors_without_library_installed():
    model = ImportanceModel(HashedNgrams(2, 5), np.arange(5))
    assert_task_is_self_contained(lambda: model.weigh(pa.array(["some text"])))
