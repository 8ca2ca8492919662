import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from blotter.llm import queries
from blotter.llm.byte_index import (
    find_close_pairs,
    assign_to_shards,
    count_shared_positions,
)
from blotter.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicates,
)
from blotter.session import settings
from tests.llm.support import (
    documents,
    reference_connected_components,
    make_documents,
    with_conflicting_columns,
)
from tests.support import NO_BROADCAST_CONF, rows_of


def plain_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def test_query_matches_brute_force_comparison(spark, corpus_dir, tmp_path):
    sample_df = queries.read_table(spark, corpus_dir, "documents").select(
        "doc_id", "text"
    )
    docs_df = sample_df.union(
        sample_df.filter("doc_id < 300").selectExpr(
            "-1 - doc_id", "concat(text, ' postscript')"
        )
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: plain_simhash(text) for doc_id, text in docs_df.collect()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    component_ids = reference_connected_components(fingerprints, edges)
    expected = sorted(
        (doc_id, f"{fingerprint:016x}", component_ids[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    )
    assert rows_of(queries.simhash_groups(spark, str(tmp_path))) == expected


def test_fingerprints_match_reference_on_edge_cases(spark):
    long_text = " ".join(map(str, range(300_000)))
    texts = [
        None,
        "",
        " \x0b\n",
        "One",
        "one\tTWO",
        "a b c d",
        "É é\u00a0x \x00 y",
        "a a a a a",
        long_text,
    ]
    actual = rows_of(compute_fingerprints(make_documents(spark, texts)))
    assert [fingerprint % 2**64 for _, fingerprint in actual] == list(
        map(plain_simhash, texts)
    )


def make_fingerprint_table(spark, fingerprints):
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    return spark.createDataFrame(enumerate(signed), "node long, fingerprint long")


@pytest.mark.parametrize(
    ("max_distance", "block_size"),
    [(0, 9), (1, 1), (2, 1), (2, 20), (2, 1000), (3, 20), (7, 99)],
)
def test_finds_each_close_pair_once_for_any_block_size(spark, max_distance, block_size):
    rng = random.Random(3)
    fingerprints = [0, *[rng.getrandbits(64) for _ in range(5)]]
    for _ in range(500):
        fingerprints.append(rng.choice(fingerprints) ^ (1 << rng.randrange(64)))
    fingerprints = sorted(set(fingerprints))
    actual = find_close_pairs(
        make_fingerprint_table(spark, fingerprints), max_distance, block_size
    ).collect()
    pairs = combinations(range(len(fingerprints)), 2)
    expected = [
        (a, b)
        for a, b in pairs
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    ]
    assert sorted(tuple(sorted(pair)) for pair in actual) == expected


def test_counts_shared_byte_positions_for_pairs_within_tile():
    values = np.random.default_rng(0).integers(3, size=(40, 8), dtype=np.uint8)
    tiles = np.arange(40) // 25
    is_indexed = np.broadcast_to(np.arange(8) >= 4, values.shape)
    pairs = [(a, b) for a, b in combinations(range(40), 2) if tiles[a] == tiles[b]]
    expected_counts = {(a, b): (values[a] == values[b])[4:].sum() for a, b in pairs}
    left, right, shared_counts = count_shared_positions(values, is_indexed, tiles)
    assert dict(zip(zip(left, right), shared_counts)) == {
        pair: count for pair, count in expected_counts.items() if count
    }


def test_shard_entries_per_fingerprint_are_independent_of_skew(spark):
    uniform_fingerprints = [random.Random(seed).getrandbits(64) for seed in range(2000)]
    for fingerprints in (uniform_fingerprints, list(range(2000))):
        assert (
            assign_to_shards(
                make_fingerprint_table(spark, fingerprints), max_distance=2
            ).count()
            == 6 * 2000
        )


def test_keeps_minimum_text_for_duplicate_ids(spark):
    docs_df = documents(
        spark,
        [(1, "pears and plums"), (1, "apples and very many cherries"), (1, "quinces")],
    )
    assert rows_of(drop_near_duplicates(docs_df)) == [
        (1, "apples and very many cherries")
    ]


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_keeps_one_row_per_duplicate_group(spark, session):
    rows = [
        (5, None),
        (4, ""),
        (3, "a b c"),
        (2, "A  b C"),
        (2, "A  b C"),
        (None, "a b c"),
        (1, "all alone"),
    ]
    duplicates = [(doc_id, "a b c") for doc_id in range(100, 400)]
    docs_df = with_conflicting_columns(
        documents(spark, rows + duplicates), "fingerprint component_id node rows stays"
    )
    with settings(spark, session):
        groups = rows_of(near_duplicates(docs_df), "doc_id", "component_id")
        deduplicated_df = drop_near_duplicates(docs_df)
        assert rows_of(deduplicated_df, "doc_id", "text") == [
            (None, "a b c"),
            (1, "all alone"),
            (2, "A  b C"),
            (4, ""),
        ]
    assert groups == [
        (None, None),
        (1, 1),
        (2, 2),
        (2, 2),
        (3, 2),
        (4, 4),
        (5, 4),
        *[(doc_id, 2) for doc_id, _ in duplicates],
    ]
    assert deduplicated_df.columns == docs_df.columns


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
