import math
from unittest import mock

import numpy as np
import pytest

from blotter.llm import embedding_dedup, queries
from blotter.llm.cross_polytope import (
    CrossPolytopeHash,
    hadamard_transform,
    l2_normalise,
    probes_home_bucket,
)
from blotter.llm.embedding_dedup import find_near_duplicates
from blotter.session import settings
from tests.llm.support import reference_connected_components, with_conflicting_columns
from tests.support import NO_BROADCAST_CONF, rows_of


def make_embeddings(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id long, embedding array<double>, label int"
    )


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalise(
        noise - vectors * (vectors * noise).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_dedup(vectors, labels):
    adjacency = (l2_normalise(vectors) @ l2_normalise(vectors).T >= 0.93) & (
        labels[:, None] == labels
    )
    component_ids = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, n_matches - 1, component_ids[vec_id])
        for vec_id, n_matches in enumerate(adjacency.sum(axis=1).tolist())
    ]


def test_hadamard_transform_matches_matrix_multiplication():
    matrix = (
        np.array(
            [
                [(-1) ** (row & column).bit_count() for column in range(16)]
                for row in range(16)
            ]
        )
        / 4
    )
    values = np.random.default_rng(0).normal(size=(16, 3))
    assert np.allclose(hadamard_transform(values), matrix @ values)


@pytest.mark.parametrize(
    ("dimensions", "corpus"), [(3, 100), (64, 10**4), (64, 10**9), (768, 10**6)]
)
def test_tuned_lsh_reaches_target_recall_at_threshold(dimensions, corpus):
    rng = np.random.default_rng(1)
    lsh = CrossPolytopeHash.tuned(corpus, 0.93, 0.99)
    vectors = l2_normalise(rng.normal(size=(600, dimensions)))
    buckets = lsh.buckets(vectors)
    neighbour_buckets = lsh.buckets(make_vectors_at_cosine(vectors, 0.93, rng))
    assert (
        probes_home_bucket(buckets, neighbour_buckets)
        | probes_home_bucket(neighbour_buckets, buckets)
    ).any(axis=1).mean() > 0.96
    assert (
        dimensions == 3
        or probes_home_bucket(buckets, neighbour_buckets[::-1]).any(axis=1).mean()
        < 0.01
    )


def test_high_recall_and_no_false_positives_against_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = l2_normalise(rng.normal(size=(600, 64)))
    vectors = np.concatenate(
        [
            base_vectors,
            3 * make_vectors_at_cosine(base_vectors[:400], 0.9301, rng),
            make_vectors_at_cosine(base_vectors[400:], 0.9299, rng),
        ]
    )
    labels = np.arange(1200) % 3
    actual = rows_of(
        find_near_duplicates(
            make_embeddings(spark, zip(range(1200), vectors.tolist(), labels.tolist()))
        )
    )
    expected = reference_dedup(vectors, labels)
    assert all(
        row in (expected_row, (expected_row[0], 0, expected_row[0]))
        for row, expected_row in zip(actual, expected, strict=True)
    )
    assert sum(row[1] for row in actual) >= 0.97 * sum(row[1] for row in expected) > 0


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_dense_cluster_split_into_tiles_counts_each_edge_once(spark, session):
    rng = np.random.default_rng(3)
    chain = [l2_normalise(rng.normal(size=(1, 48)))]
    for _ in range(11):
        chain.append(make_vectors_at_cosine(chain[-1], 0.96, rng))
    cluster = np.concatenate(
        [
            make_vectors_at_cosine(np.repeat(chain[0], 100, axis=0), cosine, rng)
            for cosine in (0.993, 0.965)
        ]
    )
    vectors = rng.permutation(
        np.concatenate([*chain, cluster, cluster[:30], cluster[:5]])
    )
    labels = (np.arange(len(vectors)) > 240).astype(int)
    embeddings_df = make_embeddings(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist())
    )
    with settings(spark, session):
        assert rows_of(
            find_near_duplicates(embeddings_df, recall=0.99999, tile_size=40)
        ) == reference_dedup(vectors, labels)


def test_large_near_duplicate_cluster_is_linked_without_pairwise_comparison(spark):
    embedding_expr = (
        "transform(sequence(1, 16), axis -> axis + hash(id, axis) / 4e9D) AS embedding"
    )
    components_df = find_near_duplicates(
        spark.range(40_000).selectExpr("id AS vec_id", embedding_expr, "1 AS label")
    )
    assert rows_of(components_df.groupBy("n_links", "component_id").count()) == [
        (39_999, 0, 40_000)
    ]


def test_loose_cluster_compares_each_pair_about_once(spark, monkeypatch):
    rng, n_vectors = np.random.default_rng(4), 1200
    centre = np.repeat(l2_normalise(rng.normal(size=(1, 64))), n_vectors, axis=0)
    vectors = make_vectors_at_cosine(centre, 0.965, rng)
    labels = np.zeros(n_vectors, int)
    monkeypatch.setattr(
        embedding_dedup,
        "_verified",
        spy := mock.Mock(side_effect=embedding_dedup._verified),
    )
    embeddings_df = make_embeddings(
        spark, zip(range(n_vectors), vectors.tolist(), labels.tolist())
    )
    assert rows_of(
        find_near_duplicates(embeddings_df, recall=1 - 1e-9, tile_size=100)
    ) == reference_dedup(vectors, labels)

    resident_count_expr = "size(filter(members, member -> member.is_resident))"
    (n_comparisons,) = (
        spy.call_args.args[0]
        .selectExpr(
            f"sum({resident_count_expr} * (size(members) - {resident_count_expr}))"
        )
        .first()
    )
    assert n_comparisons < 1.5 * math.comb(n_vectors, 2)


def test_similarity_threshold_is_inclusive(spark):
    embeddings_df = make_embeddings(
        spark, [(1, [1.0, 0.0, 0.0, 0.0], 0), (2, [1.0, 1.0, 1.0, 1.0], 0)]
    )
    for threshold, n_links in ((0.5, 1), (math.nextafter(0.5, 1), 0)):
        assert rows_of(
            find_near_duplicates(embeddings_df, threshold, recall=0.99999), "n_links"
        ) == [(n_links,), (n_links,)]


def test_invalid_rows_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    unmatched_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)
    ]
    unmatched_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (None, [1.0, 0.0], 1),
    ]
    matched_rows = [
        (30, [1.0, 0.0], 1),
        (30, [1.0, 0.0], 1),
        (31, [1e300, -0.0], 1),
        (32, [1e-320, 0.0], 1),
    ]
    actual = rows_of(
        find_near_duplicates(
            with_conflicting_columns(
                make_embeddings(spark, unmatched_rows + matched_rows),
                "digest node links buckets",
            )
        )
    )
    assert actual[-4:] == [(30, 3, 30), (30, 3, 30), (31, 3, 30), (32, 3, 30)]
    assert set(actual[:-4]) == {(vec_id, 0, vec_id) for vec_id, _, _ in unmatched_rows}


def test_handles_empty_table(spark):
    assert find_near_duplicates(make_embeddings(spark, [])).count() == 0


def test_query_matches_brute_force_on_sample_with_injected_near_duplicates(
    spark, corpus_dir, tmp_path
):
    _, vectors, labels = zip(
        *rows_of(queries.read_table(spark, corpus_dir, "embeddings"))
    )
    vectors = np.concatenate(
        [
            vectors,
            make_vectors_at_cosine(
                l2_normalise(np.array(vectors[:50])), 0.98, np.random.default_rng(5)
            ),
        ]
    )
    labels = np.array(labels + labels[:50])
    embeddings_df = make_embeddings(
        spark, zip(range(len(labels)), vectors.tolist(), labels.tolist())
    )
    embeddings_df.write.parquet(str(tmp_path / "embeddings.parquet"))
    expected = [(*row, row[0] == row[2]) for row in reference_dedup(vectors, labels)]
    assert sum(not row[-1] for row in expected) >= 50
    assert rows_of(queries.embedding_groups(spark, str(tmp_path))) == expected
