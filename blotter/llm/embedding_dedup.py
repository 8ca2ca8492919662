"""Near-duplicate detection for embeddings: LSH generates candidate pairs, and exact cosine similarity verifies them.

Only ids are shuffled to the buckets. Vectors are joined in for the few buckets with a collision, and a
skewed bucket is split into tiles of bounded size for different tasks. A tile returns each vector's
link count and one edge to its component, never the pairs themselves.

Large groups of duplicates are not compared pairwise. Identical vectors are deduplicated first, and those
within half the threshold angle of one leader form a clique, whose members all link to each other. A
looser group would collide again in every hash table, so vectors within twice the threshold angle of one
leader form a cluster (`crowd`), whose pairs are verified once in dedicated tiles and skipped in the buckets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.batches import sizes_to_offsets
from blotter.llm.cross_polytope import (
    CrossPolytopeHash,
    l2_normalise,
    probes_home_bucket,
)
from blotter.operators.columns import with_pushdown_barrier
from blotter.operators.graph import connected_components
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name
from blotter.sources.scratch import materialise

MIN_COSINE = 0.93
RECALL = 0.99
TILE_SIZE = 512

# A bucket with more home vectors than this selects one of them as a leader.
_DENSE_BUCKET_THRESHOLD = 32
# The id of the synthetic hash table in which each cluster is one bucket.
_CLUSTER_TABLE_ID = -1
_VECTOR_BATCH_SIZE = 256
_DIGEST_COLUMNS = ["digest", "second_digest"]
_IS_COMPARABLE_SQL = """
    vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, value -> value <> 0)
    AND forall(embedding, value -> abs(value) < double('infinity'))
"""


def find_near_duplicates(
    embeddings: DataFrame,
    min_cosine: float = MIN_COSINE,
    recall: float = RECALL,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return `n_links` and `component_id` (the smallest connected id) for each row (`vec_id`, `embedding`, `label`).

    Vectors with the same label and dimension link if their cosine similarity is at least `min_cosine`.
    No pair below the threshold is linked; a pair exactly at it is found with probability `recall`, more
    similar pairs with higher probability, and exact duplicates always. A row has no links if its id or
    label is null, or its vector is null, empty, zero, or has a null or non-finite component. Duplicate rows
    count as exact duplicates. Vectors may have any dimension, and other columns are neither read nor returned.
    """
    digests = {
        name: F.xxhash64(F.lit(name), "label", "embedding") for name in _DIGEST_COLUMNS
    }
    rows = embeddings.select("vec_id", "embedding", "label").withColumns(
        {
            name: F.when(F.expr(_IS_COMPARABLE_SQL), digest)
            for name, digest in digests.items()
        }
    )
    grouped = rows.filter(_IS_COMPARABLE_SQL).groupBy(
        *_DIGEST_COLUMNS, "label", "embedding"
    )
    distinct = materialise(
        grouped.agg(
            F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies")
        )
    )
    max_label_count = (
        distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    )
    hashed = materialise(
        _with_buckets(
            distinct, CrossPolytopeHash.tuned(max_label_count, min_cosine, recall)
        )
    )

    assignments = materialise(_assign_to_leaders(hashed, min_cosine))
    verified = _verified(_build_tiles(hashed, assignments, tile_size), min_cosine)
    linked = materialise(
        verified.unionByName(
            _summarise_clique_links(assignments.dropna(subset="clique"))
        )
    )
    components = connected_components(
        linked.filter("node <> root").selectExpr("node AS a", "root AS b")
    )

    link_counts = linked.groupBy(*_DIGEST_COLUMNS).agg(F.sum("links").alias("links"))
    nodes = (
        distinct.select(*_DIGEST_COLUMNS, "node", "copies")
        .join(link_counts, _DIGEST_COLUMNS, "left")
        .join(components, "node", "left")
    )
    node_stats = nodes.selectExpr(
        *_DIGEST_COLUMNS,
        "coalesce(links, 0) + copies - 1 AS links",
        "coalesce(component, node) AS component",
    )
    return lookup_join(
        rows, materialise(node_stats.filter("links > 0")), _DIGEST_COLUMNS
    ).selectExpr(
        "vec_id",
        "coalesce(links, 0) AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )


def _with_buckets(vectors: DataFrame, family: CrossPolytopeHash) -> DataFrame:
    """Add `buckets`: the buckets that a vector probes in each hash table, starting with its home bucket."""

    def hash_embeddings(embeddings: pa.Array) -> pa.Array:
        lengths = embeddings.value_lengths().to_numpy()
        buckets = np.empty((len(lengths), family.tables, family.probes), np.int64)
        for length in np.unique(lengths):
            indices = np.flatnonzero(lengths == length)
            for chunk in np.split(
                indices, range(_VECTOR_BATCH_SIZE, len(indices), _VECTOR_BATCH_SIZE)
            ):
                buckets[chunk] = family.buckets(
                    embeddings.take(chunk).flatten().to_numpy().reshape(-1, length)
                )
        by_table = pa.FixedSizeListArray.from_arrays(buckets.ravel(), family.probes)
        return pa.FixedSizeListArray.from_arrays(by_table, family.tables).cast(
            pa.list_(pa.list_(pa.int64()))
        )

    return vectors.withColumn(
        "buckets", F.arrow_udf(hash_embeddings, "array<array<long>>")("embedding")
    )


def _explode_buckets(hashed: DataFrame) -> DataFrame:
    """Return one narrow row per vector, `table` and probed `bucket`, with `is_home` flagging the home bucket."""
    tables = hashed.selectExpr(
        *_DIGEST_COLUMNS,
        "label",
        "size(embedding) AS length",
        "posexplode(buckets) AS (table, probes)",
    )
    return tables.selectExpr("*", "posexplode(probes) AS (probe, code)").selectExpr(
        *_DIGEST_COLUMNS,
        "table",
        "length",
        "label",
        "xxhash64(table, length, label, code) AS bucket",
        "probe = 0 AS is_home",
    )


def _assign_to_leaders(hashed: DataFrame, min_cosine: float) -> DataFrame:
    """Assign a cluster (`crowd`), and possibly a `clique` in it, to each vector that probes a nearby leader's bucket.

    Each vector takes the eligible leader with the smallest digest, so a group mostly shares one leader.
    """
    entries = _explode_buckets(hashed)
    leader_keys = ["leader", "leader_digest"]
    leader_aggs = [
        F.min_by(column, "digest").alias(name)
        for column, name in zip(_DIGEST_COLUMNS, leader_keys)
    ]
    home_buckets = (
        entries.filter("is_home")
        .groupBy("bucket")
        .agg(F.count("*").alias("size"), *leader_aggs)
    )
    dense_buckets = materialise(
        home_buckets.filter(F.col("size") > _DENSE_BUCKET_THRESHOLD)
    )
    centres = lookup_join(
        hashed.select(*_DIGEST_COLUMNS, "embedding").toDF(*leader_keys, "centre"),
        dense_buckets,
        leader_keys,
        "left_semi",
    )
    candidates = (
        lookup_join(entries, dense_buckets, ["bucket"], "inner")
        .select(*_DIGEST_COLUMNS, *leader_keys)
        .distinct()
        .join(hashed, _DIGEST_COLUMNS)
    )

    def dot_sql(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (sum, term) -> sum + term)"

    # Vectors whose squared norm is too large or small to be precise fall back to tile verification.
    squared_norms = [dot_sql(vector, vector) for vector in ("embedding", "centre")]
    is_precise = " AND ".join(
        f"{squared_norm} BETWEEN 1e-100D AND 1e100D" for squared_norm in squared_norms
    )
    cosine = F.expr(
        f"IF({is_precise}, {dot_sql('embedding', 'centre')} / sqrt({' * '.join(squared_norms)}), NULL)"
    )
    scored = lookup_join(
        candidates, materialise(centres), leader_keys, "inner"
    ).withColumn("cosine", cosine)
    matches = with_pushdown_barrier(scored, "cosine").filter(
        F.col("cosine") >= 2 * min_cosine**2 - 1
    )
    clique_leader = F.min(
        F.when(
            F.col("cosine") >= math.sqrt((1 + min_cosine) / 2) + 1e-9, F.col("leader")
        )
    )
    clique = F.when(
        clique_leader.isNotNull(), F.xxhash64(F.min("leader"), clique_leader)
    )
    return matches.groupBy(*_DIGEST_COLUMNS, "node", "copies").agg(
        F.min("leader").alias("crowd"), clique.alias("clique")
    )


def _summarise_clique_links(cliques: DataFrame) -> DataFrame:
    """Return link counts and roots for the pairs within each clique, in the same form as `_verified`."""
    totals = cliques.groupBy("clique").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    members = lookup_join(cliques, materialise(totals), ["clique"], "inner")
    return members.selectExpr(
        *_DIGEST_COLUMNS, "node", "rows - copies AS links", "root"
    )


def _build_tiles(
    hashed: DataFrame, assignments: DataFrame, tile_size: int
) -> DataFrame:
    """Return each tile's `table` and `members`: one block of a bucket's home vectors and one of its probing vectors.

    Home vectors (`residents`) also count as probing vectors (`visitors`). Pairs within one group (`circle`)
    are handled elsewhere: in a bucket the group is their cluster, and in a cluster it is their clique. The
    home vectors of a bucket's largest group form a sub-bucket (`wing`), probed only from outside that group.
    In a cluster every vector is a home vector, so by symmetry only half of its tiles are needed.
    """
    clusters = assignments.selectExpr(*_DIGEST_COLUMNS, "crowd AS circle")
    cluster_entries = assignments.selectExpr(
        *_DIGEST_COLUMNS,
        f"{_CLUSTER_TABLE_ID} AS table",
        "crowd AS bucket",
        "true AS is_home",
        "clique AS circle",
    )
    entries = union_by_name(
        [
            lookup_join(
                _explode_buckets(hashed), clusters, _DIGEST_COLUMNS, part_of=assignments
            ),
            cluster_entries,
        ]
    )
    largest_groups = (
        entries.filter("is_home AND circle IS NOT NULL")
        .groupBy("bucket")
        .agg(F.mode("circle").alias("main"))
    )
    roles = lookup_join(entries, materialise(largest_groups), ["bucket"]).withColumn(
        "in_main", F.expr("(circle = main) IS TRUE")
    )
    roles_sql = f"""stack(3,
        table <> {_CLUSTER_TABLE_ID} OR NOT in_main, false,   false,
        is_home,                           in_main, true,
        main IS NOT NULL AND NOT in_main,  true,    false
    ) AS (applies, wing, is_resident)"""
    roles = roles.selectExpr("*", roles_sql).filter("applies")

    bucket_keys = ["bucket", "wing"]
    sides = {"residents": "is_resident", "visitors": "NOT is_resident"}
    sizes = roles.groupBy(*bucket_keys).agg(
        *[
            F.count_if(F.expr(predicate)).alias(side)
            for side, predicate in sides.items()
        ]
    )
    block_counts = [F.ceil(F.col(side) / tile_size).alias(side) for side in sides]
    candidate_buckets = materialise(
        sizes.filter("residents > 0 AND visitors > IF(wing, 0, 1)").select(
            *bucket_keys, *block_counts
        )
    )

    candidates = lookup_join(roles, candidate_buckets, bucket_keys, "inner").join(
        hashed.drop("label"), _DIGEST_COLUMNS
    )
    replicated = candidates.selectExpr(
        "*", "explode(sequence(0, IF(is_resident, visitors, residents) - 1)) AS facing"
    )
    tile = F.expr(
        "IF(is_resident, array(pmod(digest, residents), facing), array(facing, pmod(digest, visitors)))"
    )
    tile_entries = replicated.withColumn("tile", tile).filter(
        f"table <> {_CLUSTER_TABLE_ID} OR wing OR tile[0] <= tile[1]"
    )
    group_id = F.coalesce("circle", "second_digest").alias("circle")
    buckets = F.when(F.col("table") != _CLUSTER_TABLE_ID, F.col("buckets")).alias(
        "buckets"
    )
    members = F.collect_list(
        F.struct(
            *_DIGEST_COLUMNS,
            "node",
            "copies",
            group_id,
            "is_resident",
            "embedding",
            buckets,
        )
    )
    tiles = tile_entries.groupBy(*bucket_keys, "table", "length", "label", "tile").agg(
        members.alias("members")
    )
    return tiles.selectExpr(
        "table", "NOT wing AND tile[0] = tile[1] AS is_diagonal", "members"
    )


def _verified(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Verify candidate pairs, returning each linked vector's link count (`links`) and component `root` per tile."""

    def verify_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        members = pa.RecordBatch.from_struct_array(batch["members"].flatten())
        links = np.zeros(len(members), np.int64)
        roots = np.arange(len(members))
        copies = members["copies"].to_numpy()
        for tile, left, right in _find_pairs_in_tiles(batch, members, min_cosine):
            src = np.concatenate([left, right])
            dst = np.concatenate([right, left])
            size = tile.stop - tile.start
            links[tile] = np.bincount(src, copies[tile][dst], size)
            roots[tile] = tile.start + _find_component_roots(size, src, dst)
        result = members.select([*_DIGEST_COLUMNS, "node"]).append_column(
            "links", links
        )
        return result.append_column("root", members["node"].take(roots)).filter(
            links > 0
        )

    schema = "digest long, second_digest long, node long, links long, root long"
    return tiles.mapInArrow(lambda batches: map(verify_batch, batches), schema)


def _find_pairs_in_tiles(
    tiles: pa.RecordBatch, members: pa.RecordBatch, min_cosine: float
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield each tile's member slice and matching pairs. A pair is counted only once, at its first collision."""
    is_home, digests, group_ids = (
        members[name].to_numpy(False) for name in ("is_resident", "digest", "circle")
    )
    values = members["embedding"].flatten().to_numpy()
    value_offsets = sizes_to_offsets(members["embedding"].value_lengths().to_numpy())
    tables = tiles["table"].to_pylist()
    diagonal_flags = tiles["is_diagonal"].to_pylist()

    tile_offsets = sizes_to_offsets(tiles["members"].value_lengths().to_numpy())
    for table, is_diagonal, start, stop in zip(
        tables, diagonal_flags, tile_offsets, tile_offsets[1:]
    ):
        tile = slice(start, stop)
        vectors = l2_normalise(
            values[value_offsets[start] : value_offsets[stop]].reshape(stop - start, -1)
        )
        left, right = np.nonzero(
            vectors[is_home[tile]] @ vectors[~is_home[tile]].T >= min_cosine
        )
        left = np.flatnonzero(is_home[tile])[left]
        right = np.flatnonzero(~is_home[tile])[right]
        mask = group_ids[tile][left] != group_ids[tile][right]
        if not mask.any():
            continue
        in_order = digests[tile][left] < digests[tile][right]
        if table == _CLUSTER_TABLE_ID:
            mask &= in_order | (not is_diagonal)
        else:
            buckets = members["buckets"][tile]
            probes = (
                buckets.flatten(recursive=True)
                .to_numpy()
                .reshape(len(buckets), len(buckets[0]), -1)
            )
            mask &= in_order | ~probes_home_bucket(
                probes[left, table], probes[right, table]
            )
            for prior_probes in probes.swapaxes(0, 1)[:table]:
                left, right = left[mask], right[mask]
                mask = ~(
                    probes_home_bucket(prior_probes[left], prior_probes[right])
                    | probes_home_bucket(prior_probes[right], prior_probes[left])
                )
        yield tile, left[mask], right[mask]


def _find_component_roots(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component. Edges must be given in both directions."""
    roots = np.arange(count)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
