"""Iterative algorithms on undirected graphs stored as DataFrames.

Each iteration is checkpointed to scratch storage, so plans stay short and a lost executor costs one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.operators.joins import coalesce_if_small, lookup_join
from blotter.operators.weights import is_empty
from blotter.sources.scratch import materialise, create_scratch_zone


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each `node` in `edges` (`a`, `b`) to its `component`, identified by the component's minimum node.

    Each iteration merges every node into the neighbour, or itself, with the lowest hash. This contracts any
    graph by a constant factor on average, so even a long chain needs a logarithmic number of ever
    smaller iterations (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020).
    High-degree nodes and giant components are pre-aggregated before shuffles and salted in joins. Once
    the graph has shrunk to a few megabytes, the remaining iterations need no shuffle.
    """
    graph = materialise(_symmetrize_edges(edges))
    mappings = []
    while not mappings or not is_empty(graph):
        graph = coalesce_if_small(graph)
        hash_a, hash_b = (
            F.xxhash64(endpoint, F.lit(len(mappings))) for endpoint in ("a", "b")
        )
        representative = F.min_by(
            F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b")),
            F.least(hash_a, hash_b),
        )
        mapping = materialise(
            graph.groupBy(F.col("a").alias("node")).agg(
                representative.alias("component")
            )
        )
        mappings.append(mapping)
        for endpoint in ("a", "b"):
            relabelled = lookup_join(
                graph,
                mapping.toDF(endpoint, "merged"),
                [endpoint],
                "inner",
                part_of=mapping,
            )
            graph = relabelled.drop(endpoint).withColumnRenamed("merged", endpoint)
        graph = materialise(graph.filter("a <> b").distinct())

    members = mappings[0]
    for mapping in mappings[1:]:
        remapped = lookup_join(
            members, mapping.toDF("component", "merged"), ["component"], part_of=mapping
        )
        members = remapped.select(
            "node", F.coalesce("merged", "component").alias("component")
        )
    members = materialise(members)
    min_nodes = materialise(
        coalesce_if_small(members)
        .groupBy("component")
        .agg(F.min("node").alias("least"))
    )
    return lookup_join(members, min_nodes, ["component"], "inner").selectExpr(
        "node", "least AS component"
    )


def propagate_labels(members: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate labels breadth-first from `seeds` (`node`, `label`) to all reachable nodes.

    Nodes are neighbours if they share a link in `members` (`node`, `link`). Labels propagate through the
    links, so a link with many members is never expanded into pairs. Returns `node`, `label` and `hops`
    for every reachable non-seed node. Ties between equidistant seeds go to the smallest label.
    """
    zone = create_scratch_zone(members.sparkSession)
    frontier, hops = seeds, 0
    while hops == 0 or not is_empty(frontier):
        hops += 1
        joined = materialise(
            lookup_join(
                members, frontier.select("node", "label"), ["node"], part_of=frontier
            )
        )
        link_labels = (
            joined.dropna(subset="label")
            .groupBy("link")
            .agg(F.min("label").alias("label"))
        )
        members = joined.filter("label IS NULL").drop("label")
        reached = (
            lookup_join(members, link_labels, ["link"], "inner")
            .groupBy("node")
            .agg(F.min("label").alias("label"))
        )
        frontier = zone.write(
            "reached", reached.withColumn("hops", F.lit(hops)), mode="append"
        )
    return zone.read("reached")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, a, b, b, a) AS (a, b)")
