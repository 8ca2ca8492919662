"""LSOA adjacency, hotspot clustering and neighbour-based imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.geo.shapes import explode_edges
from blotter.operators.graph import connected_components, propagate_labels
from blotter.operators.joins import lookup_join, salted_join
from blotter.sources.scratch import materialise


def find_lsoa_neighbours(lsoa_boundaries: DataFrame) -> DataFrame:
    """Return pairs of adjacent LSOAs with their shared edge count. A shared vertex alone does not count."""
    edges = materialise(_find_shared_edges(lsoa_boundaries))
    left, right = (
        edges.selectExpr("edge", f"lsoa_code AS {alias}")
        for alias in ("lsoa_a", "lsoa_b")
    )
    pairs = salted_join(left, right, ["edge"], "inner", F.expr("lsoa_a < lsoa_b"))
    return pairs.groupBy("lsoa_a", "lsoa_b").agg(F.count("*").alias("shared_edges"))


def cluster_hotspots(street: DataFrame, lsoa_boundaries: DataFrame) -> DataFrame:
    """Group LSOAs with above-average crime counts into contiguous clusters, each keyed by its minimum LSOA code."""
    crimes_by_lsoa = street.groupBy("lsoa_code").agg(F.count("*").alias("crimes"))
    counts = materialise(
        lsoa_boundaries.select("lsoa_code")
        .join(crimes_by_lsoa, "lsoa_code", "left")
        .fillna(0)
    )
    total_crimes, lsoa_count = counts.agg(F.sum("crimes"), F.count("*")).first()
    hotspots = counts.filter(
        F.col("crimes") > (total_crimes // lsoa_count if lsoa_count else 0)
    )

    edges = _find_shared_edges(lsoa_boundaries.join(hotspots, "lsoa_code", "left_semi"))
    links = (
        edges.filter("lsoa_code <> least_code")
        .selectExpr("lsoa_code AS a", "least_code AS b")
        .distinct()
    )
    with_components = hotspots.join(
        connected_components(links).withColumnRenamed("node", "lsoa_code"),
        "lsoa_code",
        "left",
    )
    members = materialise(
        with_components.selectExpr(
            "lsoa_code", "crimes", "coalesce(component, lsoa_code) AS cluster_code"
        )
    )
    clusters = members.groupBy("cluster_code").agg(
        F.count("*").alias("cluster_lsoas"), F.sum("crimes").alias("cluster_crimes")
    )
    return lookup_join(members, materialise(clusters), ["cluster_code"], "inner")


def fill_hierarchy_gaps(hierarchy: DataFrame, lsoa_boundaries: DataFrame) -> DataFrame:
    """Suggest a force for each LSOA missing from the hierarchy, taken from the nearest assigned LSOA.

    `hops` counts the borders crossed. Both `force_code` and `hops` are null if no assigned LSOA is reachable.
    """
    assigned_lsoas = materialise(hierarchy.select("lsoa_code", "force_code"))
    node_links = _find_shared_edges(lsoa_boundaries).selectExpr(
        "lsoa_code AS node", "edge AS link"
    )
    propagated_labels = propagate_labels(
        node_links, assigned_lsoas.toDF("node", "label")
    )
    missing_lsoas = lsoa_boundaries.select("lsoa_code").join(
        assigned_lsoas, "lsoa_code", "left_anti"
    )
    return missing_lsoas.join(
        propagated_labels.toDF("lsoa_code", "force_code", "hops"), "lsoa_code", "left"
    )


def _find_shared_edges(lsoa_boundaries: DataFrame) -> DataFrame:
    """Return one row per LSOA and shared `edge`, with the edge's minimum LSOA code as `least_code`."""
    edges = explode_edges(lsoa_boundaries, "lsoa_code").distinct()
    edges = materialise(
        edges.select("lsoa_code", F.struct("x1", "y1", "x2", "y2").alias("edge"))
    )
    edge_stats = edges.groupBy("edge").agg(
        F.min("lsoa_code").alias("least_code"), F.count("*").alias("lsoas")
    )
    return lookup_join(
        edges,
        materialise(edge_stats.filter("lsoas > 1").drop("lsoas")),
        ["edge"],
        "inner",
    )
