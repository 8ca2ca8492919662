"""Intersection areas between the valid shapes of two layers, without building intersection geometries.

A polygon's area is the signed sum of the trapezia below its edges, so the intersection area of two
polygons is the signed sum, over edge pairs, of the area below both edges. This needs only a join on
narrow longitude strips and an aggregation, with no special cases for touching or coincident borders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.geo.cells import explode_cell_range
from blotter.geo.dissolve import dissolve, compute_edge_scale
from blotter.geo.shapes import explode_directed_edges, explode_edges
from blotter.geo.validity import require_valid
from blotter.operators.joins import lookup_join
from blotter.operators.reshape import union_by_name
from blotter.sources.scratch import materialise

MIN_AREA_SHARE = 1e-6


def compute_force_shares(
    lsoas: DataFrame, forces: DataFrame, min_share: float = MIN_AREA_SHARE
) -> DataFrame:
    """Compute the `share` of each LSOA's planar area in each force, excluding slivers.

    Area outside all forces gets a null force code. It is measured against the union of the forces, so it
    is correct even if they overlap. Raises `GeometryError` with the codes of invalid shapes in either layer.
    """
    require_valid(lsoas, "lsoa_code")
    force_union = materialise(
        dissolve(forces.withColumn("country", F.lit(0)), "country", "force_code")
    )
    covered_shares = compute_area_shares(lsoas, "lsoa_code", force_union, "country")
    lsoa_coverage = lsoas.filter("size(rings) > 0").join(
        covered_shares, "lsoa_code", "left"
    )
    uncovered_shares = lsoa_coverage.selectExpr(
        "lsoa_code", "1 - coalesce(share, 0) AS share"
    )
    return union_by_name(
        [
            compute_area_shares(lsoas, "lsoa_code", forces, "force_code"),
            uncovered_shares,
        ]
    ).filter(F.col("share") > min_share)


def compute_area_shares(
    shapes: DataFrame, key: str, covers: DataFrame, cover_key: str
) -> DataFrame:
    """Compute the `share` of each shape's area in each nearby cover. Rows with the same `cover_key` must not overlap."""
    scale = min(
        compute_edge_scale(explode_edges(covers)),
        4 * compute_edge_scale(explode_edges(shapes)),
    )
    with_bounds = shapes.selectExpr(
        key,
        "rings",
        "array_min(rings.south) AS south",
        "array_max(rings.north) AS north",
    )
    edges = explode_directed_edges(with_bounds, key, "south", "north")
    areas = edges.groupBy(key).agg(
        F.expr("-sum(direction * (x2 - x1) * (y1 - south + y2 - south)) / 2 AS area")
    )

    # Within a strip, a cover entirely north or south of a shape contributes zero area and can be skipped.
    strip_window = Window.partitionBy(cover_key, "strip")
    cover_edges = _assign_edges_to_strips(
        explode_directed_edges(covers, cover_key), "b", scale
    ).select(
        "*",
        F.min(F.least("b.y1", "b.y2")).over(strip_window).alias("cover_south"),
        F.max(F.greatest("b.y1", "b.y2")).over(strip_window).alias("cover_north"),
    )
    bounds_overlap = F.expr(
        "cover_south < north AND south < cover_north AND a.west < b.east AND b.west < a.east"
    )
    pairs = lookup_join(
        _assign_edges_to_strips(edges, "a", scale),
        materialise(cover_edges),
        ["strip"],
        "inner",
        bounds_overlap,
    )
    intersection_areas = (
        _with_area_below_edges(pairs)
        .groupBy(key, cover_key)
        .agg(F.expr("sum(a.direction * b.direction * below) AS common"))
    )
    return intersection_areas.join(areas.filter("area > 0"), key).selectExpr(
        key, cover_key, "least(common / area, 1) AS share"
    )


def _assign_edges_to_strips(
    edges: DataFrame, struct_col: str, scale: float
) -> DataFrame:
    """Explode non-vertical edges by `strip`, packing each edge and its clipped `west` and `east` into `struct_col`."""
    edge_cols = ["x1", "y1", "x2", "y2", "direction"]
    bounds_sql = f"greatest(x1, strip / {scale!r}D) AS west, least(x2, (strip + 1) / {scale!r}D) AS east"
    strips = edges.withColumn("strip", explode_cell_range("x1", "x2", f"{scale!r}D"))
    edge_structs = strips.withColumn(
        struct_col, F.expr(f"struct({', '.join(edge_cols)}, {bounds_sql})")
    ).drop(*edge_cols)
    return edge_structs.filter(f"{struct_col}.west < {struct_col}.east")


def _with_area_below_edges(pairs: DataFrame) -> DataFrame:
    """Add the area `below` both edges and above the shape's southern bound: width * (mean height - mean gap / 2)."""
    spans = pairs.selectExpr(
        "*", "greatest(a.west, b.west) AS west", "least(a.east, b.east) AS east"
    )
    height_exprs = [
        f"{e}.y1 - south + ({e}.y2 - {e}.y1) * (({end} - {e}.x1) / ({e}.x2 - {e}.x1)) AS {e}_{end}"
        for e in "ab"
        for end in ("west", "east")
    ]
    gaps = spans.selectExpr("*", *height_exprs).selectExpr(
        "*", "a_west - b_west AS gap1", "a_east - b_east AS gap2"
    )
    mean_gap_sql = "IF(gap1 * gap2 < 0, (gap1 * gap1 + gap2 * gap2) / abs(gap1 - gap2), abs(gap1 + gap2)) / 2"
    return gaps.selectExpr(
        "*",
        f"(east - west) * ((a_west + a_east + b_west + b_east) / 4 - {mean_gap_sql} / 2) AS below",
    )
