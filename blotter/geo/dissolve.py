"""Dissolve valid geometries into their union.

An aggregation cancels shared edges, the remaining edges are split at intersections, and segments
inside another polygon are dropped. Polygons that share a border or overlap are connected, and each
connected component becomes one polygon. A task receives only its boundary edges, never its member geometries.
"""

from __future__ import annotations

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.geo import assembly
from blotter.geo.grid import BoundaryIndex
from blotter.geo.noding import split_at_intersections
from blotter.geo.shapes import (
    EDGE_COLUMNS,
    area_sq_km,
    as_wkt,
    explode_directed_edges,
    with_rings,
)
from blotter.geo.validity import raise_on_invalid_shapes, require_valid
from blotter.operators.graph import connected_components
from blotter.operators.joins import lookup_join
from blotter.operators.keys import with_id
from blotter.operators.reshape import union_by_name
from blotter.operators.windows import top_n_per_key, compute_rank_bounds
from blotter.sources.scratch import materialise

# Number polygons within longitude bands about 100 metres wide, to avoid sorting a whole region in one task.
_BANDS_PER_DEGREE = 1024


def build_region_outlines(lsoas: DataFrame, area_lookup: DataFrame) -> DataFrame:
    """Return one row per region polygon, numbered west to east, with its LSOA count, hole count, area and WKT.

    Each LSOA is assigned to the region of its first output area. LSOAs without a region are excluded.
    """
    first_output_areas = top_n_per_key(area_lookup, ["lsoa11cd"], ["oa11cd"])
    lsoas_with_region = lsoas.join(
        first_output_areas.selectExpr(
            "lsoa11cd AS lsoa_code", "rgn11cd AS region_code"
        ).dropna(),
        "lsoa_code",
    )
    polygons = materialise(
        dissolve(lsoas_with_region, "region_code", "lsoa_code").select(
            "region_code",
            F.col("members").alias("lsoas"),
            (F.size("rings") - 1).alias("holes"),
            area_sq_km().alias("area_sq_km"),
            F.regexp_replace(as_wkt(), r"\AMULTI(POLYGON )\(|\)\z", "$1").alias("wkt"),
            F.expr("struct(rings[0].west, rings[0].south) AS corner"),
            F.expr(f"floor(rings[0].west * {_BANDS_PER_DEGREE}) AS band"),
        )
    )
    band_keys = ["region_code", "band"]
    with_rank_bounds = lookup_join(
        polygons,
        materialise(compute_rank_bounds(polygons, ["region_code"], "band")),
        band_keys,
        "inner",
    )
    rank_in_band = F.row_number().over(
        Window.partitionBy(*band_keys).orderBy("corner", F.desc("area_sq_km"))
    )
    polygon_no = (
        (F.col("first_position") + rank_in_band - 1).cast("int").alias("polygon_no")
    )
    return with_rank_bounds.select(
        "region_code", polygon_no, "lsoas", "holes", "area_sq_km", "wkt"
    )


def dissolve(shapes: DataFrame, group_col: str, member_col: str) -> DataFrame:
    """Union the geometries by `group_col`, returning one row per polygon with its `rings` and `members` count.

    Areas that touch only at points remain separate. Raises `GeometryError` with the offending keys
    if a geometry is invalid or a group's edges cannot be split at their intersections.
    """
    require_valid(shapes, member_col)
    rings_by_polygon = "transform(array_distinct(rings.polygon_no), no -> filter(rings, ring -> ring.polygon_no = no))"
    parts = materialise(
        with_id(
            shapes.selectExpr(
                group_col, member_col, f"explode({rings_by_polygon}) AS rings"
            ),
            "part",
        )
    )
    outer_edges, edge_links = _cancel_shared_edges(
        materialise(explode_directed_edges(parts, group_col, "part")), group_col
    )

    edges_with_scale = outer_edges.withColumn(
        "scale", F.lit(compute_edge_scale(outer_edges))
    )
    segments, noding_failures = split_at_intersections(
        edges_with_scale,
        [group_col],
        lambda edges: _cancel_opposite_edges(edges, group_col),
    )
    raise_on_invalid_shapes(noding_failures)
    outer_segments, segment_links = _cancel_shared_edges(segments, group_col)
    covered_segments = materialise(
        _find_covered_segments(outer_segments, parts, group_col)
    )

    links = union_by_name(
        [
            edge_links,
            segment_links,
            covered_segments.selectExpr("part AS a", "cover AS b"),
        ]
    ).distinct()
    with_components = lookup_join(
        parts,
        materialise(connected_components(links).toDF("part", "polygon")),
        ["part"],
    )
    part_to_polygon = materialise(
        with_components.selectExpr(
            "part", member_col, "coalesce(polygon, part) AS polygon"
        )
    )
    boundary_edges = lookup_join(
        outer_segments.join(covered_segments, [group_col, *EDGE_COLUMNS], "left_anti"),
        part_to_polygon,
        ["part"],
        "inner",
    )
    directed_edge = F.expr(
        "IF(direction > 0, array(x1, y1, x2, y2), array(x2, y2, x1, y1))"
    )
    outlines = boundary_edges.groupBy(group_col, "polygon").agg(
        F.collect_set(directed_edge).alias("steps")
    )
    polygons = with_rings(
        materialise(
            outlines.select(
                group_col, "polygon", _build_polygon("steps").alias("shape")
            )
        )
    )
    member_counts = part_to_polygon.groupBy("polygon").agg(
        F.count_distinct(member_col).alias("members")
    )
    return polygons.join(member_counts, "polygon").selectExpr(
        group_col, "members", "all_rings AS rings"
    )


def compute_edge_scale(edges: DataFrame) -> float:
    """Return the grid scale at which the cell width roughly equals the mean edge length."""
    mean_length = edges.agg(F.avg(F.expr("hypot(x2 - x1, y2 - y1)"))).first()[0] or 1
    return 2.0 ** -round(math.log2(mean_length))


def _cancel_shared_edges(
    edges: DataFrame, group_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return the edges with parts on only one side, and links (`a`, `b`) between parts that share an edge."""
    edge_stats = edges.groupBy(group_col, *EDGE_COLUMNS).agg(
        F.min("part").alias("least_part"),
        F.max("part").alias("greatest_part"),
        (F.min("direction") != F.max("direction")).alias("is_inner"),
    )
    flagged_edges = materialise(
        lookup_join(
            edges,
            materialise(edge_stats.filter("least_part < greatest_part")),
            [group_col, *EDGE_COLUMNS],
        )
    )
    links = flagged_edges.filter("part <> least_part").selectExpr(
        "part AS a", "least_part AS b"
    )
    return flagged_edges.filter("is_inner IS NOT TRUE").select(edges.columns), links


def _cancel_opposite_edges(edges: DataFrame, group_col: str) -> DataFrame:
    """Drop edges that run in both directions within a part, which occurs when noding collapses a sliver."""
    net_edges = edges.groupBy(group_col, "part", "scale", *EDGE_COLUMNS).agg(
        F.sum("direction").alias("direction")
    )
    return net_edges.filter("direction <> 0")


def _find_covered_segments(
    segments: DataFrame, parts: DataFrame, group_col: str
) -> DataFrame:
    """Return segments whose midpoint lies in a part (`cover`) of the same group, excluding that part's own edges."""
    index = BoundaryIndex.build(
        parts.selectExpr("part AS part_code", f"{group_col} AS part_name", "rings"),
        "part",
    )
    distinct_segments = segments.groupBy(group_col, *EDGE_COLUMNS).agg(
        F.min("part").alias("part")
    )
    midpoints = distinct_segments.selectExpr(
        "*", "(x1 + x2) / 2 AS longitude", "(y1 + y2) / 2 AS latitude"
    )
    matches = (
        index.probe(midpoints)
        .filter(F.col("part_name") == F.col(group_col))
        .withColumnRenamed("part_code", "cover")
    )
    return matches.join(
        segments.withColumnRenamed("part", "cover"),
        [group_col, *EDGE_COLUMNS, "cover"],
        "left_anti",
    )


def _build_polygon(edges_col: str) -> Column:
    """Assemble directed edges into a single-polygon geometry in the format `with_rings` expects."""
    cloudpickle.register_pickle_by_value(assembly)
    outline = assembly.outline

    def assemble_batch(edge_lists: pa.Array) -> pa.Array:
        shapes = [
            [outline([((x1, y1), (x2, y2)) for x1, y1, x2, y2 in edge_list.as_py()])]
            for edge_list in edge_lists
        ]
        point_type = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
        return pa.array(shapes, pa.list_(pa.list_(pa.list_(point_type))))

    return F.arrow_udf(
        assemble_batch, "array<array<array<struct<lon: double, lat: double>>>>"
    )(edges_col)
