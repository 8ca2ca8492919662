"""Geometry repair: convert a layer's shapes into valid polygons.

Repair uses the same even-odd rule as the point-in-polygon join: a shape covers everything inside an
odd number of its rings. A bow tie becomes two polygons, a nested shell becomes a hole, and spikes
and seams are removed. This also corrects the computed area, which is wrong when rings cross.

Edges are split where they cross or touch, and duplicate segments cancel in pairs. The remaining
edges of each potentially invalid shape are then reassembled into rings.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.geo import assembly
from blotter.geo.cells import shape_grid_scale
from blotter.geo.noding import split_at_intersections, cut_points
from blotter.geo.shapes import (
    EDGE_COLUMNS,
    as_wkt,
    explode_directed_edges,
    explode_edges,
    parse_wkt,
    usable_rings,
    with_rings,
)
from blotter.operators.joins import lookup_join
from blotter.operators.keys import with_id
from blotter.operators.reshape import union_by_name
from blotter.sources.scratch import materialise

# Hash the vertices because Spark deduplicates an array of structs by pairwise comparison.
_HAS_REPEATED_VERTEX_SQL = "size(array_distinct(transform(rings[0].points, p -> xxhash64(p)))) < rings[0].vertices - 1"


class GeometryError(ValueError):
    """Raised when shapes cannot be repaired, making any union or overlay of them unreliable."""


def make_valid(boundaries: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repair each shape and return its `key`, `rings`, and `was_rebuilt` and `is_valid` flags.

    Shapes that enclose no area have no rings. `is_valid` is false only for shapes that cannot be
    repaired, which are returned unchanged.
    """
    key = list(key)
    shapes = boundaries.select(*key, "rings", shape_grid_scale().alias("scale"))
    self_intersecting = (
        cut_points(explode_edges(shapes, *key, "scale"), key)
        .select(*key, F.lit(True).alias("crosses"))
        .distinct()
    )
    may_be_invalid = f"crosses OR size(rings) > 1 OR {_HAS_REPEATED_VERTEX_SQL}"
    repair_candidates = materialise(
        shapes.join(self_intersecting, key, "left").filter(may_be_invalid)
    )

    def keep_odd_count_edges(edges: DataFrame) -> DataFrame:
        edge_parity = edges.groupBy(*key, "scale", *EDGE_COLUMNS).agg(
            (F.count("*") % 2).alias("direction")
        )
        return edge_parity.filter("direction = 1")

    edges, unconverged_keys = split_at_intersections(
        explode_directed_edges(repair_candidates, *key, "scale"),
        key,
        keep_odd_count_edges,
    )
    # Each collected list holds the edges of one shape, which already fitted in a single input row.
    outlines = edges.groupBy(*key).agg(
        F.collect_list(F.array(*EDGE_COLUMNS)).alias("edges")
    )
    repairable = repair_candidates.join(unconverged_keys, key, "left_anti").join(
        outlines, key, "left"
    )
    rebuilt = materialise(
        repairable.select(*key, _rebuild_polygons_if_changed().alias("shape"))
    ).dropna(subset="shape")
    repair_results = union_by_name(
        [with_rings(rebuilt), unconverged_keys.withColumn("is_tangled", F.lit(True))]
    )
    return shapes.join(repair_results, key, "left").select(
        *key,
        F.isnotnull("all_rings").alias("was_rebuilt"),
        F.isnull("is_tangled").alias("is_valid"),
        F.coalesce("all_rings", "rings").alias("rings"),
    )


def with_valid_wkt(rows: DataFrame) -> DataFrame:
    """Repair the `wkt` of invalid shapes in a raw boundary table so that downstream areas are correct.

    Valid, unparseable and unrepairable shapes keep their original text. No rows are dropped.
    """
    with_ids = materialise(with_id(rows, "shape_no"))
    shapes = parse_wkt(with_ids).select("shape_no", usable_rings().alias("rings"))
    rebuilt = make_valid(materialise(shapes).dropna(), ["shape_no"]).filter(
        "was_rebuilt"
    )
    joined = lookup_join(
        with_ids,
        materialise(rebuilt.select("shape_no", as_wkt().alias("valid_wkt"))),
        ["shape_no"],
    )
    return joined.withColumn("wkt", F.coalesce("valid_wkt", "wkt")).select(rows.columns)


def require_valid(shapes: DataFrame, key: str) -> None:
    """Raise `GeometryError` if `make_valid` failed on any shape. Input without `is_valid` is assumed valid."""
    if "is_valid" in shapes.columns:
        raise_on_invalid_shapes(shapes.filter("NOT is_valid").select(key))


def raise_on_invalid_shapes(invalid_keys: DataFrame) -> None:
    """Raise `GeometryError` listing the first few keys if this single-column DataFrame is not empty."""
    if examples := [
        key for (key,) in invalid_keys.orderBy(*invalid_keys.columns).take(10)
    ]:
        raise GeometryError(
            f"edges still cross for {invalid_keys.count()} values of {invalid_keys.columns[0]}, first {examples}"
        )


def _rebuild_polygons_if_changed() -> Column:
    """Assemble polygons from `edges`, returning null if they match the shape's existing `rings`."""
    # Pickle the helper module by value so that executors do not need this package installed.
    cloudpickle.register_pickle_by_value(assembly)
    assemble = assembly.assemble
    same_polygons = assembly.same_polygons

    def rebuild(edges: list[list[float]] | None, rings: list[dict]) -> list | None:
        polygons = assemble([((x1, y1), (x2, y2)) for x1, y1, x2, y2 in edges or []])
        original_polygons = [
            [
                [(point["lon"], point["lat"]) for point in ring["points"]]
                for ring in polygon
            ]
            for _, polygon in groupby(rings, key=lambda ring: ring["polygon_no"])
        ]
        return None if same_polygons(polygons, original_polygons) else polygons

    def rebuild_batch(edges, rings):
        point_type = pa.struct([("lon", pa.float64()), ("lat", pa.float64())])
        return pa.array(
            map(rebuild, edges.to_pylist(), rings.to_pylist()),
            pa.list_(pa.list_(pa.list_(point_type))),
        )

    return F.arrow_udf(
        rebuild_batch, "array<array<array<struct<lon: double, lat: double>>>>"
    )("edges", "rings")
