"""Queries on the police force and LSOA boundary layers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.cleansing import hierarchy
from blotter.geo import adjacency, dissolve, overlay
from blotter.geo.cells import compute_cover_cells
from blotter.geo.shapes import as_wkt, shape_metrics, ring_table
from blotter.geo.validity import make_valid
from blotter.operators.reshape import union_by_name
from blotter.plans.build import Build, derive_tables, materialize_table
from blotter.session import run_concurrently
from blotter.sources.scratch import create_scratch_zone

# Resolution of each layer's published grid cover, in cells per degree.
COVER_GRIDS = {"force": 8, "lsoa": 128}


def force_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon count, hole count and area of each police force."""
    return materialize_table(spark, data_dir, "force_boundaries").drop(
        "rings", "discarded_rings"
    )


def lsoa_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the polygon count, hole count and area of each LSOA."""
    return materialize_table(spark, data_dir, "lsoa_boundaries").drop(
        "rings", "discarded_rings"
    )


def boundary_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the oriented rings of both layers and return each ring's vertex count and orientation."""
    rings = create_scratch_zone(spark).write(
        "boundary_rings", _run_for_both_layers(spark, data_dir, ring_table)
    )
    return rings.selectExpr(
        "layer",
        "code",
        "polygon_no",
        "ring_no",
        "vertices",
        "was_reversed",
        "points[1].lon AS second_lon",
        "points[1].lat AS second_lat",
    )


def boundary_cover_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the grid cells that each shape may intersect, for both layers."""
    return _run_for_both_layers(
        spark,
        data_dir,
        lambda shapes, layer: compute_cover_cells(shapes, layer, COVER_GRIDS[layer]),
    )


def boundary_make_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and write the shapes of both layers, with each shape's corrected area and whether it was rebuilt."""
    shapes = _run_for_both_layers(
        spark,
        data_dir,
        lambda df, layer: df.selectExpr(f"{layer}_code AS code", "rings"),
    )
    valid_shapes = make_valid(shapes, ["layer", "code"])
    with_metrics = valid_shapes.select(
        "*", *shape_metrics(area_places=6), as_wkt().alias("wkt")
    ).drop("rings")
    return create_scratch_zone(spark).write("valid_boundaries", with_metrics)


def region_outlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dissolve LSOAs by region and write the resulting polygons."""
    outlines = dissolve.build_region_outlines(
        *derive_tables(spark, data_dir, "valid_lsoas", "area_lookup")
    )
    return create_scratch_zone(spark).write("region_outlines", outlines)


def lsoa_force_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each LSOA's area share per force and outside all forces, with the force inferred from its crimes."""
    lsoas, forces, area_hierarchy = derive_tables(
        spark, data_dir, "valid_lsoas", "valid_forces", "area_hierarchy"
    )
    inferred_forces = area_hierarchy.selectExpr(
        "lsoa_code", "force_code AS hierarchy_force_code"
    )
    return overlay.compute_force_shares(lsoas, forces).join(
        inferred_forces, "lsoa_code", "left"
    )


def lsoa_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of LSOAs that share a border."""
    return adjacency.find_lsoa_neighbours(
        *derive_tables(spark, data_dir, "lsoa_boundaries")
    )


def force_region_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overlap between forces and regions, and each force's main region."""
    return hierarchy.compute_force_region_overlap(
        *derive_tables(spark, data_dir, "area_hierarchy")
    )


def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster high-crime LSOAs into contiguous zones."""
    return adjacency.cluster_hotspots(
        *derive_tables(spark, data_dir, "clean_street", "lsoa_boundaries")
    )


def hierarchy_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a force for each LSOA missing from the hierarchy, using its nearest neighbour that has one."""
    return adjacency.fill_hierarchy_gaps(
        *derive_tables(spark, data_dir, "area_hierarchy", "lsoa_boundaries")
    )


def _run_for_both_layers(
    spark: SparkSession, data_dir: str, job: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    build = Build.open(spark, data_dir)

    def run_layer(layer: str) -> DataFrame:
        return job(build.table(f"{layer}_boundaries"), layer).select(
            F.lit(layer).alias("layer"), "*"
        )

    return union_by_name(run_concurrently(spark, run_layer, ["force", "lsoa"]))
