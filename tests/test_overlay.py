"""Test polygon unions and intersections against the JTS geometry library bundled with Spark."""

import math
import random

import pytest

from blotter.geo.dissolve import build_region_outlines
from blotter.geo.overlay import compute_force_shares
from blotter.geo.shapes import as_wkt
from blotter.geo.validity import GeometryError
from blotter.plans.build import derive_tables
from tests.support import make_lsoa_layer, polygon, make_raw_rows, rows_of, square


def parse_geometry(spark, *wkts):
    reader = getattr(spark._jvm, "org.locationtech.jts.io.WKTReader")()
    return (
        reader.read(wkts[0])
        if len(wkts) == 1
        else reader.read(f"GEOMETRYCOLLECTION ({','.join(wkts)})").union()
    )


def collect_wkt(layer):
    return dict(layer.select(layer.columns[0], as_wkt()).collect())


def make_random_polygons(seed, count, radius):
    """Generate randomly overlapping star-shaped polygons and grid-aligned squares that share edges and corners."""
    rng, shapes = random.Random(seed), {}
    for i in range(count):
        x, y = rng.uniform(-4, 4), rng.uniform(48, 56)
        polar_coords = [
            (step * math.pi / 4, rng.uniform(0.3, 1) * radius) for step in range(8)
        ]
        shapes[f"blob {i}"] = polygon(
            [
                (x + r * math.cos(angle), y + r * math.sin(angle))
                for angle, r in polar_coords
            ]
        )
        west = rng.randint(-4, 3)
        south = rng.randint(48, 55)
        shapes[f"square {i}"] = polygon(square(west, south, rng.randint(1, 2)))
    return shapes


def make_area_lookup(spark, regions):
    rows = [
        {"oa11cd": code, "lsoa11cd": code, "rgn11cd": region}
        for code, region in regions.items()
    ]
    return make_raw_rows(spark, "area_lookup", *rows)


def assert_outlines(spark, lsoas, area_lookup):
    regions = {
        code: region
        for _, code, region in reversed(
            rows_of(area_lookup, "oa11cd", "lsoa11cd", "rgn11cd")
        )
    }
    shapes = collect_wkt(lsoas)
    outlines = build_region_outlines(lsoas, area_lookup).collect()
    for region in {regions.get(code) for code in shapes} - {None}:
        expected = parse_geometry(
            spark, *[wkt for code, wkt in shapes.items() if regions.get(code) == region]
        )
        actual_wkts = [row.wkt for row in outlines if row.region_code == region]
        assert all(parse_geometry(spark, wkt).isValid() for wkt in actual_wkts)
        assert len(actual_wkts) == expected.getNumGeometries()
        assert parse_geometry(spark, *actual_wkts).getArea() == pytest.approx(
            expected.getArea(), rel=1e-7
        )
        assert parse_geometry(spark, *actual_wkts).getLength() == pytest.approx(
            expected.getLength(), rel=1e-7
        )


def assert_shares(spark, lsoas, forces):
    force_geoms = {
        code: parse_geometry(spark, wkt) for code, wkt in collect_wkt(forces).items()
    }
    expected = {}
    for code, wkt in collect_wkt(lsoas).items():
        lsoa_geom = uncovered = parse_geometry(spark, wkt)
        for force, force_geom in force_geoms.items():
            if force_geom.intersects(lsoa_geom):
                expected[code, force] = (
                    lsoa_geom.intersection(force_geom).getArea() / lsoa_geom.getArea()
                )
                uncovered = uncovered.difference(force_geom)
        expected[code, None] = uncovered.getArea() / lsoa_geom.getArea()
    actual = {
        (row.lsoa_code, row.force_code): row.share
        for row in compute_force_shares(lsoas, forces).collect()
    }
    assert actual == pytest.approx(
        {pair: share for pair, share in expected.items() if share > 1e-6}, rel=1e-4
    )


def test_dissolve_removes_shared_borders_keeps_holes_and_does_not_merge_at_corners(
    spark,
):
    frame = [(0, 0), (1, 0), (2, 0), (2, 1), (0, 1), (0, 2), (1, 2)]
    shapes = {f"frame {x} {y}": polygon(square(x, y)) for x, y in frame}
    shapes |= {"twin": polygon(square(0, 0)), "inner": polygon(square(0.25, 0.25, 0.5))}
    shapes |= {
        "corner": polygon(square(-1, -1)),
        "abroad": polygon(square(1, 1)),
        "homeless": polygon(square(2, 2)),
    }
    regions = dict.fromkeys(shapes, "R") | {"abroad": "S", "homeless": None}
    outlines = rows_of(
        build_region_outlines(
            make_lsoa_layer(spark, **shapes), make_area_lookup(spark, regions)
        )
    )
    assert [row[:4] for row in outlines] == [
        ("R", 1, 1, 0),
        ("R", 2, 9, 1),
        ("S", 1, 1, 0),
    ]
    assert [row[4] for row in outlines] == pytest.approx(
        [12308, 7 * 12308, 12308], rel=1e-3
    )
    assert outlines[2][5] == "POLYGON ((1.0 1.0,2.0 1.0,2.0 2.0,1.0 2.0,1.0 1.0))"


def test_outlines_of_overlapping_polygons(spark):
    shapes = make_random_polygons(1, 50, radius=1)
    regions = {code: "RST"[i % 3] for i, code in enumerate(shapes)}
    assert_outlines(
        spark, make_lsoa_layer(spark, **shapes), make_area_lookup(spark, regions)
    )


def test_area_shares_of_overlapping_forces_with_holes(spark):
    forces = make_lsoa_layer(
        spark,
        holed=polygon(square(-3, 49, 4), square(-2, 50, 2)),
        **make_random_polygons(2, 4, radius=3),
    )
    lsoas = make_lsoa_layer(spark, **make_random_polygons(3, 25, radius=1))
    assert_shares(spark, lsoas, forces.withColumnRenamed("lsoa_code", "force_code"))


def test_invalid_geometry_or_noding_failure_raises_with_area_code(spark, monkeypatch):
    layer = make_lsoa_layer(
        spark, one=polygon(square(0, 0, 2)), other=polygon(square(1, 1, 2))
    )
    area_lookup = make_area_lookup(spark, {"one": "R", "other": "R"})
    flagged_layer = layer.selectExpr("*", "lsoa_code = 'one' AS is_valid")
    with pytest.raises(GeometryError, match=r"lsoa_code, first \['other'\]"):
        build_region_outlines(flagged_layer, area_lookup)
    for lsoas, forces in ((flagged_layer, layer), (layer, flagged_layer)):
        with pytest.raises(GeometryError, match="other"):
            compute_force_shares(
                lsoas, forces.withColumnRenamed("lsoa_code", "force_code")
            )

    monkeypatch.setattr("blotter.geo.noding._PATIENCE", 0)
    with pytest.raises(GeometryError, match=r"region_code, first \['R'\]"):
        build_region_outlines(layer, area_lookup)


def test_sample_layers_match_jts(spark, rough_dir):
    lsoas, forces, area_lookup = derive_tables(
        spark, rough_dir, "valid_lsoas", "valid_forces", "area_lookup"
    )
    assert_outlines(spark, lsoas, area_lookup)
    assert_shares(spark, lsoas, forces)
