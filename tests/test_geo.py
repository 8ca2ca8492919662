"""Test geometry parsing, spatial indexing and geometry repair."""

import random
from fractions import Fraction
from itertools import pairwise
from unittest import mock

import pytest
from pyspark.sql import functions as F

from blotter.cleansing.incidents import clean_searches, located_searches
from blotter.geo import grid, noding
from blotter.geo.adjacency import cluster_hotspots, find_lsoa_neighbours
from blotter.geo.cells import compute_cover_cells, assign_edges_to_cells
from blotter.geo.edge_pairs import candidate_pairs
from blotter.geo.grid import POINT, BoundaryIndex
from blotter.geo.queries import boundary_make_valid
from blotter.geo.shapes import (
    as_wkt,
    explode_edges,
    lsoa_boundaries,
    shape_metrics,
    ring_table,
)
from blotter.geo.validity import make_valid
from blotter.session import settings
from tests.support import (
    NO_BROADCAST_CONF,
    make_lsoa_layer,
    polygon,
    make_raw_rows,
    rows_of,
    square,
)


def classify_point(point, rings):
    """Classify a point as 'on', 'in' or 'out' using ray casting with exact arithmetic."""
    x, y = map(Fraction, point)
    crossings = 0
    for ring in rings:
        for (x1, y1), (x2, y2) in pairwise(
            [tuple(map(Fraction, vertex)) for vertex in [*ring, ring[0]]]
        ):
            in_bbox = min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(
                y1, y2
            )
            if in_bbox and (x2 - x1) * (y - y1) == (y2 - y1) * (x - x1):
                return "on"
            crossings += (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (
                y2 - y1
            )
    return "in" if crossings % 2 else "out"


def make_random_shapes(seed, count):
    """Generate random shapes on a small lattice, so crossings, shared vertices and overlaps are common."""
    rng = random.Random(seed)
    lattice = [(x, y) for x in range(-3, 4) for y in range(-3, 4)]
    return {
        f"s{i}": [
            rng.sample(lattice, rng.randint(3, 9)) for _ in range(rng.randint(1, 3))
        ]
        for i in range(count)
    }


def is_valid(spark, wkt):
    """Check geometry validity with the JTS library, which ships with Spark."""
    return (
        getattr(spark._jvm, "org.locationtech.jts.io.WKTReader")().read(wkt).isValid()
    )


def test_boundaries_reject_unusable_rows_and_deduplicate_by_min_usable_wkt(spark):
    wkt_rows = [
        ("a", '"polygon((0 0,\n 2  0 , 2 2e0,-0.0 +2.))"'),
        ("a", "MULTIPOLYGON (((0 0,1 0"),
        ("b", polygon(square(5, 5))),
        (
            "b",
            "MULTIPOLYGON ( ((0 0,1 1,0 0),(0 0,1 0,1 1)) , ((0 0,4 0,4 4),(2 1,3 1,3 2),(1 1,1 1)) )",
        ),
        ("c", None),
        ("d", "POLYGON ((0 0,1 1,1 1,0 0))"),
        ("e", "POLYGON ((0 0 1,1 0 1,1 1 1))"),
        ("f", "POLYGON ((0 0,1e400 0,1 1))"),
        *[("g", "POINT (1 1)")] * 3,
        *[("h", polygon(square(179, 0, 2)))] * 2,
    ]
    raw_df = make_raw_rows(
        spark,
        "lsoa_shapes",
        *[{"lsoa11cd": code, "lsoa11nm": code, "wkt": wkt} for code, wkt in wkt_rows],
    )
    assert rows_of(
        lsoa_boundaries(raw_df), "lsoa_code", "disposition", "polygons", "holes"
    ) == [
        ("a", "kept", 1, 0),
        ("a", "unreadable", None, None),
        ("b", "kept", 1, 1),
        ("c", "unreadable", None, None),
        ("d", "no_shell", None, None),
        ("e", "unreadable", None, None),
        ("f", "unreadable", None, None),
        *[("g", "unreadable", None, None)] * 3,
        ("h", "kept", 1, 0),
    ]


def test_rings_are_oriented_and_area_ignores_winding_order(spark):
    shell = square(0, 0)
    hole = square(0.25, 0.25, 0.5)
    densified_shell = [(step / 20000, 0) for step in range(20000)] + shell[1:]
    reversed_wkt = polygon(shell[::-1], hole[::-1])
    layer = make_lsoa_layer(
        spark,
        whole=polygon(densified_shell),
        ring=polygon(shell, hole),
        mirrored=reversed_wkt,
    )
    areas = dict(rows_of(layer, "lsoa_code", "area_sq_km"))

    # Area of one square degree at the equator on the WGS84 ellipsoid.
    assert areas["whole"] == pytest.approx(12308.46, abs=0.01)
    assert (
        areas["ring"]
        == areas["mirrored"]
        == pytest.approx(0.75 * areas["whole"], rel=1e-4)
    )
    rings_df = ring_table(layer.filter("lsoa_code <> 'whole'"), "lsoa").withColumn(
        "second", F.col("points")[1]
    )
    assert rows_of(rings_df, "code", "ring_no", "was_reversed", "second") == [
        ("mirrored", 0, True, (1, 0)),
        ("mirrored", 1, False, (0.25, 0.75)),
        ("ring", 0, False, (1, 0)),
        ("ring", 1, True, (0.25, 0.75)),
    ]


@pytest.fixture(scope="module")
def puzzle(spark):
    shapes = make_random_shapes(1, 12) | {
        "holed": [square(-3, -3, 4), square(-2, -2)],
        "next": [square(1, -3, 4)],
    }
    points = [(x / 4, y / 4) for x in range(-14, 15) for y in range(-14, 15)]
    expected_matches = sorted(
        (*point, code)
        for point in points
        for code in shapes
        if classify_point(point, shapes[code]) != "out"
    )
    edge_case_points = [(None, 1.0), (1.0, None), (9e14, -9e14), (-0.0, 50.0)]
    layer = make_lsoa_layer(
        spark, **{code: polygon(*rings) for code, rings in shapes.items()}
    )
    return (
        layer,
        spark.createDataFrame(
            points + edge_case_points, "longitude double, latitude double"
        ),
        expected_matches,
    )


@pytest.mark.parametrize("tiles_per_degree", [None, 1 / 16, 1, 4, 16])
def test_grid_join_matches_brute_force_at_any_tile_size(puzzle, tiles_per_degree):
    layer, points_df, expected_matches = puzzle
    located_df = BoundaryIndex.build(layer, "lsoa", tiles_per_degree).locate(points_df)
    assert rows_of(located_df, "longitude", "latitude", "lsoa_code") == expected_matches


def test_left_join_without_broadcast_preserves_duplicate_and_unmatched_rows(
    spark, puzzle
):
    layer, points_df, expected_matches = puzzle
    matched_points = {match[:2] for match in expected_matches}
    with settings(spark, NO_BROADCAST_CONF):
        located_df = BoundaryIndex.build(layer, "lsoa").locate(
            points_df.union(points_df), "left"
        )
        rows = rows_of(located_df, "longitude", "latitude", "lsoa_code")
    assert [row for row in rows if row[2]] == sorted(expected_matches * 2)
    assert sum(row[2] is None for row in rows) == 2 * (
        points_df.count() - len(matched_points)
    )


def test_index_subdivides_dense_tiles(spark):
    side = 2**-14
    plots = {f"plot {x} {y}": (x, y) for x in range(-15, 15) for y in range(-15, 15)}
    shapes = {
        code: polygon(square(x * side, 50 + y * side, side))
        for code, (x, y) in plots.items()
    }
    shapes |= {
        f"county {x} {y}": polygon(square(x - 0.5, y - 0.5))
        for x in range(-25, 25)
        for y in range(30, 70)
    }
    index = BoundaryIndex.build(make_lsoa_layer(spark, **shapes), "lsoa")
    assert len(index.splits) > 1
    assert index.rows.groupBy("_tile").count().agg(F.max("count")).first()[0] <= 256

    offsets = [(x / 2, y / 2) for x in range(-33, 34) for y in range(-33, 34, 3)]
    points_df = spark.createDataFrame(
        [(x, y, x * side, 50 + y * side) for x, y in offsets], ["x", "y", *POINT]
    )
    plot_matches = [
        (x, y, code)
        for x, y in offsets
        for code, (west, south) in plots.items()
        if west <= x <= west + 1 and south <= y <= south + 1
    ]
    county_matches = [(x, y, "county 0 50") for x, y in offsets]
    assert rows_of(index.locate(points_df), "x", "y", "lsoa_code") == sorted(
        plot_matches + county_matches
    )


@pytest.mark.parametrize("far", [181, 530_000, 1e200])
def test_index_supports_any_finite_coordinates(spark, far):
    layer = make_lsoa_layer(
        spark,
        near=polygon(square(0, 0)),
        far=polygon(square(far * 0.99, -far, far * 0.02)),
    )
    points_df = spark.createDataFrame(
        [(0.5, 0.5), (far * 1.0, far * -0.99), (far * 1.1, far * -0.99)], list(POINT)
    )
    located_df = BoundaryIndex.build(layer, "lsoa").locate(points_df)
    assert rows_of(located_df, "lsoa_code", "longitude") == [
        ("far", far),
        ("near", 0.5),
    ]


def test_diagonal_edge_cell_count_is_proportional_to_length(spark):
    edges_df = explode_edges(
        make_lsoa_layer(spark, a="POLYGON ((0 0,4 4,4 0))")
    ).filter("x1 < x2 AND y1 < y2")
    assert (
        1024
        <= assign_edges_to_cells(edges_df.withColumn("scale", F.lit(256.0))).count()
        <= 3 * 1025
    )


def make_dense_edges(spark, count):
    """Generate `count` densely clustered, intersecting edges (mostly short, a few long) on a one-degree grid."""
    x, y = (f"0.3 + pmod(hash(id, '{axis}'), 100000) / 1e7D" for axis in "xy")
    length = f"IF(id < 5, 0.5, 0.01D / sqrt({count}))"
    start_points_df = spark.range(count).selectExpr(
        "0 AS layer", "1D AS scale", f"{x} AS x1", f"{y} AS y1", "id"
    )
    return start_points_df.selectExpr(
        "*", f"x1 + {length} AS x2", f"y1 + {length} * sin(id) AS y2"
    ).drop("id")


def test_candidate_pairs_scale_linearly_with_dense_edges(spark):
    small_pair_count, large_pair_count = (
        candidate_pairs(make_dense_edges(spark, count), ["layer"]).count()
        for count in (10_000, 40_000)
    )
    assert large_pair_count < 4.5 * small_pair_count
    # Each cell holds at most 32 edges, and an edge spans fewer than two cells on average.
    assert small_pair_count < 2 * 32 * 10_000


def test_cut_points_match_brute_force_after_cell_subdivision_and_distribution(
    spark, monkeypatch
):
    endpoint_exprs = [
        "0.1D AS x1",
        "5.1 + id / 1e3D AS y1",
        "0.9D AS x2",
        "5.1 + (id + 3 * sin(id)) / 1e3D AS y2",
    ]
    edges_df = make_dense_edges(spark, 1500).union(
        spark.range(600).selectExpr("0 AS layer", "1D AS scale", *endpoint_exprs)
    )
    actual = set(noding.cut_points(edges_df, ["layer"]).collect())

    edge_structs_df = edges_df.select(
        "layer", F.struct(*noding.EDGE_COLUMNS).alias("a")
    )
    monkeypatch.setattr(
        noding,
        "candidate_pairs",
        lambda *_: edge_structs_df.join(edge_structs_df.toDF("layer", "b"), "layer"),
    )
    assert (
        actual == set(noding.cut_points(edges_df, ["layer"]).collect())
        and len(actual) > 1000
    )


@pytest.mark.parametrize("session", [{}, NO_BROADCAST_CONF])
def test_searches_are_materialised_once_and_force_border_rejects_are_not_duplicated(
    spark, monkeypatch, session
):
    force_layer = make_lsoa_layer(
        spark, west=polygon(square(0, 0, 2)), east=polygon(square(2, 0, 2))
    )
    force_layer = force_layer.toDF(
        *[name.replace("lsoa", "force") for name in force_layer.columns]
    )
    lsoa_layer = make_lsoa_layer(spark, astride=polygon(square(1.5, 0)))
    points = [
        {"longitude": "2", "latitude": latitude}
        for latitude in ("0.5", "1.5", "1.5", "9", None)
    ]
    with settings(spark, session):
        indexes = BoundaryIndex.build(force_layer, "force"), BoundaryIndex.build(
            lsoa_layer, "lsoa"
        )
        monkeypatch.setattr(
            grid, "materialise", spy := mock.Mock(side_effect=grid.materialise)
        )
        searches_df = located_searches(
            clean_searches(make_raw_rows(spark, "stop_searches", *points)), *indexes
        )
        disposition_counts = rows_of(searches_df.groupBy("disposition").count())
    assert disposition_counts == [
        ("kept", 2),
        ("no_force", 1),
        ("no_lsoa", 2),
        ("no_point", 1),
    ]
    assert sum("gender" in call.args[0].columns for call in spy.call_args_list) == 1


def test_clusters_lsoas_sharing_one_edge_without_pairwise_join(spark):
    shapes = {f"hot {i:04}": polygon(square(0, 0)) for i in range(5000)}
    layer = make_lsoa_layer(spark, quiet=polygon(square(1, 0)), **shapes)
    clusters_df = cluster_hotspots(layer.filter("lsoa_code <> 'quiet'"), layer)
    assert rows_of(clusters_df.groupBy("cluster_code", "cluster_lsoas").count()) == [
        ("hot 0000", 5000, 5000)
    ]


def test_least_code_returns_min_matching_code_per_point(puzzle):
    layer, points_df, expected_matches = puzzle
    located_df = BoundaryIndex.build(layer, "lsoa").locate(points_df, least_code=True)
    min_match_by_point = {match[:2]: match for match in reversed(expected_matches)}
    assert rows_of(located_df, "longitude", "latitude", "lsoa_code") == sorted(
        min_match_by_point.values()
    )


def test_cover_cells_round_down_and_skip_gaps_between_polygons(spark):
    multipolygon_wkt = (
        "MULTIPOLYGON (((-0.5 -0.5,0 -0.5,0 -0.25)),((3.1 0.1,3.2 0.1,3.2 0.2)))"
    )
    cells_df = compute_cover_cells(
        make_lsoa_layer(spark, a=multipolygon_wkt, b=polygon(square(3.5, 0.5, 0.1))),
        "lsoa",
        1,
    )
    assert rows_of(cells_df) == [
        ("a", -1, -1, 1),
        ("a", 0, -1, 1),
        ("a", 3, 0, 2),
        ("b", 3, 0, 2),
    ]


def test_neighbours_share_an_edge_not_just_a_vertex(spark):
    layer = make_lsoa_layer(
        spark,
        a=polygon(square(0, 0), square(0.25, 0.25, 0.5)),
        b=polygon(square(1, 0)[::-1]),
        corner=polygon(square(-1, -1)),
        enclave=polygon(square(0.25, 0.25, 0.5)),
    )
    assert rows_of(find_lsoa_neighbours(layer)) == [("a", "b", 1), ("a", "enclave", 4)]


def test_make_valid_repairs_common_geometry_errors(spark):
    layer = make_lsoa_layer(
        spark,
        sound=polygon(square(0, 0, 4), square(1, 1)),
        bow_tie="POLYGON ((0 0,2 2,2 0,0 2))",
        spike="POLYGON ((0 0,2 0,2 2,5 5,2 2,0 2))",
        flat="POLYGON ((0 0,1 1,3 3))",
        stray_hole=polygon(square(0, 0), square(5, 5)),
        nested_shells="MULTIPOLYGON (((0 0,9 0,9 9,0 9)),((1 1,8 1,8 8,1 8)),((2 2,3 2,3 3)))",
        seam="MULTIPOLYGON (((0 0,1 0,1 1,0 1)),((1 0,2 0,2 2,1 2)))",
        pinched="POLYGON ((0 0,2 0,1 1,3 1,2 0,4 0,4 4,0 4))",
    )
    repaired_df = make_valid(layer, ["lsoa_code"]).select(
        "lsoa_code", "was_rebuilt", *shape_metrics(6)
    )
    assert rows_of(repaired_df.drop("area_sq_km")) == [
        ("bow_tie", True, 2, 0),
        ("flat", True, 0, 0),
        ("nested_shells", True, 2, 1),
        ("pinched", True, 1, 1),
        ("seam", True, 1, 0),
        ("sound", False, 1, 1),
        ("spike", True, 1, 0),
        ("stray_hole", True, 2, 0),
    ]


def test_non_converging_shape_is_flagged_without_affecting_others(spark, monkeypatch):
    original_cut_points = noding.cut_points

    def non_converging_cut_points(edges_df, key_columns):
        extra_cuts_df = edges_df.filter("lsoa_code = 'stubborn'").selectExpr(
            *key_columns, *noding.EDGE_COLUMNS, "struct(x1 AS lon, y1 AS lat)"
        )
        return original_cut_points(edges_df, key_columns).union(extra_cuts_df)

    monkeypatch.setattr(noding, "cut_points", non_converging_cut_points)
    monkeypatch.setattr(noding, "_PATIENCE", 1)
    layer = make_lsoa_layer(
        spark, **dict.fromkeys(["bow_tie", "stubborn"], "POLYGON ((0 0,2 2,2 0,0 2))")
    )
    repaired_df = make_valid(layer, ["lsoa_code"]).withColumn("rings", F.size("rings"))
    assert rows_of(repaired_df) == [
        ("bow_tie", True, True, 2),
        ("stubborn", False, False, 1),
    ]


def test_repaired_random_shapes_are_valid_and_cover_the_same_points(spark):
    def to_lon_lat(x, y):
        return round(-1.3 + x * 0.0007, 9), round(52.1 + y * 0.0003, 9)

    shapes = {
        code: [[to_lon_lat(*vertex) for vertex in ring] for ring in rings]
        for code, rings in make_random_shapes(2, 60).items()
    }
    layer = make_lsoa_layer(
        spark, **{code: polygon(*rings) for code, rings in shapes.items()}
    )
    repaired_shapes = (
        make_valid(layer, ["lsoa_code"]).withColumn("wkt", as_wkt()).collect()
    )

    rng = random.Random(3)
    assert len(repaired_shapes) == len(shapes)
    for shape in repaired_shapes:
        assert is_valid(spark, shape.wkt), shape.lsoa_code
        for point in [
            to_lon_lat(rng.uniform(-3, 3), rng.uniform(-3, 3)) for _ in range(20)
        ]:
            assert classify_point(
                point, [ring.points for ring in shape.rings]
            ) == classify_point(point, shapes[shape.lsoa_code])


def test_all_sample_shapes_are_valid_after_repair(spark, rough_dir, expected_rough):
    shapes = boundary_make_valid(spark, rough_dir).collect()
    assert len(shapes) == len(expected_rough.table("shape_areas"))
    assert 0 < sum(shape.was_rebuilt for shape in shapes) < len(shapes) / 5
    assert all(is_valid(spark, shape.wkt) and shape.area_sq_km > 0 for shape in shapes)
