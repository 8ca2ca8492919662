"""Parse well-known text (WKT) into clean boundary tables.

Each shape stays in a single row with an array of rings, so parsing, cleaning, orienting and measuring
need no shuffle. Edges are always treated as straight lines in longitude and latitude.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.operators.dispositions import disposition
from blotter.operators.windows import top_n_per_key
from blotter.session import get_shuffle_partitions

EDGE_COLUMNS = ["x1", "y1", "x2", "y2"]

# Polar radius and squared eccentricity of the WGS84 ellipsoid.
_POLAR_RADIUS_KM = 6356.752314245
_ECCENTRICITY_SQUARED = 0.00669437999014
# The area from the equator up to a latitude, per radian of longitude and in squared polar radii,
# is the sum of coefficient * sin(harmonic * latitude) over this series.
_ZONE_SERIES = {
    1: 1
    + _ECCENTRICITY_SQUARED / 2
    + 3 * _ECCENTRICITY_SQUARED**2 / 8
    + 5 * _ECCENTRICITY_SQUARED**3 / 16
    + 35 * _ECCENTRICITY_SQUARED**4 / 128,
    3: -(
        _ECCENTRICITY_SQUARED / 6
        + 3 * _ECCENTRICITY_SQUARED**2 / 16
        + 3 * _ECCENTRICITY_SQUARED**3 / 16
        + 35 * _ECCENTRICITY_SQUARED**4 / 192
    ),
    5: 3 * _ECCENTRICITY_SQUARED**2 / 80
    + _ECCENTRICITY_SQUARED**3 / 16
    + 5 * _ECCENTRICITY_SQUARED**4 / 64,
    7: -(_ECCENTRICITY_SQUARED**3 / 112 + 5 * _ECCENTRICITY_SQUARED**4 / 256),
}


def _list_pattern(item: str) -> str:
    # Possessive quantifiers stop Java's regex engine from recursing once per vertex on very long rings.
    return rf"\s*+\({item}(?:,{item})*+\)\s*+"


_NUMBER_PATTERN = r"[-+]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][-+]?+\d++)?+"
_POLYGON_PATTERN = _list_pattern(
    _list_pattern(rf"\s*+{_NUMBER_PATTERN}\s++{_NUMBER_PATTERN}\s*+")
)
_WKT_PATTERN = rf"\A\s*+(?:(?i:POLYGON){_POLYGON_PATTERN}|(?i:MULTIPOLYGON){_list_pattern(_POLYGON_PATTERN)})\z"

# Parallel arrays of the start and end points of each edge in the closed ring `points`.
_EDGE_ENDPOINTS_SQL = (
    "slice(points, 1, size(points) - 1), slice(points, 2, size(points) - 1)"
)

# Steps that convert valid WKT to rings. Each step after the first reads the previous result from `shape`.
_SPLIT_INTO_POINTS_SQL = r"""
    transform(split(regexp_replace(wkt, r'[\t-\r]', ' '), r'\) *\) *,'), polygon ->
        transform(split(polygon, r'\) *,'), ring ->
            transform(split(trim(TRAILING ') ' FROM substring_index(ring, '(', -1)), ','), pair -> struct(
                double(substring_index(trim(pair), ' ', 1)) + 0D AS lon,
                double(substring_index(trim(pair), ' ', -1)) + 0D AS lat))))
"""
_CLOSE_RINGS_SQL = """
    transform(shape, polygon -> transform(polygon, points ->
        filter(concat(points, array(points[0])), (point, index) -> NOT point <=> get(points, index - 1))))
"""
# Consecutive duplicates are already removed, so any vertex unlike the first two is a third distinct vertex.
_DESCRIBE_RINGS_SQL = f"""
    transform(shape, polygon -> transform(polygon, (points, ring_no) -> struct(
        size(points) > 3 AND exists(points, point -> point != points[0] AND point != points[1]) AS has_three,
        aggregate(zip_with({_EDGE_ENDPOINTS_SQL}, (a, b) -> (a.lon - b.lon) * (a.lat + b.lat)),
                  0D, (area, trapezium) -> area + trapezium) * IF(ring_no = 0, 1, -1) < 0 AS was_reversed,
        points AS points)))
"""
_ORIENT_RINGS_SQL = """
    flatten(transform(shape, (polygon, polygon_no) -> transform(polygon, (ring, ring_no) -> struct(
        polygon_no AS polygon_no,
        ring_no AS ring_no,
        ring.has_three AND polygon[0].has_three AS sound,
        ring.was_reversed AS was_reversed,
        size(ring.points) AS vertices,
        array_min(ring.points.lon) AS west,
        array_min(ring.points.lat) AS south,
        array_max(ring.points.lon) AS east,
        array_max(ring.points.lat) AS north,
        IF(ring.was_reversed, reverse(ring.points), ring.points) AS points))))
"""


def force_boundaries(force_shapes: DataFrame) -> DataFrame:
    """Build one clean shape per police force, with area to 2 decimal places. Unusable shapes are marked as rejected."""
    renamed = force_shapes.selectExpr(
        "pfa16cd AS force_code", "pfa16nm AS force_name", "wkt"
    )
    # Repartition to parse in parallel: the few, very long outlines arrive in a single file.
    spark = force_shapes.sparkSession
    repartitioned = renamed.repartition(
        min(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism),
        "force_code",
    )
    return _build_boundary_table(parse_wkt(repartitioned), "force", area_places=2)


def lsoa_boundaries(lsoa_shapes: DataFrame) -> DataFrame:
    """Build one clean shape per LSOA, with area to 6 decimal places. Unusable rows are marked as rejected.

    Codes with multiple usable shapes are deduplicated deterministically by keeping the WKT that sorts first.
    """
    shapes = parse_wkt(
        lsoa_shapes.selectExpr("lsoa11cd AS lsoa_code", "lsoa11nm AS lsoa_name", "wkt")
    )
    with_unusable_ids = shapes.withColumn(
        "unusable_no", F.when(~_is_usable(), F.monotonically_increasing_id())
    )
    deduplicated = top_n_per_key(
        with_unusable_ids, ["lsoa_code", "unusable_no"], ["wkt", "lsoa_name"]
    )
    return _build_boundary_table(deduplicated, "lsoa", area_places=6)


def parse_wkt(df: DataFrame) -> DataFrame:
    """Parse the POLYGON or MULTIPOLYGON text in `wkt` into `all_rings`, ignoring double quotes.

    `all_rings` is null if the text cannot be parsed.
    """
    unquoted = df.withColumn("wkt", F.replace("wkt", F.lit('"')))
    return with_rings(
        unquoted.withColumn(
            "shape",
            F.when(F.col("wkt").rlike(_WKT_PATTERN), F.expr(_SPLIT_INTO_POINTS_SQL)),
        )
    )


def with_rings(df: DataFrame) -> DataFrame:
    """Flatten `shape`, a nested array of polygons, rings and points, into the array `all_rings`.

    Rings are closed, stripped of consecutive duplicate vertices and oriented: shells anticlockwise, holes
    clockwise. `sound` is false if a ring or its shell has fewer than three distinct vertices.
    """
    for step in (_CLOSE_RINGS_SQL, _DESCRIBE_RINGS_SQL, _ORIENT_RINGS_SQL):
        df = df.withColumn("shape", F.expr(step))
    return df.withColumnRenamed("shape", "all_rings")


def usable_rings() -> Column:
    """Return the non-degenerate rings in `all_rings`, or null if the shape is unusable."""
    return F.when(_is_usable(), F.expr("filter(all_rings, ring -> ring.sound)"))


def shape_metrics(area_places: int) -> list[Column]:
    """Return the `polygons` and `holes` counts and the `area_sq_km` of a shape's `rings`."""
    return [
        F.expr("array_size(filter(rings, ring -> ring.ring_no = 0)) AS polygons"),
        F.expr("array_size(filter(rings, ring -> ring.ring_no > 0)) AS holes"),
        F.round(area_sq_km(), area_places).alias("area_sq_km"),
    ]


def as_wkt() -> Column:
    """Serialise a shape's `rings` as MULTIPOLYGON WKT."""
    return F.expr("""
        IF(size(rings) = 0, 'MULTIPOLYGON EMPTY', array_join(transform(rings, (ring, index) ->
            CASE WHEN index = 0 THEN 'MULTIPOLYGON (((' WHEN ring.ring_no = 0 THEN ')),((' ELSE '),(' END
            || array_join(transform(ring.points, point -> concat_ws(' ', point.lon, point.lat)), ',')), '') || ')))')
    """)


def ring_table(boundaries: DataFrame, layer: str) -> DataFrame:
    """Explode a boundary table to one row per ring, with all its vertices. Degenerate rings are marked as rejected."""
    rings = boundaries.select(
        F.col(f"{layer}_code").alias("code"),
        F.inline(F.concat("rings", "discarded_rings")),
    )
    return rings.select("*", disposition(degenerate=~F.col("sound"))).drop("sound")


def explode_edges(boundaries: DataFrame, *columns: str) -> DataFrame:
    """Return one row per edge, from its western endpoint (`x1`, `y1`) to its eastern one (`x2`, `y2`).

    Vertical edges run south to north, so the representation is independent of ring orientation.
    """
    return explode_directed_edges(boundaries, *columns).drop("direction")


def explode_directed_edges(boundaries: DataFrame, *columns: str) -> DataFrame:
    """Like `explode_edges`, with a `direction`: 1 if the endpoints are in ring order and -1 if reversed."""
    return (
        boundaries.selectExpr(*columns, "explode(rings.points) AS points")
        .selectExpr(
            *columns, f"inline(arrays_zip({_EDGE_ENDPOINTS_SQL})) AS (start, finish)"
        )
        .selectExpr(
            "*", "least(start, finish) AS west", "greatest(start, finish) AS east"
        )
        .withColumn("direction", F.expr("IF(start < finish, 1, -1)"))
        .selectExpr(
            *columns,
            "west.lon AS x1",
            "west.lat AS y1",
            "east.lon AS x2",
            "east.lat AS y2",
            "direction",
        )
    )


def area_sq_km() -> Column:
    """Compute the area enclosed by oriented `rings` on the WGS84 ellipsoid. Holes have negative signed area.

    By Green's theorem, this is the sum over all edges of the area between the edge and the equator.
    The cosine factor averages each sine term along the edge by two-point Gaussian quadrature.
    """
    radians_per_degree = math.pi / 180
    zone_area_sql = " + ".join(
        f"{coefficient * _POLAR_RADIUS_KM**2 * radians_per_degree!r}D * sin((a.lat + b.lat) * {harmonic * radians_per_degree / 2!r}D)"
        f" * cos((b.lat - a.lat) * {harmonic * radians_per_degree / math.sqrt(12)!r}D)"
        for harmonic, coefficient in _ZONE_SERIES.items()
    )
    return F.expr(f"""
        aggregate(rings.points, 0D, (so_far, points) -> aggregate(
            zip_with({_EDGE_ENDPOINTS_SQL}, (a, b) -> (a.lon - b.lon) * ({zone_area_sql})), so_far, (area, strip) -> area + strip))
    """)


def _build_boundary_table(shapes: DataFrame, layer: str, area_places: int) -> DataFrame:
    is_usable = _is_usable()
    return shapes.withColumn("rings", usable_rings()).select(
        f"{layer}_code",
        f"{layer}_name",
        *shape_metrics(area_places),
        "rings",
        F.expr("filter(all_rings, ring -> NOT ring.sound) AS discarded_rings"),
        F.when(~is_usable, F.col("wkt")).alias("rejected_wkt"),
        disposition(
            unreadable=F.isnull("all_rings") | _has_coordinate_overflow(),
            no_shell=~is_usable,
        ),
    )


def _has_coordinate_overflow() -> Column:
    """Check whether any coordinate overflows a double."""
    return F.expr(
        "exists(all_rings, r -> greatest(-r.west, r.east, -r.south, r.north) = double('inf'))"
    )


def _is_usable() -> Column:
    return (
        F.expr("array_contains(all_rings.sound, true) IS TRUE")
        & ~_has_coordinate_overflow()
    )
