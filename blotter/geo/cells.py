"""Partition geometries into grid cells, so a point-in-polygon test only checks a few edges.

A point is inside a geometry if a path from it to infinity crosses an odd number of edges (the even-odd
rule). The path used here runs east to the side of the point's grid cell, then north along that grid
line. The part outside the cell is the same for every point in the cell, so those crossings are
precomputed. A point is then tested only against the edges in its own cell, and interior cells need
no edge tests. The result is exact at any cell size.

`scale` is the number of cells per degree. It is always a power of two, so scaling introduces no
rounding error and cells at different scales nest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.geo.shapes import explode_edges
from blotter.operators.joins import salted_join

VERTICES_PER_CELL = 3
FINEST_SCALE = 2**20
# At this scale even the largest finite coordinate is only a few cells from the origin.
COARSEST_SCALE = 2.0**-1020

# Buffer around each edge, as a fraction of a cell, to absorb floating-point rounding error.
_CELL_MARGIN = "1e-3D"


def shape_grid_scale(vertices_per_cell: float = VERTICES_PER_CELL) -> Column:
    """Return the scale that gives a geometry roughly `vertices_per_cell` vertices per cell."""
    cells_per_degree = F.sqrt(vertex_density() / vertices_per_cell)
    scale = F.pow(2.0, F.rint(F.log2(cells_per_degree)))
    return F.least(F.greatest(scale, F.lit(COARSEST_SCALE)), F.lit(FINEST_SCALE))


def vertex_count() -> Column:
    """Count the vertices in all of a geometry's `rings`."""
    return F.expr(
        "aggregate(rings.vertices, 0, (so_far, vertices) -> so_far + vertices)"
    )


def extent_area() -> Column:
    """Sum the areas of the rings' bounding squares, in square degrees.

    This overestimates thin rings, whose cell count depends on their length.
    """
    bounding_boxes = "arrays_zip(rings.west, rings.south, rings.east, rings.north)"
    side_length = "greatest(box.east - box.west, box.north - box.south)"
    return F.expr(
        f"aggregate({bounding_boxes}, 0D, (so_far, box) -> so_far + pow({side_length}, 2))"
    )


def vertex_density() -> Column:
    """Return a geometry's vertex count per square degree of its `extent_area`."""
    return vertex_count() / F.greatest(extent_area(), F.lit(1e-30))


def explode_cell_range(low: str, high: str, scale: str | int) -> Column:
    """Generator: emit the grid column or row indices covering the SQL expressions `low` to `high`, inclusive."""
    return F.expr(f"explode(sequence(floor({low} * {scale}), floor({high} * {scale})))")


def assign_edges_to_cells(edges: DataFrame, clipped: bool = False) -> DataFrame:
    """Expand `explode_edges` output to one row per cell (`cell_x`, `cell_y`) that each edge intersects at its `scale`.

    `lowest_y` is the edge's minimum grid row within that column. If `clipped`, only cells from
    (`first_x`, `first_y`) to (`last_x`, `last_y`) are included.
    """

    def explode_axis(low: str, high: str, axis: str) -> Column:
        if not clipped:
            return F.expr(f"explode(sequence({low}, {high}))")
        low = f"greatest({low}, first_{axis})"
        high = f"least({high}, last_{axis})"
        return F.expr(f"explode(IF({low} <= {high}, sequence({low}, {high}), NULL))")

    def interpolate_y(x: str, vertical_fraction: int) -> str:
        fraction = f"IF(x1 = x2, {vertical_fraction}, least(1, greatest(0, (({x}) / scale - x1) / (x2 - x1))))"
        return f"y1 * scale + (y2 * scale - y1 * scale) * {fraction}"

    edges_by_column = edges.withColumn(
        "cell_x", explode_axis("floor(x1 * scale)", "floor(x2 * scale)", "x")
    ).selectExpr(
        "*",
        interpolate_y(f"cell_x - {_CELL_MARGIN}", 0) + " AS entry_y",
        interpolate_y(f"cell_x + 1D + {_CELL_MARGIN}", 1) + " AS exit_y",
    )
    min_cell_y = f"floor(greatest(least(entry_y, exit_y) - {_CELL_MARGIN}, least(y1, y2) * scale))"
    max_cell_y = f"floor(least(greatest(entry_y, exit_y) + {_CELL_MARGIN}, greatest(y1, y2) * scale))"
    cell_y = explode_axis("lowest_y", max_cell_y, "y")
    return (
        edges_by_column.withColumn("lowest_y", F.expr(min_cell_y))
        .withColumn("cell_y", cell_y)
        .drop("entry_y", "exit_y")
    )


def cell_rows(
    boundaries: DataFrame, key_cols: Sequence[str], scale: Column
) -> DataFrame:
    """Return one row per border cell of each geometry, with its `_edges`, and one per run of interior cells.

    Each row covers grid column `_cell_x` from grid row `_south` to `_north`, at `_scale`.
    """
    exits_east = "floor(x2 * scale) > cell_x"
    cell_edges = assign_edges_to_cells(
        explode_edges(boundaries.withColumn("scale", scale), *key_cols, "scale")
    ).selectExpr(
        *key_cols,
        "scale",
        "cell_x",
        "cell_y",
        f"""struct(least(y1, y2) AS south, greatest(y1, y2) AS north, IF(y1 <= y2, x1, x2) AS x_south,
                   IF(y1 <= y2, x2, x1) AS x_north, IF({exits_east}, y2, double('-inf')) AS exit_lat) AS edge""",
        # Count each edge once per column, in its lowest cell. It lies entirely north of any cell below that.
        f"{exits_east} AND lowest_y = cell_y AS is_exit",
    )
    # collect_list is bounded: each list is a subset of one geometry's edges, which already fit in a single row.
    border_cells = (
        cell_edges.repartition(*key_cols, "cell_x")
        .groupBy(*key_cols, "cell_x", "cell_y", "scale")
        .agg(
            F.collect_list("edge").alias("edges"), F.count_if("is_exit").alias("exits")
        )
    )

    southward_window = Window.partitionBy(*key_cols, "cell_x").orderBy(F.desc("cell_y"))
    with_cumulative_exits = border_cells.withColumns(
        {
            "exits_so_far": F.sum("exits").over(southward_window),
            "next_border": F.lead("cell_y").over(southward_window),
        }
    )
    # When the cumulative exit count is odd, the cells down to the next border cell are interior cells.
    border_and_interior = """stack(2,
        cell_y,          cell_y,     (exits_so_far - exits) % 2 = 1, edges,
        next_border + 1, cell_y - 1, exits_so_far % 2 = 1,           NULL
    ) AS (_south, _north, _odd_beyond, _edges)"""
    cell_runs = with_cumulative_exits.selectExpr(
        *key_cols, "scale AS _scale", "cell_x AS _cell_x", border_and_interior
    )
    return cell_runs.filter("_edges IS NOT NULL OR _odd_beyond AND _south <= _north")


def contains_point() -> Column:
    """Check whether (`longitude`, `latitude`) is within a `cell_rows` row and inside the geometry or on its boundary.

    Each edge contributes a factor of -1 if the point's path crosses it, 0 if the point lies on it, and 1
    otherwise. An edge that exits the cell eastward and ends north of the point crosses either the northward
    leg of the path or the eastward ray beyond the cell, so `exit_lat` corrects for both with one sign flip.
    """
    return F.expr("""
        floor(longitude * _scale) = _cell_x AND floor(latitude * _scale) BETWEEN _south AND _north
        AND (_edges IS NULL OR aggregate(_edges, IF(_odd_beyond, -1D, 1D), (outside, edge) ->
            IF(latitude < edge.exit_lat, -outside, outside) * CASE
                WHEN latitude < edge.south OR latitude > edge.north THEN 1D
                WHEN latitude < edge.north THEN signum(
                    (edge.north - edge.south) * (longitude - edge.x_south)
                    - (edge.x_north - edge.x_south) * (latitude - edge.south))
                WHEN longitude = edge.x_north THEN 0D
                WHEN edge.south = edge.north AND longitude >= edge.x_south AND longitude < edge.x_north THEN 0D
                ELSE 1D
            END) <= 0)
    """)


def compute_cover_cells(
    boundaries: DataFrame, layer: str, cells_per_degree: int
) -> DataFrame:
    """Return the cells covering the bounding boxes of each geometry's shells, with the geometry count per cell.

    Tools outside Spark use this coarse cover as a prefilter before testing full geometries.
    """
    cover = (
        boundaries.select(F.col(f"{layer}_code").alias("code"), F.inline("rings"))
        .filter("ring_no = 0")
        .select(
            "code",
            "south",
            "north",
            explode_cell_range("west", "east", cells_per_degree).alias("cell_x"),
        )
        .select(
            "code",
            "cell_x",
            explode_cell_range("south", "north", cells_per_degree).alias("cell_y"),
        )
        .distinct()
    )
    shapes_per_cell = cover.groupBy("cell_x", "cell_y").agg(
        F.count("*").alias("shapes_in_cell")
    )
    return salted_join(cover, shapes_per_cell, ["cell_x", "cell_y"])
