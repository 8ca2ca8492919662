"""Edge noding: split edges until they intersect only at their endpoints."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.geo.edge_pairs import candidate_pairs
from blotter.geo.shapes import EDGE_COLUMNS, explode_directed_edges
from blotter.sources.scratch import materialise

# Intersections are rounded so that all edges through a point get the same coordinates. A vertex
# within the tolerance of an edge (about a micrometre) is treated as lying on it.
_DECIMAL_PLACES = 12
_TOLERANCE = 1e-11
# Stop noding after this many consecutive iterations without progress.
_PATIENCE = 8
_SPLIT_EDGE_SQL = """
    concat(array(struct(x1 AS lon, y1 AS lat)), coalesce(cuts, array()), array(struct(x2 AS lon, y2 AS lat)))
"""


def split_at_intersections(
    edges: DataFrame, key: list[str], merge_duplicates: Callable[[DataFrame], DataFrame]
) -> tuple[DataFrame, DataFrame]:
    """Split edges with the same `key` where they cross or touch, and merge duplicate segments.

    `edges` is the output of `explode_directed_edges` with a `scale` column. Rounding can introduce new
    intersections, so splitting repeats while the number of affected keys or split points keeps falling.
    Returns the segments and the keys that did not converge.
    """
    passthrough_cols = [
        column for column in edges.columns if column not in (*EDGE_COLUMNS, "direction")
    ]
    pending_counts = []
    while True:
        edges = materialise(merge_duplicates(edges))
        split_points = materialise(
            cut_points(edges.select(*key, "scale", *EDGE_COLUMNS).distinct(), key)
        )
        pending_counts.append(
            tuple(
                split_points.agg(F.count_distinct(F.struct(*key)), F.count("*")).first()
            )
        )
        if (
            pending_counts[-1] == (0, 0)
            or len(pending_counts) - pending_counts.index(min(pending_counts))
            > _PATIENCE
        ):
            return edges, split_points.select(*key).distinct()

        distance = F.expr("(cut.lon - x1) * (x2 - x1) + (cut.lat - y1) * (y2 - y1)")
        sorted_points = F.array_sort(F.collect_set(F.struct(distance, "cut")))["cut"]
        edges_with_splits = edges.join(
            split_points.groupBy(*key, *EDGE_COLUMNS).agg(sorted_points.alias("cuts")),
            [*key, *EDGE_COLUMNS],
            "left",
        )
        paths = edges_with_splits.selectExpr(
            *passthrough_cols,
            "direction AS whole",
            f"array(struct({_SPLIT_EDGE_SQL} AS points)) AS rings",
        )
        segments = explode_directed_edges(paths, *passthrough_cols, "whole").filter(
            "x1 < x2 OR y1 < y2"
        )
        edges = segments.withColumn("direction", F.expr("direction * whole")).drop(
            "whole"
        )


def cut_points(edges: DataFrame, key: list[str]) -> DataFrame:
    """Return the points on each edge where another edge with the same `key` crosses it or ends on it."""
    bboxes_intersect = f"""
        a != b AND a.x1 <= b.x2 + {_TOLERANCE} AND b.x1 <= a.x2 + {_TOLERANCE}
        AND least(a.y1, a.y2) <= greatest(b.y1, b.y2) + {_TOLERANCE}
        AND least(b.y1, b.y2) <= greatest(a.y1, a.y2) + {_TOLERANCE}
    """
    pairs = candidate_pairs(edges, key).filter(bboxes_intersect)

    def signed_distance_sql(edge: str, other: str, endpoint: int) -> str:
        """Build SQL for the distance from an endpoint of `other` to the line through `edge`, positive to the left."""
        dx = f"({edge}.x2 - {edge}.x1)"
        dy = f"({edge}.y2 - {edge}.y1)"
        cross_product = f"{dx} * ({other}.y{endpoint} - {edge}.y1) - {dy} * ({other}.x{endpoint} - {edge}.x1)"
        return f"({cross_product}) / hypot({dx}, {dy}) AS {other}{endpoint}"

    def touch_point_sql(endpoint: int) -> str:
        x, y = f"b.x{endpoint}", f"b.y{endpoint}"
        between_endpoints = (
            f"({x} - a.x1) * ({x} - a.x2) + ({y} - a.y1) * ({y} - a.y2) < 0"
        )
        return f"IF(abs(b{endpoint}) <= {_TOLERANCE} AND {between_endpoints}, struct({x} AS lon, {y} AS lat), NULL)"

    def crossing_coord_sql(axis: str) -> str:
        """Interpolate along the edge that sorts first, so that both edges get exactly the same coordinate."""
        on_a, on_b = (
            f"{e}.{axis}1 + ({e}.{axis}2 - {e}.{axis}1) * {e}1 / ({e}1 - {e}2)"
            for e in "ab"
        )
        return f"round(IF(a < b, {on_a}, {on_b}), {_DECIMAL_PLACES})"

    edges_cross = f"a1 * a2 < 0 AND b1 * b2 < 0 AND least(abs(a1), abs(a2), abs(b1), abs(b2)) > {_TOLERANCE}"
    crossing_point_sql = f"IF({edges_cross}, struct({crossing_coord_sql('x')} AS lon, {crossing_coord_sql('y')} AS lat), NULL)"
    with_distances = pairs.selectExpr(
        "*",
        *[
            signed_distance_sql(edge, other, endpoint)
            for edge, other in ("ab", "ba")
            for endpoint in (1, 2)
        ],
    )
    split_points = with_distances.selectExpr(
        *key,
        "a.*",
        f"stack(3, {touch_point_sql(1)}, {touch_point_sql(2)}, {crossing_point_sql}) AS cut",
    )
    return split_points.dropna(subset="cut")
