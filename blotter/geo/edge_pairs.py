"""Candidate pair generation for edge intersection tests, using a self-join on grid cells.

No single cell size suits both rural and urban areas, so dense cells are subdivided until their width is
close to their mean edge length. This keeps the pair count proportional to the edge count. Cells that
remain skewed, such as those with many converging or parallel long edges, are salted across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.geo.cells import FINEST_SCALE, assign_edges_to_cells
from blotter.geo.shapes import EDGE_COLUMNS
from blotter.operators.joins import lookup_join
from blotter.operators.weights import is_empty
from blotter.session import get_shuffle_partitions
from blotter.sources.scratch import materialise

# Subdivide a cell with more edges than this if their mean length is at most half the cell width.
_DENSE_CELL_THRESHOLD = 32
# Target number of edges per salt bucket. Each bucket is joined to all edges in its cell.
_BLOCK_SIZE = 256
_CELL_KEYS = ["scale", "cell_x", "cell_y"]


def candidate_pairs(edges: DataFrame, key: list[str]) -> DataFrame:
    """Return pairs of edges (`a`, `b`) that share a `key` and a grid cell.

    The initial grid uses the edges' `scale`. Every intersecting pair is returned in both orders,
    possibly with duplicates.
    """
    join_keys = [*key, *_CELL_KEYS]
    cell_edges = assign_edges_to_cells(edges).select(*join_keys, *EDGE_COLUMNS)
    dense_cells = _find_dense_cells(cell_edges, join_keys)
    while not (is_empty(dense_cells) or dense_cells.filter("parts > 1").isEmpty()):
        cell_edges = materialise(
            _subdivide_cells(lookup_join(cell_edges, dense_cells, join_keys)).select(
                cell_edges.columns
            )
        )
        dense_cells = _find_dense_cells(cell_edges, join_keys)

    edge_structs = cell_edges.select(*join_keys, F.struct(*EDGE_COLUMNS).alias("a"))
    if is_empty(dense_cells):
        return edge_structs.join(
            edge_structs.withColumnRenamed("a", "b"), join_keys
        ).select(*key, "a", "b")
    edge_structs = lookup_join(edge_structs, dense_cells, join_keys).fillna(1, "blocks")
    salted = edge_structs.select(
        *join_keys, "a", F.pmod(F.xxhash64("a"), "blocks").alias("block")
    )
    replicated = edge_structs.selectExpr(
        *join_keys, "a AS b", "explode(sequence(0, blocks - 1)) AS block"
    )
    repartitioned = salted.repartition(
        get_shuffle_partitions(edges.sparkSession), *join_keys, "block"
    ).hint("merge")
    return repartitioned.join(replicated, [*join_keys, "block"]).select(*key, "a", "b")


def _find_dense_cells(cell_edges: DataFrame, cell_keys: list[str]) -> DataFrame:
    """Find cells that need subdividing into `parts` per side or salting into multiple `blocks`.

    Subcells are at least as wide as the cell's mean edge length, which limits edge duplication.
    """
    mean_length_sql = "avg(least(hypot(x2 - x1, y2 - y1) * scale, 1))"
    parts_sql = f"greatest(1, least(pow(2, floor(-log2({mean_length_sql}))), {FINEST_SCALE} / scale)) AS parts"
    cell_stats = cell_edges.groupBy(*cell_keys).agg(
        F.count("*").alias("edges"), F.expr(parts_sql)
    )
    dense_cells = cell_stats.filter(
        f"edges > {_DENSE_CELL_THRESHOLD} AND parts > 1 OR edges > {_BLOCK_SIZE}"
    )
    return materialise(
        dense_cells.select(
            *cell_keys, "parts", F.ceil(F.col("edges") / _BLOCK_SIZE).alias("blocks")
        )
    )


def _subdivide_cells(cell_edges: DataFrame) -> DataFrame:
    """Split each cell into `parts` per side and reassign its edges to the subcells they intersect."""
    bounds = {f"first_{axis}": F.expr(f"floor(cell_{axis} * parts)") for axis in "xy"}
    bounds |= {
        f"last_{axis}": F.expr(f"floor((cell_{axis} + 1D) * parts - 1)")
        for axis in "xy"
    }
    rescaled = cell_edges.fillna(1, "parts").withColumns(
        bounds | {"scale": F.expr("scale * parts")}
    )
    return assign_edges_to_cells(rescaled, clipped=True)
