"""Point-in-polygon join, implemented as an equi-join on grid tiles.

Each shape is divided into cells sized by its vertex density; see `blotter.geo.cells`. The join key
is the tile containing a cell or point. Tiles start at a uniform size for the layer, and dense tiles,
such as those in cities with many small shapes, are split until they contain few cells.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.geo import cells
from blotter.operators.columns import with_pushdown_barrier
from blotter.operators.joins import fits_broadcast, lookup_join, split_by_bloom_filter
from blotter.operators.weights import (
    coalesce_if_small_input,
    is_empty,
    is_stored,
    estimate_memory_bytes,
    with_known_size,
)
from blotter.operators.windows import top_n_per_key
from blotter.sources.scratch import materialise

POINT = ("longitude", "latitude")

# Finer cells speed up probing but make the index more expensive, so very detailed layers use coarser cells.
_CELL_BUDGET = 300_000
_MAX_VERTICES_PER_CELL = 12
# A tile with more rows than this is split.
_DENSE_TILE_THRESHOLD = 256
# Once distinct points reach this fraction of the index size, they hit most tiles and pruning is not worth a scan.
_MANY_POINTS = 1 / 32


@dataclass(frozen=True)
class BoundaryIndex:
    """Spatial index of a boundary layer's cells, keyed by tile and materialised for reuse.

    `splits` lists, from coarse to fine, the tiles that were split and the scale of their subtiles.
    """

    rows: DataFrame
    code: str
    tiles_per_degree: float
    splits: Sequence[DataFrame]
    is_small: bool

    @classmethod
    def build(
        cls, boundaries: DataFrame, layer: str, tiles_per_degree: float | None = None
    ) -> BoundaryIndex:
        """Build an index from a boundary table."""
        return cls.of_cells(tiled_cells(boundaries, layer, tiles_per_degree), layer)

    @classmethod
    def of_cells(cls, tiled_df: DataFrame, layer: str) -> BoundaryIndex:
        """Build an index from the output of `tiled_cells`, which may have been written by an earlier job."""
        metadata = tiled_df.schema["_tile_scale"].metadata
        tile_scale = float(metadata["tiles_per_degree"])
        may_have_dense_tiles = metadata["can_be_crowded"]
        tiled_df = _ensure_materialised(tiled_df)
        splits = []
        while may_have_dense_tiles and not is_empty(
            dense_tiles := materialise(_find_dense_tiles(tiled_df))
        ):
            splits.append(dense_tiles)
            tiled_df = materialise(_split_tiles(tiled_df, dense_tiles))

        index_df = with_known_size(
            tiled_df.drop("_tile_x", "_tile_y", "_tile_scale"),
            estimate_memory_bytes(tiled_df),
        )
        return cls(
            index_df, f"{layer}_code", tile_scale, splits, fits_broadcast(index_df)
        )

    def around(self, points: DataFrame) -> BoundaryIndex:
        """Prune a large index to roughly the tiles containing `points`, using a Bloom filter to avoid a shuffle."""
        if self.is_small:
            return self
        return replace(
            self,
            rows=split_by_bloom_filter(
                self.rows, self._with_tile(points.select(*POINT)), "_tile"
            )[0],
        )

    def locate(
        self,
        rows: DataFrame,
        how: str = "inner",
        only: Column | None = None,
        least_code: bool = False,
    ) -> DataFrame:
        """Add the code and name of each shape that contains the row's `longitude` and `latitude`.

        Containment includes the boundary, so a point on a shared border yields one row per shape,
        unless `least_code` selects the lowest code. With `how='left'`, rows that are unmatched or
        fail the `only` predicate are kept with a null code.

        A small index is broadcast. A large one is joined to the distinct points only. Source feeds snap
        coordinates to far fewer points than rows, so the resulting lookup can usually be broadcast.
        """
        if self.is_small and not least_code:
            return self.probe(rows, how, only)
        if not self.is_small:
            rows = materialise(rows)
        points = materialise(rows.select(*POINT).distinct())
        point_lookup = self.around(points).probe(points)
        if least_code:
            point_lookup = top_n_per_key(point_lookup, POINT, [self.code])
        return lookup_join(rows, materialise(point_lookup), POINT, how, where=only)

    def probe(
        self, rows: DataFrame, how: str = "inner", only: Column | None = None
    ) -> DataFrame:
        """Like `locate`, but join directly to the index. Intended for rows already grouped by point."""
        if how == "inner":
            rows = with_pushdown_barrier(rows, *POINT)
        joined = lookup_join(
            self._with_tile(rows, only),
            self.rows,
            ["_tile"],
            how,
            where=cells.contains_point(),
        )
        return joined.drop(
            *[name for name in self.rows.columns if name.startswith("_")]
        )

    def _with_tile(self, rows: DataFrame, only: Column | None = None) -> DataFrame:
        is_eligible = F.expr("longitude IS NOT NULL AND latitude IS NOT NULL")
        if only is not None:
            is_eligible &= only
        tiled_df = rows.withColumn(
            "_tile", F.when(is_eligible, _point_tile_id(f"{self.tiles_per_degree!r}D"))
        )
        for dense_tiles in self.splits:
            refined_tile_id = F.when(F.isnull("_finer"), F.col("_tile")).otherwise(
                _point_tile_id("_finer")
            )
            tiled_df = (
                lookup_join(tiled_df, dense_tiles, ["_tile"])
                .withColumn("_tile", refined_tile_id)
                .drop("_finer")
            )
        return tiled_df


def tiled_cells(
    boundaries: DataFrame, layer: str, tiles_per_degree: float | None = None
) -> DataFrame:
    """Compute a boundary table's cells and assign them to tiles. This is the expensive part of indexing.

    The tile size defaults to the cell size of a typical shape and is recorded in the column metadata.
    """
    resolution = _GridResolution.of(boundaries)
    tile_scale = 2.0 ** round(
        math.log2(tiles_per_degree or resolution.tiles_per_degree)
    )
    cell_scale = F.greatest(
        cells.shape_grid_scale(resolution.vertices_per_cell), F.lit(tile_scale)
    )
    tiled_df = _assign_to_tiles(
        cells.cell_rows(boundaries, [f"{layer}_code", f"{layer}_name"], cell_scale),
        tile_scale,
    )
    may_have_dense_tiles = (
        resolution.most_cells_per_square_degree > _DENSE_TILE_THRESHOLD * tile_scale**2
    )
    return tiled_df.withMetadata(
        "_tile_scale",
        {"tiles_per_degree": tile_scale, "can_be_crowded": may_have_dense_tiles},
    )


def geotag(rows: DataFrame, *layers: BoundaryIndex) -> DataFrame:
    """Add the code and name of each layer's shape that contains the row's `longitude` and `latitude`.

    A row on a border is returned once per combination of matching shapes. A row with no match in some
    layer is returned once, with the lowest codes for earlier layers and nulls from that layer onwards.

    The input is materialised once and all layers are resolved per distinct point, so the input rows
    are joined only once regardless of the number of layers.
    """
    rows = _ensure_materialised(rows)
    points = rows.select(*POINT).dropna().distinct()
    all_layers_matched = F.lit(True)
    for layer in layers:
        if not layer.is_small:
            points = materialise(points)
            if estimate_memory_bytes(points) < _MANY_POINTS * estimate_memory_bytes(
                layer.rows
            ):
                layer = layer.around(points)
        points = layer.probe(points, "left", only=all_layers_matched)
        all_layers_matched = F.isnotnull(layer.code)
    points = materialise(points)
    unmatched = top_n_per_key(
        points.filter(~all_layers_matched), POINT, [layer.code for layer in layers]
    )
    point_lookup = with_known_size(
        points.filter(all_layers_matched).unionByName(unmatched),
        estimate_memory_bytes(points),
    )
    return lookup_join(rows, point_lookup, POINT)


def _ensure_materialised(rows: DataFrame) -> DataFrame:
    return rows if is_stored(rows) else materialise(rows)


@dataclass(frozen=True)
class _GridResolution:
    """Cell and tile sizing parameters for a layer."""

    vertices_per_cell: float = cells.VERTICES_PER_CELL
    tiles_per_degree: float = 1.0
    most_cells_per_square_degree: float = 0.0

    @classmethod
    def of(cls, boundaries: DataFrame) -> _GridResolution:
        """Size tiles by median vertex density, capped so that very large shapes do not yield more tiles than vertices."""
        total_vertices, total_extent, median_density, max_density = (
            coalesce_if_small_input(boundaries)
            .agg(
                F.sum(cells.vertex_count()),
                F.sum(cells.extent_area()),
                F.percentile_approx(cells.vertex_density(), 0.5, 100),
                F.max(cells.vertex_density()),
            )
            .first()
        )
        if not total_extent:
            return cls()
        vertices_per_cell = min(
            max(cells.VERTICES_PER_CELL, total_vertices / _CELL_BUDGET),
            _MAX_VERTICES_PER_CELL,
        )
        tiles_per_degree = max(
            math.sqrt(
                min(median_density / vertices_per_cell, total_vertices / total_extent)
            ),
            cells.COARSEST_SCALE,
        )
        return cls(
            vertices_per_cell,
            min(tiles_per_degree, cells.FINEST_SCALE),
            max_density / vertices_per_cell,
        )


def _tile_id(x: str, y: str, scale: str) -> Column:
    """Hash a tile's column, row and scale. Unlike a bit-packed ID, a hash supports any coordinate range."""
    return F.expr(f"xxhash64({x}, {y}, {scale})")


def _point_tile_id(scale: str) -> Column:
    return _tile_id(f"floor(longitude * {scale})", f"floor(latitude * {scale})", scale)


def _assign_to_tiles(cell_runs: DataFrame, tiles_per_degree: float) -> DataFrame:
    """Explode the output of `cell_rows` to one row per overlapping tile. Assumes no cell is wider than a tile."""
    scaled = cell_runs.withColumn("_tile_scale", F.lit(tiles_per_degree))
    return (
        scaled.withColumn("_tile_x", F.expr("floor(_cell_x * _tile_scale / _scale)"))
        .withColumn(
            "_tile_y",
            cells.explode_cell_range("_south", "_north", "_tile_scale / _scale"),
        )
        .withColumn("_tile", _tile_id("_tile_x", "_tile_y", "_tile_scale"))
    )


def _find_dense_tiles(tiled_df: DataFrame) -> DataFrame:
    """Find tiles to split, each with the `_finer` scale at which a subtile matches the mean area of its rows.

    This limits row duplication and stops tiles with many coincident shapes from splitting indefinitely.
    """
    area_sql = "least(_north - _south + 1, _scale / _tile_scale) / _scale / greatest(_scale, _tile_scale)"
    subtile_scale = F.expr(
        f"pow(2, floor(log2(count(*) / sum({area_sql})) / 2)) AS _finer"
    )
    tile_stats = tiled_df.groupBy("_tile", "_tile_scale").agg(
        F.count("*").alias("rows"), subtile_scale
    )
    return tile_stats.filter(
        f"rows > {_DENSE_TILE_THRESHOLD} AND _finer > _tile_scale"
    ).select("_tile", "_finer")


def _split_tiles(tiled_df: DataFrame, dense_tiles: DataFrame) -> DataFrame:
    """Reassign the rows of dense tiles to the subtiles they overlap."""

    def explode_subtile_range(first_cell: str, last_cell: str, tile: str) -> Column:
        start = f"floor(greatest({first_cell} / _scale, {tile} / _tile_scale) * _finer)"
        stop = f"ceil(least(({last_cell} + 1) / _scale, ({tile} + 1) / _tile_scale) * _finer)"
        return F.expr(f"explode(sequence({start}, {stop} - 1))")

    return (
        lookup_join(tiled_df, dense_tiles, ["_tile"])
        .withColumn("_finer", F.coalesce("_finer", "_tile_scale"))
        .withColumn("_tile_x", explode_subtile_range("_cell_x", "_cell_x", "_tile_x"))
        .withColumn("_tile_y", explode_subtile_range("_south", "_north", "_tile_y"))
        .withColumns(
            {
                "_tile_scale": F.col("_finer"),
                "_tile": _tile_id("_tile_x", "_tile_y", "_finer"),
            }
        )
        .drop("_finer")
    )
