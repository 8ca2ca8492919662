"""Assemble the edges of a single geometry into polygons.

Tracing a boundary edge by edge is sequential, so this is the only step that runs in Python. It runs
on the executors, and only for geometries that may need repair or were merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np

Point = tuple[float, float]
Ring = Sequence[Point]
Polygon = Sequence[Ring]


def assemble(edges: Sequence[tuple[Point, Point]]) -> list[Polygon]:
    """Build polygons, each a shell and its holes, using the even-odd rule. Edges may only meet at their endpoints."""
    edge_array = np.array(edges, dtype=float)
    rings = [
        ring
        for walk in _trace_faces(edges)
        if _is_interior_on_left(edge_array, *walk[:2])
        for ring in _split_into_simple_rings(walk)
    ]
    polygons = [
        [ring] for ring in sorted(rings, key=_signed_area) if _signed_area(ring) > 0
    ]
    shells = [np.array(list(pairwise(polygon[0]))) for polygon in polygons]
    for hole in (ring for ring in rings if _signed_area(ring) < 0):
        for polygon, shell in zip(polygons, shells):
            if _is_interior_on_left(shell, *hole[:2]):
                polygon.append(hole)
                break
    return polygons[::-1]


def outline(steps: Sequence[tuple[Point, Point]]) -> Polygon:
    """Build the shell and holes of a connected area from directed edges with the interior on their left."""
    directed_edges = set(steps)
    rings = [
        ring
        for walk in _trace_faces(steps)
        if (walk[0], walk[1]) in directed_edges
        for ring in _split_into_simple_rings(walk)
    ]
    return sorted(rings, key=_signed_area, reverse=True)


def same_polygons(some: Iterable[Polygon], others: Iterable[Polygon]) -> bool:
    """Check whether two geometries are equal, ignoring part order and each ring's starting vertex."""

    def normalise(polygons: Iterable[Polygon]) -> list:
        return sorted(
            sorted(sorted(pairwise(ring)) for ring in polygon) for polygon in polygons
        )

    return normalise(some) == normalise(others)


def _trace_faces(edges: Iterable[tuple[Point, Point]]) -> Iterator[Ring]:
    """Traverse every edge in both directions, taking the sharpest left turn to keep the same face on the left."""
    adjacency = defaultdict(list)
    for start, end in sorted(edges):
        adjacency[start].append(end)
        adjacency[end].append(start)
    next_vertex = {}
    for (x, y), neighbours in adjacency.items():
        by_angle = sorted(
            (math.atan2(neighbour[1] - y, neighbour[0] - x), neighbour)
            for neighbour in neighbours
        )
        for index, (_, origin) in enumerate(by_angle):
            next_vertex[origin, (x, y)] = by_angle[index - 1][1]

    for start_edge in sorted(next_vertex):
        walk = list(start_edge)
        while (edge := (walk[-2], walk[-1])) in next_vertex:
            walk.append(next_vertex.pop(edge))
        if len(walk) > 2:
            yield walk[:-1]


def _split_into_simple_rings(walk: Ring) -> Iterator[Ring]:
    """Split a closed walk into simple rings at each repeated vertex."""
    path, vertex_index = [], {}
    for vertex in walk:
        if vertex in vertex_index:
            ring = path[vertex_index[vertex] :]
            del path[vertex_index[vertex] :]
            for ring_vertex in ring:
                del vertex_index[ring_vertex]
            yield [*ring, vertex]
        vertex_index[vertex] = len(path)
        path.append(vertex)


def _is_interior_on_left(edges: np.ndarray, start: Point, end: Point) -> bool:
    """Check by ray casting whether the point just left of a directed edge's midpoint is enclosed by `edges`."""
    x = (start[0] + end[0]) / 2
    y = (start[1] + end[1]) / 2
    direction = np.subtract(end, start)
    forward_offset = (edges - (x, y)) @ direction
    left_offset = (edges - (x, y)) @ (-direction[1], direction[0])
    is_same_edge = (edges == (start, end)).all(axis=(1, 2)) | (
        edges == (end, start)
    ).all(axis=(1, 2))
    crosses_normal = (
        (forward_offset[:, 0] > 0) != (forward_offset[:, 1] > 0)
    ) & ~is_same_edge
    crosses_on_left = (
        left_offset[:, 0] * forward_offset[:, 1]
        > left_offset[:, 1] * forward_offset[:, 0]
    ) == (forward_offset[:, 1] > 0)
    return np.count_nonzero(crosses_normal & crosses_on_left) % 2 == 1


def _signed_area(ring: Ring) -> float:
    return (
        math.fsum(
            (a[0] - b[0]) * (a[1] + b[1] - 2 * ring[0][1]) for a, b in pairwise(ring)
        )
        / 2
    )
