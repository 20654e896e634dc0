"""Polygons as cells of a hierarchy: each cell lies inside the polygon or holds only the part of it that reaches the cell.

A polygon is cut to the cells that it touches.  A cell that it fills is kept as a whole; one that holds few edges and is
well filled keeps those edges; any other is divided again, down to the smallest cells.  So a large polygon takes few
large cells within and small ones along its edge, and a small polygon only cells of about its own size.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Cell sizes in degrees; each cell holds 8 by 8 of the next size.
SIZES = [360 / 2**7, 360 / 2**10, 360 / 2**13]
DIVISIONS = 8
FEW_EDGES = 16
ROW = 1 << 24  # more cells than a row of the smallest ones has

_EDGES = "array<struct<ax double, ay double, bx double, by double>>"
COVER_TYPE = f"array<struct<cell bigint, edges {_EDGES}, holes array<{_EDGES}>>>"


def cell_keys(lon: Column, lat: Column) -> list[Column]:
    """The cell of each size that holds a point."""
    return [((F.floor(lon / size) * ROW + F.floor(lat / size)) * len(SIZES) + level).cast("long") for level, size in enumerate(SIZES)]


def cut(ring: np.ndarray, axis: int, bound: float, side: int) -> np.ndarray:
    """The part of a ring (its corners in order) on one side of a line of equal longitude (axis 0) or latitude (1)."""
    if not len(ring):
        return ring
    after = np.roll(ring, -1, axis=0)
    within, next_within = side * ring[:, axis] >= side * bound, side * after[:, axis] >= side * bound
    crosses = within != next_within
    with np.errstate(divide="ignore", invalid="ignore"):
        points = ring + ((bound - ring[:, axis]) / (after[:, axis] - ring[:, axis]))[:, None] * (after - ring)
    points[:, axis] = bound
    both = np.stack([ring, points], axis=1).reshape(-1, 2)
    return both[np.stack([within, crosses], axis=1).ravel()]


def _edges(ring: np.ndarray) -> np.ndarray:
    return np.hstack([ring, np.roll(ring, -1, axis=0)])


def _fills(ring: np.ndarray, west: float, south: float, size: float) -> bool | None:
    """Whether a ring cut to a cell fills it (True), leaves it empty (False), or has an edge within it (None)."""
    ax, ay, bx, by = _edges(ring).T
    along = (ax == bx) & ((ax == west) | (ax == west + size)) | (ay == by) & ((ay == south) | (ay == south + size))
    if not along.all():
        return None
    x, y = west + size / 2, south + size / 2
    return bool(np.count_nonzero(((ay > y) != (by > y)) & (ax > x)) % 2)


def cover(rings: list[np.ndarray], level: int = 0, columns: range | None = None, rows: range | None = None) -> list[tuple]:
    """Cells of a polygon (outer ring, then holes): key, edges of the outer ring (None if it fills the cell) and of holes."""
    size, outer, out = SIZES[level], rings[0], []
    if columns is None:
        if len(outer) < 3:
            return []
        (west, south), (east, north) = np.floor(outer.min(axis=0) / size), np.floor(outer.max(axis=0) / size)
        columns, rows = range(int(west), int(east) + 1), range(int(south), int(north) + 1)
    for column in columns:
        west = column * size
        strip = [cut(cut(ring, 0, west, 1), 0, west + size, -1) for ring in rings]
        if not len(strip[0]):
            continue
        for row in rows:
            south = row * size
            parts = [cut(cut(ring, 1, south, 1), 1, south + size, -1) for ring in strip]
            full = [_fills(ring, west, south, size) if len(ring) else False for ring in parts]
            if full[0] is False or any(full[1:]):
                continue
            holes = [ring for ring, fills in zip(parts[1:], full[1:]) if fills is None]
            extent = np.prod((np.ptp(parts[0], axis=0)) / size)
            if full[0] and not holes or level == len(SIZES) - 1 or extent > 1 / 16 and sum(map(len, [parts[0], *holes])) <= FEW_EDGES:
                key = (column * ROW + row) * len(SIZES) + level
                out.append((key, None if full[0] else _edges(parts[0]).tolist(), [_edges(ring).tolist() for ring in holes]))
            else:
                within = [range(k * DIVISIONS, (k + 1) * DIVISIONS) for k in (column, row)]
                out += cover([parts[0], *holes], level + 1, *within)
    return out


def _cover(rings):
    """Cells of a polygon given as closed rings of points; points outside of the world's range are not expected."""
    if not rings:
        return []
    return cover([np.array([(p["lon"], p["lat"]) for p in ring[:-1]], float).reshape(-1, 2) for ring in rings])


def polygon_cells(polygons: DataFrame, id_cols: list[str]) -> DataFrame:
    """One row for each polygon and cell of its cover: ids, `cell`, `edges` (null: the cell is inside) and `holes`."""
    return polygons.select(*id_cols, F.inline(F.udf(_cover, COVER_TYPE)("rings")))

