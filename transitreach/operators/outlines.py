"""Outlines of cut polygons: trapezoids joined into rings, with holes and without shared sides."""

from __future__ import annotations

from collections import Counter, defaultdict

import pandas as pd
from pyspark.sql import DataFrame

#: Distance in feet below which two corners are one, and a corner lies on the line between its neighbours.
SAME_FT = 1e-4

Point = tuple[float, float]


def _corners(columns: list[list[float]]) -> dict[Point, Point]:
    """For every corner of a trapezoid the one that stands for it and for all that rounding set beside it."""
    x0, x1, low0, high0, low1, high1 = columns
    by_x = defaultdict(set)
    for x, y in [*zip(x0, low0), *zip(x0, high0), *zip(x1, low1), *zip(x1, high1)]:
        by_x[x].add(y)
    known = {}
    for x, ys in by_x.items():
        own = before = None
        for y in sorted(ys):
            if own is None or y - before > SAME_FT:
                own = y
            known[x, y], before = (x, own), y
    return known


def _sides(columns: list[list[float]]) -> list[tuple[Point, Point]]:
    """Sides that only one trapezoid has, with its inside on their left."""
    corner = _corners(columns)
    slanted, upright = Counter(), defaultdict(Counter)
    heights = defaultdict(set)
    for x, y in corner.values():
        heights[x].add(y)
    for x0, x1, low0, high0, low1, high1 in zip(*columns):
        a, b, c, d = corner[x0, low0], corner[x1, low1], corner[x1, high1], corner[x0, high0]
        slanted[a, b] += 1
        slanted[c, d] += 1
        for x, low, high, way in ((x1, b[1], c[1], 1), (x0, a[1], d[1], -1)):
            upright[x][low] += way
            upright[x][high] -= way
    sides = [(a, b) for (a, b), n in slanted.items() if n > slanted.get((b, a), 0)]
    for x, steps in upright.items():
        ys, way = sorted(heights[x]), 0
        for low, high in zip(ys, ys[1:]):
            way += steps[low]
            if way:
                sides.append(((x, low), (x, high)) if way > 0 else ((x, high), (x, low)))
    return sides


def _loops(sides: list[tuple[Point, Point]]) -> list[list[Point]]:
    """Follow sides end to end; a loop closes as soon as a corner comes again, so rings touch in points only."""
    onward = defaultdict(list)
    for a, b in sides:
        onward[a].append(b)
    found = []
    for start in list(onward):
        while onward[start]:
            path, place = [start], {start: 0}
            while onward[path[-1]]:
                corner = onward[path[-1]].pop()
                if corner in place:
                    low = place[corner]
                    found.append(path[low:])
                    for gone in path[low + 1:]:
                        del place[gone]
                    del path[low + 1:]
                else:
                    place[corner] = len(path)
                    path.append(corner)
    return found


def signed_area(ring: list[Point]) -> float:
    """Positive for a ring that runs anticlockwise."""
    x, y = ring[0]
    return sum((a[0] - x) * (b[1] - y) - (b[0] - x) * (a[1] - y) for a, b in zip(ring, ring[1:])) / 2


def _without_straight_corners(ring: list[Point]) -> list[Point]:
    """Leave out corners at which the ring goes straight on."""
    size = 0
    while len(ring) > 2 and len(ring) != size:
        size, kept = len(ring), []
        for i, (x, y) in enumerate(ring):
            (ax, ay), (bx, by) = kept[-1] if kept else ring[-1], ring[(i + 1) % size]
            length = ((bx - ax) ** 2 + (by - ay) ** 2) ** 0.5
            if abs((bx - ax) * (y - ay) - (by - ay) * (x - ax)) > SAME_FT * length:
                kept.append((x, y))
        ring = kept
    return ring


def _holds(ring: list[Point], x: float, y: float) -> bool:
    inside = False
    for (ax, ay), (bx, by) in zip(ring, ring[1:] + ring[:1]):
        if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
            inside = not inside
    return inside


def joined_rings(columns: list[list[float]]) -> list[list[list[Point]]]:
    """Polygons that trapezoids make up, each as its outer ring and its holes.

    columns: x0, x1, low0, high0, low1 and high1 of the trapezoids, which don't overlap.
    """
    return polygons_within(_sides(columns))


def polygons_within(sides: list[tuple[Point, Point]]) -> list[list[list[Point]]]:
    """Polygons that lie on the left of the given sides, each as its outer ring and its holes."""
    rings = [r for r in map(_without_straight_corners, _loops(sides)) if len(r) > 2]
    outer = sorted((r for r in rings if signed_area(r) > 0), key=signed_area)
    polygons = [[r] for r in outer]
    for hole in (r for r in rings if signed_area(r) < 0):
        (ax, ay), (bx, by) = hole[:2]
        around = next((p for p in polygons if _holds(p[0], (ax + bx) / 2, (ay + by) / 2)), None)
        if around is not None:
            around.append(hole)
    return polygons


def outline_text(polygons: list[list[list[Point]]]) -> str:
    """WKT of one or more polygons."""
    parts = ["(" + ", ".join("(" + ", ".join(f"{x!r} {y!r}" for x, y in [*ring, ring[0]]) + ")" for ring in polygon) + ")"
             for polygon in polygons]
    return f"POLYGON {parts[0]}" if len(parts) == 1 else "MULTIPOLYGON (" + ", ".join(parts) + ")"


def piece_outlines(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """(keys, sq_ft, geom_wkt): the outline and area of each group of trapezoids, as shared_pieces() gives them.

    Corners are those of the polygons that were cut and crossings of their edges. Parts of an outline
    neither overlap nor share an edge. A group holds one cut polygon, so its size doesn't grow with the data.
    """
    kinds = ", ".join(f"{key} {pieces.schema[key].dataType.simpleString()}" for key in keys)

    def outline(group: pd.DataFrame) -> pd.DataFrame:
        polygons = joined_rings([group[c].tolist() for c in ("x0", "x1", "low0", "high0", "low1", "high1")])
        area = sum(signed_area(ring) for polygon in polygons for ring in polygon)
        found = group[keys].head(len(polygons[:1])).assign(sq_ft=area)
        return found.assign(geom_wkt=outline_text(polygons) if polygons else "")

    return pieces.select(*keys, "x0", "x1", "low0", "high0", "low1", "high1").groupBy(*keys).applyInPandas(
        outline, f"{kinds}, sq_ft double, geom_wkt string")
