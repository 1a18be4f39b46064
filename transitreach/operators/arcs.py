"""Exact outlines of overlapping discs: the arcs that no other disc covers.

A region made of discs is bounded by parts of their circles. Which parts, each circle tells from the
discs near it, as intervals of its angle, so a region of any size takes joins between neighbours only.
Its area is an integral along those arcs. Covers can be cut out of the region and polygons can clip it,
which adds arcs of the covers and stretches of the polygons' edges.

A boundary has one row per arc or straight stretch, with the region on its left: ``part`` (what belongs
together), ``x`` and ``y`` of the centre, ``radius``, and the angles ``lo`` and ``hi``; where radius is
null, it leads straight from (x, y) to (lo, hi). Arcs with a negative radius run clockwise.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import ring_signed_area_sql
from ..session import checkpoint_root
from .components import local_components
from .outlines import SAME_FT, outline_text, polygons_within
from .overlay import banded, celled
from .scanline import intersect, merge_intervals, subtract
from .spatial import pairs_within, points_in_polygons, polygon_parts

_TURN = 2 * math.pi
_BOUNDARY = ["part", "x", "y", "radius", "lo", "hi"]


def circles(points: DataFrame, radius: float, part: str | None = None) -> DataFrame:
    """One circle (k, part, x, y) around each different point of a part.

    Without a part column, discs that overlap, directly or through others, form one part.
    """
    checkpoint_root(points.sparkSession)
    chosen = points.select(*([F.col(part).alias("part")] if part else []), "x", "y").distinct() \
        .withColumn("k", F.monotonically_increasing_id()).checkpoint()
    if part:
        return chosen
    pairs = pairs_within(chosen, chosen.select(F.col("k").alias("b"), F.col("x").alias("ox"), F.col("y").alias("oy")),
                         2 * radius, rxy=("ox", "oy")).filter("k < b")
    parts = local_components(pairs.select(F.col("k").alias("a"), "b"))
    return chosen.join(parts.withColumnRenamed("vertex", "k"), "k", "left").select(
        F.coalesce("root", "k").alias("part"), "x", "y", "k").checkpoint()


def _covered(own: DataFrame, radius: float, discs: DataFrame, disc_radius: float) -> DataFrame:
    """(k, cover, cover_part, lo, hi): angles at which a circle runs inside a disc, a turn at most."""
    others = discs.select(F.col("k").alias("cover"), F.col("part").alias("cover_part"), F.col("x").alias("ox"), F.col("y").alias("oy"))
    pairs = pairs_within(own, others, radius + disc_radius, rxy=("ox", "oy"))
    d = F.col("distance")
    cosine = F.coalesce((d * d + radius ** 2 - disc_radius ** 2) / F.nullif(2 * radius * d, F.lit(0.0)),
                        F.lit(-1.0 if disc_radius > radius else 1.0))
    half, towards = F.acos(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), cosine))), F.atan2(F.col("r_y") - F.col("y"), F.col("r_x") - F.col("x"))
    low = F.pmod(towards - half, F.lit(_TURN))
    high = low + 2 * half

    def span(a: Column, b: Column) -> Column:
        return F.struct(a.alias("lo"), b.alias("hi"))

    whole, zero, turn = cosine <= -1, F.lit(0.0), F.lit(_TURN)
    spans = F.when(whole, F.array(span(zero, turn))).when(high > _TURN, F.array(span(low, turn), span(zero, high - _TURN))) \
        .otherwise(F.array(span(low, high)))
    return pairs.filter(cosine < 1).select("k", "part", "cover", "cover_part", F.explode(spans).alias("s")).select(
        "k", "part", "cover", "cover_part", "s.lo", "s.hi")


def _exposed(own: DataFrame, radius: float) -> DataFrame:
    """(k, lo, hi): angles at which no other disc of its part covers a circle."""
    full = own.select("k", F.lit(0.0).alias("lo"), F.lit(_TURN).alias("hi"))
    hidden = _covered(own, radius, own, radius).filter("k != cover and part = cover_part")
    return subtract(full, hidden.select("k", "lo", "hi"), [])


def _arcs(spans: DataFrame, own: DataFrame, radius: float, part: str = "part") -> DataFrame:
    return spans.join(own.select("k", "x", "y", *(["part"] if part not in spans.columns else [])), "k").select(
        F.col(part).alias("part"), "x", "y", F.lit(float(radius)).alias("radius"), "lo", "hi")


def union_boundary(own: DataFrame, radius: float) -> DataFrame:
    """Boundary of all discs of each part taken together."""
    return _arcs(_exposed(own, radius), own, radius)


def difference_boundary(own: DataFrame, radius: float, covers: DataFrame, cover_radius: float) -> DataFrame:
    """Boundary of what covers leave of each part. All covers must be told apart by part only if they never overlap."""
    hidden = _covered(own, radius, covers, cover_radius).select("k", "lo", "hi")
    kept = _arcs(subtract(_exposed(own, radius), hidden, []), own, radius)
    inside = merge_intervals(_covered(covers, cover_radius, own, radius).select("k", F.col("cover_part").alias("own_part"), "lo", "hi"), ["own_part"])
    cut = intersect(inside, _exposed(covers, cover_radius), ["own_part"], [])
    return kept.union(_arcs(cut, covers.drop("part"), -cover_radius, "own_part"))


def _oriented_edges(polygons: DataFrame, wkt: str) -> DataFrame:
    """(e, x0, y0, x1, y1): edges of all polygons, whose inside lies on their left."""
    rings = polygon_parts(polygons.select(wkt), wkt).select(F.explode("parts").alias("p")).select(F.posexplode("p").alias("ring", "r"))
    turned = F.expr(f"({ring_signed_area_sql('r')} > 0) != (ring = 0)")
    rings = rings.select(F.when(turned, F.reverse("r")).otherwise(F.col("r")).alias("r"))
    corner = rings.select(F.explode(F.expr("transform(sequence(0, size(r) - 1), i -> struct(r[i] as a, r[(i + 1) % size(r)] as b))")).alias("s"))
    return corner.select(F.col("s.a.x").alias("x0"), F.col("s.a.y").alias("y0"), F.col("s.b.x").alias("x1"), F.col("s.b.y").alias("y1")) \
        .filter("x0 != x1 or y0 != y1").withColumn("e", F.monotonically_increasing_id()).checkpoint()


def _edge_meetings(edges: DataFrame, own: DataFrame, radius: float) -> DataFrame:
    """Edges that cross a disc, with where the line enters and leaves it, as shares of the edge."""
    size = 2 * radius
    near = banded(edges, F.least("x0", "x1") - radius, F.greatest("x0", "x1") + radius, "column", size)
    near = banded(near, F.least("y0", "y1") - radius, F.greatest("y0", "y1") + radius, "row", size)
    met = near.join(celled(own, F.col("x"), F.col("y"), size), ["column", "row"])
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    length = dx * dx + dy * dy
    middle = ((F.col("x") - F.col("x0")) * dx + (F.col("y") - F.col("y0")) * dy) / length
    off = (F.col("x0") + middle * dx - F.col("x")) ** 2 + (F.col("y0") + middle * dy - F.col("y")) ** 2
    half = F.sqrt(F.greatest(F.lit(0.0), radius ** 2 - off) / length)
    return met.filter(off < radius ** 2).withColumns({"enter": middle - half, "leave": middle + half})


def clipped_boundary(own: DataFrame, radius: float, polygons: DataFrame, wkt: str = "geom_wkt") -> DataFrame:
    """Boundary of what each part shares with polygons in degrees, which don't overlap each other."""
    edges = _oriented_edges(polygons, wkt)
    met = _edge_meetings(edges, own, radius)
    inside = merge_intervals(met.select("part", F.col("e").alias("k"), F.greatest(F.lit(0.0), "enter").alias("lo"),
                                        F.least(F.lit(1.0), "leave").alias("hi")).filter("lo < hi"), ["part"])
    dx, dy = F.col("x1") - F.col("x0"), F.col("y1") - F.col("y0")
    straight = inside.join(edges.withColumnRenamed("e", "k"), "k").select(
        "part", (F.col("x0") + F.col("lo") * dx).alias("x"), (F.col("y0") + F.col("lo") * dy).alias("y"), F.lit(None).cast("double").alias("radius"),
        (F.col("x0") + F.col("hi") * dx).alias("lo"), (F.col("y0") + F.col("hi") * dy).alias("hi"))

    crossing = met.select("k", "x", "y", "x0", "y0", dx.alias("dx"), dy.alias("dy"), F.explode(F.array("enter", "leave")).alias("t")).filter("t between 0 and 1")
    angle = F.pmod(F.atan2(F.col("y0") + F.col("t") * F.col("dy") - F.col("y"), F.col("x0") + F.col("t") * F.col("dx") - F.col("x")), F.lit(_TURN))
    cuts = crossing.groupBy("k").agg(F.collect_set(angle).alias("cuts"))
    arcs = _exposed(own, radius).join(cuts, "k", "left").withColumn("at", F.array_sort(F.array_union(
        F.array("lo", "hi"), F.expr("filter(coalesce(cuts, array()), c -> c > lo and c < hi)"))))
    arcs = arcs.select("k", F.explode(F.expr("transform(sequence(1, size(at) - 1), i -> struct(at[i - 1] as lo, at[i] as hi))")).alias("s")) \
        .select("k", "s.lo", "s.hi").join(own, "k").withColumn("arc", F.monotonically_increasing_id()).checkpoint()
    middle = (F.col("lo") + F.col("hi")) / 2
    held = points_in_polygons(arcs.select("arc", (F.col("x") + radius * F.cos(middle)).alias("x"), (F.col("y") + radius * F.sin(middle)).alias("y")),
                              "arc", edges.withColumn("land", F.lit(0)), "land")
    return arcs.join(held.select("arc"), "arc", "left_semi").select(
        "part", "x", "y", F.lit(float(radius)).alias("radius"), "lo", "hi").union(straight)


def enclosed_area() -> Column:
    """What a row of a boundary adds to the area that the boundary encloses, in square feet."""
    r, x, y, lo, hi = map(F.col, ("radius", "x", "y", "lo", "hi"))
    size = F.abs(r)
    arc = size * (size * (hi - lo) + x * (F.sin(hi) - F.sin(lo)) - y * (F.cos(hi) - F.cos(lo))) / 2
    return F.when(r.isNull(), (x * hi - lo * y) / 2).otherwise(F.signum(r) * arc)


def _corners(row: tuple, step: float) -> list[tuple[float, float]]:
    """Points along one row of a boundary, in its direction."""
    x, y, radius, lo, hi = row
    if radius is None or math.isnan(radius):
        return [(x, y), (lo, hi)]
    size, count = abs(radius), max(1, math.ceil((hi - lo) / step))
    found = [(x + size * math.cos(lo + (hi - lo) * i / count), y + size * math.sin(lo + (hi - lo) * i / count)) for i in range(count + 1)]
    return found if radius > 0 else found[::-1]


def region_outlines(boundary: DataFrame, step_degrees: float = 5.0) -> DataFrame:
    """(part, sq_ft, geom_wkt): each part as one polygon or multipolygon, holes kept, with its exact area.

    Arcs become chords of ``step_degrees`` at most. A part's outline is one row, as in every layer format,
    so it has to fit in memory; areas alone need no such thing.
    """
    kind, step = boundary.schema["part"].dataType.simpleString(), math.radians(step_degrees)

    def outline(group: pd.DataFrame) -> pd.DataFrame:
        known: dict[tuple[int, int], tuple[float, float]] = {}

        def same(point: tuple[float, float]) -> tuple[float, float]:
            """The corner met before at this place, if any; rounding parts arcs that meet by far less than a cell."""
            column, row = (math.floor(c / (10 * SAME_FT)) for c in point)
            near = next((known[c, r] for c in (column, column - 1, column + 1) for r in (row, row - 1, row + 1) if (c, r) in known), None)
            return near or known.setdefault((column, row), point)

        lines = [[same(p) for p in _corners(row, step)] for row in group[["x", "y", "radius", "lo", "hi"]].itertuples(index=False)]
        polygons = polygons_within([(a, b) for line in lines for a, b in zip(line, line[1:]) if a != b])
        return pd.DataFrame({"part": [group["part"].iloc[0]], "geom_wkt": [outline_text(polygons)]} if polygons else {"part": [], "geom_wkt": []})

    areas = boundary.groupBy("part").agg(F.sum(enclosed_area()).alias("sq_ft"))
    return areas.join(boundary.groupBy("part").applyInPandas(outline, f"part {kind}, geom_wkt string"), "part")
