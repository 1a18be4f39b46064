"""Exact overlay of straight-edged polygons, and exact contact with discs.

Two polygons are cut at the x of every vertex and every crossing of their edges.
Between two such cuts no edges cross, so what they share is a set of trapezoids
with vertical sides. Areas and distances follow from these without any sampling.
All steps are joins and aggregates by polygon pair; lists hold one polygon's edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_root
from .spatial import pairs_within

#: Width of the bands in x by which edges of two layers find each other.
BAND_FT = 10_000.0
#: Shared area in square feet that coinciding borders may produce by rounding.
ROUNDING_SQ_FT = 1e-3
#: Distance in feet by which rounding may part a crossing from the lines that cross.
CONTACT_FT = 1e-5


def banded(df: DataFrame, low: Column, high: Column, name: str = "band", size: float = BAND_FT) -> DataFrame:
    return df.withColumn(name, F.explode(F.sequence(F.floor(low / size).cast("long"), F.floor(high / size).cast("long"))))


def _edges(edges: DataFrame, key: str, side: str) -> DataFrame:
    """Edges that are not vertical, from left to right, with their slope."""
    turned = F.col("x0") > F.col("x1")
    e = edges.filter("x0 != x1").select(key, *[
        F.when(turned, F.col(b)).otherwise(F.col(a)).alias(f"{side}_{a}")
        for a, b in (("x0", "x1"), ("y0", "y1"), ("x1", "x0"), ("y1", "y0"))])
    slope = (F.col(f"{side}_y1") - F.col(f"{side}_y0")) / (F.col(f"{side}_x1") - F.col(f"{side}_x0"))
    return banded(e.withColumn(f"{side}_slope", slope), F.col(f"{side}_x0"), F.col(f"{side}_x1"))


def _spans(slabs: DataFrame, edges: DataFrame, keys: list[str], key: str, side: str) -> DataFrame:
    """Lines that bound a polygon in the middle of each slab, paired into spans from below."""
    middle = F.col("middle")
    height = F.col(f"{side}_y0") + (middle - F.col(f"{side}_x0")) * F.col(f"{side}_slope")
    lines = (slabs.join(edges, [key, "band"]).filter((F.col(f"{side}_x0") < middle) & (middle < F.col(f"{side}_x1")))
             .groupBy(*keys, "left", "right", "middle")
             .agg(F.sort_array(F.collect_list(F.struct(height.alias("y"), F.col(f"{side}_slope").alias("slope")))).alias("lines")))
    pairs = F.expr("transform(sequence(0, div(size(lines), 2) - 1), i -> struct(lines[2 * i] as low, lines[2 * i + 1] as high))")
    return lines.filter("size(lines) >= 2").select(*keys, "left", "right", "middle", F.explode(pairs).alias(side))


def shared_pieces(first: DataFrame, first_key: str, second: DataFrame, second_key: str) -> DataFrame:
    """What each polygon of one layer shares with each of another, as trapezoids.

    Both layers are edge tables: the key, x0, y0, x1, y1. Returns both keys, x0 and x1 of the vertical
    sides, and the heights low0, high0, low1, high1 on them. Pairs that share no area don't appear.
    """
    keys = [first_key, second_key]
    a, b = _edges(first, first_key, "a"), _edges(second, second_key, "b")
    met = a.join(b, "band").filter("a_x0 <= b_x1 and b_x0 <= a_x1")
    crossing = F.col("a_x0") + (F.col("b_y0") - F.col("a_y0") + (F.col("a_x0") - F.col("b_x0")) * F.col("b_slope")) \
        / F.nullif(F.col("a_slope") - F.col("b_slope"), F.lit(0.0))
    inside = (crossing >= F.greatest("a_x0", "b_x0")) & (crossing <= F.least("a_x1", "b_x1"))
    cuts = met.select(*keys, F.explode(F.array("a_x0", "a_x1", "b_x0", "b_x1", F.when(inside, crossing))).alias("x"))
    reach = first.groupBy(first_key).agg(F.min(F.least("x0", "x1")).alias("from_x"), F.max(F.greatest("x0", "x1")).alias("to_x"))
    sorted_cuts = (cuts.filter("x is not null").join(reach, first_key).filter("x between from_x and to_x")
                   .groupBy(*keys).agg(F.array_sort(F.collect_set("x")).alias("xs")).filter("size(xs) > 1"))
    slabs = (sorted_cuts.select(*keys, F.explode(F.arrays_zip(
        F.expr("slice(xs, 1, size(xs) - 1)").alias("left"), F.expr("slice(xs, 2, size(xs) - 1)").alias("right"))).alias("s"))
             .select(*keys, "s.*").withColumn("middle", (F.col("left") + F.col("right")) / 2)
             .withColumn("band", F.floor(F.col("middle") / BAND_FT).cast("long")))
    low, high = F.greatest("a.low", "b.low"), F.least("a.high", "b.high")
    both = (_spans(slabs, a, keys, first_key, "a").join(_spans(slabs, b, keys, second_key, "b"), [*keys, "left", "right", "middle"])
            .withColumn("low", low).withColumn("high", high).filter("low.y < high.y"))
    half = (F.col("right") - F.col("left")) / 2
    return both.select(*keys, F.col("left").alias("x0"), F.col("right").alias("x1"), *[
        (F.col(f"{line}.y") + sign * half * F.col(f"{line}.slope")).alias(f"{line}{end}")
        for end, sign in ((0, -1), (1, 1)) for line in ("low", "high")])


def piece_area() -> Column:
    """Area of a trapezoid in square feet."""
    return (F.col("high0") - F.col("low0") + F.col("high1") - F.col("low1")) / 2 * (F.col("x1") - F.col("x0"))


def _squared_distance(x: Column, y: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """From a point to a line segment, which may be a single point."""
    length = (x1 - x0) ** 2 + (y1 - y0) ** 2
    along = F.coalesce(((x - x0) * (x1 - x0) + (y - y0) * (y1 - y0)) / F.nullif(length, F.lit(0.0)), F.lit(0.0))
    along = F.greatest(F.lit(0.0), F.least(F.lit(1.0), along))
    return (x - x0 - along * (x1 - x0)) ** 2 + (y - y0 - along * (y1 - y0)) ** 2


def without_rounding(pieces: DataFrame, keys: list[str]) -> DataFrame:
    """Pieces of those pairs of polygons that share more than rounding can produce."""
    real = pieces.groupBy(*keys).agg(F.sum(piece_area()).alias("area")).filter(F.col("area") > ROUNDING_SQ_FT)
    return pieces.join(real.select(*keys), keys, "left_semi")


def celled(df: DataFrame, x: Column, y: Column, size: float) -> DataFrame:
    return df.withColumns({"column": F.floor(x / size).cast("long"), "row": F.floor(y / size).cast("long")})


def _near_points(pieces: DataFrame, points: DataFrame, point_keys: list[str], reach: float) -> DataFrame:
    """Pieces beside every point that may be within ``reach``, with the point's px and py and its ``squared`` distance."""
    size = max(2_000.0, 2 * reach)
    p = celled(points.select(*point_keys, F.col("x").alias("px"), F.col("y").alias("py")), F.col("px"), F.col("py"), size)
    near = banded(pieces, F.col("x0") - reach, F.col("x1") + reach, "column", size)
    near = banded(near, F.least("low0", "low1") - reach, F.greatest("high0", "high1") + reach, "row", size)
    x, y, x0, x1, low0, low1, high0, high1 = map(F.col, ("px", "py", "x0", "x1", "low0", "low1", "high0", "high1"))
    share = (x - x0) / (x1 - x0)
    within = x.between(x0, x1) & y.between(low0 + share * (low1 - low0), high0 + share * (high1 - high0))
    sides = F.least(_squared_distance(x, y, x0, low0, x1, low1), _squared_distance(x, y, x0, high0, x1, high1),
                    _squared_distance(x, y, x0, low0, x0, high0), _squared_distance(x, y, x1, low1, x1, high1))
    return near.join(p, ["column", "row"]).withColumn("squared", F.when(within, 0.0).otherwise(sides))


def touching_discs(pieces: DataFrame, piece_keys: list[str], points: DataFrame, point_keys: list[str], radius: float) -> DataFrame:
    """Distinct keys of pieces and points that lie within ``radius`` of each other, boundary included."""
    return _near_points(pieces, points, point_keys, radius).filter(F.col("squared") <= radius * radius + 1e-6) \
        .select(*piece_keys, *point_keys).distinct()


def nearest_points(pieces: DataFrame, key: str, points: DataFrame, point_key: str, start: float = 5_000.0) -> DataFrame:
    """(key, point_key, distance_ft): the point nearest to each key's pieces, at any distance; ties go to the first id.

    Keys with a point within ``start`` feet are done after one round; the others look four times as far in
    each round that follows. Without points the result is empty.
    """
    checkpoint_root(pieces.sparkSession)
    points = points.select(point_key, "x", "y").checkpoint()
    found, left, reach = [], pieces, start
    while not points.isEmpty():
        near = _near_points(left, points, [point_key], reach).filter(F.col("squared") <= reach * reach)
        best = near.groupBy(key).agg(F.min(F.struct("squared", point_key)).alias("best")) \
            .select(key, f"best.{point_key}", F.sqrt("best.squared").alias("distance_ft")).checkpoint()
        found.append(best)
        left = left.join(best, key, "left_anti").checkpoint()
        if left.isEmpty():
            break
        reach *= 4
    empty = pieces.select(key).limit(0).join(points.select(point_key).limit(0)).withColumn("distance_ft", F.lit(0.0))
    return reduce(DataFrame.union, found, empty)


def _circle_crossings(a: DataFrame, radius_a: float, b: DataFrame, radius_b: float) -> DataFrame:
    """Points (x, y) that lie on a circle around a point of ``a`` and on one around a point of ``b``."""
    pairs = pairs_within(a.select("x", "y"), b.select("x", "y"), radius_a + radius_b).filter("distance > 0")
    d = F.col("distance")
    along = (d * d + radius_a ** 2 - radius_b ** 2) / (2 * d)
    aside = F.sqrt(F.greatest(F.lit(0.0), radius_a ** 2 - along * along))
    ux, uy = (F.col("r_x") - F.col("x")) / d, (F.col("r_y") - F.col("y")) / d
    spots = [F.struct((F.col("x") + along * ux - way * aside * uy).alias("x"), (F.col("y") + along * uy + way * aside * ux).alias("y"))
             for way in (1, -1)]
    return pairs.filter(F.abs(along) <= radius_a + CONTACT_FT).select(F.explode(F.array(*spots)).alias("p")).select("p.*")


def _side_crossings(pieces: DataFrame, keys: list[str], points: DataFrame, radius: float) -> DataFrame:
    """Points (keys, x, y) at which the sides of pieces cross circles around the points."""
    near = _near_points(pieces, points, [], radius).filter(F.col("squared") <= (radius + CONTACT_FT) ** 2)
    ends = [("x0", "low0", "x1", "low1"), ("x0", "high0", "x1", "high1"), ("x0", "low0", "x0", "high0"), ("x1", "low1", "x1", "high1")]
    sides = near.select(*keys, "px", "py", F.explode(F.array(*[
        F.struct(*[F.col(c).alias(name) for c, name in zip(side, ("ax", "ay", "bx", "by"))]) for side in ends])).alias("s")).select(
        *keys, "px", "py", "s.*")
    dx, dy = F.col("bx") - F.col("ax"), F.col("by") - F.col("ay")
    length = F.nullif(dx * dx + dy * dy, F.lit(0.0))
    middle = ((F.col("px") - F.col("ax")) * dx + (F.col("py") - F.col("ay")) * dy) / length
    off = (F.col("ax") + middle * dx - F.col("px")) ** 2 + (F.col("ay") + middle * dy - F.col("py")) ** 2
    half = F.when(off <= (radius + CONTACT_FT) ** 2, F.sqrt(F.greatest(F.lit(0.0), radius ** 2 - off) / length))
    return (sides.select(*keys, "ax", "ay", dx.alias("dx"), dy.alias("dy"), F.explode(F.array(middle - half, middle + half)).alias("t"))
            .filter("t between 0 and 1").select(*keys, (F.col("ax") + F.col("t") * F.col("dx")).alias("x"),
                                                (F.col("ay") + F.col("t") * F.col("dy")).alias("y")))


def touching_uncovered(pieces: DataFrame, keys: list[str], discs: DataFrame, radius: float,
                       covers: DataFrame, cover_radius: float) -> DataFrame:
    """Distinct keys of pieces that touch what the covers leave of the discs, boundaries included.

    Where a piece touches that region, it does so at a corner of what they share: a corner of the piece,
    a crossing of its sides or of two circles, or the top of a disc that nothing cuts. Only these points
    are tested, so no contact is too narrow to be found.
    """
    near = pieces.join(touching_discs(pieces, keys, discs, [], radius), keys, "left_semi")
    corners = near.select(*keys, F.explode(F.array(*[F.struct(F.col(x).alias("x"), F.col(y).alias("y")) for x, y in (
        ("x0", "low0"), ("x0", "high0"), ("x1", "low1"), ("x1", "high1"))])).alias("p")).select(*keys, "p.*")
    free = _circle_crossings(discs, radius, discs, radius).union(_circle_crossings(discs, radius, covers, cover_radius)) \
        .union(_circle_crossings(covers, cover_radius, covers, cover_radius)).union(discs.select("x", F.col("y") + radius)).distinct()
    held = _near_points(near, _uncovered(free, discs, radius, covers, cover_radius), [], CONTACT_FT) \
        .filter(F.col("squared") <= CONTACT_FT ** 2).select(*keys)
    own = corners.union(_side_crossings(near, keys, discs, radius)).union(_side_crossings(near, keys, covers, cover_radius)).distinct()
    return _uncovered(own, discs, radius, covers, cover_radius).select(*keys).union(held).distinct()


def _uncovered(spots: DataFrame, discs: DataFrame, radius: float, covers: DataFrame, cover_radius: float) -> DataFrame:
    """Spots that lie in a disc and not inside a cover."""
    names = spots.columns
    inside = pairs_within(spots, discs.select(F.col("x").alias("ox"), F.col("y").alias("oy")), radius + CONTACT_FT,
                          rxy=("ox", "oy")).select(*names).distinct()
    covered = pairs_within(inside, covers.select(F.col("x").alias("ox"), F.col("y").alias("oy")), cover_radius - CONTACT_FT,
                           rxy=("ox", "oy")).select(*names).distinct()
    return inside.join(covered, names, "left_anti")
