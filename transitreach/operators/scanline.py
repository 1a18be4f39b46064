"""Planar regions as per-scanline intervals.

A region is represented by the y-intervals it covers on vertical scanlines
``x_k = (k + 0.5) * h``: rows ``(keys..., k, lo, hi)``. Polygons (even-odd
rule, so holes work) and discs both convert to this form with narrow
transformations plus one aggregate per polygon and scanline, and then every
overlay operation is ordinary relational work keyed by the scanline index:

* dissolve (union)      -> a window sweep that merges overlapping intervals
* clip (intersection)   -> an equi-join on ``k`` with an overlap condition
* difference            -> a window sweep over start/end events
* area                  -> ``h * sum(hi - lo)``
* touches               -> the same join with a closed overlap test

Work is partitioned by scanline, so it spreads evenly over a cluster and no
region is ever gathered into one row or one task. Along y the intervals are
exact (straight edges are interpolated, circles solved exactly); along x the
area is a midpoint sum, exact for straight-edged polygons between vertices.
For discs the relative area error is below 4e-4 at ``h = 5`` feet and a
500 ft radius. A contact narrower than ``h`` in x can go unseen by the
touch tests; ``h`` is a parameter for that reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.geometry import SQ_FT_PER_SQ_MI

DEFAULT_STEP_FT = 5.0


def _x_of(k, h: float):
    return (k.cast("double") + F.lit(0.5)) * F.lit(h)


def polygon_intervals(edges: DataFrame, keys: list[str], h: float = DEFAULT_STEP_FT) -> DataFrame:
    """Intervals covered by each polygon (``keys``) from its ring edges.

    A scanline crosses an edge when ``min(x0, x1) <= x_k < max(x0, x1)``;
    the sorted crossing heights on one scanline pair up into inside spans.
    """
    e = edges.filter(F.col("x0") != F.col("x1")).withColumns({
        "_klo": F.ceil(F.least("x0", "x1") / h - 0.5).cast("long"),
        "_khi": (F.ceil(F.greatest("x0", "x1") / h - 0.5) - 1).cast("long"),
    }).filter(F.col("_klo") <= F.col("_khi"))
    e = e.withColumn("k", F.explode(F.sequence("_klo", "_khi")))
    y = F.col("y0") + (_x_of(F.col("k"), h) - F.col("x0")) * (F.col("y1") - F.col("y0")) / (F.col("x1") - F.col("x0"))
    crossings = e.select(*keys, "k", y.alias("y"))
    ys = crossings.groupBy(*keys, "k").agg(F.sort_array(F.collect_list("y")).alias("ys")).filter(F.size("ys") >= 2)
    spans = F.expr("transform(sequence(0, div(size(ys), 2) - 1), i -> named_struct('lo', ys[2 * i], 'hi', ys[2 * i + 1]))")
    return ys.select(*keys, "k", F.explode(spans).alias("s")).select(*keys, "k", "s.lo", "s.hi").filter(
        F.col("hi") > F.col("lo"))


def disc_intervals(centers: DataFrame, keys: list[str], radius: float, h: float = DEFAULT_STEP_FT,
                   x: str = "x", y: str = "y") -> DataFrame:
    """Intervals of the disc of ``radius`` around each point; no shuffle."""
    r = float(radius)
    c = centers.select(*keys, F.col(x).alias("_cx"), F.col(y).alias("_cy")).withColumns({
        "_klo": (F.floor((F.col("_cx") - r) / h - 0.5) + 1).cast("long"),
        "_khi": (F.ceil((F.col("_cx") + r) / h - 0.5) - 1).cast("long"),
    }).filter(F.col("_klo") <= F.col("_khi"))
    c = c.withColumn("k", F.explode(F.sequence("_klo", "_khi")))
    dx = _x_of(F.col("k"), h) - F.col("_cx")
    half = F.sqrt(F.greatest(F.lit(0.0), F.lit(r * r) - dx * dx))
    return c.select(*keys, "k", (F.col("_cy") - half).alias("lo"), (F.col("_cy") + half).alias("hi")).filter(
        F.col("hi") > F.col("lo"))


def merge_intervals(intervals: DataFrame, keys: list[str]) -> DataFrame:
    """Dissolve: union the intervals of each (keys, k) into disjoint maximal spans.

    Spans that only touch end to end are merged too.
    """
    w = Window.partitionBy(*keys, "k").orderBy("lo", "hi")
    prev_hi = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    starts = intervals.withColumn("_new", F.when(prev_hi.isNull() | (F.col("lo") > prev_hi), 1).otherwise(0))
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "k", "_run").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_run")


def intersect(a: DataFrame, b: DataFrame, a_keys: list[str], b_keys: list[str], on: list[str] | None = None,
              closed: bool = False) -> DataFrame:
    """Clip: pairwise overlaps of ``a`` and ``b`` spans on the same scanline.

    ``on`` lists key columns both sides share (besides ``k``). Result keys are
    ``a_keys`` plus ``b_keys``. With ``closed`` spans that only touch at an
    end point also pair up (a zero-length overlap), as a touch test needs.
    """
    on = list(on or [])
    left = a.select(*a_keys, "k", F.col("lo").alias("_alo"), F.col("hi").alias("_ahi"))
    right = b.select(*[c for c in b_keys if c not in on], *on, "k", F.col("lo").alias("_blo"), F.col("hi").alias("_bhi"))
    if closed:
        cond = (F.col("_alo") <= F.col("_bhi")) & (F.col("_blo") <= F.col("_ahi"))
    else:
        cond = (F.col("_alo") < F.col("_bhi")) & (F.col("_blo") < F.col("_ahi"))
    j = left.join(right, [*on, "k"]).filter(cond)
    keys = list(dict.fromkeys([*a_keys, *b_keys]))
    return j.select(*keys, "k", F.greatest("_alo", "_blo").alias("lo"), F.least("_ahi", "_bhi").alias("hi"))


def subtract(a: DataFrame, b: DataFrame, keys: list[str], b_keys: list[str] | None = None) -> DataFrame:
    """Difference: the parts of ``a``'s spans not covered by any ``b`` span.

    ``b`` is matched to ``a`` on ``b_keys`` (default: all of ``keys``; pass
    ``[]`` to subtract one shared region from every group of ``a``). A start
    and end event sweep per scanline tracks how many spans of each side are
    open; the gaps where ``a`` is open and ``b`` is not are kept.
    """
    b_keys = keys if b_keys is None else b_keys
    ev_a = a.select(*keys, "k", F.explode(F.array(
        F.struct(F.col("lo").alias("y"), F.lit(1).alias("da"), F.lit(0).alias("db")),
        F.struct(F.col("hi").alias("y"), F.lit(-1).alias("da"), F.lit(0).alias("db")))).alias("e"))
    b_ev = b.select(*b_keys, "k", F.explode(F.array(
        F.struct(F.col("lo").alias("y"), F.lit(0).alias("da"), F.lit(1).alias("db")),
        F.struct(F.col("hi").alias("y"), F.lit(0).alias("da"), F.lit(-1).alias("db")))).alias("e"))
    if set(b_keys) != set(keys):
        groups = a.select(*keys, "k").distinct()
        b_ev = b_ev.join(groups, [*b_keys, "k"])
    events = ev_a.unionByName(b_ev.select(*keys, "k", "e")).select(*keys, "k", "e.y", "e.da", "e.db")
    w = Window.partitionBy(*keys, "k").orderBy("y", F.desc("da"), "db")
    running = events.withColumns({
        "_ca": F.sum("da").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_cb": F.sum("db").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        "_next": F.lead("y").over(w),
    })
    keep = running.filter((F.col("_ca") > 0) & (F.col("_cb") == 0) & (F.col("_next") > F.col("y")))
    return keep.select(*keys, "k", F.col("y").alias("lo"), F.col("_next").alias("hi"))


def area_sq_mi(intervals: DataFrame, keys: list[str], h: float = DEFAULT_STEP_FT) -> DataFrame:
    """Area per group in square miles; spans must not overlap within a group."""
    return intervals.groupBy(*keys).agg(
        (F.coalesce(F.sum(F.col("hi") - F.col("lo")), F.lit(0.0)) * F.lit(h) / F.lit(SQ_FT_PER_SQ_MI)).alias("sq_mi"))


def touching(region: DataFrame, region_keys: list[str], pieces: DataFrame, piece_keys: list[str]) -> DataFrame:
    """Distinct (region keys, piece keys) whose spans share at least one point on some scanline."""
    pairs = intersect(region, pieces, region_keys, piece_keys, closed=True)
    return pairs.select(*region_keys, *piece_keys).distinct()
