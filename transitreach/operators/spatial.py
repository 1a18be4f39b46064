"""Exact spatial joins on planar (State Plane feet) coordinates.

Catalyst has no spatial index: a bare distance or containment predicate
plans as a nested-loop join. Every join here adds a grid-cell equi-key, so
it plans as a hash or sort-merge join on the cell and only tests exact
geometry on candidate pairs. Cell sizes follow the search radius, so the
number of candidates per point stays bounded as the data grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import parts_edges, point_xy, project_lonlat, wkt_parts_sql, project_parts
from ..session import checkpoint_root

# ----------------------------------------------------------------------------- layers


def points_from_lonlat(df: DataFrame, lon: str = "lon", lat: str = "lat") -> DataFrame:
    """Add planar ``x``, ``y`` (feet) projected from degree columns."""
    return df.withColumn("_xy", project_lonlat(F.col(lon), F.col(lat))).withColumns(
        {"x": F.col("_xy.x"), "y": F.col("_xy.y")}).drop("_xy")


def points_from_wkt(df: DataFrame, wkt: str = "geom_wkt", degrees: bool = True) -> DataFrame:
    """Add planar ``x``, ``y`` from a POINT WKT column (degrees are projected)."""
    df = df.withColumn("_pt", point_xy(wkt))
    if degrees:
        df = df.withColumn("_pt", project_lonlat(F.col("_pt.x"), F.col("_pt.y")))
    return df.withColumns({"x": F.col("_pt.x"), "y": F.col("_pt.y")}).drop("_pt")


def polygon_parts(df: DataFrame, wkt: str = "geom_wkt", degrees: bool = True) -> DataFrame:
    """Add ``parts`` (polygon -> ring -> vertex) in planar feet from a polygon WKT column."""
    df = df.withColumn("parts", F.expr(wkt_parts_sql(wkt)))
    if degrees:
        df = df.withColumn("parts", project_parts("parts"))
    return df


def polygon_edges(df: DataFrame, keys: list[str], wkt: str = "geom_wkt", degrees: bool = True) -> DataFrame:
    """One row per ring edge: ``keys``, x0, y0, x1, y1 in planar feet."""
    parts = polygon_parts(df.select(*keys, wkt), wkt, degrees)
    return parts.select(*keys, F.explode(parts_edges("parts")).alias("e")).select(
        *keys, "e.x0", "e.y0", "e.x1", "e.y1")


# ----------------------------------------------------------------------------- distance joins

def _cell(c: str, size: float):
    return F.floor(F.col(c) / F.lit(size)).cast("long")


def pairs_within(left: DataFrame, right: DataFrame, radius: float,
                 lxy=("x", "y"), rxy=("x", "y")) -> DataFrame:
    """All (left, right) row pairs whose points lie within ``radius`` (boundary included).

    Right rows are hashed to cells of side ``radius``; each left row probes
    the 3 x 3 block of cells around its own, which holds every point within
    the radius. Column names other than the coordinates must not collide.
    """
    size = float(radius)
    lx, ly = lxy
    rx, ry = rxy
    r = (right.withColumnsRenamed({rx: "_rx", ry: "_ry"})
         .withColumns({"_cx": _cell("_rx", size), "_cy": _cell("_ry", size)}))
    offsets = F.array(*[F.struct(F.lit(i).alias("dx"), F.lit(j).alias("dy"))
                        for i in (-1, 0, 1) for j in (-1, 0, 1)])
    probe = (left.withColumn("_o", F.explode(offsets))
             .withColumns({"_cx": _cell(lx, size) + F.col("_o.dx"), "_cy": _cell(ly, size) + F.col("_o.dy")})
             .drop("_o"))
    joined = probe.join(r, ["_cx", "_cy"])
    d2 = (F.col(lx) - F.col("_rx")) ** 2 + (F.col(ly) - F.col("_ry")) ** 2
    return joined.filter(d2 <= F.lit(size * size)).withColumn("distance", F.sqrt(d2)).withColumnsRenamed(
        {"_rx": "r_x", "_ry": "r_y"}).drop("_cx", "_cy")


def nearest(points: DataFrame, key: str, candidates: DataFrame, cand_key: str,
            start_cell: float = 1000.0, growth: float = 4.0, max_rounds: int = 24) -> DataFrame:
    """Exact nearest candidate to every point; ties go to the smaller candidate key.

    Round i searches the 3 x 3 cell block at cell size ``start_cell * growth**i``.
    A point whose best distance is within the cell size is settled (any closer
    candidate would lie in that block); the rest retry with larger cells. Each
    round checkpoints the settled and unsettled points, so a retry starts
    from short lineage. Points with no candidates at all are left out.
    """
    checkpoint_root(points.sparkSession)
    # Materialise the projected inputs once: every round probes them again.
    cand = candidates.select(F.col(cand_key).alias("_ck"), F.col("x").alias("_cxp"),
                             F.col("y").alias("_cyp")).checkpoint(eager=True)
    pending = points.select(F.col(key).alias("_pk"), F.col("x").alias("_px"),
                            F.col("y").alias("_py")).checkpoint(eager=True)
    if cand.isEmpty():
        return points.sparkSession.createDataFrame([], f"{key} long, {cand_key} long, distance_ft double")
    settled = None
    size = float(start_cell)
    for _ in range(max_rounds):
        pairs = pairs_within(pending, cand, size * 1.5, ("_px", "_py"), ("_cxp", "_cyp"))
        best = pairs.groupBy("_pk").agg(F.min(F.struct("distance", "_ck")).alias("b")).select(
            "_pk", F.col("b._ck").alias("_ck"), F.col("b.distance").alias("distance_ft"))
        done = best.filter(F.col("distance_ft") <= F.lit(size * 1.5)).checkpoint(eager=True)
        settled = done if settled is None else settled.unionByName(done)
        pending = pending.join(done.select("_pk"), "_pk", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
        size *= growth
    else:
        raise RuntimeError("nearest(): search did not settle every point")
    return settled.select(F.col("_pk").alias(key), F.col("_ck").alias(cand_key), "distance_ft")


# ----------------------------------------------------------------------------- containment

def points_in_polygons(points: DataFrame, key: str, edges: DataFrame, poly_key: str,
                       band: float = 2000.0, tolerance: float = 1e-6) -> DataFrame:
    """(point, polygon) pairs where the polygon holds the point.

    Even-odd ray casting toward +x, so holes work; a point on an edge (within
    ``tolerance`` feet) counts as inside. Edges are exploded to horizontal
    bands of height ``band`` and joined to points on the band, so each point
    only meets the edges that can cross its ray or touch it.
    """
    e = edges.select(F.col(poly_key).alias("_pid"), "x0", "y0", "x1", "y1").withColumn(
        "_band", F.explode(F.sequence(
            F.floor(F.least("y0", "y1") / band).cast("long"),
            F.floor(F.greatest("y0", "y1") / band).cast("long"))))
    p = points.select(F.col(key).alias("_k"), F.col("x").alias("_x"), F.col("y").alias("_y")).withColumn(
        "_band", F.floor(F.col("_y") / band).cast("long"))
    j = p.join(e, "_band")
    x0, y0, x1, y1, px, py = (F.col(c) for c in ("x0", "y0", "x1", "y1", "_x", "_y"))
    straddles = ((y0 <= py) & (y1 > py)) | ((y1 <= py) & (y0 > py))
    x_at = x0 + (py - y0) * (x1 - x0) / (y1 - y0)
    crosses = straddles & (x_at > px)
    # distance from the point to the segment
    dx, dy = x1 - x0, y1 - y0
    len2 = dx * dx + dy * dy
    t = F.when(len2 > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - x0) * dx + (py - y0) * dy) / len2))) \
        .otherwise(F.lit(0.0))
    dist2 = (px - (x0 + t * dx)) ** 2 + (py - (y0 + t * dy)) ** 2
    per = j.groupBy("_k", "_pid").agg(
        F.sum(F.when(crosses, 1).otherwise(0)).alias("_n"),
        F.max(F.when(dist2 <= tolerance * tolerance, 1).otherwise(0)).alias("_on"))
    inside = per.filter((F.col("_n") % 2 == 1) | (F.col("_on") == 1))
    return inside.select(F.col("_k").alias(key), F.col("_pid").alias(poly_key))
