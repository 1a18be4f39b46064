"""Geometry as Spark column expressions.

Layers keep their WKT text and a ``geom`` column of type
``struct<kind string, srid int, parts array<array<array<struct<x double, y double>>>>>``
(polygon -> ring -> vertex; a point is one polygon of one ring of one vertex).
Parsing, projection and area are higher-order array expressions, so they run
in the JVM inside whole-stage code generation with no Python hop.

The planar system is New York Long Island State Plane in US survey feet, a
two-parallel Lambert conformal conic (Snyder, *Map Projections: A Working
Manual*, USGS Professional Paper 1395, 1987, eqs. 15-1 to 15-10). NAD83 and
WGS 84 degrees are treated as equal; they differ by a metre or two.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

SRID_NAD83 = 4269
SRID_WGS84 = 4326
SRID_STATE_PLANE_FT = 2263
SQ_FT_PER_SQ_MI = 27_878_400.0
FT_PER_MILE = 5280.0

# Projection parameters of NY Long Island State Plane (US survey feet).
GRS80_A = 6378137.0
GRS80_INV_F = 298.257222101
STANDARD_PARALLEL_1 = 41.0333333333333
STANDARD_PARALLEL_2 = 40.6666666666667
ORIGIN_LATITUDE = 40.1666666666667
CENTRAL_MERIDIAN = -74.0
FALSE_EASTING_FT = 984250.0
FALSE_NORTHING_FT = 0.0
US_SURVEY_FOOT_M = 0.304800609601219


class LambertConic:
    """Constants of a two-parallel Lambert conformal conic on an ellipsoid."""

    def __init__(self, a=GRS80_A, inv_f=GRS80_INV_F, lat1=STANDARD_PARALLEL_1, lat2=STANDARD_PARALLEL_2,
                 lat0=ORIGIN_LATITUDE, lon0=CENTRAL_MERIDIAN, false_e=FALSE_EASTING_FT,
                 false_n=FALSE_NORTHING_FT, unit_m=US_SURVEY_FOOT_M):
        f = 1.0 / inv_f
        self.e = math.sqrt(2 * f - f * f)
        self.a, self.lon0, self.false_e, self.false_n, self.unit = a, lon0, false_e, false_n, unit_m
        p1, p2, p0 = map(math.radians, (lat1, lat2, lat0))
        m1, m2 = self._m(p1), self._m(p2)
        t1, t2, t0 = self._t(p1), self._t(p2), self._t(p0)
        self.n = (math.log(m1) - math.log(m2)) / (math.log(t1) - math.log(t2))
        self.F = m1 / (self.n * t1 ** self.n)
        self.rho0 = a * self.F * t0 ** self.n

    def _m(self, phi):
        return math.cos(phi) / math.sqrt(1 - (self.e * math.sin(phi)) ** 2)

    def _t(self, phi):
        es = self.e * math.sin(phi)
        return math.tan(math.pi / 4 - phi / 2) / ((1 - es) / (1 + es)) ** (self.e / 2)

    def forward_py(self, lon: float, lat: float) -> tuple[float, float]:
        """Plain-Python forward projection, used to size grids and in tests."""
        phi = math.radians(lat)
        rho = self.a * self.F * self._t(phi) ** self.n
        theta = self.n * math.radians(lon - self.lon0)
        return (self.false_e + rho * math.sin(theta) / self.unit,
                self.false_n + (self.rho0 - rho * math.cos(theta)) / self.unit)

    def sql_xy(self, lon: str, lat: str) -> tuple[str, str]:
        """SQL text of the projected x and y (feet) for SQL expressions ``lon`` and ``lat``.

        Constants are written as doubles so engines that read a decimal point
        as a fixed-point literal still compute in floating point.
        """
        def num(v: float) -> str:
            return f"CAST({v!r} AS DOUBLE)"
        e = num(self.e)
        es = f"({e} * sin(radians({lat})))"
        t = f"(tan(pi() / 4 - radians({lat}) / 2) / power((1 - {es}) / (1 + {es}), {e} / 2))"
        rho = f"({num(self.a)} * {num(self.F)} * power({t}, {num(self.n)}))"
        theta = f"({num(self.n)} * radians({lon} - ({num(self.lon0)})))"
        x = f"({num(self.false_e)} + {rho} * sin({theta}) / {num(self.unit)})"
        y = f"({num(self.false_n)} + ({num(self.rho0)} - {rho} * cos({theta})) / {num(self.unit)})"
        return x, y


STATE_PLANE = LambertConic()


def project_lonlat(lon: Column, lat: Column, conic: LambertConic = STATE_PLANE) -> Column:
    """struct<x, y> in State Plane feet of a lon/lat pair in degrees."""
    return _project_cols(lon, lat, conic)


def _project_cols(lon: Column, lat: Column, conic: LambertConic) -> Column:
    e = conic.e
    phi = F.radians(lat)
    es = F.lit(e) * F.sin(phi)
    t = F.tan(F.lit(math.pi / 4) - phi / 2) / F.pow((1 - es) / (1 + es), F.lit(e / 2))
    rho = F.lit(conic.a * conic.F) * F.pow(t, F.lit(conic.n))
    theta = F.lit(conic.n) * F.radians(lon - F.lit(conic.lon0))
    x = F.lit(conic.false_e) + rho * F.sin(theta) / F.lit(conic.unit)
    y = F.lit(conic.false_n) + (F.lit(conic.rho0) - rho * F.cos(theta)) / F.lit(conic.unit)
    return F.struct(x.alias("x"), y.alias("y"))


# ----------------------------------------------------------------------------- WKT

_NUM_PAIR = "transform(split(trim({r}), '\\\\s*,\\\\s*'), v -> named_struct(" \
            "'x', double(split(trim(v), '\\\\s+')[0]), 'y', double(split(trim(v), '\\\\s+')[1])))"


def wkt_parts_sql(wkt: str) -> str:
    """SQL of the nested vertex arrays of a POINT, POLYGON or MULTIPOLYGON WKT text.

    EMPTY geometries give an empty array; a null text gives null.
    """
    body = (f"regexp_replace(regexp_replace(trim({wkt}), "
            f"'^(MULTIPOLYGON|POLYGON|POINT)\\\\s*\\\\(+', ''), '\\\\)+\\\\s*$', '')")
    polys = f"split({body}, '\\\\)\\\\s*\\\\)\\\\s*,\\\\s*\\\\(\\\\s*\\\\(')"
    rings = "split(p, '\\\\)\\\\s*,\\\\s*\\\\(')"
    pts = _NUM_PAIR.format(r="r")
    return (f"CASE WHEN {wkt} IS NULL THEN NULL "
            f"WHEN upper({wkt}) RLIKE 'EMPTY' THEN array() "
            f"ELSE transform({polys}, p -> transform({rings}, r -> {pts})) END")


def wkt_kind_sql(wkt: str) -> str:
    return f"upper(regexp_extract(trim({wkt}), '^([A-Za-z]+)', 1))"


def geom_from_wkt(wkt_col: str, srid: int) -> Column:
    """The ``geom`` struct of a WKT column, tagged with its coordinate system."""
    return F.expr(f"named_struct('kind', {wkt_kind_sql(wkt_col)}, 'srid', {int(srid)}, "
                  f"'parts', {wkt_parts_sql(wkt_col)})")


def point_xy(wkt_col: str) -> Column:
    """struct<x, y> of a POINT WKT column, in the units of the text."""
    return F.expr(f"named_struct('x', double(regexp_extract({wkt_col}, "
                  f"'\\\\(\\\\s*([-0-9.eE+]+)\\\\s+([-0-9.eE+]+)', 1)), "
                  f"'y', double(regexp_extract({wkt_col}, "
                  f"'\\\\(\\\\s*([-0-9.eE+]+)\\\\s+([-0-9.eE+]+)', 2)))")


def project_parts(parts_col: str, conic: LambertConic = STATE_PLANE) -> Column:
    """Project every vertex of a nested parts array from degrees to State Plane feet."""
    x, y = conic.sql_xy("v.x", "v.y")
    return F.expr(f"transform({parts_col}, p -> transform(p, r -> transform(r, v -> "
                  f"named_struct('x', {x}, 'y', {y}))))")


def ring_signed_area_sql(ring: str) -> str:
    """Shoelace signed area of a ring (closing edge included)."""
    return (f"aggregate(sequence(0, size({ring}) - 1), 0D, (acc, i) -> acc + "
            f"{ring}[i].x * {ring}[(i + 1) % size({ring})].y - "
            f"{ring}[(i + 1) % size({ring})].x * {ring}[i].y) / 2")


def parts_area(parts_col: str) -> Column:
    """Area of all polygons minus their holes (first ring outer, the rest holes)."""
    return F.expr(
        f"coalesce(aggregate({parts_col}, 0D, (acc, p) -> acc + "
        f"aggregate(sequence(0, size(p) - 1), 0D, (a2, j) -> a2 + "
        f"CASE WHEN j = 0 THEN 1 ELSE -1 END * abs({ring_signed_area_sql('p[j]')}))), 0D)")


def parts_edges(parts_col: str) -> Column:
    """Array of every ring edge as struct<x0, y0, x1, y1>, the closing edge included.

    Exploding it gives one row per edge with no shuffle.
    """
    return F.expr(
        f"flatten(flatten(transform({parts_col}, p -> transform(p, r -> "
        f"transform(sequence(0, size(r) - 1), i -> named_struct("
        f"'x0', r[i].x, 'y0', r[i].y, 'x1', r[(i + 1) % size(r)].x, 'y1', r[(i + 1) % size(r)].y))))))")
