"""Geometry layers: ingest to the nested ``geom`` form and WKT output of discs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import SRID_NAD83, SRID_STATE_PLANE_FT, SRID_WGS84, geom_from_wkt

# Coordinate system of each input layer's WKT.
LAYER_SRID = {
    "tract_shapes": SRID_NAD83,
    "boroughs": SRID_WGS84,
    "ferry_landings": SRID_WGS84,
    "stations": SRID_STATE_PLANE_FT,
}
LAYER_KEY = {"tract_shapes": "geoid", "boroughs": "boro_code", "ferry_landings": "landing_id",
             "stations": "gtfs_stop_id"}


def ingest_layer(df: DataFrame, layer: str) -> DataFrame:
    """(layer, feature_id, srid, kind, vertices, geom) rows of one input layer."""
    srid = LAYER_SRID[layer]
    g = df.select(F.col(LAYER_KEY[layer]).cast("string").alias("feature_id"),
                  geom_from_wkt("geom_wkt", srid).alias("geom"))
    return g.select(F.lit(layer).alias("layer"), "feature_id", F.col("geom.srid").alias("srid"),
                    F.col("geom.kind").alias("kind"),
                    F.expr("aggregate(geom.parts, 0, (a, p) -> a + aggregate(p, 0, (b, r) -> b + size(r)))")
                    .alias("vertices"), "geom")


def disc_wkt(x: str = "x", y: str = "y", radius: float = 2640.0, sides: int = 64) -> F.Column:
    """WKT POLYGON of a regular ``sides``-gon inscribed in the disc (planar units)."""
    step = 2 * math.pi / sides
    pts = F.expr(
        f"concat_ws(', ', transform(sequence(0, {sides}), i -> format_string('%.3f %.3f', "
        f"{x} + {radius} * cos((i % {sides}) * {step}), {y} + {radius} * sin((i % {sides}) * {step}))))")
    return F.concat(F.lit("POLYGON (("), pts, F.lit("))"))
