"""Map layers: station buffers, dissolved regions, isochrones, layer ingest and export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.geometry import SQ_FT_PER_SQ_MI, SRID_STATE_PLANE_FT
from ..operators import arcs as D
from ..operators import layers as LY
from ..sources.sinks import read_csv, write_csv, write_layer
from ..sources.tables import Tables
from . import access as A


def station_buffers(spark, base_dir, radius: float = A.SUBWAY_REACH_FT, sides: int = 64):
    """Half-mile polygon (a ``sides``-gon) around each station, State Plane feet."""
    st = A.station_points(Tables(spark, base_dir))
    return st.select("gtfs_stop_id", "complex_id", "stop_name", F.lit(float(radius)).alias("radius_ft"),
                     F.lit(SRID_STATE_PLANE_FT).alias("srid"), LY.disc_wkt("x", "y", radius, sides).alias("geom_wkt"))


def _outlines(boundary: DataFrame) -> DataFrame:
    """Parts of a region as map features, each with its outline and exact area."""
    return D.region_outlines(boundary).select("part", (F.col("sq_ft") / SQ_FT_PER_SQ_MI).alias("sq_mi"),
                                              F.lit(SRID_STATE_PLANE_FT).alias("srid"), "geom_wkt")


def subway_buffer_region(spark, base_dir=None):
    """All station half-mile discs dissolved and clipped to the boroughs: one row for each group of overlapping discs."""
    return _outlines(A._study(spark, base_dir).boundary("subway"))


def ferry_walk_region(spark, base_dir=None):
    """Walk regions of all city landings dissolved: one row for each group of regions that overlap."""
    return _outlines(A._study(spark, base_dir).boundary("ferry"))


def walk_region_polygons(spark, base_dir=None):
    """Walk region of each city landing, and all of them dissolved."""
    st = A._study(spark, base_dir)
    own = D.union_boundary(D.circles(st.reached_points(), A.WALK_DISC_FT, "landing_id"), A.WALK_DISC_FT)
    each = _outlines(own).select(F.lit("landing").alias("layer"), F.col("part").alias("landing_id"), "sq_mi", "srid", "geom_wkt")
    return each.union(ferry_walk_region(st).select(F.lit("union"), F.lit(None).cast("long"), "sq_mi", "srid", "geom_wkt"))


def ferry_only_region(spark, base_dir=None):
    """The ferry walk region minus the unclipped subway half-mile reach."""
    return _outlines(A._study(spark, base_dir).boundary("ferry_only"))


def layer_ingest(spark, base_dir):
    t = Tables(spark, base_dir)
    out = None
    for name in ("tract_shapes", "boroughs", "stations", "ferry_landings"):
        layer = LY.ingest_layer(getattr(t, name), name)
        out = layer if out is None else out.unionByName(layer)
    return out


def layer_export(spark, base_dir, out_dir: str, tile_ft: float = 10_000.0):
    """Write the station layer (State Plane) and tract layer (degrees) as partitioned geometry files."""
    t = Tables(spark, base_dir)
    st = A.station_points(t)
    write_layer(st, f"{out_dir}/stations", SRID_STATE_PLANE_FT, tile_ft=tile_ft)
    tracts = t.tract_shapes
    write_layer(tracts, f"{out_dir}/tracts", LY.LAYER_SRID["tract_shapes"])
    return {"stations": f"{out_dir}/stations", "tracts": f"{out_dir}/tracts"}


def csv_round_trip(df: DataFrame, out_dir: str) -> DataFrame:
    """Write ``df`` as header CSV and read it back with the same schema."""
    write_csv(df, out_dir)
    return read_csv(df.sparkSession, out_dir, df.schema)
