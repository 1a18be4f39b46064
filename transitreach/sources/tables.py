"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (instead of inferring one) keeps types stable
across files, lets Parquet prune columns, and turns a drifting upstream type
into a read error rather than a silent change of meaning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, L, I, B = T.StringType(), T.DoubleType(), T.LongType(), T.IntegerType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # hourly subway entries; the timestamp stays text and is parsed by feed_time()
    "subway_feed": _schema(
        ("transit_timestamp", S), ("transit_mode", S), ("station_complex_id", S),
        ("station_complex", S), ("borough", S), ("payment_method", S),
        ("fare_class_category", S), ("ridership", D), ("transfers", D),
        ("latitude", D), ("longitude", D), ("georeference", S)),
    # ferry boardings per service hour
    "ferry_boardings": _schema(
        ("date", S), ("hour", I), ("route", S), ("direction", S), ("stop", S),
        ("boardings", L), ("type_day", S)),
    # block-to-block job flows; geocodes are text so leading zeros survive
    "od_blocks": _schema(
        ("w_geocode", S), ("h_geocode", S), ("s000", L), ("sa01", L), ("sa02", L),
        ("sa03", L), ("se01", L), ("se02", L), ("se03", L), ("createdate", S)),
    # census estimates in long form, one row per tract and variable
    "acs_estimates": _schema(
        ("geoid", S), ("name", S), ("variable", S), ("estimate", L), ("moe", L)),
    "tract_shapes": _schema(("geoid", S), ("aland", L), ("awater", L), ("geom_wkt", S)),
    "stations": _schema(
        ("gtfs_stop_id", S), ("station_id", D), ("complex_id", D), ("division", S),
        ("line", S), ("stop_name", S), ("borough", S), ("cbd", B), ("daytime_routes", S),
        ("structure", S), ("gtfs_latitude", D), ("gtfs_longitude", D),
        ("north_direction_label", S), ("south_direction_label", S), ("ada", I),
        ("ada_northbound", I), ("ada_southbound", I), ("ada_notes", S), ("geom_wkt", S)),
    "ferry_landings": _schema(
        ("landing_id", L), ("name", S), ("operator", S), ("borough", S), ("geom_wkt", S)),
    "landing_aliases": _schema(("alias", S), ("canonical", S)),
    "boroughs": _schema(("boro_code", I), ("boro_name", S), ("shape_area", D), ("geom_wkt", S)),
    "walk_nodes": _schema(("node_id", L), ("lon", D), ("lat", D)),
    "walk_edges": _schema(("src", L), ("dst", L), ("length_m", D), ("walk_seconds", D)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, d).stations``."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.base_dir, name)
