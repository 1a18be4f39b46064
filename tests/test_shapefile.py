"""Shapefiles: round trips of every kind of shape and value, parallel reads, and writes that fail."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from transitreach.functions.geometry import SRID_STATE_PLANE_FT, SRID_WGS84
from transitreach.sources.shapefile import CRS_TEXTS, read_shapefiles, wkt_to_shape, write_shapefiles

SHAPES = [
    "POINT (1.5 -2.25)", None, "LINESTRING (0.0 0.0, 1.0 1.0)", "MULTILINESTRING ((0.0 0.0, 1.0 1.0), (5.0 5.0, 6.0 5.0, 7.0 7.0))",
    "POLYGON ((0.0 0.0, 0.0 9.0, 9.0 9.0, 9.0 0.0, 0.0 0.0), (1.0 1.0, 2.0 1.0, 2.0 2.0, 1.0 1.0))",
    "MULTIPOLYGON (((0.0 0.0, 0.0 1.0, 1.0 1.0, 0.0 0.0)), ((10.0 0.0, 10.0 9.0, 19.0 9.0, 19.0 0.0, 10.0 0.0), (11.0 1.0, 12.0 1.0, 12.0 2.0, 11.0 1.0)))",
]


def test_shapes_and_values_survive_a_round_trip(spark, tmp_path):
    rows = [(i, f"Ünï, {i}" if i else None, i / 3 if i else None, date(2022, 1, 1 + i), bool(i % 2) if i else None, s) for i, s in enumerate(SHAPES)]
    layer = spark.createDataFrame(rows, "id long, name string, rate double, day date, open boolean, geom_wkt string")
    path = write_shapefiles(layer, str(tmp_path / "layer"), SRID_WGS84)
    found = read_shapefiles(spark, path).orderBy("id").collect()
    assert [tuple(r)[:-1] for r in found] == rows and {r.crs for r in found} == {CRS_TEXTS[SRID_WGS84]}


def test_rings_are_turned_the_right_way():
    # The format tells holes from outer rings by their direction alone.
    turned = "POLYGON ((0 0, 9 0, 9 9, 0 9, 0 0), (1 1, 2 2, 2 1, 1 1))"
    assert wkt_to_shape(turned)[1] == wkt_to_shape("POLYGON ((0 0, 0 9, 9 9, 9 0, 0 0), (1 1, 2 1, 2 2, 1 1))")[1]


def test_one_file_is_read_by_many_tasks(spark, tmp_path):
    points = spark.range(0, 1000, 1, 1).select("id", F.format_string("POINT (%s %s)", F.col("id") + 0.5, F.lit(0.0)).alias("geom_wkt"))
    path = write_shapefiles(points, str(tmp_path / "points"), SRID_STATE_PLANE_FT)
    assert len([name for name in os.listdir(path) if name.endswith(".shp")]) == 1
    found = read_shapefiles(spark, path, records=300)
    assert found.rdd.getNumPartitions() == 4
    assert found.select("id", "geom_wkt").exceptAll(points).isEmpty() and found.count() == 1000


def test_a_failed_write_leaves_no_layer(spark, tmp_path):
    rows = spark.range(0, 10, 1, 4).select("id", F.when(F.col("id") == 9, F.repeat(F.lit("x"), 300)).alias("name"), F.lit("POINT (0 0)").alias("geom_wkt"))
    with pytest.raises(Exception, match="at most 254"):
        write_shapefiles(rows, str(tmp_path / "failed"), SRID_WGS84)
    assert os.listdir(tmp_path) == []
    path = write_shapefiles(rows.filter("id < 9"), str(tmp_path / "failed"), SRID_WGS84)
    with pytest.raises(Exception, match="exists already"):
        write_shapefiles(rows, path, SRID_WGS84)
    assert read_shapefiles(spark, path).count() == 9


def test_an_empty_layer_keeps_its_columns(spark, tmp_path):
    empty = spark.createDataFrame([], "id long, name string, geom_wkt string")
    found = read_shapefiles(spark, write_shapefiles(empty, str(tmp_path / "empty"), SRID_WGS84))
    assert found.columns == ["id", "name", "geom_wkt", "crs"] and found.isEmpty()
