"""Exact overlay: shared areas and contacts that sampling would miss, with values worked out by hand."""

from __future__ import annotations

import math

import pytest

from transitreach.functions.names import unique_names
from transitreach.operators.overlay import piece_area, shared_pieces, touching_discs
from pyspark.sql import functions as F


def edges(spark, key, polygons):
    rows = [(name, *map(float, (*a, *b))) for name, rings in polygons.items() for ring in rings
            for a, b in zip(ring, ring[1:] + ring[:1])]
    return spark.createDataFrame(rows, f"{key} string, x0 double, y0 double, x1 double, y1 double")


def box(x0, y0, x1, y1):
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1)]


@pytest.fixture(scope="module")
def pieces(spark):
    tracts = edges(spark, "tract", {
        "inside": [box(10, 10, 20, 20)], "half": [box(90, 40, 110, 60)], "sliver": [box(99.5, 0, 150, 10)],
        "corner": [box(100, 100, 120, 120)], "triangle": [[(0, 0), (30, 60), (60, 0)]],
        "ring": [box(50, 50, 90, 90), box(60, 60, 80, 80)], "far": [box(30_000, 0, 30_010, 10)]})
    return shared_pieces(tracts, "tract", edges(spark, "boro", {"b": [box(0, 0, 100, 100)]}), "boro").cache()


def test_shared_areas_are_exact(pieces):
    areas = {r.tract: r.area for r in pieces.groupBy("tract").agg(F.sum(piece_area()).alias("area")).collect()}
    expected = {"inside": 100, "half": 200, "sliver": 5, "triangle": 1800, "ring": 1200}
    assert areas.keys() == expected.keys()
    assert all(math.isclose(areas[k], v, rel_tol=1e-12) for k, v in expected.items())


def test_discs_touch_at_a_point_and_not_beyond(spark, pieces):
    points = spark.createDataFrame([("point", 25.0, 15.0), ("short", 25.001, 15.0), ("hole", 70.0, 70.0), ("over", 15.0, 12.0)],
                                   "disc string, x double, y double")
    found = {(r.tract, r.disc) for r in touching_discs(pieces, ["tract"], points, ["disc"], 5.0).collect()}
    assert {d for t, d in found if t == "inside"} == {"point", "over"}
    assert not any(d == "hole" for _, d in found)
    assert ("triangle", "short") in found
    wider = touching_discs(pieces, ["tract"], points, ["disc"], 10.0).filter("disc = 'hole'").collect()
    assert [r.tract for r in wider] == ["ring"]


def test_column_names_stay_unique():
    assert unique_names(["A", "a ", "a_2", "B c"]) == ["a", "a_3", "a_2", "b_c"]
