"""Outlines of cut polygons, exact contact with what covers leave of discs, and nearest points, against values by hand and brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from tests.test_overlay import box, edges
from transitreach.functions.geometry import SQ_FT_PER_SQ_MI
from transitreach.operators.outlines import joined_rings, piece_outlines, signed_area
from transitreach.operators.overlay import nearest_points, shared_pieces, touching_uncovered
from transitreach.plans import access, published


def corners(ring):
    return {(round(x, 3), round(y, 3)) for x, y in ring}


@pytest.fixture(scope="module")
def cut(spark):
    """Tracts cut to two squares of land that share an edge, and one that lies apart."""
    land = edges(spark, "boro", {"land": [box(0, 0, 100, 100), box(100, 0, 200, 100), box(300, 0, 400, 100)]})
    tracts = edges(spark, "tract", {
        "hole": [box(10, 10, 90, 90), box(40, 40, 60, 60)], "two": [box(150, 20, 350, 40)], "across": [box(80, 50, 120, 70)],
        "slanted": [[(20, -50), (60, 50), (100, -50)]], "diamond": [[(50, 0), (100, 50), (50, 100), (0, 50)], box(49, 49, 51, 51)]})
    return shared_pieces(tracts, "tract", land, "boro").cache()


def test_outlines_keep_holes_and_drop_shared_sides(cut):
    found = {}
    for tract in ("hole", "two", "across", "slanted", "diamond"):
        rows = cut.filter(F.col("tract") == tract).collect()
        found[tract] = joined_rings([[r[c] for r in rows] for c in ("x0", "x1", "low0", "high0", "low1", "high1")])
    assert [[corners(r) for r in p] for p in found["hole"]] == [[set(box(10, 10, 90, 90)), set(box(40, 40, 60, 60))]]
    assert sorted(sorted(corners(p[0])) for p in found["two"]) == sorted(sorted(b) for b in (box(150, 20, 200, 40), box(300, 20, 350, 40)))
    assert [[corners(r) for r in p] for p in found["across"]] == [[set(box(80, 50, 120, 70))]]
    assert [[corners(r) for r in p] for p in found["slanted"]] == [[{(40, 0), (60, 50), (80, 0)}]]
    assert [len(p) for p in found["diamond"]] == [2] and len(found["diamond"][0][0]) == 4
    assert all(signed_area(p[0]) > 0 and all(signed_area(h) < 0 for h in p[1:]) for polygons in found.values() for p in polygons)


def test_outline_text_and_area(cut):
    found = {r.tract: r for r in piece_outlines(cut, ["tract"]).collect()}
    assert {k: round(r.sq_ft, 6) for k, r in found.items()} == {"hole": 6000, "two": 2000, "across": 800, "slanted": 1000, "diamond": 4996}
    assert found["two"].geom_wkt.startswith("MULTIPOLYGON (((") and found["hole"].geom_wkt.startswith("POLYGON ((")


def test_rings_that_meet_in_a_corner_stay_apart():
    polygons = joined_rings([[0, 1], [1, 2], [0, 1], [1, 2], [0, 1], [1, 2]])
    assert sorted(sorted(corners(p[0])) for p in polygons) == [sorted(box(0, 0, 1, 1)), sorted(box(1, 1, 2, 2))]


def test_contacts_of_one_foot_and_none_at_all_are_told_apart(spark):
    # The disc reaches from 500 ft left to 500 ft right of 0; the cover leaves what is left of -460.
    def points(*xy):
        return spark.createDataFrame([(float(x), float(y)) for x, y in xy], "x double, y double")

    tracts = edges(spark, "tract", {
        "touches": [box(-600, -1, -499, 1)], "one foot": [box(-461, -50, 900, 50)], "covered": [box(-459, -1, 900, 1)],
        "beyond": [box(-900, -1, -500.01, 1)], "corner": [box(-600, 0, -500, 50)], "around": [box(-3000, -3000, 3000, 3000)]})
    pieces = shared_pieces(tracts, "tract", edges(spark, "boro", {"b": [box(-9000, -9000, 9000, 9000)]}), "boro")
    found = touching_uncovered(pieces, ["tract"], points((0, 0)), 500.0, points((2180, 0)), 2640.0)
    assert {r.tract for r in found.collect()} == {"touches", "one foot", "corner", "around"}
    free = touching_uncovered(pieces, ["tract"], points((0, 0)), 500.0, points((9000, 0)), 2640.0)
    assert {r.tract for r in free.collect()} == {"touches", "one foot", "corner", "around", "covered"}
    gone = touching_uncovered(pieces, ["tract"], points((0, 0)), 500.0, points((0, 5)), 2640.0)
    assert gone.isEmpty()


def test_nearest_points_equal_brute_force(spark):
    rng = random.Random(1)
    boxes = {f"t{i}": box(x, y, x + rng.randint(5, 4000), y + rng.randint(5, 4000))
             for i in range(40) for x, y in [(rng.randint(-90_000, 90_000), rng.randint(-90_000, 90_000))]}
    places = [(i, float(rng.randint(-60_000, 60_000)), float(rng.randint(-60_000, 60_000))) for i in range(12)]
    places += [(50 + i, boxes["t3"][0][0] + i + 1.0, boxes["t3"][0][1] + 1.0) for i in range(3)]
    pieces = shared_pieces(edges(spark, "tract", {k: [b] for k, b in boxes.items()}), "tract",
                           edges(spark, "boro", {"b": [box(-1e6, -1e6, 1e6, 1e6)]}), "boro")
    points = spark.createDataFrame(places, "id long, x double, y double")
    found = {r.tract: (r.id, r.distance_ft) for r in nearest_points(pieces, "tract", points, "id").collect()}
    for tract, ((x0, y0), _, (x1, y1), _) in boxes.items():
        away, place = min((math.hypot(max(x0 - x, 0, x - x1), max(y0 - y, 0, y - y1)), i) for i, x, y in places)
        assert found[tract][0] == place and math.isclose(found[tract][1], away, abs_tol=1e-6)
    assert nearest_points(pieces, "tract", points.limit(0), "id").isEmpty()


def test_tract_layers_agree_with_the_pieces_and_regions(spark, sf001):
    rows = published.tract_layers(spark, sf001).collect()
    st = access.Study(spark, sf001)
    areas = {r.tract: r.area for r in access.clip_tracts_to_boroughs(st).groupBy("tract").agg(F.sum("sq_mi").alias("area")).collect()}
    clipped = {r.tract: r for r in rows if r.layer == "clipped"}
    assert clipped.keys() == areas.keys()
    assert all(math.isclose(r.sq_mi, areas[t], rel_tol=1e-9, abs_tol=1 / SQ_FT_PER_SQ_MI) for t, r in clipped.items())
    regions = {(r.region, r.tract) for r in access.region_tracts(st).collect()}
    assert {(r.layer, r.tract) for r in rows if r.layer != "clipped"} == regions
    assert all(r.geom_wkt == clipped[r.tract].geom_wkt for r in rows)
    near = {r.tract for r in access.tract_transit_distance(st).collect() if r.station_ft is not None and r.station_ft <= 2640}
    assert near == {t for region, t in regions if region == "subway"}
