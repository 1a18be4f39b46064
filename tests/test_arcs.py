"""Regions of discs against areas by formula and by sampling."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from transitreach.functions.geometry import STATE_PLANE
from transitreach.operators import arcs as A
from transitreach.operators.components import local_components
from transitreach.operators.outlines import signed_area
from transitreach.operators.spatial import polygon_edges


def points(spark, places):
    return spark.createDataFrame([(p, float(x), float(y)) for p, x, y in places], "stop string, x double, y double")


def areas(boundary):
    return {r.part: r.a for r in boundary.groupBy("part").agg(F.sum(A.enclosed_area()).alias("a")).collect()}


def rings(text):
    body = text[text.index("("):].replace("), (", ")|(").split("|")
    return [[tuple(map(float, p.split())) for p in ring.strip("() ").split(", ")] for ring in body]


def test_two_discs_and_a_cover(spark):
    own = A.circles(points(spark, [("a", 0, 0), ("a", 100, 0), ("a", 0, 0), ("b", 0, 0), ("c", 50, 50)]), 100.0, "stop")
    lens = 2 * 100 ** 2 * math.acos(0.5) - 50 * math.sqrt(4 * 100 ** 2 - 100 ** 2)
    disc = math.pi * 100 ** 2
    assert areas(A.union_boundary(own, 100.0)) == pytest.approx({"a": 2 * disc - lens, "b": disc, "c": disc})
    cover = A.circles(points(spark, [("x", 100, 0)]), 100.0)
    assert areas(A.difference_boundary(own.filter("part = 'b'"), 100.0, cover, 100.0)) == pytest.approx({"b": disc - lens})
    small = A.circles(points(spark, [("x", 5, 0)]), 50.0)
    ring = A.region_outlines(A.difference_boundary(own.filter("part = 'b'"), 100.0, small, 50.0)).first()
    assert ring.sq_ft == pytest.approx(disc - disc / 4) and [signed_area(r) > 0 for r in rings(ring.geom_wkt)] == [True, False]


def test_random_regions_equal_sampling(spark):
    rng = random.Random(1)
    # Around a place in the plane that the projection covers, so that polygons in degrees can clip the region.
    cx, cy = STATE_PLANE.forward_py(-73.95, 40.70)
    own = [(cx + rng.uniform(-4000, 4000), cy + rng.uniform(-4000, 4000)) for _ in range(40)]
    covers = [(cx + rng.uniform(-4000, 4000), cy + rng.uniform(-4000, 4000)) for _ in range(4)]
    land = spark.createDataFrame([("POLYGON ((-73.96 40.69, -73.945 40.69, -73.945 40.71, -73.96 40.71, -73.96 40.69), "
                                   "(-73.955 40.698, -73.955 40.702, -73.95 40.702, -73.95 40.698, -73.955 40.698))",)], "geom_wkt string")
    edges = [tuple(r) for r in polygon_edges(land.withColumn("i", F.lit(0)), ["i"]).select("x0", "y0", "x1", "y1").collect()]
    circles = A.circles(points(spark, [("", *p) for p in own]), 700.0)
    holes = A.circles(points(spark, [("", *p) for p in covers]), 1500.0).withColumn("part", F.lit(0))

    def on_land(x, y):
        return sum((y0 > y) != (y1 > y) and x < x0 + (y - y0) * (x1 - x0) / (y1 - y0) for x0, y0, x1, y1 in edges) % 2 == 1

    counts, step = [0, 0, 0], 50
    for i in range(-100, 100):
        for j in range(-100, 100):
            x, y = cx + (i + 0.5) * step, cy + (j + 0.5) * step
            if any(math.hypot(x - a, y - b) < 700 for a, b in own):
                counts[0] += 1
                counts[1] += all(math.hypot(x - a, y - b) > 1500 for a, b in covers)
                counts[2] += on_land(x, y)
    for count, boundary in zip(counts, (A.union_boundary(circles, 700.0), A.difference_boundary(circles, 700.0, holes, 1500.0),
                                        A.clipped_boundary(circles, 700.0, land))):
        found = A.region_outlines(boundary, 1.0).collect()
        assert sum(r.sq_ft for r in found) == pytest.approx(count * step ** 2, rel=0.01)
        for r in found:
            assert sum(map(signed_area, rings(r.geom_wkt))) == pytest.approx(r.sq_ft, rel=0.002, abs=5)


@pytest.mark.parametrize("most", [0, 100_000])
def test_components_are_the_same_in_one_task_and_in_many(spark, most):
    rng = random.Random(2)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(120)] + [(None, 3), (5, 5)]
    found = {r.vertex: r.root for r in local_components(spark.createDataFrame(links, "a long, b long"), most).collect()}
    reached = {v: {v} for link in links if None not in link and link[0] != link[1] for v in link}
    for _ in reached:
        for a, b in links:
            if a in reached and b in reached:
                reached[a] |= reached[b]
                reached[b] |= reached[a]
    assert found == {v: min(own) for v, own in reached.items()}
