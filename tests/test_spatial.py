"""Grid-keyed spatial joins, walking reach and scanline overlays against brute force."""

from __future__ import annotations

import heapq
import math
import random

import pytest

from transitreach.operators import network as N
from transitreach.operators import scanline as SL
from transitreach.operators import spatial as SP
from transitreach.functions.geometry import SQ_FT_PER_SQ_MI


@pytest.fixture(scope="module")
def points():
    rng = random.Random(7)
    left = [(i, rng.uniform(0, 5000), rng.uniform(0, 5000)) for i in range(150)]
    right = [(1000 + j, rng.uniform(0, 5000), rng.uniform(0, 5000)) for j in range(120)]
    right.append((2000, left[0][1] + 300.0, left[0][2]))   # exactly on the radius
    return left, right


def test_pairs_within_matches_all_pairs(spark, points):
    left, right = points
    ldf = spark.createDataFrame(left, "a long, x double, y double")
    rdf = spark.createDataFrame(right, "b long, x double, y double")
    got = {(r.a, r.b) for r in SP.pairs_within(ldf, rdf, 300.0).collect()}
    want = {(a, b) for a, ax, ay in left for b, bx, by in right if math.hypot(ax - bx, ay - by) <= 300.0}
    assert got == want and (0, 2000) in got


def test_nearest_matches_brute_force(spark, points):
    left, right = points
    ldf = spark.createDataFrame(left, "a long, x double, y double")
    rdf = spark.createDataFrame(right, "b long, x double, y double")
    got = {r.a: (r.b, r.distance_ft) for r in SP.nearest(ldf, "a", rdf, "b", start_cell=50.0).collect()}
    for a, ax, ay in left:
        d, b = min((math.hypot(ax - bx, ay - by), b) for b, bx, by in right)
        assert got[a][0] == b and got[a][1] == pytest.approx(d)


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [(x0, y0, x1, y0), (x1, y0, x1, y1), (x1, y1, x0, y1), (x0, y1, x0, y0)]


def test_points_in_polygon_with_hole(spark):
    edges = [(1, *e) for e in _square(0, 0, 1000, 1000) + _square(400, 400, 600, 600)] + \
            [(2, *e) for e in _square(1000, 0, 2000, 1000)]
    edf = spark.createDataFrame(edges, "pid long, x0 double, y0 double, x1 double, y1 double")
    pts = [(1, 100.0, 100.0), (2, 500.0, 500.0), (3, 1500.0, 500.0), (4, 1000.0, 500.0), (5, 3000.0, 10.0)]
    pdf = spark.createDataFrame(pts, "k long, x double, y double")
    got = {(r.k, r.pid) for r in SP.points_in_polygons(pdf, "k", edf, "pid", band=300.0).collect()}
    assert got == {(1, 1), (3, 2), (4, 1), (4, 2)}


def test_scanline_areas_and_overlays(spark):
    h = 1.0
    edges = [("a", *e) for e in _square(0, 0, 100, 100)] + [("b", *e) for e in _square(50, 50, 150, 150)]
    edf = spark.createDataFrame(edges, "g string, x0 double, y0 double, x1 double, y1 double")
    spans = SL.polygon_intervals(edf, ["g"], h)
    area = {r.g: r.sq_mi * SQ_FT_PER_SQ_MI for r in SL.area_sq_mi(spans, ["g"], h).collect()}
    assert area == pytest.approx({"a": 10_000.0, "b": 10_000.0})
    union = SL.merge_intervals(spans.drop("g").withColumn("g", spans["k"] * 0), ["g"])
    assert SL.area_sq_mi(union, ["g"], h).first().sq_mi * SQ_FT_PER_SQ_MI == pytest.approx(17_500.0)
    a = spans.filter("g = 'a'")
    b = spans.filter("g = 'b'").drop("g")
    only_a = SL.subtract(a, b, ["g"], [])
    assert SL.area_sq_mi(only_a, ["g"], h).first().sq_mi * SQ_FT_PER_SQ_MI == pytest.approx(7_500.0)
    clip = SL.intersect(a, spans.filter("g = 'b'").withColumnRenamed("g", "g2"), ["g"], ["g2"])
    assert SL.area_sq_mi(clip, ["g"], h).first().sq_mi * SQ_FT_PER_SQ_MI == pytest.approx(2_500.0)


def test_disc_area_close_to_exact(spark):
    centers = spark.createDataFrame([(1, 0.0, 0.0)], "s long, x double, y double")
    spans = SL.disc_intervals(centers, ["s"], 500.0, h=5.0)
    got = SL.area_sq_mi(spans, ["s"], 5.0).first().sq_mi * SQ_FT_PER_SQ_MI
    assert got == pytest.approx(math.pi * 500.0 ** 2, rel=4e-4)


def _dijkstra(adj, starts, budget):
    out = {}
    for origin, node in starts:
        best = {node: 0.0}
        heap = [(0.0, node)]
        while heap:
            d, u = heapq.heappop(heap)
            if d > best.get(u, math.inf):
                continue
            for v, c in adj.get(u, []):
                nd = d + c
                if nd <= budget and nd < best.get(v, math.inf):
                    best[v] = nd
                    heapq.heappush(heap, (nd, v))
        for v, d in best.items():
            out[(origin, v)] = d
    return out


def test_reach_matches_dijkstra(spark):
    rng = random.Random(3)
    edges = []
    for _ in range(400):
        a, b = rng.randrange(120), rng.randrange(120)
        edges.append((a, b, 10.0, float(rng.randint(5, 120))))
    edges.append((5, 5, 1.0, 1.0))          # a self-loop is ignored
    edges.append((6, 7, 1.0, None))         # an edge without a time is unusable
    edf = spark.createDataFrame(edges, "src long, dst long, length_m double, walk_seconds double")
    walk = N.walkable_edges(edf)
    starts = [(1, 0), (2, 50), (3, 50)]
    sdf = spark.createDataFrame(starts, "origin long, node_id long")
    got = {(r.origin, r.node_id): r.seconds for r in N.reach(sdf, walk, budget=300.0, partitions=4).collect()}
    adj = {}
    for a, b, _, c in edges:
        if c is not None and a != b:
            adj.setdefault(a, []).append((b, c))
            adj.setdefault(b, []).append((a, c))
    want = _dijkstra(adj, starts, 300.0)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k] == pytest.approx(v)


def test_walk_of_many_rounds_keeps_its_partitions(spark):
    # A made-up street of 20 corners with a slow short cut, a start given twice and one without a corner.
    edges = spark.createDataFrame([(i, i + 1, 1.0) for i in range(20)] + [(0, 10, 15.0)], "src long, dst long, cost double")
    starts = spark.createDataFrame([(1, 0), (1, 0), (2, 18), (3, None)], "origin long, node_id long")
    found = N.reach(starts, edges, 16.0)
    want = {(1, i, float(i)) for i in range(17)} | {(2, 18, 0.0), (2, 19, 1.0), (2, 20, 2.0), (3, None, 0.0)}
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(want) and set(got) == want
    assert found.rdd.getNumPartitions() <= int(spark.conf.get("spark.sql.shuffle.partitions"))
