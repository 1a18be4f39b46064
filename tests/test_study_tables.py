"""Tables of the study on small made-up rows, with values worked out by hand."""

from __future__ import annotations

import math

import pytest

from transitreach.functions.geometry import SRID_STATE_PLANE_FT
from transitreach.operators import ridership as R
from transitreach.operators.classify import ferry_classified, ferry_ingest
from transitreach.operators.layers import disc_wkt
from transitreach.plans.access import census_sums, ranked_landings, region_totals
from transitreach.sources.sinks import write_layer
from transitreach.streaming.feed import incremental_load
from transitreach.sources.tables import SCHEMAS

FERRY = "date string, hour int, route string, direction string, stop string, boardings long, type_day string"


@pytest.fixture(scope="module")
def profile(spark):
    # 3 January 2022 is a Monday, 8 January a Saturday.
    rows = [("01/03/2022", 6, "Two", 40), ("01/03/2022", 16, "Two", 30), ("01/08/2022", 10, "Two", 12), ("01/03/2022", 7, "None", 8),
            ("01/03/2022", 6, "Zero", 0), ("01/03/2022", 16, "Zero", None), ("01/08/2022", 7, "Even", 82)]
    ferry = spark.createDataFrame([(d, h, "r", "n", s, b, "Weekday") for d, h, s, b in rows], FERRY)
    catchments = spark.createDataFrame([(1, "Two", 5, None, 7, 9), (2, "Two", 1, 2, 3, 4), (3, "Zero", 0, 0, 0, 0), (4, "Elsewhere", 1, 1, 1, 1)],
                                       "landing_id long, stop string, residents long, workers long, population long, hh_income long")
    return R.landing_profile(ferry_classified(ferry), catchments).cache()


def test_landing_profile(profile):
    names = ["stop", "total_boardings", "commute_boardings", "noncommute_boardings", "weekday_boardings", "weekend_boardings", "hourly_am_peak",
             "hourly_evening", "hourly_midday", "hourly_overnight", "hourly_pm_peak", "residents_15m", "workers_15m", "population_15m",
             "hh_income", "commute_share", "weekend_share", "peak_hourly", "midday_hourly", "am_to_pm_ratio"]
    assert profile.columns == names
    two = ("Two", 82, 70, 12, 70, 12, 10.0, None, 2.0, None, 10.0)
    shares = (70 / 82, 12 / 82, 10.0, 2.0, 1.0)
    assert sorted(map(tuple, profile.collect()), key=str) == sorted([
        (*two, 5, None, 7, 9, *shares), (*two, 1, 2, 3, 4, *shares),
        ("None", 8, 8, 0, 8, 0, 2.0, None, None, None, None, None, None, None, None, 1.0, 0.0, 2.0, None, None),
        ("Zero", 0, 0, 0, 0, 0, 0.0, None, None, None, 0.0, 0, 0, 0, 0, None, None, 0.0, None, None),
        ("Even", 82, 0, 82, 0, 82, 20.5, None, None, None, None, None, None, None, None, 0.0, 1.0, 20.5, None, None)], key=str)


def test_ranking_breaks_ties_by_name_then_jobs(profile):
    found = [tuple(r) for r in ranked_landings(profile).collect()]
    assert [(r[0], r[5]) for r in found] == [("Even", None), ("Two", 2), ("Two", None), ("None", None), ("Zero", 0)]
    assert found[1] == ("Two", 82, 10.0, 10.0, 70 / 82, 2)


def test_comparison_series_orders_bands_and_rounds_halves_to_even(spark):
    rows = [("Overnight", "avg_ferry", 0.5), ("PM peak", "avg_subway", 1234.5), ("AM peak", "avg_subway", 1235.5), ("AM peak", "avg_ferry", 2.4)]
    found = R.comparison_series(spark.createDataFrame(rows, "time_period string, mode string, avg_hourly_ridership double")).collect()
    assert [(r.time_period, r.mode, r.label) for r in found] == [
        ("AM peak", "Ferry", "2"), ("AM peak", "Subway", "1,236"), ("PM peak", "Subway", "1,234"), ("Overnight", "Ferry", "0")]


def test_census_totals_count_tracts_in_full(spark):
    chosen = spark.createDataFrame([("ferry", "a", 1, None, 5), ("ferry", "b", 2, 3, None), ("subway", "a", 1, None, 5)],
                                   "region string, tract string, residents long, workers long, population_e long")
    assert {tuple(r) for r in region_totals(chosen).collect()} == {("ferry", 3, 3, 5), ("subway", 1, 0, 5), ("ferry_only", 0, 0, 0)}
    pairs = spark.createDataFrame([(1, 1, None, 5, 100), (1, 2, None, None, 50), (2, 1, 4, 5, None)],
                                  "landing_id long, residents long, workers long, population_e long, househ_income_e long")
    assert {tuple(r) for r in census_sums(pairs, "landing_id").collect()} == {(1, 3, 0, 5, 150), (2, 1, 4, 5, 0)}


def test_blank_text_is_null(spark):
    rows = [("NA", 5, " ", "", " Pier 1 ", 1, "NA "), ("01/03/2022", 24, "na", "N", "NA", -1, None)]
    found = [tuple(r)[:8] for r in ferry_ingest(spark.createDataFrame(rows, FERRY)).drop("parsed_date").collect()]
    assert found == [(None, 5, None, None, " Pier 1 ", 1, "NA ", False), ("01/03/2022", 24, "na", "N", None, -1, None, True)]


def test_a_layer_keeps_its_geometry(spark, tmp_path):
    discs = spark.createDataFrame([("a", 1000.0, 2000.0), ("b, \"c\"", -5.5, 0.25)], "name string, x double, y double")
    layer = discs.withColumn("geom_wkt", disc_wkt("x", "y", 500.0, 32))
    write_layer(layer, str(tmp_path / "discs"), SRID_STATE_PLANE_FT, tile_ft=1000.0)
    found = {r.name: r for r in spark.read.parquet(str(tmp_path / "discs")).collect()}
    assert {n: r.geom_wkt for n, r in found.items()} == {r.name: r.geom_wkt for r in layer.collect()}
    assert {r.srid for r in found.values()} == {SRID_STATE_PLANE_FT} and found["a"].tile_x == 1
    ring = [tuple(map(float, p.split())) for p in found["a"].geom_wkt[len("POLYGON (("): -2].split(", ")]
    assert len(ring) == 33 and ring[0] == ring[-1] and all(math.isclose(math.hypot(x - 1000, y - 2000), 500, abs_tol=0.01) for x, y in ring)


def test_an_empty_feed_loads_an_empty_table(spark, tmp_path):
    paths = [str(tmp_path / name) for name in ("feed", "loaded", "progress")]
    spark.createDataFrame([], SCHEMAS["subway_feed"]).write.parquet(paths[0])
    assert incremental_load(spark, *paths).isEmpty() and incremental_load(spark, *paths).isEmpty()
    row = {"transit_timestamp": "01/03/2022 06:00:00 AM", "station_complex_id": "1", "transit_mode": "subway", "ridership": 3.0}
    spark.createDataFrame([row], SCHEMAS["subway_feed"]).write.mode("append").parquet(paths[0])
    assert [r.riders for r in incremental_load(spark, *paths).collect()] == [3]
