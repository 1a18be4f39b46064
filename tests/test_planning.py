"""Jobs that plan ahead (forecasts, access by income, step-free upgrades) against plain recomputations."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from transitreach.operators import overlay, ridership as operators
from transitreach.operators.census import in_equal_bands
from transitreach.plans import access, ridership


def test_forecasts_beat_last_year_and_ignore_the_year_itself(spark, sf001):
    rows = ridership.subway_rows(spark, sf001, None)
    found = {(r.complex_id, r.month): (r.actual, r.forecast) for r in ridership.ridership_forecast(spark, sf001).collect()}
    before = {(r.complex_id, r.month.replace(year=2024)): r.n for r in rows.filter("year(date) = 2023").groupBy(
        "complex_id", F.trunc("date", "month").alias("month")).agg(F.sum("riders").alias("n")).collect()}
    repeated = sum(abs((before.get(key) or 0) - actual) for key, (actual, _) in found.items())
    assert 0 < sum(abs(forecast - actual) for actual, forecast in found.values()) <= repeated
    unseen = operators.monthly_forecast(rows.filter("year(date) < 2024"), 2024).collect()
    assert {(r.complex_id, r.month): r.forecast for r in unseen} == pytest.approx({key: f for key, (_, f) in found.items()})
    assert {r.actual for r in unseen} == {0}


def test_forecasts_of_new_closed_and_steady_complexes(spark):
    # Complex 1 is steady but for its Julys, 2 opened in October 2023, 3 closed in 2022, and 4 opens in 2024.
    rows = [(1, date(y, m, 5), 200 if m == 7 else 100) for y in (2022, 2023) for m in range(1, 13)]
    rows += [(2, date(2023, m, 5), 60) for m in (10, 11, 12)] + [(3, date(2022, 5, 5), 70), (4, date(2024, 5, 5), 70), (1, date(2024, 1, 9), None)]
    found = {(r.complex_id, r.month.month): r.forecast for r in operators.monthly_forecast(
        spark.createDataFrame(rows, "complex_id long, date date, riders long"), 2024).collect()}
    mean = 1300 / 12
    assert len(found) == 36 and found[1, 7] == pytest.approx((mean + 200) / 2) and found[1, 1] == pytest.approx((mean + 100) / 2)
    assert {found[2, m] for m in range(1, 13)} == {60.0} and {found[3, m] for m in range(1, 13)} == {0.0}


@pytest.mark.parametrize("count", [0, 3, 5, 13, 20])
def test_bands_are_equal_and_the_first_take_the_rest(spark, count):
    rows = [(f"t{i:02}", (i * 7 % 5) + i % 3 / 4) for i in range(count)]
    found = {r.id: r.band for r in in_equal_bands(spark.createDataFrame(rows, "id string, value double"), "value", "id").collect()}
    sizes = [count // 5 + (b < count % 5) for b in range(5)]
    bands = [b + 1 for b, size in enumerate(sizes) for _ in range(size)]
    assert found == {name: band for (name, _), band in zip(sorted(rows, key=lambda r: (r[1], r[0])), bands)}


def test_access_by_income_adds_up(spark, odd):
    study = access.Study(spark, odd)
    tracts = {r.tract: r for r in study.city_tracts().collect() if r.geom_wkt and (r.population_e or 0) > 0 and r.househ_income_e is not None}
    regions = {(r.region, r.tract) for r in access.region_tracts(study).collect()}
    order = sorted(tracts, key=lambda t: (tracts[t].househ_income_e / tracts[t].population_e, t))
    found = {r.band: r for r in access.access_by_income(study).collect()}
    at = 0
    for band in range(5):
        size = len(order) // 5 + (band < len(order) % 5)
        own, at = order[at:at + size], at + size
        people = sum(tracts[t].population_e for t in own)
        row = found[band + 1]
        assert (row.tracts, row.population) == (len(own), people)
        served = {mode: {t for t in own if (mode, t) in regions} for mode in ("subway", "ferry")}
        for share, chosen in ((row.subway_share, served["subway"]), (row.ferry_share, served["ferry"]),
                              (row.unserved_share, set(own) - served["subway"] - served["ferry"])):
            assert share == pytest.approx(sum(tracts[t].population_e for t in chosen) / people)


def test_step_free_upgrades_count_people_once(spark, odd):
    study = access.Study(spark, odd)
    stations = access.station_points(study.t)
    near = {(r.gtfs_stop_id, r.tract) for r in overlay.touching_discs(
        study.clipped_pieces(), ["tract"], stations, ["gtfs_stop_id"], access.SUBWAY_REACH_FT).collect()}
    people = {r.tract: r.population_e or 0 for r in study.city_tracts().collect()}
    rows = stations.select("gtfs_stop_id", "complex_id", "ada").collect()
    free = {r.gtfs_stop_id for r in rows if r.ada == 1}
    served = {tract for stop, tract in near if stop in free}
    lacking = {r.complex_id for r in rows} - {r.complex_id for r in rows if r.ada == 1}
    found = {r.complex_id: (r.tracts, r.population) for r in access.step_free_upgrades(study).collect()}
    expected = {}
    for c in lacking:
        gain = {tract for stop, tract in near if stop in {r.gtfs_stop_id for r in rows if r.complex_id == c}} - served
        expected[c] = (len(gain), sum(people[t] for t in gain))
    assert found == expected and found
