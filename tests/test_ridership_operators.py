"""Ridership aggregates on a small made-up boarding table with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from transitreach.operators import classify as C
from transitreach.operators import quality as Q
from transitreach.operators import ridership as R

# Made-up boardings: a repeated row, a null count, a bad hour, an ISO date,
# an impossible date, stop text differing only by a trailing space.
BOARDINGS = [
    ("01/03/2022", 7, "r1", "N", "Pier A", 10, "Weekday"),
    ("01/03/2022", 7, "r1", "N", "Pier A", 10, "Weekday"),
    ("01/03/2022", 12, "r1", "N", "Pier A", None, "Weekday"),
    ("1/1/2022", 17, "r1", "S", "Pier A", 5, "Weekday"),
    ("01/04/2022", 24, "r1", "S", "Pier A ", 3, "Weekday"),
    ("2022-01-04", 8, "r1", "S", "Pier B", 4, "Weekday"),
    ("02/30/2022", 8, "r1", "S", "Pier B", 6, "Weekend"),
    ("01/08/2022", None, "r2", "N", "Pier B", None, "Weekend"),
]
SCHEMA = "date string, hour int, route string, direction string, stop string, boardings bigint, type_day string"


def test_five_way_totals_laws(spark):
    rows = C.ferry_classified(spark.createDataFrame(BOARDINGS, SCHEMA))
    got = {r["stop"]: r for r in R.five_way_totals(rows, ["stop"], "boardings", "boardings").collect()}
    assert set(got) == {"Pier A", "Pier A ", "Pier B"}
    a = got["Pier A"]
    assert (a.total_boardings, a.commute_boardings, a.weekend_boardings) == (25, 20, 5)
    for r in got.values():
        assert r.total_boardings == r.commute_boardings + r.noncommute_boardings
        assert r.total_boardings == r.weekday_boardings + r.weekend_boardings
    # a stop whose only non-null boardings have no usable date is still a weekday total
    assert got["Pier B"].total_boardings == 10 and got["Pier B"].commute_boardings == 10


def test_period_rates_and_wide(spark):
    rows = C.ferry_classified(spark.createDataFrame(BOARDINGS, SCHEMA))
    rates = R.period_rates(rows, ["stop"], "boardings", "boardings", "rate")
    got = {(r.stop, r.time_period): (r.boardings, r.rate) for r in rates.collect()}
    assert got[("Pier A", "AM peak")] == (20, 5.0)
    assert got[("Pier A", "Midday")] == (0, 0.0)
    assert got[("Pier A ", "Overnight")] == (3, 3 / 7)
    wide = {r.stop: r for r in R.hourly_wide(rates, "stop", "rate").collect()}
    assert wide["Pier A"].hourly_evening is None and wide["Pier A"].hourly_pm_peak == 5 / 3


def test_mean_per_stop_counts_all_null_stops(spark):
    rows = C.ferry_classified(spark.createDataFrame(BOARDINGS, SCHEMA))
    means = {r.time_period: r for r in R.mean_per_stop(rows, "stop", "time_period", "boardings").collect()}
    assert means["Midday"].stops == 1 and means["Midday"].avg_ridership == 0.0
    assert means["AM peak"].stops == 2 and means["AM peak"].avg_ridership == 15.0


def test_ferry_quality_report(spark):
    report = {r.stop: r for r in Q.ferry_quality_report(spark.createDataFrame(BOARDINGS, SCHEMA)).collect()}
    a = report["Pier A"]
    assert (a.rows, a.bad_date, a.bad_hour, a.null_boardings, a.repeats) == (4, 0, 0, 1, 1)
    assert a.day_type_mismatch == 1      # 1/1/2022 is a Saturday marked Weekday
    b = report["Pier B"]
    assert (b.rows, b.bad_date, b.bad_hour, b.null_boardings, b.repeats) == (3, 2, 1, 1, 0)
    assert report["Pier A "].bad_hour == 1


def test_hourly_profile_drops_unusable_hours_and_dates(spark):
    rows = C.ferry_classified(spark.createDataFrame(BOARDINGS, SCHEMA))
    got = {(r.stop, r.hour): (r.riders, r.days, r.mean_per_day)
           for r in R.hourly_profile(rows, rows["stop"], "parsed_date", "boardings", "Ferry").collect()}
    # hour 24, the ISO and impossible dates, and the null hour leave no row
    assert set(got) == {("Pier A", 7), ("Pier A", 12), ("Pier A", 17)}
    assert got[("Pier A", 7)] == (20, 1, 20.0)
    assert got[("Pier A", 12)] == (0, 1, 0.0)


def test_fare_mix_shares_sum_to_one(spark):
    subway = spark.createDataFrame(
        [(1, "Full", "card", 6), (1, "Full", "card", None), (1, "Student", "tap", 2), (2, "Full", "tap", 0)],
        "complex_id long, fare_class_category string, payment_method string, riders long")
    got = {(r.complex_id, r.fare_class_category): (r.riders, r.rows, r.share) for r in R.fare_mix(subway).collect()}
    assert got[(1, "Full")] == (6, 2, 0.75) and got[(1, "Student")] == (2, 1, 0.25)
    assert got[(2, "Full")] == (0, 1, None)


def test_transfer_share_is_a_ratio_of_sums_over_complete_rows(spark):
    subway = spark.createDataFrame(
        [(1, "Midday", 6, 1.0), (1, "Midday", 2, 3.0), (1, "Midday", None, 9.0), (1, "Midday", 5, None), (2, "Midday", 0, 1.0),
         (3, "Midday", None, 1.0)], "complex_id long, time_period string, riders long, transfers double")
    got = {r.complex_id: (r.riders, r.transfers, r.transfer_share) for r in R.transfer_share(subway).collect()}
    assert got == {1: (8, 4, 0.5), 2: (0, 1, None)}


@pytest.mark.parametrize(("clash", "may"), [(False, (7, 0, 1, 1, 1)), (True, (10, 0, 1, 1, 1))])
def test_feed_quality_report_shuffles_hashes_that_differ(spark, clash, may):
    # Made-up feed rows: repeats, a time in two forms, a fraction below 0, unusable times. Nulls leave no trace in a hash,
    # so rows with the same text and a null in swapped columns share one.
    noon, same = "05/01/2022 12:00:00 PM", "2022-05-01T12:00:00"
    rows = [(noon, "1", "A", "tap", "Full", 5.0), (noon, "1", "A", "tap", "Full", 5.0), (same, "1", "A", "tap", "Full", 5.0),
            (noon, "1", "B", "tap", "Full", 5.0), (noon, "1", "A", "card", "Full", None),
            (noon, "2", "x", None, "Full", 0.0), (noon, "2", None, "x", "Full", 0.0), (noon, "2", "x", None, "Full", -0.5),
            (noon, None, "A", "tap", "3", 1.0), (noon, "3", "A", "tap", None, 2.0),
            ("soon", "1", "A", "tap", "Full", 1.0), ("later", "1", "A", "tap", "Full", 2.0), (None, "1", "A", "tap", "Full", 2.0),
            (None, "1", "A", "tap", "Full", 2.0)]
    feed = spark.createDataFrame(rows, "transit_timestamp string, station_complex_id string, station_complex string, payment_method string, "
                                       "fare_class_category string, ridership double").withColumns(
        {"transit_mode": F.lit("subway"), "transfers": F.lit(0.0)})
    report = Q.feed_quality_report(feed if clash else feed.filter("payment_method is not null and fare_class_category is not null"))
    got = {r.month: tuple(r)[1:] for r in report.collect()}
    assert got == {dt.date(2022, 5, 1): may, None: (4, 4, 0, 1, 1)}
    dealt = report._jdf.queryExecution().optimizedPlan().toString().split("RepartitionByExpression")[0]
    assert ("station_complex" in dealt) == clash
