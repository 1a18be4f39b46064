"""Text-to-time parsing and service-day classification on hand-made odd values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from transitreach.functions import periods as P
from transitreach.functions.timeparse import feed_time, us_date, with_feed_time


def test_feed_time_forms(spark):
    cases = [
        ("01/05/2022 12:00:00 AM", dt.datetime(2022, 1, 5, 0, 0)),
        ("01/05/2022 12:00:00 PM", dt.datetime(2022, 1, 5, 12, 0)),
        ("1/5/2022 07:00:00 PM", dt.datetime(2022, 1, 5, 19, 0)),
        ("01/05/2022 13:00:00 PM", None),
        ("01/05/2022 00:00:00 AM", None),
        ("01/05/2022 17:00:00", dt.datetime(2022, 1, 5, 17, 0)),
        ("01/05/2022 24:00:00", None),
        ("2022-03-12T19:00:00.000", dt.datetime(2022, 3, 12, 19, 0)),
        ("2022-03-12T19:00:00", dt.datetime(2022, 3, 12, 19, 0)),
        ("2022-02-30T25:00:00", None),
        ("02/30/2022 10:00:00 AM", None),
        ("N/A", None),
        ("", None),
        (None, None),
    ]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["ts"] for r in df.select(feed_time(F.col("t")).alias("ts")).collect()]
    assert got == [want for _, want in cases]
    once = [r["ts"] for r in with_feed_time(df, "t", "ts").collect()]
    assert once == got


def test_us_date_forms(spark):
    cases = [("01/02/2022", dt.date(2022, 1, 2)), ("1/2/2022", dt.date(2022, 1, 2)),
             ("2022-01-02", None), ("02/29/2022", None), ("02/29/2024", dt.date(2024, 2, 29)),
             ("", None), (None, None), ("13/01/2022", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["d"] for r in df.select(us_date(F.col("t")).alias("d")).collect()]
    assert got == [want for _, want in cases]


def test_bands_and_commute_classes(spark):
    hours = [None, -1, 0, 5, 6, 9, 10, 15, 16, 18, 19, 22, 23, 24]
    df = spark.createDataFrame([(h,) for h in hours], "h int")
    out = df.select(P.time_period(F.col("h")).alias("p")).withColumn(
        "hrs", P.period_hours(F.col("p"))).collect()
    want = ["Overnight"] * 4 + ["AM peak"] * 2 + ["Midday"] * 2 + ["PM peak"] * 2 + ["Evening"] * 2 + \
        ["Overnight"] * 2
    assert [r["p"] for r in out] == want
    assert {r["p"]: r["hrs"] for r in out} == {"AM peak": 4, "Midday": 6, "PM peak": 3, "Evening": 4,
                                               "Overnight": 7}
    assert sum(P.band_hours().values()) == 24


def test_weekend_and_commute(spark):
    rows = [(dt.date(2022, 1, 1), "AM peak"),   # Saturday
            (dt.date(2022, 1, 3), "AM peak"),   # Monday
            (dt.date(2022, 1, 3), "Midday"),
            (None, "PM peak")]
    df = spark.createDataFrame(rows, "d date, p string")
    out = df.select(P.is_weekend(F.col("d")).alias("w"), P.weekday_label(F.col("d")).alias("wd")).withColumn(
        "c", P.commute_type(F.col("w"), F.lit(None).cast("string"))).collect()
    assert [r["w"] for r in out] == [True, False, False, False]
    assert [r["wd"] for r in out] == ["Sat", "Mon", "Mon", None]
    commute = df.select(P.commute_type(P.is_weekend(F.col("d")), F.col("p")).alias("c")).collect()
    assert [r["c"] for r in commute] == ["Non-commute", "Commute", "Non-commute", "Commute"]
