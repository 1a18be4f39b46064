"""Typing, validation and classification of raw ridership rows.

Ferry boardings and subway feed rows end up in the same shape: a date, an
hour, a band of the service day, a weekend flag and a commute class. Every
function here is a narrow (per-row) transformation, so it runs inside one
whole-stage-codegen span of the scan that feeds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import periods as P
from ..functions.timeparse import us_date, with_feed_time

DIGITS = r"^[0-9]+$"


def with_calendar(df: DataFrame, date_col: str, hour_col: str, bands=P.DEFAULT_BANDS) -> DataFrame:
    """Add month, weekday, is_weekend, time_period, period_hrs and commute_type."""
    d, h = F.col(date_col), F.col(hour_col)
    df = df.withColumns({
        "month": F.trunc(d, "month"),
        "weekday": P.weekday_label(d),
        "is_weekend": P.is_weekend(d),
        "time_period": P.time_period(h, bands),
    })
    return df.withColumns({
        "period_hrs": P.period_hours(F.col("time_period"), bands),
        "commute_type": P.commute_type(F.col("is_weekend"), F.col("time_period")),
    })


# ----------------------------------------------------------------------------- ferry

def blanks_as_null(boardings: DataFrame) -> DataFrame:
    """Ferry rows with null for text that is empty, only spaces or exactly 'NA'; other text stays as it is."""
    return boardings.withColumns({c: F.when((F.trim(c) != "") & (F.col(c) != "NA"), F.col(c))
                                  for c in ("date", "route", "direction", "stop", "type_day")})


def ferry_ingest(boardings: DataFrame) -> DataFrame:
    """Typed ferry rows with validity flags; nothing is dropped. Blank text and 'NA' are null."""
    return blanks_as_null(boardings).select(
        "date", us_date(F.col("date")).alias("parsed_date"), "hour", "route", "direction",
        "stop", "boardings", "type_day",
    ).withColumns({
        "date_ok": F.col("parsed_date").isNotNull(),
        "hour_ok": F.coalesce(F.col("hour").between(0, 23), F.lit(False)),
        "boardings_ok": F.coalesce(F.col("boardings") >= 0, F.lit(False)),
    })


def ferry_quarantine(ingested: DataFrame) -> DataFrame:
    """Rows of :func:`ferry_ingest` failing any check."""
    return ingested.filter(~(F.col("date_ok") & F.col("hour_ok") & F.col("boardings_ok")))


def ferry_classified(boardings: DataFrame, bands=P.DEFAULT_BANDS) -> DataFrame:
    """Every ferry row, classified; repeated rows stay repeated and stop text is kept exact."""
    typed = boardings.select(
        us_date(F.col("date")).alias("parsed_date"), "hour", "route", "direction", "stop",
        "boardings")
    return with_calendar(typed, "parsed_date", "hour", bands).select(
        "parsed_date", "hour", "route", "direction", "stop", "boardings", "month", "weekday",
        "is_weekend", "time_period", "period_hrs", "commute_type")


# ----------------------------------------------------------------------------- subway feed

def feed_ingest(feed: DataFrame) -> DataFrame:
    """Typed feed rows with validity flags; nothing is dropped."""
    sid = F.col("station_complex_id")
    return with_feed_time(feed, "transit_timestamp", "transit_time").select(
        "transit_timestamp", "transit_time", "transit_mode", "station_complex_id",
        F.when(sid.rlike(DIGITS), sid.try_cast("bigint")).alias("complex_num"),
        "station_complex", "payment_method", "fare_class_category",
        F.col("ridership").try_cast("bigint").alias("riders"),
        "transfers",
        F.col("transit_time").isNotNull().alias("time_ok"),
        F.coalesce(F.col("ridership") >= 0, F.lit(False)).alias("riders_ok"),
    )


def feed_quarantine(ingested: DataFrame) -> DataFrame:
    """Rows of :func:`feed_ingest` with an unparseable time or no ridership."""
    return ingested.filter(~F.col("time_ok") | F.col("riders").isNull())


def in_year(text_col: str, ts_col: str, year: int):
    """Feed time within calendar ``year``.

    A cheap substring test on the raw text runs first (every accepted form
    spells the four-digit year), so rows of other years skip the parse.
    """
    return F.col(text_col).contains(str(year)) & (F.year(F.col(ts_col)) == year)


def ridership_extract(feed: DataFrame, year: int = 2022, mode: str = "subway") -> DataFrame:
    """One year of one mode, with the mode and fare columns removed.

    The mode filter reaches the Parquet scan as a pushed filter; the time
    filter applies to the parsed time so every text form is honoured.
    """
    rows = with_feed_time(feed.filter(F.col("transit_mode") == mode), "transit_timestamp", "transit_time")
    return rows.filter(in_year("transit_timestamp", "transit_time", year)).select(
        F.col("transit_time").alias("transit_timestamp"), "station_complex_id",
        "station_complex", "borough", "ridership", "transfers", "latitude", "longitude",
        "georeference")


def subway_classified(feed: DataFrame, year: int | None = 2022, bands=P.DEFAULT_BANDS, more: tuple[str, ...] = ()) -> DataFrame:
    """Subway rows of one year, typed and classified like ferry rows; ``more`` feed columns are passed on.

    Without a year, the rows of every year whose time can be read.
    """
    sid = F.col("station_complex_id")
    wanted = F.col("transit_time").isNotNull() if year is None else in_year("transit_timestamp", "transit_time", year)
    rows = (with_feed_time(feed.filter((F.col("transit_mode") == "subway") & sid.rlike(DIGITS)),
                           "transit_timestamp", "transit_time")
            .filter(wanted)
            .select(
                "transit_time",
                sid.try_cast("bigint").alias("complex_id"),
                "station_complex", "payment_method", "fare_class_category",
                F.col("ridership").try_cast("bigint").alias("riders"),
                F.to_date("transit_time").alias("date"),
                F.hour("transit_time").alias("hour"), *more))
    return with_calendar(rows, "date", "hour", bands).select(
        "transit_time", "complex_id", "station_complex", "payment_method",
        "fare_class_category", "riders", "date", "hour", "month", "weekday", "is_weekend",
        "time_period", "period_hrs", "commute_type", *more)
